"""The streams give the batch result in any order and batching, and across stops."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from deskflow.queries import streams
from deskflow.sources.tables import BATCH_BYTES_SETTING, stream_table
from deskflow.streaming import corrections, monitors
from deskflow.streaming.jobs import STATE_DEFAULTS, StreamJob, append_exactly_once
from tests.builders import bookings, write_files
from tests.compare import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables, write_tables

BOOKINGS = "booked_trades"
FEED = "trade_corrections"
JOBS = [
    (monitors.quality_monitor, ["raw_trades"], streams.STREAM_QUALITY_MONITOR_SQL),
    (monitors.trader_positions, [BOOKINGS], streams.STREAM_TRADER_POSITIONS_SQL),
    (monitors.hourly_volume, [BOOKINGS], streams.STREAM_HOURLY_VOLUME_SQL),
    (corrections.duplicate_filter, [FEED], streams.STREAM_DUPLICATE_FILTER_SQL),
    (corrections.current_trades, [FEED], streams.STREAM_CURRENT_TRADES_SQL),
    (
        corrections.quick_corrections,
        [BOOKINGS, FEED],
        streams.STREAM_QUICK_CORRECTIONS_SQL,
    ),
]


def delete_last_commit(folder: str) -> None:
    """Leave the checkpoint as a stop would, after a batch was written but before it was noted."""
    commits = Path(folder) / "checkpoint" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for path in commits.glob(f"*{last}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("job", "inputs", "statement"), JOBS, ids=[j.__name__ for j, *_ in JOBS]
)
def test_shuffled_batches_and_a_stop_change_nothing(
    spark, tmp_path, job, inputs, statement
):
    whole = write_tables(tmp_path, generate_edge_case_tables())
    arrivals = tmp_path / "arrivals"
    folder = str(tmp_path / "job")

    def deliver(half: int):
        for name in inputs:
            table = pq.read_table(f"{whole}/{name}.parquet")
            shuffled = Random(1).sample(range(table.num_rows), table.num_rows)
            (arrivals / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(shuffled[half::2]), arrivals / f"{name}.parquet" / str(half)
            )
        sources = (stream_table(spark, str(arrivals), name) for name in inputs)
        return job(*sources, folder).catch_up()

    deliver(0)
    delete_last_commit(folder)
    assert_matches_sql(deliver(1), whole, statement)
    assert not any(spark.conf.get(name, None) for name in STATE_DEFAULTS)


def test_a_running_stream_does_its_upkeep_while_nothing_arrives(spark, tmp_path):
    silent = spark.readStream.text(write_files(tmp_path / "in", {})).writeStream.format(
        "noop"
    )
    calls = []
    job = StreamJob(
        spark, str(tmp_path), silent, lambda: None, upkeep=lambda: calls.append(1)
    )
    with ThreadPoolExecutor() as pool:
        running = pool.submit(job.run, "1 second")
        deadline = time.monotonic() + 60
        while len(calls) < 2 and not running.done() and time.monotonic() < deadline:
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    running.result()
    assert len(calls) > 2


def test_a_backlog_is_drained_in_batches_of_bounded_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for _ in range(3):
        bookings(session, {}).coalesce(1).write.parquet(
            f"{tmp_path}/{BOOKINGS}.parquet", "append"
        )
    job = append_exactly_once(
        stream_table(session, str(tmp_path), BOOKINGS), str(tmp_path)
    )
    assert job.catch_up().count() == 3
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3
