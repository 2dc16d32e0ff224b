"""Tests for incrementally updated tables, including failure recovery and idempotency."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from deskflow.operators.validation import flag_lines
from deskflow.plans.restatement import DailyPnl
from deskflow.plans.silver_store import SilverStore
from deskflow.plans.trade_book import PositionLedger, TradeBook
from deskflow.sinks.batch_tables import BatchTable, KeyedTable
from tests.builders import at, bookings, corrections, lines
from tests.compare import assert_rows
from tests.stops import stopped_at


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(1), "first")
    with stopped_at("create_marker", "/commits/"):
        table.replace(spark.range(5), "second")
    (tmp_path / "commits" / "1").mkdir()
    table.append(spark.range(1), "first")
    assert_rows(table.read(), [(0,)])
    table.replace(spark.range(7, 8), "second")
    assert_rows(table.read(), [(7,)])
    assert_rows(table.read(as_of="first"), [(0,)])
    assert len(table.obsolete_folders()) == 2
    with pytest.raises(ValueError, match="batch label"):
        table.append(spark.range(1), "../third")


def test_keyed_table_keeps_highest_version_after_compaction(spark, tmp_path):
    schema = "key string, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_after=2
    )
    batches = [
        [("a", 2), ("b", 1)],
        [("a", 1), ("c", 1)],
        [("b", 3), ("b", 2), ("a", 0)],
    ]
    for label, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, schema), str(label))
    assert list(table.change_labels()) == ["2", "1", "0"]
    assert table.holds("1-compacted") and (
        table.commit_count(),
        table.change_count(),
    ) == (4, 1)
    assert_rows(table.read(), [("a", 2), ("b", 3), ("c", 1)])
    assert_rows(table.read_batch("2"), [("a", 0), ("b", 3)])


def test_silver_store_keeps_latest_valid_record_regardless_of_load_order(
    spark, tmp_path
):
    later_file = {"source_file": "a.csv", "received_at": at(days=1)}
    resent_df = lines(
        spark,
        later_file | {"trade_id": "T1 ", "quantity": "7"},
        later_file | {"price": "?"},
    )
    original_df = lines(spark, {"source_file": "z.csv"}, {"source_file": "z.csv"})
    store = SilverStore(spark, str(tmp_path))
    with stopped_at("create_marker", "/quarantine/"):
        store.load(resent_df, "resent")
    store.load(resent_df, "resent")
    store.load(original_df.union(resent_df), "both")
    trades_df = store.trades.read().select("trade_id", "source_file", "quantity")
    assert_rows(trades_df, [("T1", "a.csv", 7), ("T2", "z.csv", 100)])
    quarantine_df = store.quarantine.read().select("line_no", "validation_issues")
    assert_rows(quarantine_df, [(2, "|REJECT:non_numeric_price")])


def build_two_file_batch(spark, duplicate_count, row_count):
    """Build a file of valid, warning and invalid rows, preceded by a file sharing its first trade IDs."""
    variants = [{}, {"broker": ""}, {"side": "?"}]
    first_file_rows = (
        {"trade_id": f"T{n}" if n else None} for n in range(duplicate_count)
    )
    second_file_rows = (
        {"source_file": "b.csv", "trade_id": f"T{n}" if n else None} | variants[n % 3]
        for n in range(row_count)
    )
    return lines(spark, *first_file_rows, *second_file_rows)


def count_shuffled_rows(spark):
    """Return the cumulative number of shuffle records written by all tasks in a local session."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    return registry.counter("shuffleRecordsWritten").getCount()


def test_positions_track_trade_book_across_late_corrections_failures_and_compaction(
    spark, tmp_path
):
    book = TradeBook(spark, f"{tmp_path}/book", compact_after=2)
    ledger = PositionLedger(spark, f"{tmp_path}/positions")
    cancellation = {"correction_id": 5, "change_kind": "cancel"}
    with pytest.raises(RuntimeError, match="open the book"):
        book.apply(corrections(spark, cancellation), "early")
    book.open(bookings(spark, {}, {"symbol": "ZED"}))

    def assert_positions(*expected):
        ledger.catch_up(book)
        assert_rows(ledger.positions().select("symbol", "net_position"), expected)

    with stopped_at("create_marker"):
        book.apply(corrections(spark, cancellation), "cancel")
    assert_positions(("QRX", 100), ("ZED", 100))
    book.apply(corrections(spark, cancellation), "cancel")
    with stopped_at("create_marker"):
        ledger.catch_up(book)
    book.apply(
        corrections(spark, cancellation, {"correction_id": 4, "quantity": 9}),
        "outdated",
    )
    assert_positions(("ZED", 100))
    restored_trade = {"correction_id": 6, "quantity": 30}
    new_trade = {"booking_id": 3, "side": "Sell"}
    book.apply(corrections(spark, restored_trade, new_trade), "restore")
    assert_positions(("QRX", -70), ("ZED", 100))
    assert_rows(
        book.trades().select("booking_id", "correction_id"), [(1, 6), (2, None), (3, 2)]
    )


def test_restatement_overwrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    old_date, unchanged_date, new_date = (date(2026, 1, day) for day in (5, 6, 7))
    bookings_df = bookings(
        spark, {"trade_date": old_date}, {"trade_date": unchanged_date}
    )
    corrections_df = corrections(spark, {"trade_date": new_date})
    table = DailyPnl(spark, str(tmp_path))
    table.build(bookings_df)
    original_files = set((tmp_path / f"trade_date={unchanged_date}").iterdir())

    changes_df = table.restate(bookings_df, corrections_df).drop(
        "asset_class", "currency"
    )
    assert_rows(
        changes_df, [(old_date, 1, 0, 250.0, 0.0), (new_date, 0, 1, 0.0, 250.0)]
    )
    assert table.restate(bookings_df, corrections_df).isEmpty()
    stored_df = table.read().select("trade_date", "net_pnl")
    assert_rows(stored_df, [(unchanged_date, Decimal(250)), (new_date, Decimal(250))])
    assert set((tmp_path / f"trade_date={unchanged_date}").iterdir()) == original_files
