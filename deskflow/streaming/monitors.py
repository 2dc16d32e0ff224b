"""Streaming aggregations over raw lines and bookings.

Each job applies a batch operator to a stream. Spark partially aggregates each micro-batch before
the shuffle, so a hot key costs one state update per batch. No watermark is used because late rows
must still be counted.
"""

from pyspark.sql import DataFrame

from deskflow.functions.trades import is_usable
from deskflow.operators import activity, line_quality, positions
from deskflow.operators.measures import with_measures
from deskflow.streaming.jobs import StreamJob, upsert_aggregate


def quality_monitor(lines: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains daily counts of raw lines failing each type of field validation."""
    return upsert_aggregate(
        line_quality.daily_rule_counts(lines), ["received_date"], job_dir
    )


def trader_positions(bookings_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains each trader's positions and average prices."""
    positions_df = positions.live_positions(
        with_measures(bookings_df.filter(is_usable()))
    )
    return upsert_aggregate(positions_df, positions.TRADER_POSITION_KEY, job_dir)


def hourly_volume(bookings_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains hourly booked notional and unusable booking counts."""
    return upsert_aggregate(
        activity.hourly_volume(bookings_df), activity.HOURLY_VOLUME_KEY, job_dir
    )
