"""Streaming queries that read the stored tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from deskflow.queries import sql_terms as sql
from deskflow.runtime import new_scratch_path
from deskflow.sources.tables import stream_table
from deskflow.streaming import corrections, monitors


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field validation failures in the incoming lines per day."""
    lines = stream_table(spark, data_dir, "raw_trades")
    return monitors.quality_monitor(
        lines, new_scratch_path(spark, "quality")
    ).catch_up()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT {sql.utc_day("received_at")} AS received_date, count(*) AS line_count,
    count(*) FILTER (contains(faults, ':missing_')) AS missing_count,
    count(*) FILTER (contains(faults, ':invalid_side')) AS bad_side_count,
    count(*) FILTER (contains(faults, ':non_')) AS bad_number_count,
    count(*) FILTER (settles < traded) AS early_settlement_count,
    count(*) FILTER (faults <> '') AS faulty_count
FROM judged GROUP BY received_date"""


def stream_trader_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each trader's positions and average prices as bookings arrive."""
    bookings = stream_table(spark, data_dir, "booked_trades")
    return monitors.trader_positions(
        bookings, new_scratch_path(spark, "positions")
    ).catch_up()


STREAM_TRADER_POSITIONS_SQL = f"""
SELECT {sql.INSTRUMENT}, trader, {sql.POSITION}, {sql.AVERAGE_PRICES},
    max(booked_at) AS last_booked_at
FROM booked_trades WHERE {sql.is_usable_booking(sql.INSTRUMENT)} AND trader IS NOT NULL
GROUP BY {sql.INSTRUMENT}, trader"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum booked notional and count unusable bookings per hour, asset class and currency."""
    bookings = stream_table(spark, data_dir, "booked_trades")
    return monitors.hourly_volume(
        bookings, new_scratch_path(spark, "volume")
    ).catch_up()


STREAM_HOURLY_VOLUME_SQL = f"""
SELECT to_timestamp(floor(epoch(booked_at) / 3600) * 3600) AS hour_start, asset_class, currency,
    count(*) AS booking_count, count(*) - count(amount) AS unusable_count,
    {sql.side_total("Buy", "amount", "DOUBLE")} AS buy_notional,
    {sql.side_total("Sell", "amount", "DOUBLE")} AS sell_notional
FROM (SELECT *, if({sql.is_usable_booking("side")}, {sql.NOTIONAL}, NULL) AS amount FROM booked_trades)
WHERE {sql.all_not_null("asset_class, currency")} GROUP BY ALL"""


def stream_duplicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the correction feed and flag late arrivals."""
    feed = stream_table(spark, data_dir, "trade_corrections")
    return corrections.duplicate_filter(
        feed, new_scratch_path(spark, "changes")
    ).catch_up()


STREAM_DUPLICATE_FILTER_SQL = f"""
SELECT DISTINCT correction_id, booking_id, change_kind, changed_at,
    {sql.seconds_between("changed_at", "received_at")} > 3600 AS is_late
FROM trade_corrections"""


def stream_current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each corrected booking from an out-of-order feed."""
    feed = stream_table(spark, data_dir, "trade_corrections")
    return corrections.current_trades(
        feed, new_scratch_path(spark, "current")
    ).catch_up()


STREAM_CURRENT_TRADES_SQL = f"""
WITH {sql.CORRECTED_BOOK_CTES}
SELECT booking_id, correction_id, changed_at, change_kind = 'cancel' AS is_cancelled,
    symbol, side, quantity, price, status
FROM last_change"""


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections made within an hour of their booking, using a stream-stream join."""
    bookings = stream_table(spark, data_dir, "booked_trades")
    feed = stream_table(spark, data_dir, "trade_corrections")
    return corrections.quick_corrections(
        bookings, feed, new_scratch_path(spark, "quick")
    ).catch_up()


STREAM_QUICK_CORRECTIONS_SQL = f"""
SELECT DISTINCT correction_id, booking_id, change_kind, b.trader,
    {sql.seconds_between("booked_at", "changed_at")} AS delay_seconds,
    c.quantity - b.quantity AS quantity_change
FROM trade_corrections c JOIN booked_trades b USING (booking_id)
WHERE delay_seconds BETWEEN 0 AND 3600"""
