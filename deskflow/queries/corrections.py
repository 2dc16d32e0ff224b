"""Queries that apply the correction feed to the trade book, positions and daily P&L."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators.batches import split_by_arrival
from deskflow.operators.corrections import amended_fields, book_as_of, version_history
from deskflow.plans.restatement import DailyPnl
from deskflow.plans.trade_book import PositionLedger, TradeBook
from deskflow.queries import sql_terms as sql
from deskflow.runtime import new_scratch_path
from deskflow.schema import TRADE_FIELDS
from deskflow.sinks.datasets import ParquetFolder
from deskflow.sources.tables import read_bookings, read_corrections

YEAR_END = datetime(2026, 1, 1, tzinfo=timezone.utc)


def apply_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings, merge new, amended and cancelled trades, and return the active trades."""
    book = TradeBook(spark, new_scratch_path(spark, "book"))
    book.open(read_bookings(spark, data_dir))
    book.apply(read_corrections(spark, data_dir), "feed")
    return book.trades()


APPLY_TRADE_CORRECTIONS_SQL = f"WITH {sql.CORRECTED_BOOK_CTES} SELECT * FROM corrected"


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every booking version with its validity period (SCD Type 2)."""
    versions_df = version_history(
        read_bookings(spark, data_dir), read_corrections(spark, data_dir)
    )
    return (
        ParquetFolder(new_scratch_path(spark, "book"))
        .write("trade_versions", versions_df)
        .rows
    )


TRADE_VERSION_HISTORY_SQL = """
WITH versions AS (
    SELECT booking_id, NULL AS changed_at, NULL AS correction_id, booked_at AS valid_from,
        false AS is_cancelled, quantity, price, status
    FROM booked_trades
    UNION
    SELECT booking_id, changed_at, correction_id, greatest(changed_at, booked_at),
        change_kind = 'cancel', c.quantity, c.price, c.status
    FROM trade_corrections c LEFT JOIN booked_trades USING (booking_id))
SELECT booking_id, (row_number() OVER life)::INTEGER AS version_no, correction_id, valid_from,
    lead(valid_from) OVER life AS valid_to, is_cancelled, quantity, price, status
FROM versions
WINDOW life AS (PARTITION BY booking_id ORDER BY changed_at NULLS FIRST, correction_id)"""


def year_end_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book as of the end of 2025, excluding later bookings and corrections."""
    return book_as_of(
        read_bookings(spark, data_dir), read_corrections(spark, data_dir), YEAR_END
    )


_VERSIONS_SQL = f"""
    SELECT booking_id, {sql.FIELDS}, NULL AS correction_id, NULL AS changed_at FROM booked_trades
    UNION
    SELECT booking_id, {sql.FIELDS}, correction_id, changed_at
    FROM trade_corrections WHERE change_kind <> 'cancel'"""

YEAR_END_BOOK_SQL = f"""
SELECT v.* EXCLUDE changed_at
FROM ({_VERSIONS_SQL}) v JOIN ({TRADE_VERSION_HISTORY_SQL}) h
    ON v.booking_id = h.booking_id AND v.correction_id IS NOT DISTINCT FROM h.correction_id
WHERE valid_from <= '{YEAR_END}' AND coalesce(valid_to > '{YEAR_END}', true)"""


def amended_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each trade field is corrected, to show where data entry errors occur."""
    return amended_fields(
        read_bookings(spark, data_dir), read_corrections(spark, data_dir)
    )


AMENDED_FIELD_COUNTS_SQL = f"""
WITH cells AS (
    SELECT booking_id, changed_at, correction_id, unnest({list(TRADE_FIELDS)}) AS field_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in TRADE_FIELDS)}]) AS cell
    FROM ({_VERSIONS_SQL})),
changes AS (
    SELECT * FROM cells
    WINDOW life AS (
        PARTITION BY booking_id, field_name ORDER BY changed_at NULLS FIRST, correction_id)
    QUALIFY row_number() OVER life > 1 AND cell IS DISTINCT FROM lag(cell) OVER life)
SELECT field_name, count(*) AS change_count, count(DISTINCT booking_id) AS booking_count
FROM changes GROUP BY field_name"""


def incremental_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial net positions, then update them with each batch of corrections."""
    output_dir = new_scratch_path(spark, "book")
    book = TradeBook(spark, f"{output_dir}/trades")
    ledger = PositionLedger(spark, f"{output_dir}/positions")
    book.open(read_bookings(spark, data_dir))
    ledger.catch_up(book)
    batches = split_by_arrival(
        read_corrections(spark, data_dir), "received_at", count=3
    )
    for batch_index, corrections_df in enumerate(batches):
        book.apply(corrections_df, f"feed-{batch_index}")
        ledger.catch_up(book)
    return ledger.positions()


INCREMENTAL_NET_POSITIONS_SQL = f"""
WITH {sql.CORRECTED_BOOK_CTES}
SELECT {sql.INSTRUMENT}, {sql.POSITION}, count(trade_id) AS trade_count
FROM corrected WHERE {sql.is_usable_booking(sql.INSTRUMENT)} AND trader IS NOT NULL
GROUP BY {sql.INSTRUMENT}"""


def restate_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily P&L, restate the dates affected by corrections, and return the changes."""
    bookings_df = read_bookings(spark, data_dir)
    table = DailyPnl(spark, new_scratch_path(spark, "daily-pnl"))
    table.build(bookings_df)
    return table.restate(bookings_df, read_corrections(spark, data_dir))


RESTATE_DAILY_PNL_SQL = f"""
WITH {sql.CORRECTED_BOOK_CTES},
both_books AS (
    SELECT *, {sql.SIGN} * {sql.NOTIONAL} AS amount FROM (
        SELECT {sql.FIELDS}, true AS is_old FROM booked_trades
        UNION ALL SELECT {sql.FIELDS}, false FROM corrected)
    WHERE {sql.is_usable_booking("trade_date, asset_class, currency")})
SELECT trade_date, asset_class, currency,
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
    sum(if(is_old, amount, 0))::DOUBLE AS old_net_pnl,
    sum(if(is_old, 0, amount))::DOUBLE AS new_net_pnl
FROM both_books GROUP BY trade_date, asset_class, currency
HAVING old_count <> new_count OR sum(if(is_old, amount, -amount)) <> 0"""
