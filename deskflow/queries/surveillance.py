"""Trade surveillance queries: activity metrics, risk scoring and anomaly detection."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deskflow.models import anomalies, correction_risk, segments
from deskflow.operators import activity, duplicates, prices
from deskflow.queries import sql_terms as sql
from deskflow.sources.tables import read_bookings, read_corrections, read_lines

RISK_TRAINING_CUTOFF = datetime(2026, 2, 1, tzinfo=timezone.utc)


def broker_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's monthly share of traded notional, including trades with no broker."""
    return activity.broker_volume_share(read_bookings(spark, data_dir))


BROKER_VOLUME_SHARE_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', trade_date)::DATE AS trade_month, asset_class, currency,
        coalesce(broker, '') AS broker, sum({sql.NOTIONAL}) AS amount, count(*) AS booking_count
    FROM booked_trades
    WHERE quantity > 0 AND price > 0 AND {sql.all_not_null("asset_class, currency, trade_date")}
    GROUP BY ALL)
SELECT trade_month, asset_class, currency, broker, amount::DOUBLE AS total_notional, booking_count,
    amount / sum(amount) OVER market AS notional_share,
    rank() OVER (market ORDER BY amount DESC)::INTEGER AS broker_rank
FROM totals WINDOW market AS (PARTITION BY trade_month, asset_class, currency)"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade, symbol and counterparty counts per day and month."""
    return activity.approx_distinct_counts(read_bookings(spark, data_dir))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade notional quantiles per asset class and currency."""
    return activity.approx_notional_quantiles(read_bookings(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that appear on at least 1% of the raw lines that have a symbol."""
    return activity.heavy_hitter_symbols(read_lines(spark, data_dir))


HEAVY_HITTER_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM (SELECT {sql.stripped(["symbol"])} FROM raw_trades) WHERE symbol <> ''
GROUP BY symbol QUALIFY estimated_lines * 100 >= total_lines"""


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose price deviates from the daily median by more than 10%."""
    return prices.off_market_trades(read_bookings(spark, data_dir))


OFF_MARKET_TRADES_SQL = f"""
SELECT booking_id, symbol, price::DOUBLE AS price, middle::DOUBLE AS median_price,
    price / middle AS price_ratio
FROM (
    SELECT *, median(price::DECIMAL(30, 7)) OVER peers AS middle, count(*) OVER peers AS bookings
    FROM booked_trades WHERE price > 0 AND {sql.all_not_null("symbol, currency, trade_date")}
    WINDOW peers AS (PARTITION BY symbol, currency, trade_date))
WHERE bookings >= 5 AND abs(price - middle) * 10 > middle"""


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate bookings entered within ten minutes, regardless of trade ID."""
    return duplicates.suspected_double_bookings(read_bookings(spark, data_dir))


SUSPECTED_DOUBLE_BOOKINGS_SQL = f"""
SELECT booking_id, lag(booking_id) OVER twins AS twin_booking_id,
    {sql.seconds_between("lag(booked_at) OVER twins", "booked_at")} AS gap_seconds,
    coalesce(trade_id = lag(trade_id) OVER twins, false) AS same_trade_id
FROM booked_trades WHERE {sql.all_not_null(", ".join(duplicates.ECONOMIC_TERMS))}
WINDOW twins AS (PARTITION BY {", ".join(duplicates.ECONOMIC_TERMS)} ORDER BY booked_at, booking_id)
QUALIFY gap_seconds <= 600"""


def correction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score correction risk for bookings from February 2026 on, training on earlier bookings."""
    return correction_risk.correction_risk(
        read_bookings(spark, data_dir),
        read_corrections(spark, data_dir),
        RISK_TRAINING_CUTOFF,
    )


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traders into four segments by activity, product mix and buying bias."""
    return segments.trader_segments(read_bookings(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's anomaly score from its size, price, counterparty and time of day."""
    return anomalies.anomaly_scores(read_bookings(spark, data_dir))
