"""Settlement queries: netting, unsettled exposure, pending trade ageing and missing dates."""

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators import settlement
from deskflow.queries import sql_terms as sql
from deskflow.sources.tables import read_bookings

_SETTLING_SQL = f"""booked_trades WHERE {sql.is_usable_booking("counterparty, currency, settlement_date")}
    AND status IS DISTINCT FROM 'Cancelled'"""


def settlement_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net payables and receivables by counterparty, currency and settlement date."""
    return settlement.settlement_netting(read_bookings(spark, data_dir))


SETTLEMENT_NETTING_SQL = f"""
SELECT settlement_date, counterparty, currency,
    {sql.side_total("Buy", sql.NOTIONAL, "DOUBLE")} AS pay_amount,
    {sql.side_total("Sell", sql.NOTIONAL, "DOUBLE")} AS receive_amount,
    -sum({sql.SIGN} * {sql.NOTIONAL})::DOUBLE AS net_amount, count(*) AS booking_count
FROM {_SETTLING_SQL} GROUP BY ALL"""


def unsettled_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsettled notional per counterparty as of each trading day."""
    return settlement.unsettled_exposure(read_bookings(spark, data_dir))


UNSETTLED_EXPOSURE_SQL = f"""
WITH used AS (SELECT * FROM {_SETTLING_SQL})
SELECT as_of_date, counterparty, currency, count(*) AS open_count,
    sum({sql.NOTIONAL})::DOUBLE AS open_notional
FROM used JOIN (SELECT DISTINCT trade_date AS as_of_date FROM used)
    ON trade_date <= as_of_date AND as_of_date < settlement_date
GROUP BY ALL"""


def pending_trade_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pending trades per counterparty: count, age and number overdue."""
    return settlement.pending_trade_ageing(read_bookings(spark, data_dir))


PENDING_TRADE_AGEING_SQL = f"""
SELECT counterparty, as_of_date, count(*) AS pending_count,
    max(as_of_date - trade_date)::INTEGER AS oldest_days,
    median(as_of_date - trade_date) AS median_days,
    count(*) FILTER (settlement_date < as_of_date) AS overdue_count
FROM (SELECT *, max(trade_date) OVER () AS as_of_date FROM booked_trades)
WHERE status = 'Pending' AND {sql.all_not_null("counterparty, trade_date")}
GROUP BY counterparty, as_of_date"""


def missing_settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose missing settlement dates using each market's most common settlement lag."""
    return settlement.missing_settlement_dates(read_bookings(spark, data_dir))


MISSING_SETTLEMENT_DATES_SQL = f"""
WITH usual AS (
    SELECT DISTINCT ON (asset_class, currency) asset_class, currency, usual_lag
    FROM (
        SELECT *, {sql.weekdays_between("trade_date", "settlement_date")} AS usual_lag
        FROM booked_trades WHERE settlement_date >= trade_date)
    GROUP BY asset_class, currency, usual_lag ORDER BY count(*) DESC, usual_lag)
SELECT booking_id, usual_lag, if(usual_lag = 0, trade_date, [
    d FOR d IN generate_series(trade_date + 1, trade_date + 2 * usual_lag + 2, INTERVAL 1 DAY)
    IF isodow(d) <= 5][usual_lag]::DATE) AS proposed_date
FROM booked_trades LEFT JOIN usual USING (asset_class, currency)
WHERE settlement_date IS NULL AND trade_date IS NOT NULL"""
