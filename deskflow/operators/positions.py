"""Current and historical positions, per trader and firm-wide, built on ``measures.with_measures``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last_day, lit

from deskflow.functions.calendar import utc_day
from deskflow.functions.trades import all_not_null, signed_amount
from deskflow.operators.levels import forward_fill, running_balances
from deskflow.operators.measures import average_prices, net_position, roll_up
from deskflow.operators.ordering import with_rank
from deskflow.operators.skew import lookup_join
from deskflow.schema import INSTRUMENT

TRADER_POSITION_KEY = (*INSTRUMENT, "trader")


def positions_by_trader(measures: DataFrame) -> DataFrame:
    """Return each trader's position per instrument, with quantity-weighted average prices."""
    return roll_up(measures, TRADER_POSITION_KEY).select(
        *TRADER_POSITION_KEY,
        "buy_qty",
        "sell_qty",
        net_position(),
        *average_prices(),
        "trade_count",
    )


def live_positions(measures: DataFrame) -> DataFrame:
    """Return each trader's position per instrument, with its latest booking timestamp."""
    last_booked_at = F.max("booked_at").alias("last_booked_at")
    return roll_up(measures, TRADER_POSITION_KEY, last_booked_at).select(
        *TRADER_POSITION_KEY,
        "buy_qty",
        "sell_qty",
        net_position(),
        *average_prices(),
        "last_booked_at",
    )


def net_positions(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum trader positions per instrument, excluding trades without a trader."""
    totals = roll_up(measures.filter("has_trader"), [*by, *INSTRUMENT])
    return totals.select(
        *by, *INSTRUMENT, "buy_qty", "sell_qty", net_position(), "trade_count"
    )


def position_snapshot(
    measures: DataFrame, by: Sequence[str] = (), as_of_date: date | None = None
) -> DataFrame:
    """Return net positions labelled with ``as_of_date``, which defaults to the latest trade date.

    The date does not filter trades; use ``month_end_positions`` for true point-in-time positions.
    """
    positions = net_positions(measures, by)
    if as_of_date:
        return positions.withColumn("as_of_date", lit(as_of_date))
    latest_dates = measures.groupBy(*by).agg(F.max("trade_date").alias("as_of_date"))
    if by:
        return lookup_join(positions, latest_dates, by, spread_by=INSTRUMENT)
    return positions.withColumn("as_of_date", latest_dates.scalar())


def positions_ranked(measures: DataFrame) -> DataFrame:
    """Rank the full snapshot by absolute net position; ties share a rank."""
    snapshot = position_snapshot(measures).select(
        *INSTRUMENT, "net_position", "as_of_date"
    )
    return with_rank(snapshot, "size_rank", -F.abs("net_position"), INSTRUMENT)


def top_positions_per_trader(measures: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each trader's largest open positions per currency, with their share of units held."""
    book_keys = ["trader", "currency"]
    abs_position = F.abs("net_position")
    open_positions = (
        roll_up(measures, [*book_keys, "symbol"])
        .select(*book_keys, "symbol", net_position())
        .filter(col("net_position") != 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*book_keys).orderBy(abs_position.desc(), "symbol")
    )
    # Aggregate the total separately: a window sum would prevent the partial top-k optimisation.
    total_units = open_positions.groupBy(*book_keys).agg(
        F.sum(abs_position).alias("units")
    )
    return (
        open_positions.withColumn("position", row_number)
        .filter(col("position") <= top_n)
        .join(total_units, book_keys)
        .withColumn("unit_share", abs_position / col("units"))
        .select(*book_keys, "position", "symbol", "net_position", "unit_share")
    )


def daily_position_history(measures: DataFrame) -> DataFrame:
    """Return each instrument's opening and closing position for every day it traded."""
    running_window = Window.partitionBy(*INSTRUMENT).orderBy("trade_date")
    return (
        roll_up(measures, [*INSTRUMENT, "trade_date"])
        .withColumn("closing_position", F.sum(net_position()).over(running_window))
        .select(
            *INSTRUMENT,
            "trade_date",
            (col("closing_position") - net_position()).alias("opening_position"),
            "buy_qty",
            "sell_qty",
            "closing_position",
        )
    )


def month_end_positions(measures: DataFrame) -> DataFrame:
    """Return positions at the end of each traded month, both as known now and as booked by then."""
    monthly_totals = (
        measures.filter(all_not_null(*INSTRUMENT, "trade_date"))
        .groupBy(
            *INSTRUMENT,
            last_day("trade_date").alias("as_of_date"),
            last_day(greatest("trade_date", utc_day("booked_at"))).alias("known_by"),
        )
        .agg(F.sum(signed_amount(col("quantity"))).alias("units"))
    )
    deltas = monthly_totals.selectExpr(
        *INSTRUMENT,
        "stack(2, as_of_date, units, 0L, known_by, 0L, units)"
        " AS (since, net_position, known_position)",
    )
    position_cols = ["net_position", "known_position"]
    balances = running_balances(deltas, INSTRUMENT, position_cols)
    return forward_fill(balances, INSTRUMENT, monthly_totals).select(
        "as_of_date", *INSTRUMENT, *position_cols
    )
