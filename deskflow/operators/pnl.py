"""Cash P&L at several grains. All but ``with_trade_pnl`` take the output of ``measures.with_measures``.

The desk uses two sign conventions. Per instrument, ``net_pnl`` is Sell minus Buy notional. Per
trader, per asset class and per day it is Buy minus Sell, the sum of each trade's ``gross_pnl``.

Where a function takes ``by``, those columns are added to its grouping keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    grouping,
    lit,
    nanvl,
    posexplode,
    sort_array,
    struct,
    when,
)

from deskflow.functions.trades import notional, all_not_null, signed_amount
from deskflow.operators.measures import (
    money_column,
    net_bought,
    net_position,
    net_sold,
    roll_up,
)
from deskflow.operators.skew import first_per_key, lookup_join
from deskflow.schema import INSTRUMENT

DAILY_PNL_KEY = ("trade_date", "asset_class", "currency")


def with_trade_pnl(trades: DataFrame) -> DataFrame:
    """Add ``notional`` and ``gross_pnl``: positive for a Buy, negative for a Sell, else null."""
    amount = notional().cast("double")
    return trades.withColumns(
        {"notional": amount, "gross_pnl": signed_amount(notional()).cast("double")}
    )


def pnl_by_symbol(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate buy, sell, total and net notional per instrument."""
    return roll_up(measures, [*by, *INSTRUMENT]).select(
        *by,
        *INSTRUMENT,
        money_column("buy_notional"),
        money_column("sell_notional"),
        money_column("total_notional"),
        money_column("net_pnl", net_sold()),
        "trade_count",
    )


def _gross_pnl_by(measures: DataFrame, *keys: str) -> DataFrame:
    return roll_up(measures, keys).select(
        *keys,
        money_column("total_notional"),
        money_column("net_pnl", net_bought()),
        "trade_count",
    )


def pnl_by_trader(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate total and net notional per trader, summing currencies without FX conversion."""
    return _gross_pnl_by(measures, *by, "trader")


def pnl_summary(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate total and net notional per asset class and currency."""
    return _gross_pnl_by(measures, *by, "asset_class", "currency")


def top_pnl_symbols(measures: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` instruments by absolute net P&L, ranked from 1."""
    # Infinite prices on both sides produce a NaN P&L, which is ranked as infinite.
    abs_pnl = nanvl(F.abs("net_pnl"), lit(math.inf))
    symbol_pnl = pnl_by_symbol(measures).select(
        (-abs_pnl).alias("smallness"), *INSTRUMENT, "net_pnl", "trade_count"
    )
    top_symbols = symbol_pnl.orderBy("smallness", *INSTRUMENT).limit(top_n)
    return (
        top_symbols.agg(
            sort_array(collect_list(struct(*top_symbols.columns))).alias("entries")
        )
        .select(posexplode("entries").alias("index", "entry"))
        .selectExpr("index + 1 AS position", "entry.*")
        .drop("smallness")
    )


def daily_pnl(measures: DataFrame) -> DataFrame:
    """Aggregate booking count and exact net P&L per trade date, asset class and currency."""
    totals = roll_up(measures, DAILY_PNL_KEY)
    return totals.select(*DAILY_PNL_KEY, "booking_count", net_bought().alias("net_pnl"))


def daily_trader_pnl(measures: DataFrame) -> DataFrame:
    """Compute P&L and its running total per trader, currency and day.

    The window runs over daily aggregates, so even the busiest trader contributes one row per day.
    """
    keys = ("trader", "currency", "trade_date")
    running_window = Window.partitionBy("trader", "currency").orderBy("trade_date")
    return roll_up(measures, keys).select(
        *keys,
        money_column("total_notional"),
        money_column("net_pnl", net_bought()),
        money_column("running_net_pnl", F.sum(net_bought()).over(running_window)),
        "booking_count",
    )


def pnl_rollup(measures: DataFrame) -> DataFrame:
    """Compute P&L per trader, with asset class and currency subtotals but no cross-currency total."""
    levels = ["currency", "asset_class", "trader"]
    sums = [
        F.sum(name).alias(name)
        for name in ("total_notional", "net_pnl", "booking_count")
    ]
    detail_level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(levels))
    )
    # Pre-aggregate per symbol so the grouping sets expand aggregates rather than individual trades.
    symbol_totals = (
        measures.filter(all_not_null(*levels))
        .withColumn("net_pnl", signed_amount(col("total_notional")))
        .groupBy(*levels, "symbol")
        .agg(*sums)
    )
    return (
        symbol_totals.groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            detail_level.alias("detail"),
            *sums,
            count_distinct("symbol").alias("symbol_count"),
        )
        .select(
            "detail",
            *levels,
            money_column("total_notional"),
            money_column("net_pnl"),
            "booking_count",
            "symbol_count",
        )
    )


def marked_position_pnl(measures: DataFrame) -> DataFrame:
    """Compute each trader's cash P&L plus the open position marked to the firm's last traded price."""
    dated_measures = measures.filter(
        all_not_null("trader", "symbol", "currency", "trade_date")
    )
    latest_first = [desc(name) for name in ("trade_date", "booked_at", "booking_id")]
    mark_prices = first_per_key(
        dated_measures, ["symbol", "currency"], latest_first
    ).select("symbol", "currency", col("price").alias("mark_price"))
    positions = roll_up(dated_measures, ["trader", "symbol", "currency"]).select(
        "trader", "symbol", "currency", net_position(), net_sold().alias("net_cash")
    )
    market_value = col("net_position") * col("mark_price")
    return lookup_join(
        positions, mark_prices, ["symbol", "currency"], spread_by=["trader"]
    ).select(
        "trader",
        "symbol",
        "currency",
        "net_position",
        money_column("net_cash"),
        money_column("mark_price"),
        money_column("market_value", market_value),
        money_column("total_pnl", col("net_cash") + market_value),
    )
