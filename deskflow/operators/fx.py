"""USD rates implied by the firm's own FX trades, USD-converted P&L, and currency exposure.

An FX symbol is a base then a quote currency; quantity is in base units, notional in quote units.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, stack, substring, when

from deskflow.functions.trades import (
    has_volume,
    is_cancelled,
    is_usable,
    notional,
    signed_amount,
    total,
)
from deskflow.operators.levels import forward_fill
from deskflow.operators.measures import with_measures, money_column, net_bought, roll_up
from deskflow.operators.skew import first_per_key, lookup_join
from deskflow.runtime import checkpoint_dataframe

USD = "USD"
_CURRENCY_PAIR = r"^([A-Z]{3})(?!\1)[A-Z]{3}\z"


def _daily_amounts(bookings: DataFrame) -> DataFrame:
    """Sum the base and quote amounts traded per FX symbol and day."""
    return (
        bookings.filter((col("asset_class") == "FX") & has_volume("trade_date"))
        .groupBy("trade_date", "symbol")
        .agg(
            F.sum("quantity").cast("double").alias("base_amount"),
            F.sum(notional()).cast("double").alias("quote_amount"),
        )
    )


def direct_usd_rates(bookings: DataFrame) -> DataFrame:
    """Compute daily USD per unit of each currency, combining trades with USD as base or quote."""
    legs = _daily_amounts(bookings).selectExpr(
        "trade_date",
        f"""stack(2,
            endswith(symbol, '{USD}'), left(symbol, length(symbol) - 3), base_amount, quote_amount,
            startswith(symbol, '{USD}'), substring(symbol, 4), quote_amount, base_amount
        ) AS (is_against_usd, currency, units, dollars)""",
    )
    return (
        legs.filter("is_against_usd")
        .groupBy("currency", "trade_date")
        .agg((F.sum("dollars") / F.sum("units")).alias("usd_rate"))
    )


def usd_pnl_by_trader(bookings: DataFrame) -> DataFrame:
    """Compute P&L per trader in USD, using each currency's latest rate as of the trade date.

    Trades are aggregated per trader, currency and day before the rate lookup. Trades without a
    rate are counted in ``unconverted_count`` and excluded from the USD totals.
    """
    usable_trades = bookings.filter(
        is_usable("currency", "trade_date") & (col("price") > 0)
    )
    rates = direct_usd_rates(usable_trades).withColumnRenamed("trade_date", "since")
    trading_days = usable_trades.select(col("trade_date").alias("as_of_date"))
    effective_rates = forward_fill(rates, ["currency"], trading_days)
    totals_with_rates = lookup_join(
        roll_up(with_measures(usable_trades), ["trader", "currency", "trade_date"]),
        effective_rates.withColumnRenamed("as_of_date", "trade_date"),
        ["currency", "trade_date"],
        spread_by=["trader"],
        how="left",
    )
    rate = when(col("currency") == USD, 1.0).otherwise(col("usd_rate"))
    return totals_with_rates.groupBy("trader").agg(
        total(col("total_notional") * rate).alias("total_notional_usd"),
        total(net_bought() * rate).alias("net_pnl_usd"),
        total(when(rate.isNotNull(), col("booking_count"))).alias("converted_count"),
        total(when(rate.isNull(), col("booking_count"))).alias("unconverted_count"),
    )


def currency_exposure(bookings: DataFrame) -> DataFrame:
    """Compute cash inflows and outflows per currency, excluding cancelled trades.

    Every trade has a cash leg for its notional in its own currency. An FX trade has a second leg,
    which cash P&L excludes: its quantity in the base currency, in the opposite direction.
    """
    is_fx_pair = (col("asset_class") == "FX") & col("symbol").rlike(_CURRENCY_PAIR)
    base_currency = when(is_fx_pair, substring("symbol", 1, 3))
    cash_amount, base_amount = (
        leg.cast("decimal(38,6)") for leg in (notional(), col("quantity"))
    )
    legs = stack(
        lit(2),
        "currency",
        -signed_amount(cash_amount),
        base_currency,
        signed_amount(base_amount),
    )
    amount = col("amount")
    return (
        bookings.filter(is_usable("currency") & ~is_cancelled())
        .select(legs.alias("currency", "amount"))
        .filter(isnotnull("currency"))
        .groupBy("currency")
        .agg(
            money_column("received", total(when(amount > 0, amount))),
            money_column("paid", total(when(amount < 0, -amount))),
            money_column("net_amount", F.sum(amount)),
            count("*").alias("leg_count"),
        )
    )


def _daily_cross_rates(bookings: DataFrame) -> DataFrame:
    """Compute daily ``via_currency`` per unit of ``currency`` for both directions of each pair."""
    pairs = _daily_amounts(bookings).filter(col("symbol").rlike(_CURRENCY_PAIR))
    legs = pairs.selectExpr(
        "trade_date",
        """stack(2,
            left(symbol, 3), right(symbol, 3), base_amount, quote_amount,
            right(symbol, 3), left(symbol, 3), quote_amount, base_amount
        ) AS (currency, via_currency, units, via_units)""",
    )
    return legs.groupBy("trade_date", "currency", "via_currency").agg(
        (F.sum("via_units") / F.sum("units")).alias("rate")
    )


def usd_rates_via_crosses(bookings: DataFrame) -> DataFrame:
    """Derive daily USD rates for every currency connected to USD through that day's traded pairs.

    Runs a breadth-first search from USD over all days at once, one join per hop, until no new
    currency is reached. Ties between shortest paths are broken alphabetically by ``via_currency``.
    """
    node_key = ["trade_date", "currency"]
    edges = checkpoint_dataframe(
        _daily_cross_rates(bookings).filter(col("currency") != USD)
    )

    def compute_usd_rates(paths: DataFrame, hops: int) -> DataFrame:
        rate = (col("rate") * col("via_rate")).alias("usd_rate")
        return paths.select(*node_key, lit(hops).alias("hops"), "via_currency", rate)

    direct_edges = edges.filter(col("via_currency") == USD).withColumn(
        "via_rate", lit(1.0)
    )
    bfs_levels = [compute_usd_rates(direct_edges, 1)]
    while not bfs_levels[-1].isEmpty():
        frontier = bfs_levels[-1].selectExpr(
            "trade_date", "currency AS via_currency", "usd_rate AS via_rate"
        )
        # Edges are bidirectional, so any visited neighbour is in one of the last two levels.
        visited = reduce(DataFrame.union, bfs_levels[-2:]).select(*node_key)
        paths = edges.join(frontier, ["trade_date", "via_currency"]).join(
            visited, node_key, "anti"
        )
        best_paths = first_per_key(paths, node_key, ["via_currency"])
        bfs_levels.append(
            checkpoint_dataframe(compute_usd_rates(best_paths, len(bfs_levels) + 1))
        )
    return reduce(DataFrame.union, bfs_levels)
