"""Trading activity aggregated by time, instrument and broker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    rank,
    trunc,
    when,
    xxhash64,
)

from deskflow.functions.calendar import utc_hour_start
from deskflow.functions.text import holds, strip
from deskflow.functions.trades import (
    has_volume,
    is_usable,
    notional,
    amount_for_side,
    all_not_null,
    total,
)
from deskflow.operators.measures import money_column

HOURLY_VOLUME_KEY = ("hour_start", "asset_class", "currency")

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14
# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def hourly_volume(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings, unusable bookings and notional by UTC hour, asset class and currency."""
    usable = holds(is_usable())
    amount = when(usable, notional())
    return (
        bookings.filter(all_not_null("asset_class", "currency"))
        .withColumn("hour_start", utc_hour_start("booked_at"))
        .groupBy(*HOURLY_VOLUME_KEY)
        .agg(
            count("*").alias("booking_count"),
            count_if(~usable).alias("unusable_count"),
            money_column("buy_notional", total(amount_for_side("Buy", amount))),
            money_column("sell_notional", total(amount_for_side("Sell", amount))),
        )
    )


def broker_volume_share(bookings: DataFrame) -> DataFrame:
    """Return each broker's share and rank of a market's monthly notional; ``''`` means no broker.

    The windows run over one total per broker, and rank on exact decimals so that floating-point
    error cannot affect ties.
    """
    market_keys = ["trade_month", "asset_class", "currency"]
    market_window = Window.partitionBy(*market_keys)
    totals = (
        bookings.filter(has_volume("asset_class", "currency", "trade_date"))
        .withColumn("trade_month", trunc("trade_date", "month"))
        .fillna("", subset=["broker"])
        .groupBy(*market_keys, "broker")
        .agg(F.sum(notional()).alias("amount"), count("*").alias("booking_count"))
    )
    return totals.select(
        *market_keys,
        "broker",
        money_column("total_notional", col("amount")),
        "booking_count",
        (col("amount").cast("double") / F.sum("amount").over(market_window)).alias(
            "notional_share"
        ),
        rank().over(market_window.orderBy(desc("amount"))).alias("broker_rank"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def approx_distinct_counts(bookings: DataFrame) -> DataFrame:
    """Estimate the number of distinct trades, symbols and counterparties per day and per month.

    HyperLogLog sketches are built once per day, then merged to get the monthly estimates.
    """
    columns_by_alias = {
        "trade_ids": "trade_id",
        "symbols": "symbol",
        "counterparties": "counterparty",
    }
    daily = (
        bookings.filter(all_not_null("trade_date"))
        .groupBy("trade_date")
        .agg(
            count("*").alias("booking_count"),
            *(
                _hll_sketch(column).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
    )
    periods = daily.selectExpr(
        "*",
        "stack(2, 'day', trade_date, 'month', trunc(trade_date, 'month')) AS (grain, period_start)",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("booking_count").alias("booking_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in columns_by_alias
        ),
    )


def approx_notional_quantiles(bookings: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum of notional per market."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    amount = notional().cast("double")
    estimates = percentile_approx(amount, list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        bookings.filter(has_volume("asset_class", "currency"))
        .groupBy("asset_class", "currency")
        .agg(
            count("*").alias("booking_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max(amount).alias("max_notional"),
        )
    )


def heavy_hitter_symbols(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the symbols that appear on at least ``min_percent`` of the lines with a symbol.

    Partial aggregation reduces each partition to one row per symbol, so exact counting needs only
    a single scan, like a sketch. The reported estimates are therefore exact.
    """
    counts = (
        lines.groupBy(strip("symbol").alias("symbol"))
        .count()
        .filter(col("symbol") != "")
    )
    return counts.select(
        "symbol",
        col("count").alias("estimated_lines"),
        counts.agg(F.sum("count")).scalar().alias("total_lines"),
    ).filter(col("estimated_lines") * 100 >= col("total_lines") * min_percent)
