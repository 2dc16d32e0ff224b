"""Additive measures used by every P&L and position table.

Individual trades and aggregates share the same measure columns, so the gold tables can be rolled
up from single trades, from pre-aggregated totals, or from a stored total plus a delta.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, try_divide

from deskflow.functions.trades import notional, amount_for_side, all_not_null, total
from deskflow.schema import INSTRUMENT

_QUANTITIES = ("buy_qty", "sell_qty")
_AMOUNTS = ("buy_notional", "sell_notional", "total_notional")
_COUNTS = ("trade_count", "booking_count")


@cache
def _measure_columns() -> dict[str, Column]:
    return {
        "has_trader": isnotnull("trader"),
        "buy_qty": coalesce(amount_for_side("Buy", col("quantity")), lit(0)),
        "sell_qty": coalesce(amount_for_side("Sell", col("quantity")), lit(0)),
        "buy_notional": amount_for_side("Buy", notional()),
        "sell_notional": amount_for_side("Sell", notional()),
        "total_notional": notional(),
        "trade_count": isnotnull("trade_id").cast("bigint"),
        "booking_count": lit(1),
    }


def with_measures(trades: DataFrame) -> DataFrame:
    """Add measure columns to typed trades. ``trade_count`` counts only trades with an id."""
    return trades.withColumns(_measure_columns())


@cache
def _sum_measures(*keys: str) -> list[Column]:
    """Build the measure sums. Quantities are exact; bigint overflow raises an error with the key."""

    def sum_quantity(name: str) -> Column:
        exact_sum = f"sum(CAST({name} AS DECIMAL(38, 0)))"
        key_json = f"to_json(struct({', '.join(keys)}))"
        error_message = (
            f"concat('{name} of ', {key_json}, ' is too large: ', {exact_sum})"
        )
        return expr(
            f"coalesce(try_cast({exact_sum} AS BIGINT), raise_error({error_message})) AS {name}"
        )

    return [
        *map(sum_quantity, _QUANTITIES),
        *(total(name).alias(name) for name in _AMOUNTS + _COUNTS),
    ]


def roll_up(measures: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate the measures and any ``extra_aggs`` per key, excluding rows with a null key."""
    return (
        measures.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*_sum_measures(*keys), *extra_aggs)
    )


def pre_aggregate(
    measures: DataFrame, group_by: Sequence[str] = (), per_trader: bool = True
) -> DataFrame:
    """Aggregate per instrument and per trader in one pass, as input to all five gold datasets.

    Each grouping set has nulls for the other's keys, so a roll-up selects only its own set. Only
    P&L per trader needs the trader grouping set.
    """
    keys = [*group_by, *INSTRUMENT, "has_trader"]
    grouped = measures.groupBy(*keys)
    if per_trader:
        grouped = measures.groupingSets([keys, [*group_by, "trader"]], *keys, "trader")
    error_keys = [*group_by, *INSTRUMENT, *["trader"] * per_trader]
    return grouped.agg(
        *_sum_measures(*error_keys), F.max("trade_date").alias("trade_date")
    )


def money_column(name: str, amount: Column | None = None) -> Column:
    """Cast a monetary amount to double for output, after it has been summed in its own type."""
    return (col(name) if amount is None else amount).cast("double").alias(name)


def net_bought() -> Column:
    """Return Buy minus Sell notional (net cash outflow)."""
    return col("buy_notional") - col("sell_notional")


def net_sold() -> Column:
    """Return Sell minus Buy notional (net cash inflow)."""
    return col("sell_notional") - col("buy_notional")


def net_position() -> Column:
    """Return Buy minus Sell quantity; long positions are positive."""
    return (col("buy_qty") - col("sell_qty")).alias("net_position")


def average_prices() -> list[Column]:
    """Return the quantity-weighted average price per side, or null for a side without trades."""
    return [
        try_divide(money_column(f"{side}_notional"), f"{side}_qty").alias(
            f"avg_{side}_price"
        )
        for side in ("buy", "sell")
    ]
