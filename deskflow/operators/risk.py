"""One-day value at risk (VaR) of open positions, using historical simulation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    isnull,
    lag,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from deskflow.functions.trades import is_usable, signed_amount
from deskflow.operators.ordering import exact_medians
from deskflow.operators.skew import lookup_join
from deskflow.runtime import checkpoint_dataframe

_PRICE_KEY = ("symbol", "currency")
_BOOK_KEY = ("trader", "currency")


def _price_history(prices: DataFrame) -> DataFrame:
    """Return each instrument's last daily price and non-zero returns (``moves``), at most one per day."""
    previous_price = lag("median").over(
        Window.partitionBy(*_PRICE_KEY).orderBy("trade_date")
    )
    daily_return = (col("median") - previous_price).cast(
        "double"
    ) / previous_price.cast("double")
    return (
        prices.withColumn("change", daily_return)
        .withColumn("move", when(col("change") != 0, struct("trade_date", "change")))
        .groupBy(*_PRICE_KEY)
        .agg(
            max_by("median", "trade_date").cast("double").alias("last_price"),
            collect_list("move").alias("moves"),
        )
    )


def value_at_risk(bookings: DataFrame, return_period_days: int = 20) -> DataFrame:
    """Compute historical VaR and expected shortfall per trader and currency.

    VaR is the loss reached on one day in ``return_period_days`` (95% confidence by default).
    Every trading day but the first is a scenario that applies that day's return on each
    instrument's median price. Positions are valued at the last median price; flat ones are excluded.
    Losses are only computed for days on which a book's instruments moved; other days count as zero.
    """
    usable_bookings = bookings.filter(
        is_usable(*_PRICE_KEY, "trader", "trade_date") & (col("price") > 0)
    )
    prices = checkpoint_dataframe(
        exact_medians(usable_bookings, [*_PRICE_KEY, "trade_date"], "price")
    )
    scenario_count = max(prices.select("trade_date").distinct().count() - 1, 0)
    tail_size = -(-scenario_count // return_period_days)
    net_units = F.sum(signed_amount(col("quantity"))).alias("units")
    positions = usable_bookings.groupBy("trader", *_PRICE_KEY).agg(net_units)
    positions = checkpoint_dataframe(positions.filter("units <> 0"))
    market_value = col("units") * col("last_price")
    # Append a null sentinel to each list of moves: its row has no date and carries the position's value.
    daily_losses = (
        lookup_join(positions, _price_history(prices), _PRICE_KEY, spread_by=["trader"])
        .withColumn("move", explode(array_append("moves", get("moves", -1))))
        .groupBy(*_BOOK_KEY, "move.trade_date")
        .agg(
            F.sum(-market_value * col("move.change")).alias("loss"),
            F.sum(F.abs(market_value)).alias("gross"),
        )
    )
    zero_loss_days = least(scenario_count - count("loss"), lit(tail_size)).cast("int")
    losses = concat(collect_list("loss"), array_repeat(lit(0.0), zero_loss_days))
    tail_losses = daily_losses.groupBy(*_BOOK_KEY).agg(
        F.sum(when(isnull("trade_date"), col("gross"))).alias("gross_value"),
        F.slice(sort_array(losses, asc=False), 1, tail_size).alias("worst"),
    )
    expected_shortfall = try_divide(
        aggregate("worst", lit(0.0), lambda acc, x: acc + x), lit(tail_size)
    )
    return tail_losses.select(
        *_BOOK_KEY,
        "gross_value",
        array_min("worst").alias("value_at_risk"),
        expected_shortfall.alias("expected_shortfall"),
    )
