"""Daily prices derived from the firm's own bookings, and price outlier detection."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from deskflow.functions.trades import has_volume, notional, all_not_null
from deskflow.operators.measures import money_column
from deskflow.operators.ordering import exact_medians
from deskflow.operators.skew import lookup_join

SYMBOL_DAY_KEY = ("symbol", "currency", "trade_date")


def daily_symbol_prices(bookings: DataFrame) -> DataFrame:
    """Compute open, high, low, close, volume and VWAP per symbol, currency and day."""
    timestamped_price = struct("booked_at", "booking_id", "price")
    daily_bars = (
        bookings.filter(has_volume(*SYMBOL_DAY_KEY))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            money_column("open_price", F.min(timestamped_price)["price"]),
            money_column("high_price", F.max("price")),
            money_column("low_price", F.min("price")),
            money_column("close_price", F.max(timestamped_price)["price"]),
            F.sum("quantity").alias("volume"),
            (F.sum(notional()).cast("double") / F.sum("quantity")).alias(
                "average_price"
            ),
        )
    )
    symbol_window = Window.partitionBy("symbol", "currency").orderBy("trade_date")
    return daily_bars.withColumn(
        "previous_close", lag("close_price").over(symbol_window)
    )


def off_market_trades(
    bookings: DataFrame, tolerance: Decimal = Decimal("0.1"), min_bookings: int = 5
) -> DataFrame:
    """Return bookings priced outside a relative ``tolerance`` of their symbol's exact daily median.

    A misplaced decimal point still gives a valid number, so validation cannot catch it. Days with
    fewer than ``min_bookings`` are skipped because their median is unreliable.
    """
    priced_bookings = bookings.filter(
        (col("price") > 0) & all_not_null(*SYMBOL_DAY_KEY)
    )
    medians = exact_medians(priced_bookings, SYMBOL_DAY_KEY, "price").filter(
        col("value_count") >= min_bookings
    )
    return (
        lookup_join(priced_bookings, medians, SYMBOL_DAY_KEY, spread_by=["booking_id"])
        .filter(F.abs(col("price") - col("median")) > col("median") * lit(tolerance))
        .select(
            "booking_id",
            "symbol",
            money_column("price"),
            money_column("median_price", col("median")),
        )
        .withColumn("price_ratio", col("price") / col("median_price"))
    )
