"""Realised P&L under the FIFO and average cost methods, without processing trades sequentially.

A *book* is one trader's trades in one symbol and currency. An automated desk's book can hold a
large share of all trades, so both methods use range-partitioned running totals to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, signum, struct, when

from deskflow.functions.trades import (
    is_usable,
    notional,
    amount_for_side,
    signed_amount,
)
from deskflow.operators.measures import money_column
from deskflow.operators.ordering import OrderedGroups
from deskflow.operators.skew import Crowds

BOOK_KEY = ("trader", "symbol", "currency")
TRADE_ORDER = ("trade_date", "booked_at", "booking_id")


def _select_usable_trades(bookings: DataFrame) -> DataFrame:
    usable_trades = bookings.filter(is_usable(*BOOK_KEY, "trade_date"))
    return usable_trades.select(*BOOK_KEY, *TRADE_ORDER, "side", "quantity", "price")


def fifo_realised_pnl(bookings: DataFrame) -> DataFrame:
    """Compute the closed quantity and realised P&L per closing trade using FIFO lot matching.

    Each trade covers an interval of its book's cumulative buy or sell quantity, and a buy matches
    a sell exactly where their intervals overlap. With the intervals sorted by start, every overlap
    is between a trade and the latest preceding trade on the opposite side, so there are fewer
    matches than trades and no join is needed to find them.
    """
    is_buy = col("side") == "Buy"
    quantity = col("quantity")
    trades = _select_usable_trades(bookings)
    hot_keys = Crowds.among(trades, BOOK_KEY)
    running_totals = OrderedGroups.of(
        trades, BOOK_KEY, TRADE_ORDER, hot_keys
    ).sum_before(
        bought=amount_for_side("Buy", quantity), sold=amount_for_side("Sell", quantity)
    )
    start = when(is_buy, col("bought")).otherwise(col("sold"))
    # Lot structs compare by their first field, which increases with every trade in the book.
    lot = struct(
        (col("bought") + col("sold")).alias("turn"),
        "booking_id",
        "price",
        (start + quantity).alias("end"),
    )
    lots = running_totals.rows.select(
        *BOOK_KEY, "side", start.alias("start"), lot.alias("lot")
    )
    overlaps = (
        OrderedGroups.of(lots, BOOK_KEY, ["start", "side"], hot_keys)
        .last_before(
            buy=amount_for_side("Buy", col("lot")),
            sell=amount_for_side("Sell", col("lot")),
        )
        .rows.withColumn("other", when(is_buy, col("sell")).otherwise(col("buy")))
        .filter(col("other.end") > col("start"))
    )
    matched_qty = least("lot.end", "other.end") - col("start")
    pnl_per_unit = signed_amount(col("other.price") - col("lot.price"))
    return overlaps.groupBy(
        greatest("lot", "other")["booking_id"].alias("booking_id")
    ).agg(
        F.sum(matched_qty).alias("closed_qty"),
        count("*").alias("lot_count"),
        money_column("realised_pnl", F.sum(matched_qty * pnl_per_unit)),
    )


def average_cost_pnl(bookings: DataFrame) -> DataFrame:
    """Compute each book's final position, moving average cost and realised P&L.

    A running total gives the position before and after each trade, and hence the fraction of the
    new position that the trade opened. That fraction weights the trade's price against the previous
    cost, which is a linear recurrence. Realised P&L is net cash plus the open position at cost.
    """
    position_delta = signed_amount(col("quantity"))
    new_position = col("before") + position_delta
    held_qty = F.abs(new_position)
    opened_qty = when(
        signum(new_position) == signum(position_delta), least("quantity", held_qty)
    ).otherwise(0)
    books = (
        OrderedGroups.of(_select_usable_trades(bookings), BOOK_KEY, TRADE_ORDER)
        .sum_before(before=position_delta)
        .fold(
            "cost",
            keep=(held_qty - opened_qty) / greatest(held_qty, lit(1)),
            add=opened_qty / greatest(held_qty, lit(1)) * col("price"),
            net_position=position_delta,
            paid=signed_amount(notional()),
            closed=col("quantity") - opened_qty,
        )
    )
    realised_pnl = col("net_position") * col("cost") - col("paid")
    return books.select(
        *BOOK_KEY,
        "net_position",
        when(col("net_position") != 0, col("cost")).alias("average_cost"),
        money_column(
            "realised_pnl", when(col("closed") > 0, realised_pnl).otherwise(0)
        ),
    )
