"""Settlement netting, counterparty exposure, pending trade ageing and settlement date imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, median

from deskflow.functions.calendar import add_weekdays, weekdays_between
from deskflow.functions.trades import is_cancelled, is_usable, notional, all_not_null
from deskflow.operators.levels import forward_fill, running_balances
from deskflow.operators.measures import with_measures, money_column, net_sold, roll_up
from deskflow.operators.skew import first_per_key, lookup_join

ACCOUNT_KEY = ("counterparty", "currency")
MARKET_KEY = ("asset_class", "currency")


def _filter_settleable(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_usable(*ACCOUNT_KEY, "settlement_date") & ~is_cancelled())


def settlement_netting(bookings: DataFrame) -> DataFrame:
    """Compute the firm's pay, receive and net amounts per settlement date, counterparty and currency."""
    return roll_up(
        with_measures(_filter_settleable(bookings)), ["settlement_date", *ACCOUNT_KEY]
    ).select(
        "settlement_date",
        *ACCOUNT_KEY,
        money_column("pay_amount", col("buy_notional")),
        money_column("receive_amount", col("sell_notional")),
        money_column("net_amount", net_sold()),
        "booking_count",
    )


def unsettled_exposure(bookings: DataFrame) -> DataFrame:
    """Compute the count and notional of unsettled bookings per trading day, counterparty and currency.

    A booking increases exposure on its trade date and decreases it on its settlement date, so it
    produces only two delta rows however long it stays open.
    """
    dated_bookings = _filter_settleable(bookings).filter(all_not_null("trade_date"))
    deltas = (
        dated_bookings.filter(col("trade_date") < col("settlement_date"))
        .withColumn("amount", notional())
        .selectExpr(
            *ACCOUNT_KEY,
            "stack(2, trade_date, 1, amount, settlement_date, -1, -amount)"
            " AS (since, open_count, open_notional)",
        )
    )
    balances = running_balances(deltas, ACCOUNT_KEY, ["open_count", "open_notional"])
    return (
        forward_fill(
            balances,
            ACCOUNT_KEY,
            dated_bookings.select(col("trade_date").alias("as_of_date")),
        )
        .filter(col("open_count") > 0)
        .select("as_of_date", *ACCOUNT_KEY, "open_count", money_column("open_notional"))
    )


def pending_trade_ageing(bookings: DataFrame) -> DataFrame:
    """Summarise pending trades per counterparty: count, maximum and median age, and overdue count.

    Ages are whole days, so the exact median's aggregation state is one count per distinct age.
    """
    return (
        bookings.filter(
            (col("status") == "Pending") & all_not_null("counterparty", "trade_date")
        )
        .withColumn("latest", bookings.agg(F.max("trade_date")).scalar())
        .withColumn("age", datediff("latest", "trade_date"))
        .groupBy("counterparty")
        .agg(
            F.max("latest").alias("as_of_date"),
            count("*").alias("pending_count"),
            F.max("age").alias("oldest_days"),
            median("age").alias("median_days"),
            count_if(col("settlement_date") < col("latest")).alias("overdue_count"),
        )
    )


def usual_settlement_lags(bookings: DataFrame) -> DataFrame:
    """Return each market's most frequent settlement lag in weekdays, taking the shortest on ties."""
    lag = weekdays_between("trade_date", "settlement_date").alias("usual_lag")
    dated_bookings = bookings.filter(
        all_not_null(*MARKET_KEY) & (col("settlement_date") >= col("trade_date"))
    )
    lag_counts = dated_bookings.groupBy(*MARKET_KEY, lag).count()
    return first_per_key(lag_counts, MARKET_KEY, [desc("count"), "usual_lag"]).drop(
        "count"
    )


def missing_settlement_dates(bookings: DataFrame) -> DataFrame:
    """Propose missing settlement dates from the trade date and the market's most frequent lag."""
    incomplete_bookings = bookings.filter(
        col("settlement_date").isNull() & all_not_null("trade_date")
    )
    lags = usual_settlement_lags(bookings)
    return lookup_join(
        incomplete_bookings, lags, MARKET_KEY, spread_by=["booking_id"], how="left"
    ).select(
        "booking_id",
        "usual_lag",
        add_weekdays(col("trade_date"), col("usual_lag")).alias("proposed_date"),
    )
