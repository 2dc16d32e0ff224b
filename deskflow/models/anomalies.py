"""Anomaly scores for each booking, relative to its trader and instrument.

Four aspects are scored on a common scale, roughly in standard deviations:

* size: the quantity, compared with the instrument's and with the trader's in that asset class;
* price: compared with the instrument's prices in the same month;
* counterparty and time of day: how rarely the trader uses that counterparty or books in that hour.

Quartiles make the baseline robust to outliers. Small peer groups give weak evidence, so their
scores are shrunk towards zero. A missing aspect scores 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    trunc,
    when,
    xxhash64,
)

from deskflow.functions.calendar import epoch_hour, utc_day
from deskflow.functions.trades import all_not_null
from deskflow.operators.skew import lookup_join
from deskflow.runtime import checkpoint_dataframe

ASPECTS = ("size", "price", "counterparty", "time_of_day")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349
# Lower bounds on the spread of log values, which keep scores finite when all peers are identical.
_MIN_SIZE_SPREAD = 0.5
_MIN_PRICE_SPREAD = 0.02


def _observation(test: str, peer_keys: list[str], value: Column) -> Column:
    peer_group = when(all_not_null(*peer_keys), xxhash64(lit(test), *peer_keys))
    return struct(
        lit(test).alias("test"), peer_group.alias("peers"), value.alias("value")
    )


def _collect_observations(bookings: DataFrame, *observations: Column) -> DataFrame:
    exploded = bookings.select("booking_id", inline(array(*observations)))
    return checkpoint_dataframe(exploded.filter(all_not_null("peers", "value")))


def _shrink_score(score: Column) -> Column:
    other_peer_count = col("peer_count") - 1
    return (score * other_peer_count / (other_peer_count + 3)).alias("score")


def _deviation_scores(bookings: DataFrame) -> DataFrame:
    """Compute robust z-scores of log size and log price relative to the peer group median."""
    log_size = log(F.abs(col("quantity").cast("double")))
    day = coalesce("trade_date", utc_day("booked_at"))
    observations = _collect_observations(
        bookings.withColumn("month", trunc(day, "month")),
        _observation("instrument_size", ["symbol"], log_size),
        _observation("trader_size", ["trader", "asset_class"], log_size),
        _observation("price", ["symbol", "currency", "month"], log("price")),
    )
    peer_stats = observations.groupBy("peers").agg(
        percentile_approx("value", [0.25, 0.5, 0.75], 1_000).alias("quartiles"),
        count("*").alias("peer_count"),
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    min_spread = when(col("test") == "price", _MIN_PRICE_SPREAD).otherwise(
        _MIN_SIZE_SPREAD
    )
    score = F.abs(col("value") - median) / greatest(
        (q3 - q1) / _IQR_IN_SIGMAS, min_spread
    )
    scored = lookup_join(observations, peer_stats, ["peers"], spread_by=["booking_id"])
    return scored.select("booking_id", "test", _shrink_score(score))


def _rarity_scores(bookings: DataFrame) -> DataFrame:
    """Score the rarity of each counterparty and hour relative to the trader's typical frequency.

    The score is the z-score at which a normal density drops by the same factor.
    """
    counterparty = when(all_not_null("counterparty"), xxhash64("counterparty"))
    observations = _collect_observations(
        bookings,
        _observation("counterparty", ["trader"], counterparty),
        _observation("time_of_day", ["trader"], pmod(epoch_hour("booked_at"), 24)),
    )
    value_counts = observations.groupBy("peers", "value").count()
    peer_stats = value_counts.groupBy("peers").agg(
        (F.sum(F.pow("count", 2)) / F.sum("count")).alias("typical"),
        F.sum("count").alias("peer_count"),
    )
    score = sqrt(2 * log(greatest(col("typical") / col("count"), lit(1.0))))
    scores = lookup_join(
        value_counts, peer_stats, ["peers"], spread_by=["value"]
    ).select("peers", "value", _shrink_score(score))
    scored = lookup_join(
        observations, scores, ["peers", "value"], spread_by=["booking_id"]
    )
    return scored.select("booking_id", "test", "score")


def anomaly_scores(bookings: DataFrame, invalid_score: float = 10.0) -> DataFrame:
    """Return each booking's aspect scores, their Euclidean norm, and the ``main_reason``.

    A non-positive quantity or price scores at least ``invalid_score``.
    """
    validity_scores = bookings.selectExpr(
        "booking_id",
        f"""stack(2,
            'bad_size', if(quantity <= 0, {invalid_score}D, 0),
            'price', if(price <= 0, {invalid_score}D, 0)
        ) AS (test, score)""",
    )

    def score_for(*tests: str) -> Column:
        return when(col("test").isin(*tests), col("score"))

    size_score = greatest(
        avg(score_for("instrument_size", "trader_size")), F.max(score_for("bad_size"))
    )
    other_scores = [coalesce(F.max(score_for(name)), lit(0.0)) for name in ASPECTS[1:]]
    score_cols = [f"{aspect}_score" for aspect in ASPECTS]
    scores = (
        _deviation_scores(bookings)
        .union(_rarity_scores(bookings))
        .union(validity_scores)
        .groupBy("booking_id")
        .agg(
            *(
                score.alias(name)
                for score, name in zip([size_score, *other_scores], score_cols)
            )
        )
    )
    max_score = greatest(*score_cols)
    reasons = [
        when(col(name) == max_score, aspect)
        for name, aspect in zip(score_cols, ASPECTS)
    ]
    return scores.withColumns(
        {
            "anomaly_score": sqrt(sum(F.pow(name, 2) for name in score_cols)),
            "main_reason": when(max_score > 0, coalesce(*reasons)),
        }
    )
