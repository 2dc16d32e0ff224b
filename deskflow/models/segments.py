"""Segment traders by trading behaviour, using k-means over all traders.

A single initialization often converges to a poor local optimum, so many trials are run. Each pass
over the data updates all trials at once, and only their centroids are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    ln,
    log10,
    min_by,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from deskflow.functions.trades import all_not_null
from deskflow.runtime import checkpoint_dataframe
from deskflow.schema import SIDES

FEATURES = ("log_count", "fx_share", "fixed_income_share", "buy_share")

# A centroid shift below this in every feature is floating-point noise from summation order.
_CONVERGENCE_TOLERANCE = 1e-9


def trader_features(bookings: DataFrame) -> DataFrame:
    """Compute each trader's activity, product mix and share of buys."""

    def share(column: str, value: str) -> Column:
        return count_if(col(column) == value) / count("*")

    return (
        bookings.filter(all_not_null("trader") & col("side").isin(*SIDES))
        .groupBy("trader")
        .agg(
            log10(count("*")).alias("log_count"),
            share("asset_class", "FX").alias("fx_share"),
            share("asset_class", "Fixed Income").alias("fixed_income_share"),
            share("side", "Buy").alias("buy_share"),
        )
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the nearest ``segment`` and squared ``distance`` per point and trial (``start``)."""
    centroids_col = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distance_expr = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(FEATURES)
    )
    return (
        points.select("*", posexplode(centroids_col).alias("start", "centres"))
        .withColumn("distances", expr(f"transform(centres, centre -> {distance_expr})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("segment", expr("int(array_position(distances, distance)) - 1"))
    )


def _init_centroids(profiles: DataFrame, k: int, num_trials: int) -> np.ndarray:
    """Pick ``k`` centroids per trial by k-means++, using exponential keys for weighted sampling."""
    centroids = np.empty((num_trials, 0, len(FEATURES)))
    for step in range(k):
        uniform = (pmod(xxhash64(*FEATURES, "start", lit(step)), 2**53) + 1) / 2**53
        weight = col("count") * coalesce("distance", lit(1.0))
        sampled_point = min_by(array(*FEATURES), try_divide(-ln(uniform), weight))
        samples = sorted(
            _assign_clusters(profiles, centroids)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        )
        centroids = np.hstack([centroids, [[centroid] for _, centroid in samples]])
    return centroids


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trial's new centroids (the cluster means) and its inertia before the update.

    The centroid of an empty cluster is reset to the point furthest from its assigned centroid.
    """
    weight = col("count")
    clusters = _assign_clusters(profiles, centroids).groupBy("start", "segment")
    clusters = clusters.agg(
        array(*(F.sum(weight * col(name)) / F.sum(weight) for name in FEATURES)).alias(
            "mean"
        ),
        F.sum(weight * col("distance")).alias("spread"),
        F.max(array("distance", *FEATURES)).alias("furthest"),
    ).collect()
    new_centroids = np.empty_like(centroids)
    inertias = np.zeros(len(centroids))
    for row in sorted(clusters, key=lambda row: row.furthest):
        new_centroids[row.start] = row.furthest[1:]
    for row in clusters:
        new_centroids[row.start, row.segment] = row.mean
        inertias[row.start] += row.spread
    return new_centroids, inertias


def fit_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run k-means to convergence, dropping the worst quarter of the trials after each iteration."""
    while True:
        new_centroids, inertias = _update_centroids(profiles, centroids)
        best_trials = np.argsort(inertias, kind="stable")[
            : max(3 * len(centroids) // 4, 1)
        ]
        if (
            np.abs(new_centroids - centroids)[best_trials].max()
            < _CONVERGENCE_TOLERANCE
        ):
            return centroids[best_trials[0]]
        centroids = new_centroids[best_trials]


def trader_segments(bookings: DataFrame, k: int = 4, num_trials: int = 64) -> DataFrame:
    """Return each trader's features and ``segment``, numbered from least to most active.

    No segment is empty, so there are fewer than ``k`` only if there are fewer than ``k`` distinct
    feature vectors.
    """
    traders = checkpoint_dataframe(trader_features(bookings))
    profiles = checkpoint_dataframe(traders.groupBy(*FEATURES).count())
    if not (num_profiles := profiles.count()):
        return traders.withColumn("segment", lit(0))
    centroids = fit_centroids(
        profiles, _init_centroids(profiles, min(k, num_profiles), num_trials)
    )
    sorted_centroids = centroids[np.lexsort(centroids.T[::-1])]
    return _assign_clusters(traders, sorted_centroids[None]).select(
        *traders.columns, "segment"
    )
