"""Hot key detection, and deduplication and joins that stay parallel on skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from deskflow.runtime import get_shuffle_partitions

# A key with fewer rows than this fits easily in one task, regardless of its share of the data.
HOT_KEY_MIN_ROWS_SETTING = "spark.deskflow.skew.minRows"
_DEFAULT_HOT_KEY_MIN_ROWS = 10_000
# Expected sample count for the smallest hot key, enough to estimate its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 200
# Few stored rows are larger than this, so dividing a table's size by it underestimates the row count.
_LONG_ROW_BYTES = 1_000


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from the largest stored table that ``df`` reads; 0 if there is none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    sizes = [node.relation().sizeInBytes() for node in relations]
    return max((size for size in sizes if size < 2**62), default=0) // _LONG_ROW_BYTES


@dataclass(frozen=True)
class Crowds:
    """Hot keys: the values of ``keys`` with more than one shuffle partition's share of the rows.

    ``lanes`` maps each hot key's hash to the number of partitions it fills. There are never more
    hot keys than partitions, which bounds the data collected or broadcast about them.

    Sizes are estimated from a sample and only affect how rows are distributed across tasks:
    callers still process every row, and get the same result whichever keys are considered hot.
    """

    keys: Sequence[Column | str]
    lanes: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def among(cls, df: DataFrame, keys: Sequence[Column | str]) -> "Crowds":
        """Eagerly sample ``df`` for hot keys, reading only the key columns."""
        return cls.among_each(df, [keys])[0]

    @classmethod
    def among_each(
        cls,
        df: DataFrame,
        key_sets: Sequence[Sequence[Column | str]],
        guess: int | None = None,
    ) -> list["Crowds"]:
        """Detect hot keys for several key sets in one pass, which also estimates the row count.

        The sample is just large enough to detect one partition's share, so the sampling rate falls
        as the input grows. If there are far fewer rows than the initial ``guess``, ``df`` is resampled.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        min_rows = int(
            df.sparkSession.conf.get(
                HOT_KEY_MIN_ROWS_SETTING, str(_DEFAULT_HOT_KEY_MIN_ROWS)
            )
        )

        def get_sample_rate(row_count: float) -> float:
            return min(
                _SAMPLES_PER_HOT_KEY / max(min_rows, row_count / num_partitions), 1.0
            )

        sample_rate = get_sample_rate(
            _estimate_row_count(df) if guess is None else guess
        )
        # The last key is constant, so its count is the sample size and sorts first.
        hashes = array(*(xxhash64(*keys) for keys in key_sets), lit(0).cast("bigint"))
        sampled_keys = df.sample(sample_rate, seed=0).select(
            posexplode(hashes).alias("key_set", "key_hash")
        )
        is_large = (col("count") >= min_rows * sample_rate) | (
            col("key_set") == len(key_sets)
        )
        key_counts = (
            sampled_keys.groupBy("key_set", "key_hash").count().filter(is_large)
        )
        top_counts = key_counts.orderBy(desc("count")).take(
            num_partitions * len(key_sets) + 1
        )
        sample_size = top_counts[0]["count"] if top_counts else 0
        if get_sample_rate(sample_size / sample_rate) > 4 * sample_rate:
            return cls.among_each(df, key_sets, guess=round(sample_size / sample_rate))
        partition_counts = [{} for _ in range(len(key_sets) + 1)]
        for key_set, key_hash, count in top_counts:
            if count * num_partitions > sample_size:
                partition_counts[key_set][key_hash] = math.ceil(
                    count * num_partitions / sample_size
                )
        return [cls(keys, counts) for keys, counts in zip(key_sets, partition_counts)]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join(df, "anti")

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add ``_lanes``: the number of partitions that the row's key needs."""
        return self._join(df, "left").fillna(1, subset=["_lanes"])

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        schema = pa.schema({"_key_hash": pa.int64(), "_lanes": pa.int64()})
        table = pa.table([list(self.lanes), list(self.lanes.values())], schema=schema)
        hot_keys = broadcast(df.sparkSession.createDataFrame(table))
        is_hot_key = xxhash64(*self.keys) == col("_key_hash")
        return df.join(hot_keys, is_hot_key, how).drop("_key_hash")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``; null keys are grouped together.

    Spark plans this as a group limit on both sides of the shuffle, so each input partition sends
    one row per key, however often the key repeats. Unlike ``min_by`` over a struct, it still
    allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    A hot key is salted: its rows are spread over several buckets by the hash of ``spread_by``,
    and its lookup row is replicated to each. Other keys keep one bucket, so the lookup side grows
    by at most one row per shuffle partition. AQE skew join handling cannot replace this: it
    skips joins where one side is an aggregate on the join key, which a lookup usually is.
    """
    if hot_keys := Crowds.among(df, keys):
        num_buckets = col("_lanes")
        salt = pmod(xxhash64(*spread_by), num_buckets)
        all_salts = explode(sequence(lit(0), num_buckets - 1))
        # Equal keys only have the same hash if their types match.
        cast_keys = {key: col(key).cast(df.schema[key].dataType) for key in keys}
        df = hot_keys.with_lanes(df).withColumn("_lane", salt).drop("_lanes")
        lookup_df = hot_keys.with_lanes(lookup_df.withColumns(cast_keys))
        lookup_df = lookup_df.withColumn("_lane", all_salts).drop("_lanes")
        keys = [*keys, "_lane"]
    aliases = {name: f"_lookup_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        "_lane", *aliases.values()
    )
