"""Hash-based sampling that is deterministic across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest hash values. ``df`` is scanned twice.

    A prefilter sends only about ``2 * limit`` rows to the final task, regardless of partition count.
    """
    hash_value = hash_uniform(*key_columns)
    return (
        df.filter(hash_value * df.count() < 2 * limit + 100)
        .orderBy(hash_value)
        .limit(limit)
    )
