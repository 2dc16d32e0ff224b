"""Intermediate tables materialized to shared storage, so they survive executor loss.

They use Parquet rather than checkpoints, so readers benefit from column pruning and the optimiser
has accurate size statistics. Adaptive query execution can split a skewed key when joining two.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from deskflow.runtime import new_scratch_path

Store = Callable[[DataFrame], DataFrame]

# 32 MB of ids. Larger tables use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, or to a new directory that is not cleaned up, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "result")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a scratch directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, name)
    table_ids = itertools.count()
    try:
        yield lambda df: materialize(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized table of integer ids and add a broadcast hint if it is small enough."""
    return (
        broadcast(ids) if ids.count() * len(ids.columns) <= MAX_BROADCAST_IDS else ids
    )
