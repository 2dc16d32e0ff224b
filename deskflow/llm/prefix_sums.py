"""Distributed prefix sums that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from deskflow.runtime import get_shuffle_partitions


def bucket_count(df: DataFrame) -> int:
    """Return a bucket count that spreads even a single group evenly across shuffle partitions."""
    return 8 * get_shuffle_partitions(df.sparkSession)


def with_running_total(
    df: DataFrame,
    group_key: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative ``weight`` per group, including ties in ``order_by``.

    ``bucket`` must be non-decreasing in ``order_by`` and should split each group into small ranges.
    Rows are summed within their bucket, so only a group's bucket totals go through a single task.
    ``df`` is scanned twice.
    """
    # Struct equality is null-safe for fields, so rows with a null group still match in the join.
    bucketed = df.withColumn(
        "_cell", struct(group_key.alias("group"), bucket.alias("bucket"))
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy("_cell.group").orderBy("_cell.bucket")
    )
    offsets = (
        bucketed.groupBy("_cell")
        .agg(F.sum(weight).alias("total"))
        .select("_cell", (cumulative_total - col("total")).alias("_carry"))
    )
    local_sum = F.sum(weight).over(Window.partitionBy("_cell").orderBy(*order_by))
    result = bucketed.join(offsets, "_cell").withColumn(
        "running_total", col("_carry") + local_sum
    )
    return result.drop("_cell", "_carry")
