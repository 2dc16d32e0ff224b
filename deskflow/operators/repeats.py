"""Detection of duplicate trade ids and exact duplicate lines within a batch.

An exact duplicate has the same id as its original, so one shuffle by trade id covers both checks.

A placeholder id or a heavily duplicated line would skew that shuffle onto a single task. For such
hot keys, the first line is found by partial aggregation and joined back instead. Lines with a hot
id then only need to be co-located by content, and lines with hot content need no co-location.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lag,
    lit,
    map_values,
    struct,
    when,
    xxhash64,
)

from deskflow.functions.text import quoted
from deskflow.operators.skew import Crowds
from deskflow.runtime import broadcast_if_small, checkpoint_dataframe
from deskflow.schema import LINE_KEY


def flag_duplicates(
    lines: DataFrame, per_file: bool = False, recall: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_repeat`` and ``is_copy`` to lines with a unique ``(source_file, line_no)``.

    ``is_repeat`` flags a line whose unstripped trade id appears earlier in the batch or, with
    ``per_file``, in its file. ``is_copy`` flags an exact duplicate of an earlier line in its file.
    Comparisons are null-safe. For each column in ``recall``, ``first_<column>`` holds its value
    from the first line with the same id.
    """
    id_keys = ["trade_id", "source_file"] if per_file else ["trade_id"]
    text_cols = _text_columns(lines)
    # Exact duplicates share their file and id, which are much cheaper to sample than the full text.
    hot_ids, hot_file_ids = Crowds.among_each(
        lines, [id_keys, ["source_file", "trade_id"]]
    )
    hot_texts = Crowds.among(lines, text_cols) if hot_file_ids else Crowds(text_cols)

    line_key = struct(*LINE_KEY)
    line_values = struct(line_key.alias("_line"), *recall)
    annotated_df = _with_hot_key_min(lines, lines, hot_ids, line_values, "_first")
    annotated_df = _with_hot_key_min(
        annotated_df, lines, hot_texts, line_key, "_original"
    )
    original_key = F.col("_original")
    text_or_line_hash = when(original_key.isNull(), xxhash64(*text_cols)).otherwise(
        xxhash64(line_key)
    )
    partition_key = when(isnotnull("_first"), text_or_line_hash).otherwise(
        xxhash64(*id_keys)
    )

    # Sort by the hash first, since numbers compare faster than ids with a common prefix.
    # Within an id, the ordering places exact duplicates directly after their original.
    id_window = Window.partitionBy("_lane", *id_keys).orderBy(*text_cols, "line_no")
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # For an id's first row, lag returns nulls, which never match its file name.
    matches_previous = reduce(
        and_, (lag(col).over(id_window).eqNullSafe(col) for col in text_cols)
    )
    # Repartition explicitly, or Spark would compute the window's arguments first and shuffle them too.
    partitioned_df = annotated_df.withColumn("_lane", partition_key).repartition(
        "_lane"
    )
    flagged_df = partitioned_df.withColumns(
        {
            "_first": coalesce("_first", F.min(line_values).over(unbounded_window)),
            "is_copy": coalesce(line_key != original_key, matches_previous),
        }
    )
    first_values = (F.col("_first")[name].alias(f"first_{name}") for name in recall)
    is_repeat = (line_key != F.col("_first._line")).alias("is_repeat")
    return flagged_df.select(
        *map(quoted, lines.columns), is_repeat, *first_values, "is_copy"
    )


def _text_columns(lines: DataFrame) -> list[Column]:
    """Return the source file and all text columns in a sortable, comparable form."""
    converters = {"string": F.col, "map<string,string>": map_values}
    return [
        converters[dtype](quoted(name))
        for name, dtype in lines.dtypes
        if dtype in converters
    ]


def _with_hot_key_min(
    df: DataFrame, lines: DataFrame, hot_keys: Crowds, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` in ``lines`` for the row's hot key, or null if its key is not hot."""
    if not hot_keys:
        return df.withColumn(output_col, when(lit(False), value))
    join_key = struct(*hot_keys.keys)
    min_values = (
        hot_keys.members(lines)
        .groupBy(join_key.alias("_key"))
        .agg(F.min(value).alias(output_col))
    )
    min_values = broadcast_if_small(checkpoint_dataframe(min_values))
    return df.join(min_values, join_key == F.col("_key"), "left").drop("_key")
