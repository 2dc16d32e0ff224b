"""Validation of a batch of bronze lines: row-level rules plus duplicate detection.

Lines must have a unique ``(source_file, line_no)``. When several lines share an unstripped
``trade_id``, only the first in file order can be valid, even if it is itself rejected.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from deskflow.operators import rules
from deskflow.operators.cleaning import PARSED_COLUMNS, clean, parse
from deskflow.operators.repeats import flag_duplicates
from deskflow.operators.skew import first_per_key
from deskflow.schema import LINE_KEY, TRADE_FIELDS

ISSUES_COLUMN = "validation_issues"
VALIDATION_COLUMNS = (ISSUES_COLUMN, "is_valid", "has_warning")
_DUPLICATE_RULES = ("exact_duplicate", "duplicate_trade_id")


def valid_trades(lines: DataFrame) -> DataFrame:
    """Return the cleaned valid lines of one batch, for jobs that do not need rejection reasons.

    This takes one scan and one shuffle. Lines are validated and cast before the shuffle, so that
    it moves only the typed columns used downstream.
    """
    # Sort by the hash first, since numbers compare faster than ids with a common prefix.
    dedup_keys = {"_id_hash": xxhash64("trade_id"), "_raw_id": col("trade_id")}
    helper_cols = {**dedup_keys, "_faulty": rules.is_faulty()}
    deduplicated_df = first_per_key(
        clean(lines, **helper_cols), list(dedup_keys), LINE_KEY
    )
    return deduplicated_df.filter("NOT _faulty").drop(*helper_cols)


@cache
def _issues(possibly_missing_cols: tuple[str, ...]) -> Column:
    """Build the rejection reasons for a parsed line that already has duplicate flags."""
    is_repeat = col("is_repeat")
    if "trade_id" in possibly_missing_cols:
        is_repeat &= isnotnull("trade_id")
    duplicate_rules = dict(zip(_DUPLICATE_RULES, (col("is_copy"), is_repeat)))
    return rules.format_reasons(
        duplicate_rules | rules.hard_rules(possibly_missing_cols)
    )


def flag_lines(
    lines: DataFrame, per_file: bool = False, null_is_absent: bool = False
) -> DataFrame:
    """Add ``validation_issues``, ``is_valid`` and ``has_warning`` to every line.

    With ``per_file``, each file is its own batch, so duplicates across files are ignored. If
    ``lines`` lacks a required column, every line is rejected. With ``null_is_absent``, a null also
    counts as a missing column, since the file readers use null for columns absent from a header.
    """
    missing_cols = [field for field in TRADE_FIELDS if field not in lines.columns]
    lines = lines.withColumns(
        {field: lit(None).cast("string") for field in missing_cols}
    )
    possibly_missing_cols = TRADE_FIELDS if null_is_absent else tuple(missing_cols)
    is_valid = col(ISSUES_COLUMN) == ""
    return (
        parse(flag_duplicates(lines, per_file))
        .withColumn(ISSUES_COLUMN, _issues(possibly_missing_cols))
        .drop("is_copy", "is_repeat", *PARSED_COLUMNS)
        .withColumns(
            {"is_valid": is_valid, "has_warning": is_valid & rules.is_doubtful()}
        )
    )


def accepted_lines(flagged_df: DataFrame) -> DataFrame:
    """Return the cleaned valid lines, including those with warnings."""
    return clean(flagged_df.filter("is_valid").drop(*VALIDATION_COLUMNS))


def rejected_lines(flagged_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return flagged_df.filter("NOT is_valid").drop("is_valid", "has_warning")


def warning_lines(flagged_df: DataFrame) -> DataFrame:
    """Return the raw lines that are valid but violate a soft rule."""
    return flagged_df.filter("has_warning").drop("is_valid", "has_warning")


def count_rejection_reasons(flagged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per rejection reason, with a ``message`` for the run's error report."""
    reasons = split(
        substring(ISSUES_COLUMN, 2, length(ISSUES_COLUMN)),
        f"[{rules.REASON_SEPARATOR}]",
    )
    return (
        flagged_df.select(*by, explode(reasons).alias("reason"))
        .filter(col("reason") != "")
        .groupBy(*by, "reason")
        .agg(count("*").alias("line_count"))
        .withColumn("message", format_string("%s: %d row(s)", "reason", "line_count"))
    )


@cache
def reason_totals() -> list[Column]:
    """Return one line count aggregate per possible rejection reason, aliased to that reason."""
    return [
        count_if(col(ISSUES_COLUMN).contains(rules.reason(tag))).alias(
            rules.REASON_PREFIX + tag
        )
        for tag in (*_DUPLICATE_RULES, *rules.hard_rules(TRADE_FIELDS))
    ]


def warning_summary(flagged_df: DataFrame) -> DataFrame:
    """Count the valid lines that violate each soft rule, and their distinct source files."""
    warning_tags = (
        when(condition, tag) for tag, condition in rules.soft_rules().items()
    )
    return (
        flagged_df.filter("has_warning")
        .select(
            "source_file", explode(array_compact(array(*warning_tags))).alias("reason")
        )
        .groupBy("reason")
        .agg(
            count("*").alias("line_count"),
            count_distinct("source_file").alias("file_count"),
        )
    )


def validation_summary(flagged_df: DataFrame) -> DataFrame:
    """Return a batch's rejection reason counts, numbered in report order."""
    reason_entries = collect_list(struct("message", "reason", "line_count"))
    return (
        count_rejection_reasons(flagged_df)
        .agg(sort_array(reason_entries).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .selectExpr(
            "entry.reason", "entry.line_count", "entry.message", "index + 1 AS position"
        )
    )
