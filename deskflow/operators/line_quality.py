"""Data quality metrics for the raw feed: per field, per file, per day and per invalid line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)

from deskflow.functions.calendar import utc_day, weekdays_between
from deskflow.functions.text import holds, strip, to_date, to_number
from deskflow.functions.trades import total
from deskflow.operators import rules
from deskflow.operators.cleaning import parse
from deskflow.operators.ordering import OrderedGroups
from deskflow.operators.skew import first_per_key
from deskflow.schema import (
    DATE_FIELDS,
    LINE_KEY,
    NUMBER_FIELDS,
    REQUIRED_FIELDS,
    TRADE_FIELDS,
)

# Maps each daily monitoring metric to the hard rules it covers.
MONITORED_RULES = {
    "missing_count": [f"missing_{field}" for field in REQUIRED_FIELDS],
    "bad_side_count": ["invalid_side"],
    "bad_number_count": [
        "non_numeric_quantity",
        "non_numeric_price",
        "non_positive_quantity",
        "non_integral_quantity",
    ],
    "early_settlement_count": ["settlement_before_trade_date"],
}


def field_quality_profile(lines: DataFrame) -> DataFrame:
    """Count the null, blank, padded, unparseable and distinct values of each trade field.

    Values are aggregated before they are checked, so each distinct string is parsed once.
    """
    # A zero-count row per field ensures that every field appears even when the batch is empty.
    placeholders = lines.sparkSession.range(1).select(
        explode(lit(list(TRADE_FIELDS))), lit(None).cast("string"), lit(0)
    )
    value_counts = (
        lines.unpivot([], list(TRADE_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .union(placeholders)
        .withColumn("stripped", strip("value"))
    )
    field = col("field_name")
    stripped = col("stripped")
    count = col("count")
    is_populated = stripped != ""
    is_unparsed = when(field.isin(*NUMBER_FIELDS), to_number("value").isNull()).when(
        field.isin(*DATE_FIELDS), to_date("value").isNull()
    )
    unparsed_count = total(when(is_populated & is_unparsed, count))
    return value_counts.groupBy("field_name").agg(
        total(when(stripped.isNull(), count)).alias("null_count"),
        total(when(stripped == "", count)).alias("blank_count"),
        total(when(is_populated & (stripped != col("value")), count)).alias(
            "padded_count"
        ),
        when(field.isin(*NUMBER_FIELDS, *DATE_FIELDS), unparsed_count).alias(
            "unparsed_count"
        ),
        count_distinct(when(is_populated, stripped)).alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def file_quality_scorecard(lines: DataFrame) -> DataFrame:
    """Count the valid, rejected, warning and previously seen lines of each file in a batch.

    Each trade id is attributed to the first file that contains it. Only its first line in that
    file can be valid, and its lines in other files count as previously seen, so the scorecard is
    derived from aggregates per id and file, with no join back to the lines.
    """
    passes_rules = ~col("faulty")
    id_file_stats = (
        parse(lines)
        .withColumn("faulty", rules.is_faulty())
        .groupBy("trade_id", "source_file")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first"),
            F.min(when(passes_rules, col("line_no"))).alias("first_sound"),
            F.min(when(passes_rules & rules.is_doubtful(), col("line_no"))).alias(
                "first_warning"
            ),
        )
    )
    first_seen_counts = (
        first_per_key(id_file_stats, ["trade_id"], ["source_file"])
        .groupBy("source_file")
        .agg(
            F.sum("lines").alias("owned_count"),
            count_if(col("first") == col("first_sound")).alias("valid_count"),
            count_if(col("first") == col("first_warning")).alias("warning_count"),
        )
    )
    return (
        lines.groupBy("source_file")
        .agg(F.count("*").alias("line_count"))
        .join(first_seen_counts, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "line_count",
            "valid_count",
            "line_count - valid_count AS rejected_count",
            "warning_count",
            "line_count - owned_count AS seen_before_count",
            "valid_count / line_count AS valid_rate",
        )
    )


def daily_rule_counts(lines: DataFrame) -> DataFrame:
    """Count total lines and lines violating each rule category, per UTC arrival date."""
    violations = rules.hard_rules()
    category_flags = parse(lines).select(
        utc_day("received_at").alias("received_date"),
        *(
            rules.any_of(violations[tag] for tag in tags).alias(name)
            for name, tags in MONITORED_RULES.items()
        ),
    )
    return category_flags.groupBy("received_date").agg(
        F.count("*").alias("line_count"),
        *(count_if(name).alias(name) for name in MONITORED_RULES),
        count_if(rules.any_of(map(col, MONITORED_RULES))).alias("faulty_count"),
    )


def rejected_trade_follow_up(lines: DataFrame) -> DataFrame:
    """Match each invalid line that has a trade id to the next valid line with that id, if any."""
    lines_with_id = (
        parse(lines)
        .select(
            *LINE_KEY,
            strip("trade_id").alias("trade_id"),
            rules.is_faulty().alias("faulty"),
        )
        .filter(col("trade_id") != "")
    )
    return (
        OrderedGroups.of(lines_with_id, ["trade_id"], LINE_KEY)
        .first_after(fix=when(~col("faulty"), struct(*LINE_KEY)))
        .rows.filter("faulty")
        .selectExpr(
            *LINE_KEY,
            "trade_id",
            "fix.source_file AS fixed_file",
            "fix.line_no AS fixed_line_no",
        )
    )


def late_reported_trades(trades: DataFrame, min_weekdays: int = 2) -> DataFrame:
    """Return cleaned trades whose file arrived at least ``min_weekdays`` after the trade date."""
    received_date = utc_day("received_at")
    return trades.select(
        *LINE_KEY,
        "trader",
        "trade_date",
        weekdays_between("trade_date", received_date).alias("weekdays_late"),
        holds(col("settlement_date") < received_date).alias("after_settlement"),
    ).filter(col("weekdays_late") >= min_weekdays)
