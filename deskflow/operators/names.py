"""Fuzzy matching of counterparty names, so that misspellings resolve to the same counterparty."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, translate

from deskflow.functions.text import strip
from deskflow.operators.components import connected_components
from deskflow.operators.measures import money_column, roll_up
from deskflow.operators.skew import lookup_join
from deskflow.runtime import checkpoint_dataframe, get_shuffle_partitions


def one_edit_links(names: DataFrame) -> DataFrame:
    """Build edges that connect the distinct strings in ``node`` with an edit distance of one.

    Each string generates a pattern for every way to replace a character with a wildcard or insert
    one. Two strings share a pattern if and only if they are one edit apart. All strings matching
    a pattern are linked to the smallest one, which connects them without enumerating every pair,
    and a pattern matches at most one string per possible value of the wildcard.
    """
    # AQE would size the partitions for the input names, not for the many exploded patterns.
    num_partitions = get_shuffle_partitions(names.sparkSession)
    distinct_names = names.select("node").distinct().repartition(num_partitions, "node")
    wildcard_positions = distinct_names.selectExpr(
        "node", "explode(sequence(0, 2 * length(node))) AS gap"
    )
    patterns = wildcard_positions.selectExpr(
        "node",
        "gap div 2 AS kept_before",
        "unhex(sha2(left(node, gap div 2) || substring(node, (gap + 3) div 2), 256)) AS kept",
    )
    min_node = F.min("node").over(Window.partitionBy("kept_before", "kept"))
    return patterns.select("node", min_node.alias("peer")).filter("node <> peer")


def counterparty_name_groups(lines: DataFrame) -> DataFrame:
    """Map each counterparty spelling to its group's most frequent spelling and spelling count.

    Spellings are grouped if a chain of single edits connects them, ignoring ASCII case.
    """
    lowercase_name = translate(
        "counterparty", string.ascii_uppercase, string.ascii_lowercase
    )
    spellings = checkpoint_dataframe(
        lines.groupBy(strip("counterparty").alias("counterparty"))
        .agg(count("*").alias("line_count"))
        .filter(col("counterparty") != "")
        .withColumn("node", lowercase_name)
    )
    components = connected_components(one_edit_links(spellings))
    members = checkpoint_dataframe(
        spellings.join(components, "node", "left").select(
            "counterparty",
            "line_count",
            coalesce("component", "node").alias("component"),
        )
    )
    canonical_name = F.min(struct(-col("line_count"), "counterparty"))["counterparty"]
    groups = members.groupBy("component").agg(
        canonical_name.alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], spread_by=["counterparty"]).drop(
        "component"
    )


def counterparty_turnover(measures: DataFrame, name_groups: DataFrame) -> DataFrame:
    """Sum notional per counterparty and currency, merging spellings using ``name_groups``."""
    per_spelling = roll_up(measures, ["counterparty", "currency"])
    return (
        per_spelling.join(name_groups, "counterparty")
        .groupBy("group_name", "currency")
        .agg(
            count("*").alias("spelling_count"),
            money_column("total_notional", F.sum("total_notional")),
            F.sum("trade_count").alias("trade_count"),
        )
    )
