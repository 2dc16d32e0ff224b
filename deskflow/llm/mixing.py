"""Weighted source mixing, using full epochs plus Efraimidis-Spirakis sampling for the remainder.

Only built-in DataFrame functions are used.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from deskflow.llm.prefix_sums import bucket_count, with_running_total
from deskflow.llm.workspace import materialize, workspace

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_QUALITY_RANGE = (1e-12, 1e12)


def prose_ratio(text: Column | str) -> Column:
    """Score quality as the fraction of bytes in lowercase or uncased letters and whitespace."""
    non_prose = regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "")
    return 1 - try_divide(octet_length(non_prose), octet_length(text))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        entries = (
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        )
        lookup = create_map(*map(lit, itertools.chain(*entries))).cast(
            "map<string, double>"
        )
        fallback = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
        return coalesce(try_element_at(lookup, col("source")), fallback)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def with_source_targets(
    sources: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count to a small table of ``(source, source_size)``.

    Uses water-filling: capping sources and redistributing their excess converges to a single level
    of words per unit weight. With sources sorted in saturation order, each gives a candidate level
    that assumes it is the first uncapped source. The final level is the maximum candidate.
    """
    cap = col("cap")
    weight = col("weight")
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    remaining_words = F.sum("source_size").over(global_window) * budget_share
    remaining_words -= F.sum(cap).over(fill_window) - cap
    remaining_weight = F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn("cap", col("source_size") * float(max_epochs))
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select("source", "source_size", least(cap, level * weight).alias("target"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` row to include in the mix.

    The budget, ``budget_share`` of the total word count, is allocated by ``weights``: either a
    mapping, where missing sources have zero weight, or a sequence cycled over the sorted sources.
    Each source is capped at ``max_epochs`` times its size and first contributes as many full
    epochs as fit its target. The remainder is filled with whole documents, ordered by an
    exponential random key divided by ``quality``, to within half a document of the target.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``taken`` (words across all copies), ``source`` and ``copies``. A null text has zero words, and
    a null source is a separate source that sorts last. Rows with null, NaN or non-positive quality
    are sampled last. Duplicate rows share a key and are sampled together. Other columns are
    ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    lower, upper = map(lit, _QUALITY_RANGE)
    quality = least(greatest(nanvl(quality.cast("double"), lower), lower), upper)
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    n_words = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    sort_key = -ln(uniform) / quality
    with workspace(docs.sparkSession, "mix") as store:
        keyed = store(
            docs.select(
                "doc_id", "source", n_words.alias("size"), sort_key.alias("key")
            )
        )
        sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = store(with_source_targets(sources, weights, budget_share, max_epochs))
        targets = targets.withColumnRenamed("source", "target_source")
        # The log of an exponential key has density below 1 for any quality, limiting bucket skew.
        bucket = floor(ln("key") * bucket_count(keyed))
        ranked = with_running_total(keyed, col("source"), bucket, ["key"], col("size"))
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - full_epochs * col("source_size")
        copies = full_epochs + (
            col("running_total") - col("size") / 2 < remainder
        ).cast("long")
        return materialize(
            ranked.join(targets, col("source").eqNullSafe(col("target_source")))
            .withColumns({"copies": copies, "taken": copies * col("size")})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "copies"
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count in ``plan``.

    Distinct rows that share an id and source all use the highest copy count among them.
    """
    join_key = struct("doc_id", "source").alias("key")
    copies = (
        plan.filter("copies > 0").groupBy(join_key).agg(F.max("copies").alias("copies"))
    )
    # Use a shuffle hash join to avoid sorting the document texts.
    df = docs.select(join_key, struct("*").alias("row")).join(
        copies.hint("shuffle_hash"), "key"
    )
    return df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
