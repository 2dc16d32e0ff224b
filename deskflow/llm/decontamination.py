"""Detect documents that contain benchmark passages, using a positional index."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
)

from deskflow.llm.positional_index import PositionalIndex, build_index_rows
from deskflow.llm.words import NOT_SPACE_OR_PUNCTUATION
from deskflow.llm.workspace import broadcast_if_small, materialize, workspace

_DOCUMENT_KEY = ["segment", "row"]


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``(item_id, phrase)`` for each ``width``-word n-gram; shorter items are kept whole."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(f"{NOT_SPACE_OR_PUNCTUATION}+"), 0)
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .select("item_id", explode(array_distinct(phrases)).alias("phrase"))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def search_benchmark(
    index: PositionalIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Search for every n-gram of the ``(item_id, text)`` rows, allowing ``slop`` inserted words.

    Returns one row per indexed row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    ``item_ids`` (sorted), ``spans`` (zero-based word offsets, end exclusive) and ``contaminated``.
    Null or empty text, on either side, has no words and matches nothing. Items with a null id count
    as matches but are omitted from ``item_ids``, and duplicate items count once. Other columns are
    ignored.
    """
    with workspace(benchmark.sparkSession, "benchmark-search") as store:
        ngrams = store(benchmark_windows(benchmark, width))
        matches = store(index.search(ngrams, store, slop))
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        matched_items = (
            matches.join(ngrams, "phrase").groupBy(*_DOCUMENT_KEY).agg(item_ids)
        )
        hits = _merge_spans(matches).join(matched_items, _DOCUMENT_KEY)
        return materialize(
            index.documents.join(hits, _DOCUMENT_KEY, "left").select(
                "doc_id",
                col("words").alias("n_words"),
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                coalesce("spans", array()).alias("spans"),
                isnotnull("n_hit").alias("contaminated"),
            )
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``(doc_id, text)`` rows and run ``search_benchmark`` on it."""
    with workspace(docs.sparkSession, "index") as store:
        return search_benchmark(
            PositionalIndex(store(build_index_rows(docs))), benchmark, width, slop
        )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop documents that ``report`` flags as contaminated.

    Rows that share a ``doc_id``, including a null one, are kept or dropped together.
    """
    contaminated = broadcast_if_small(report.filter("contaminated").select("doc_id"))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "anti"
    )
