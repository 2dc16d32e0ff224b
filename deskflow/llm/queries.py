"""Queries that run the operators with production settings on a directory of corpus tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from deskflow.llm import decontamination, language_id, mixing, quality, sharding
from deskflow.llm.chosen_path import ChosenPaths
from deskflow.llm.embedding_duplicates import embedding_duplicates
from deskflow.llm.near_duplicates import near_duplicates
from deskflow.runtime import spread

SHARDS = 40
# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
_MARKUP = r"(?is)(?:<(head|nav|script|style)\b.*?</\1>|<[^<>]*+>)++"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores for CPU-intensive text processing."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8, keeping one per group."""
    return near_duplicates(
        read_texts(spark, data_dir), width=2, search=ChosenPaths(threshold=0.8)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``SHARDS`` shards balanced by byte size, co-locating exact duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is always null, because adding a shard
    requires reassigning all documents.
    """
    docs = read_table(spark, data_dir, "documents")
    digests = {"size": sharding.record_size("text"), "text_crc32": crc32("text")}
    links = sharding.equal_text_links(docs)
    sharded = sharding.shard_documents(docs.withColumns(digests), links, SHARDS)
    return sharded.selectExpr(
        "doc_id",
        *digests,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.95, keeping one per group."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that lie in ten consecutive words of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    report = decontamination.measure_contamination(
        read_texts(spark, data_dir), benchmark, width=10
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), hits AS (
    SELECT d.id, i.id AS item_id, d.place + unnest(range(len(i.run))) AS place
    FROM runs d JOIN runs i ON d.word = i.word AND list_slice(d.run, 1, len(i.run)) = i.run
    WHERE i.is_item AND NOT d.is_item AND len(i.run) = least(i.n, 10)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using the source as the host and the language as the path."""
    docs = read_texts(spark, data_dir)
    classifier = quality.train_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, classifier, host=col("source"), path=col("lang"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score web page text with the document classifier, using URL host and path for the priors."""
    labels = read_table(spark, data_dir, "labels")
    classifier = quality.train_quality_classifier(read_texts(spark, data_dir), labels)
    pages = read_table(spark, data_dir, "pages").withColumns(
        {"doc_id": col("page_id"), "text": regexp_replace("html", _MARKUP, "\n")}
    )
    scores = quality.score_quality(pages, classifier, *quality.parse_site("url"))
    return scores.withColumnRenamed("doc_id", "page_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its total word count by ``SOURCE_WEIGHTS``, in at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, SOURCE_WEIGHTS, mixing.prose_ratio("text"), max_epochs=3
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the non-holdout documents."""
    train_docs = read_table(spark, data_dir, "documents").filter(~is_held_out())
    model = language_id.train_language_model(train_docs)
    return language_id.identify_languages(read_texts(spark, data_dir), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
