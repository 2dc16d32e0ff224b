"""Pipeline that turns raw documents into training shards using five ``deskflow.llm`` stages.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from deskflow.llm import decontamination, language_id, mixing, near_duplicates, sharding
from deskflow.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from deskflow.llm.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language learned from ``lang``, such as text with no letters."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles, keeping the first."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    report = decontamination.measure_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, report)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, with one row per document copy."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, SOURCE_WEIGHTS, mixing.prose_ratio("text"))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, balancing shards by bytes and co-locating shared passages.

    Linking on identical text would find nothing here, because duplicates were already removed.
    """
    return sharding.shard_documents(docs, sharding.shared_passage_links(docs), SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
