"""Near-duplicate document detection using a Chosen Path similarity join on word shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
)

from deskflow.llm.chosen_path import ChosenPaths, sketch_documents
from deskflow.llm.clusters import component_ids
from deskflow.llm.set_overlap import ExactLinkVerifier
from deskflow.llm.workspace import broadcast_if_small, materialize, workspace
from deskflow.operators.skew import first_per_key


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPaths = ChosenPaths(),
    tile_shingles: int = ExactLinkVerifier.tile_shingles,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows with shingle set similarity of at least ``search.threshold``.

    A shingle is ``width`` whitespace-delimited words, with A-Z lowercased; a shorter text forms a
    single shingle. Identical sets are deduplicated first. The ``search`` trees then generate
    candidates among the distinct sets, and every link is verified against the full sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether that is the row's own id). Texts that are null
    or have no words are never linked. Rows with a null id are never linked either; they are kept
    with a null component. Rows with a duplicate id are each returned and share that id's links.
    Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    is_valid = isnotnull("doc_id") & (col("n_shingles") > 0)
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(sketch_documents(docs, width, search.seed))
        deduped = store(
            first_per_key(sketches.filter(is_valid), ["fingerprint"], ["doc_id"])
        )
        groups = store(search.candidate_groups(deduped.drop("fingerprint"), store))
        edges = ExactLinkVerifier(width, search.threshold, tile_shingles).within(
            groups, docs, store
        )
        component = when(is_valid, coalesce("component_id", "node")).otherwise(
            col("doc_id")
        )
        return materialize(
            sketches.join(
                deduped.selectExpr("fingerprint", "doc_id AS node"),
                "fingerprint",
                "left",
            )
            .withColumn("node", coalesce("node", "doc_id"))
            .join(component_ids(edges, store), "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one document, unchanged, from each of the ``clusters`` found by ``near_duplicates``.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    id_stats = clusters.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = id_stats.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))
    deduped = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
        duplicate_rows = duplicate_rows.select(struct("*").alias("row"))
        first_rows = first_per_key(
            duplicate_rows, ["row.doc_id"], [asc_nulls_last("row.text")]
        )
        deduped = deduped.union(first_rows.select("row.*"))
    return deduped.to(docs.schema)
