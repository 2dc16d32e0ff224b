"""Exact Jaccard similarity verification within candidate groups, using bounded-size blocks."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from deskflow.llm.arrays import run_offsets, rebatch_by_key
from deskflow.llm.clusters import union_components
from deskflow.llm.words import Words
from deskflow.llm.workspace import Store, broadcast_if_small

# Number of pivot documents in a large group that are compared against each of its tiles.
_PIVOTS = 8
# Per-document overhead added to the shingle count, so that rows per tile are bounded too.
_ROW_WEIGHT = 500
_MATRIX_COLUMNS = 1024


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with the pairwise set intersection sizes in its strict upper triangle.

    Rare shingles are counted pair by pair, and frequent ones by matrix multiplication.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    run_bounds = run_offsets(shingles[order])
    doc_freqs = np.diff(run_bounds)
    is_frequent = doc_freqs > max(n_sets // 50, 2)
    frequent_mask = np.repeat(is_frequent, doc_freqs)
    intersections = np.zeros((n_sets, n_sets), np.int64)

    remaining_in_run = (
        np.repeat(run_bounds[1:], doc_freqs) - np.arange(len(set_ids)) - 1
    )
    left = np.flatnonzero(~frequent_mask)
    for gap in range(1, remaining_in_run[left].max(initial=0) + 1):
        left = left[remaining_in_run[left] >= gap]
        np.add.at(
            intersections.reshape(-1), set_ids[left] * n_sets + set_ids[left + gap], 1
        )

    rows = set_ids[frequent_mask]
    columns = np.repeat(np.arange(is_frequent.sum()), doc_freqs[is_frequent])
    for start, end in itertools.pairwise(run_offsets(columns // _MATRIX_COLUMNS)):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


@dataclass(frozen=True)
class ExactLinkVerifier:
    """Verifies candidate links by exact Jaccard similarity over ``width``-word shingle sets.

    Groups are split into tiles of about ``tile_shingles``; a task processes at most two at a time.
    """

    width: int
    threshold: float
    tile_shingles: int = 500_000

    def within(self, groups: DataFrame, docs: DataFrame, store: Store) -> DataFrame:
        """Return ``(node, peer)`` edges spanning the components of each group's similarity graph.

        ``groups`` is a materialized table of ``(anchor, doc_id, n_shingles)``. The first pass
        compares each tile with itself and with a few pivots from its group, which fully covers
        single-tile groups. For larger groups it finds the *core*, the largest connected component
        of near-duplicates, in linear time. The second pass then only needs to compare pairs with
        a member outside the core.
        """
        texts = store(
            docs.join(broadcast_if_small(groups.select("doc_id")), "doc_id", "semi")
        )
        tile_counts = groups.groupBy("anchor").agg(
            self._tiles(lit(True)).alias("tiles")
        )
        large_groups = store(tile_counts.filter("tiles > 1"))
        links = self._compare(self._single_tiles(groups, large_groups), texts, store)
        if not large_groups.isEmpty():
            members = groups.join(large_groups, "anchor", "semi")
            tile_pairs = self._tile_pairs(
                members, links.join(large_groups, "anchor", "semi"), store
            )
            links = links.unionByName(self._compare(tile_pairs, texts, store))
        return links.selectExpr("doc_id AS node", "root AS peer")

    def _tiles(self, condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + _ROW_WEIGHT).otherwise(0)
        return ceil(F.sum(weight) / self.tile_shingles)

    def _single_tiles(self, groups: DataFrame, large_groups: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("anchor").orderBy("doc_id"))
        pivots = groups.join(large_groups, "anchor").withColumn("place", row_number)
        pivots = pivots.filter(col("place") <= _PIVOTS).selectExpr(
            "anchor", "doc_id", "explode(sequence(0, tiles - 1)) AS tile"
        )
        members = groups.join(large_groups, "anchor", "left").selectExpr(
            "anchor", "doc_id", "pmod(xxhash64(doc_id), coalesce(tiles, 1)) AS tile"
        )
        return members.union(pivots).selectExpr(
            "anchor", "doc_id", "array(tile) AS tiles"
        )

    def _tile_pairs(
        self, members: DataFrame, links: DataFrame, store: Store
    ) -> DataFrame:
        """Pair each non-core tile with every tile in its group, numbering non-core tiles first."""
        component_sizes = links.groupBy("anchor", "root").count()
        core_roots = store(
            component_sizes.groupBy("anchor").agg(max_by("root", "count").alias("root"))
        )
        core = links.join(core_roots, ["anchor", "root"]).distinct()
        members = members.join(core, ["anchor", "doc_id"], "left")
        members = store(members.withColumn("in_core", isnotnull("root")))
        in_core = col("in_core")
        n_outer = col("outer")
        n_inner = col("inner")
        tile_counts = members.groupBy("anchor").agg(
            self._tiles(~in_core).alias("outer"), self._tiles(in_core).alias("inner")
        )
        doc_hash = xxhash64("doc_id")
        tile_id = when(in_core, n_outer + pmod(doc_hash, n_inner)).otherwise(
            pmod(doc_hash, n_outer)
        )
        partner_tiles = sequence(
            lit(0), when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
        )
        return (
            members.join(store(tile_counts.filter(n_outer > 0)), "anchor")
            .withColumn("partner", explode(partner_tiles))
            .select(
                "anchor", "doc_id", sort_array(array(tile_id, "partner")).alias("tiles")
            )
        )

    def _compare(
        self, assignments: DataFrame, texts: DataFrame, store: Store
    ) -> DataFrame:
        """Map each linked document to the smallest id in its connected component within a block."""
        blocks = assignments.select(
            xxhash64("anchor", "tiles").alias("block"), "anchor", "doc_id"
        )
        return store(
            texts.join(broadcast_if_small(store(blocks)), "doc_id")
            .repartition("block")
            .sortWithinPartitions("block", "doc_id")
            .mapInArrow(self._compare_blocks, "anchor long, doc_id long, root long")
        )

    def _compare_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            blocks = itertools.pairwise(run_offsets(batch["block"].to_numpy()))
            roots = np.concatenate(
                [start + self._roots(batch["text"][start:end]) for start, end in blocks]
            )
            result = batch.select(["anchor", "doc_id"])
            result = result.append_column("root", batch["doc_id"].take(roots))
            yield result.filter(np.bincount(roots)[roots] > 1)

    def _roots(self, texts: pa.Array) -> np.ndarray:
        shingles, offsets = Words.of(texts).shingle_sets(self.width)
        intersections = intersection_sizes(shingles, offsets)
        sizes = np.diff(offsets)
        roots = np.arange(len(sizes))
        for row in range(len(sizes) - 1):
            intersection = intersections[row, row + 1 :]
            union = np.maximum(sizes[row] + sizes[row + 1 :] - intersection, 1)
            matches = row + 1 + np.flatnonzero(intersection / union >= self.threshold)
            roots = union_components(roots, np.full(len(matches), row), matches)
        return roots
