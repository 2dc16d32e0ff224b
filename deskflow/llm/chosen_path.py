"""Chosen Path candidate search over MinHash sketches (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few sketch positions and routes each document to one child per position,
keyed by its MinHash value there. Two documents reach the same child with probability equal to their
Jaccard similarity, so similar ones share a path at any depth while dissimilar ones quickly diverge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, xxhash64

from deskflow.llm.arrays import (
    limit_arrow_batch_size,
    positions_within_runs,
    run_offsets,
    splitmix64,
    chunk_texts,
    rebatch_by_key,
)
from deskflow.llm.clusters import union_components
from deskflow.llm.words import Words
from deskflow.llm.workspace import Store, broadcast_if_small
from deskflow.runtime import union_by_name

SKETCH_SIZE = 128
# The two lowest bits of each MinHash value, shuffled with each path instead of the full sketch.
_SKETCH_BIT_COLUMNS = ("first_0", "first_1", "second_0", "second_1")
_MEMBER_SCHEMA = ", ".join(
    f"{name} long" for name in ("node", "doc_id", "n_shingles", *_SKETCH_BIT_COLUMNS)
)
_GROUP_SCHEMA = "anchor long, doc_id long, n_shingles long"


def sketch_documents(docs: DataFrame, width: int, seed: int) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash sketch of each row's shingle set."""
    factors = (
        np.random.default_rng(seed).integers(1 << 32, size=SKETCH_SIZE, dtype=np.uint32)
        | 1
    )

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = Words.of(batch["text"]).shingle_sets(width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes32 = shingles.astype(np.uint32)
        minima = np.stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors], 1
        )
        sums = [
            np.add.reduceat(hashes, starts)
            for hashes in (shingles, splitmix64(shingles))
        ]
        minhashes = np.zeros((len(sizes), SKETCH_SIZE), "<u2")
        fingerprints = np.zeros((len(sizes), 2), "<u8")
        minhashes[sizes > 0] = splitmix64(minima.astype(np.uint64))
        fingerprints[sizes > 0] = np.stack(sums, 1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [row.tobytes() for row in fingerprints],
                "sketch": [row.tobytes() for row in minhashes],
            }
        )

    return limit_arrow_batch_size(docs).mapInArrow(
        lambda batches: (
            sketch_batch(b[chunk]) for b in batches for chunk in chunk_texts(b["text"])
        ),
        "doc_id long, n_shingles long, fingerprint binary, sketch binary",
    )


def _mean_similarity() -> Column:
    """Build an aggregate that estimates a node's mean pairwise similarity from per-bit means."""
    squared_biases = (
        f"pow(2 * avg(getbit({column}, {bit})) - 1, 2)"
        for column in _SKETCH_BIT_COLUMNS[:2]
        for bit in range(64)
    )
    return (
        expr(f"aggregate(array({', '.join(squared_biases)}), 0D, (a, b) -> a + b)")
        / SKETCH_SIZE
    )


@dataclass(frozen=True)
class ChosenPaths:
    """Independent trees that find a pair at similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Nodes with at most ``leaf_size`` documents are compared
    exhaustively, and larger nodes branch ``levels`` deeper with each shuffle.
    """

    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 2048
    levels: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def fanout(self) -> float:
        """Mean positions sampled per node: 20% above the minimum for a pair's paths to survive."""
        return 1.2 / self.threshold

    @property
    def trees(self) -> int:
        """Number of trees needed to achieve ``recall`` at any depth."""
        n_samples, p_extra = divmod(self.fanout, 1)
        p_extinction = 0.0
        for _ in range(200):
            p_miss = 1 - self.threshold * (1 - p_extinction)
            p_extinction = p_miss**n_samples * (1 - p_extra + p_extra * p_miss)
        return math.ceil(math.log(1 - self.recall, p_extinction)) if p_extinction else 1

    def candidate_groups(self, sketches: DataFrame, store: Store) -> DataFrame:
        """Return ``(anchor, doc_id, n_shingles)`` groups such that similar pairs share a group.

        Each group is keyed by its smallest id, which deduplicates results across trees. A large
        node whose members are so similar that branching would only multiply their pairs is
        emitted as a single group.
        """
        roots = explode(sequence(lit(1), lit(self.trees)))
        parents = sketches.withColumn("node", roots)
        parents = parents.withColumn("node", xxhash64("node", lit(self.seed)))
        leaves, groups = [], []
        while True:
            members = parents.mapInArrow(
                lambda batches: map(self._branch, batches), _MEMBER_SCHEMA
            )
            large_nodes = store(
                members.groupBy("node").count().filter(col("count") > self.leaf_size)
            )
            leaves.append(members.join(large_nodes, "node", "anti"))
            if large_nodes.isEmpty():
                break
            oversized = store(members.join(large_nodes, "node", "semi"))
            is_dense = (_mean_similarity() * self.fanout >= 1).alias("is_dense")
            nodes = store(
                oversized.groupBy("node").agg(F.min("doc_id").alias("anchor"), is_dense)
            )
            oversized = oversized.join(nodes, "node")
            groups.append(
                oversized.filter("is_dense").select("anchor", "doc_id", "n_shingles")
            )
            to_split = broadcast_if_small(
                oversized.filter("NOT is_dense").select("node", "doc_id")
            )
            parents = store(sketches.join(to_split, "doc_id"))
        by_node = (
            union_by_name(leaves)
            .repartition("node")
            .sortWithinPartitions("node", "doc_id")
        )
        groups.append(by_node.mapInArrow(self._compare_leaves, _GROUP_SCHEMA))
        return union_by_name(groups).distinct()

    def _branch(self, parents: pa.RecordBatch) -> pa.RecordBatch:
        """Route each document from its node to every descendant it reaches ``levels`` deeper."""
        minhashes = np.frombuffer(b"".join(parents["sketch"].to_pylist()), "<u2")
        minhashes = minhashes.reshape(-1, SKETCH_SIZE)
        rows, nodes = np.arange(len(minhashes)), parents["node"].to_numpy().view(
            np.uint64
        )
        for _ in range(self.levels):
            draws = splitmix64(nodes)
            n_samples = (self.fanout + draws / 2.0**64).astype(np.int64)
            rows = np.repeat(rows, n_samples)
            draws = splitmix64(
                np.repeat(draws, n_samples)
                + positions_within_runs(n_samples).astype(np.uint64)
            )
            nodes = splitmix64(draws + minhashes[rows, draws % SKETCH_SIZE])
        planes = np.hstack(
            [np.packbits(minhashes & bit > 0, axis=1) for bit in (1, 2)]
        ).view("<i8")
        doc_columns = {
            name: parents[name].take(rows) for name in ("doc_id", "n_shingles")
        }
        bit_columns = {
            name: words[rows] for name, words in zip(_SKETCH_BIT_COLUMNS, planes.T)
        }
        return pa.record_batch(
            {"node": nodes.view(np.int64), **doc_columns, **bit_columns}
        )

    def _compare_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all pairs in each node and group those that pass the size and sketch filters."""
        # Unequal MinHash values differ in their two lowest bits with probability 3/4.
        # Allow four standard deviations.
        expected = SKETCH_SIZE * 0.75 * (1 - self.threshold)
        max_mismatches = expected + 4 * math.sqrt(
            expected * (1 - expected / SKETCH_SIZE)
        )
        for batch in rebatch_by_key(batches, "node"):
            nodes, ids, sizes = (
                batch[n].to_numpy() for n in ("node", "doc_id", "n_shingles")
            )
            # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
            bits = [
                batch[name].to_numpy().view(np.uint64) for name in _SKETCH_BIT_COLUMNS
            ]
            offsets = run_offsets(nodes)
            roots = left = np.arange(len(ids))
            n_following = np.repeat(offsets[1:], np.diff(offsets)) - left - 1
            for gap in range(1, n_following.max() + 1):
                left = left[n_following[left] >= gap]
                a = left[roots[left] != roots[left + gap]]
                b = a + gap
                first_0, first_1, second_0, second_1 = (
                    word[a] ^ word[b] for word in bits
                )
                mismatches = sum(
                    map(np.bitwise_count, (first_0 | second_0, first_1 | second_1))
                )
                a, b = a[mismatches <= max_mismatches], b[mismatches <= max_mismatches]
                ratio = np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
                roots = union_components(
                    roots, a[ratio >= self.threshold], b[ratio >= self.threshold]
                )
            members = pa.record_batch(
                {"anchor": ids[roots], "doc_id": ids, "n_shingles": sizes}
            )
            yield members.filter(np.bincount(roots)[roots] > 1)
