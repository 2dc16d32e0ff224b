"""Near-duplicate embedding detection by exact cosine similarity, tiled along the first PCA axis.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates the
variance in the leading dimensions. After any prefix of dimensions, the remainder of a dot product
is bounded by the product of the two suffix norms, so nearly all pairs can be pruned early.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from deskflow.llm.clusters import component_ids, union_components
from deskflow.llm.prefix_sums import bucket_count, with_running_total
from deskflow.llm.workspace import Store, materialize, workspace

# Pruning bounds use float32 and are relaxed by this margin, which far exceeds the rounding error.
_MARGIN = 1e-3
_STAGES = 4
_BLOCK_ROWS = 64


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending variance.

    Only vectors of the most common length are used.
    """
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return np.eye(1)
    matrix_size = most_common["length"] + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            rows = np.column_stack(
                [
                    _l2_normalize(_to_scaled_matrix(batch["vector"])),
                    np.ones(batch.num_rows),
                ]
            )
            moments += rows.T @ rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    same_dim = vectors.filter(col("length") == most_common["length"]).select("vector")
    cells = (
        same_dim.mapInArrow(sum_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = (
        cells.toArrow().sort_by("cell")[1].to_numpy().reshape(matrix_size, matrix_size)
    )
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


@dataclass(frozen=True)
class TileComparator:
    """Finds pairs of similar vectors within one tile or between two tiles."""

    axes: np.ndarray
    threshold: float

    def survivors(
        self, normed: np.ndarray, split: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of ``(left, right)`` candidate row indices that pass every pruning stage.

        Rows before ``split`` are compared with the remaining rows, or with each other if there
        are no remaining rows.
        """
        rotated = normed @ self.axes if normed.shape[1] == len(self.axes) else normed
        stages = [
            stage.astype(np.float32)
            for stage in np.array_split(rotated, _STAGES, axis=1)
        ]
        squared_norms = np.array([np.square(stage).sum(axis=1) for stage in stages])
        suffix_norms = [
            np.sqrt(squared_norms[i + 1 :].sum(axis=0)) for i in range(_STAGES)
        ]
        for start in range(0, split, _BLOCK_ROWS):
            left = np.arange(start, min(start + _BLOCK_ROWS, split))
            right = slice(start + 1 if split == len(normed) else split, None)
            products = np.float32(0)
            for stage, norms in zip(stages, suffix_norms):
                products = stage[left] @ stage[right].T + products
                mask = (
                    products + np.outer(norms[left], norms[right])
                    >= self.threshold - _MARGIN
                )
                row_mask = mask.any(axis=1)
                col_mask = mask.any(axis=0)
                if not row_mask.any():
                    break
                left = left[row_mask]
                right = np.arange(len(normed))[right][col_mask]
                products = products[np.ix_(row_mask, col_mask)]
            else:
                yield left, right

    def links(self, table: pa.Table) -> pa.Table:
        """Return each linked vector's link count and component id within this tile pair."""
        table = table.sort_by("tile").combine_chunks()
        ids, copies, tiles = (
            table[name].to_numpy() for name in ("node", "copies", "tile")
        )
        vectors = _to_scaled_matrix(table["vector"].chunk(0))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in self.survivors(
            _l2_normalize(vectors), int((tiles == tiles[0]).sum())
        ):
            norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            is_linked = (
                vectors[left] @ vectors[right].T / norm_products >= self.threshold
            )
            is_linked &= left[:, None] < right
            counts[left] += is_linked @ copies[right]
            counts[right] += copies[left] @ is_linked
            left_idx, right_idx = np.nonzero(
                is_linked & (roots[left][:, None] != roots[right])
            )
            roots = union_components(roots, left[left_idx], right[right_idx])
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.table({"node": ids, "peer": min_ids[roots], "links": counts}).filter(
            counts > 0
        )


def _project_on_first_axis(axes: np.ndarray) -> Column:
    """Project each normalized vector onto the first principal axis.

    Vectors whose length does not match the axes fall back to their first coordinate.
    """

    @arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        coordinates = np.zeros(len(vectors))
        for length in np.unique(lengths):
            normed = _l2_normalize(_to_scaled_matrix(vectors.filter(lengths == length)))
            projections = normed @ axes[:, 0] if length == len(axes) else normed[:, 0]
            coordinates[lengths == length] = projections
        return pa.array(coordinates)

    return project("vector")


def _assign_tiles(
    vectors: DataFrame, axes: np.ndarray, tile_size: int, store: Store
) -> DataFrame:
    """Split vectors of each length into fixed-size tiles, ordered by narrow first-axis buckets."""
    projected = store(vectors.withColumn("lead", _project_on_first_axis(axes)))
    salt = pmod(xxhash64("node"), lit(bucket_count(vectors)))
    bucket = struct(floor(col("lead") * 64), salt)
    ranked = with_running_total(projected, col("length"), bucket, ["node"], lit(1))
    tile = floor((col("running_total") - 1) / tile_size)
    return store(
        ranked.select("length", tile.alias("tile"), "lead", "node", "copies", "vector")
    )


def _tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return ``(length, tile, partner)`` in both directions for tiles close on the first axis."""
    max_distance = math.sqrt(2 - 2 * threshold) + _MARGIN
    spans = tiled.groupBy("length", "tile")
    spans = spans.agg(
        F.min("lead").alias("low"), (F.max("lead") + max_distance).alias("high")
    )
    events = spans.selectExpr(
        "length", "tile", "stack(2, low, true, high, false) AS (at, opens)"
    )
    last_opened = F.max(when(col("opens"), col("tile")))
    return (
        events.withColumn(
            "last", last_opened.over(Window.partitionBy("length").orderBy("at"))
        )
        .filter("NOT opens")
        .repartition("tile")
        .selectExpr(
            "length", "tile AS first", "explode(sequence(tile, last)) AS second"
        )
        .selectExpr(
            "length", "stack(2, first, second, second, first) AS (tile, partner)"
        )
        .distinct()
    )


def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_size: int = 8192
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose float64 cosine similarity is at least ``threshold``.

    Identical vectors are deduplicated first. Tiles too far apart on the first principal axis are
    never compared; for the rest, the suffix bound prunes most pairs after a quarter of the
    dimensions. The search is exact, so isotropically distributed vectors take quadratic time.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that is the
    row's own id). Vectors that are null, empty, all zero, or contain a null or non-finite value
    are never linked, nor are rows with a null id. Only vectors of equal length are compared.
    Repeated rows count as ordinary duplicates. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    fingerprint = array(xxhash64("vector"), xxhash64(lit(1), "vector"))
    vectors = vectors.withColumn("fingerprint", when(is_valid, fingerprint))
    with workspace(vectors.sparkSession, "embedding-duplicates") as store:
        deduped = store(
            vectors.filter(is_valid)
            .groupBy("fingerprint", "vector")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .withColumn("length", size("vector"))
        )
        comparator = TileComparator(principal_axes(deduped), threshold)
        tiled = _assign_tiles(
            deduped.drop("fingerprint"), comparator.axes, tile_size, store
        )
        edges = store(
            tiled.join(_tile_pairs(tiled, threshold), ["length", "tile"])
            .groupBy("length", least("tile", "partner"), greatest("tile", "partner"))
            .applyInArrow(
                lambda table: comparator.links(table),
                "node long, peer long, links long",
            )
        )
        degrees = store(edges.groupBy("node").agg(F.sum("links").alias("links")))
        n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        return materialize(
            vectors.join(
                deduped.select("fingerprint", "node", "copies"), "fingerprint", "left"
            )
            .withColumn("node", coalesce("node", "vec_id"))
            .join(
                store(degrees.join(component_ids(edges, store), "node", "left")),
                "node",
                "left",
            )
            .select(
                "vec_id",
                n_links.alias("n_links"),
                coalesce("component_id", "node").alias("component_id"),
            )
            .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )
