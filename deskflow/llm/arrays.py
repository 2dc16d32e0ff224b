"""Helpers for the NumPy and Arrow code that runs on executors."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a limit is already set.

    Executors hold several off-heap copies of each batch, and Spark's default is much larger.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight exceeds ``limit`` by at most their last item."""
    offsets = run_offsets(offsets_from_counts(weights)[:-1] // limit)
    return itertools.starmap(slice, itertools.pairwise(offsets.tolist()))


def chunk_texts(texts: pa.Array, limit: int = 1 << 19) -> Iterator[slice]:
    """Group whole strings into slices of about ``limit`` bytes; the default fits in CPU cache."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 64, limit)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch]) if pending else batch
            last_run_start = run_offsets(combined[key].to_numpy())[-2]
            pending = [combined.slice(last_run_start)]
            if last_run_start:
                yield combined.slice(0, last_run_start)
    yield from pending
