"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document. A *segment* holds a few megabytes of whole texts, with
consecutive word positions across them and one posting list per term. Building the index therefore
needs no shuffle, and posting lists do not grow with the corpus, even for very common terms.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, split, struct

from deskflow.llm.arrays import (
    offsets_from_counts,
    limit_arrow_batch_size,
    positions_within_runs,
    chunk_by_weight,
    run_offsets,
    chunk_texts,
)
from deskflow.llm.words import NOT_SPACE_OR_PUNCTUATION, Words, to_utf8_buffer
from deskflow.llm.workspace import Store
from deskflow.runtime import union_by_name

# A row with a term is a posting list of ``words`` positions, delta-encoded as 32-bit ``gaps``.
# A row with a null term describes the segment's ``row``-th document, with word count ``words``.
INDEX_SCHEMA = (
    "segment long, term string, words long, gaps binary, row long, doc_id long"
)
_MATCH_SCHEMA = (
    "phrase string, segment long, row long, doc_id long, start long, end long"
)


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def make_batch(n_rows: int, **columns) -> pa.RecordBatch:
        defaults = {
            "segment": np.full(n_rows, segment_id),
            "term": pa.nulls(n_rows, pa.string()),
            "words": pa.nulls(n_rows, pa.int64()),
            "gaps": pa.nulls(n_rows, pa.binary()),
            "row": pa.nulls(n_rows, pa.int64()),
            "doc_id": pa.nulls(n_rows, pa.int64()),
        }
        return pa.record_batch(defaults | columns)

    words = Words.of(docs["text"], NOT_SPACE_OR_PUNCTUATION)
    yield make_batch(
        len(docs), words=words.counts, row=np.arange(len(docs)), doc_id=docs["doc_id"]
    )
    encoded = words.strings().dictionary_encode()
    keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(encoded))
    )
    offsets = run_offsets(keys >> 32)
    positions = keys.astype("<i4")
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(gaps)]
    postings = pa.Array.from_buffers(pa.binary(), len(encoded.dictionary), buffers)
    yield make_batch(
        len(postings), term=encoded.dictionary, words=np.diff(offsets), gaps=postings
    )


def build_index_rows(docs: DataFrame, segment_bytes: int = 9 << 20) -> DataFrame:
    """Build index rows for every word in ``(doc_id, text)``; materialize them before searching.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each input row
    is a separate document, even if its id is null or duplicated. A null text has no words.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], segment_bytes):
                yield from _index_segment(next(segment_ids), batch[chunk])

    texts = limit_arrow_batch_size(docs).select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(index_partition, INDEX_SCHEMA)


class _Segment:
    """One segment's documents and the posting lists needed for a search.

    All postings are stored in one sorted array of *keys*, each with the term id in the high bits
    and the position in the low 32 bits.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.docs = batch.filter(batch["term"].is_null()).sort_by("row")
        self.doc_bounds = offsets_from_counts(self.docs["words"].to_numpy())
        postings = batch.filter(batch["term"].is_valid())
        self.terms = postings["term"]
        lengths = postings["words"].to_numpy()
        # Append an empty sentinel posting list for terms missing from this segment.
        self.lengths = np.append(lengths, 0)
        self.bounds = offsets_from_counts(lengths)
        prefix_sums = offsets_from_counts(
            to_utf8_buffer(postings["gaps"])[0].view("<i4")
        )
        bases = (np.arange(len(postings)) << 32) - prefix_sums[self.bounds[:-1]]
        self.keys = np.append(prefix_sums[1:] + np.repeat(bases, lengths), 1 << 62)

    def search(self, phrases: pa.Array, slop: int) -> Iterator[pa.RecordBatch]:
        tokens = pc.split_pattern(phrases, " ")
        phrase_lengths = tokens.value_lengths().to_numpy()
        for length in np.unique(phrase_lengths):
            phrase_group = phrases.filter(phrase_lengths == length)
            indices = pc.index_in(
                tokens.filter(phrase_lengths == length).flatten(), self.terms
            )
            term_ids = indices.fill_null(len(self.terms)).to_numpy().astype(np.int64)
            term_ids = term_ids.reshape(-1, length)
            for chunk in chunk_by_weight(self.lengths[term_ids].min(axis=1), 1 << 19):
                yield self._matches(phrase_group[chunk], term_ids[chunk], slop)

    def _next(self, term_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after its start.

        If there is none, the result is far beyond the end of the segment.
        """
        return self.keys[np.searchsorted(self.keys, (term_ids << 32) + starts)] - (
            term_ids << 32
        )

    def _intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and starts where every term is within ``slop`` of its offset."""
        rarest_first = np.argsort(self.lengths[term_ids], axis=1)
        rarest = np.take_along_axis(term_ids, rarest_first[:, :1], axis=1).ravel()
        phrase = np.repeat(np.arange(len(term_ids)), self.lengths[rarest])
        keys = self.keys[
            self.bounds[rarest][phrase] + positions_within_runs(self.lengths[rarest])
        ]
        start = (keys & 0xFFFFFFFF) - rarest_first[phrase, 0]
        for offsets in rarest_first.T[1:]:
            expected = start + offsets[phrase]
            mask = (
                self._next(term_ids[phrase, offsets[phrase]], expected - slop)
                <= expected + slop
            )
            phrase, start = phrase[mask], start[mask]
        return phrase, start

    def _matches(
        self, phrases: pa.Array, term_ids: np.ndarray, slop: int
    ) -> pa.RecordBatch:
        """Verify each candidate from the intersection by matching the phrase's terms in order."""
        phrase, start = self._intersect(term_ids, slop)
        candidate_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        phrase, start = np.divmod(
            np.unique(phrase[:, None] << 32 | candidate_starts), 1 << 32
        )
        end = start
        for offset, ids_at_offset in enumerate(term_ids.T):
            positions = self._next(ids_at_offset[phrase], end)
            mask = positions <= start + offset + (slop if offset else 0)
            phrase = phrase[mask]
            start = start[mask]
            end = positions[mask] + 1
        doc_idx = np.searchsorted(self.doc_bounds, start, side="right") - 1
        matches = {
            name: self.docs[name].take(doc_idx) for name in ("segment", "row", "doc_id")
        }
        span = {
            "start": start - self.doc_bounds[doc_idx],
            "end": end - self.doc_bounds[doc_idx],
        }
        matches = pa.record_batch({"phrase": phrases.take(phrase), **matches, **span})
        return matches.filter(end <= self.doc_bounds[doc_idx + 1])


def _search_segments(
    batches: Iterator[pa.RecordBatch], slop: int
) -> Iterator[pa.RecordBatch]:
    """Load one segment at a time and search it, streaming the phrase rows sorted after it."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(run_offsets(batch["turn"].to_numpy()))
    )
    for sort_key, group in itertools.groupby(
        chunks, lambda chunk: chunk["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            segment = _Segment(pa.concat_batches(list(group)))
        else:
            for chunk in group:
                yield from segment.search(chunk["phrase"], slop)


@dataclass(frozen=True)
class PositionalIndex:
    """Searches the materialized output of ``build_index_rows``, reusable across benchmarks."""

    rows: DataFrame

    @property
    def documents(self) -> DataFrame:
        """All indexed documents, keyed by ``(segment, row)``, with word counts in ``words``."""
        return self.rows.filter("term IS NULL").select(
            "segment", "row", "doc_id", "words"
        )

    def search(self, phrases: DataFrame, store: Store, slop: int = 0) -> DataFrame:
        """Find every occurrence of each ``phrase``, a string of space-separated index terms.

        Terms must appear in order, with at most ``slop`` intervening words in total. Each match
        has the ``phrase``, the document, and the zero-based word offsets ``start`` and ``end``
        (exclusive). Only the shortest match per start is returned. A phrase is routed only to
        segments containing its rarest term, where posting lists are intersected shortest first.
        """
        terms = phrases.select("phrase", explode(split("phrase", " ")).alias("term"))
        postings = self.rows.join(
            store(terms.select("term").distinct()), "term", "semi"
        )
        term_segments = store(postings.select("term", "segment", "words"))
        frequencies = store(
            term_segments.groupBy("term").agg(F.sum("words").alias("frequency"))
        )
        rarest_terms = (
            terms.join(frequencies, "term", "left")
            .groupBy("phrase")
            .agg(F.min(struct("frequency", "term"))["term"].alias("term"))
        )
        routed_phrases = term_segments.join(rarest_terms, "term").select(
            "segment", "phrase"
        )
        return (
            union_by_name([postings, self.documents, routed_phrases])
            .withColumn("turn", 2 * col("segment") + isnotnull("phrase").cast("long"))
            .repartition("segment")
            .sortWithinPartitions("turn")
            .mapInArrow(lambda batches: _search_segments(batches, slop), _MATCH_SCHEMA)
        )
