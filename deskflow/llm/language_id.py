"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest
context in which it was observed, with an escape cost for each longer context (PPM method C, with
full exclusion). The model is static, and predicts the language with the shortest code length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from deskflow.llm.arrays import limit_arrow_batch_size, run_offsets, chunk_texts
from deskflow.llm.words import to_utf8_buffer
from deskflow.llm.workspace import materialize

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it is safe as padding for each text's initial context.
_START_BYTE = 0xFF

_Suffixes = list[tuple[np.ndarray, np.ndarray]]


def _encode_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its ``order`` preceding bytes into an integer n-gram.

    Returns the n-grams and each text's start offset. N-grams for the padding before each text are
    included and end in ``_START_BYTE``.
    """
    data, offsets = to_utf8_buffer(texts, before=bytes([_START_BYTE]) * (order + 1))
    byte_windows = np.ndarray(len(data), ">i8", bytes(7) + data.tobytes(), strides=1)
    return byte_windows & _ngram_mask(order), offsets[:-1]


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _build_suffixes(ngrams: np.ndarray, order: int) -> _Suffixes:
    """Return the distinct n-gram suffixes of each length, shortest first, with inverse indices.

    The indices map each entry of the next longer level (or of the input) to its suffix, so each
    suffix is looked up only once per language, in sorted order.
    """
    suffixes = []
    for length in range(order, -1, -1):
        ngrams, inverse = np.unique(ngrams & _ngram_mask(length), return_inverse=True)
        suffixes.insert(0, (ngrams, inverse))
    return suffixes


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths of observed bytes and escapes for all contexts of one length.

    Escape costs include the bits saved in the shorter context by excluding bytes observed here.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, from the empty context to the longest."""

    levels: tuple[_ContextLevel, ...] = ()

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build all levels from the highest-order n-gram counts."""
        tree = cls()
        for length in range(order + 1):
            seen, inverse = np.unique(ngrams & _ngram_mask(length), return_inverse=True)
            frequencies = np.bincount(inverse, counts)
            offsets = run_offsets(seen >> 8)
            starts, n_symbols = offsets[:-1], np.diff(offsets)
            totals = np.add.reduceat(frequencies, starts) + n_symbols
            backoff_probs = np.exp2(
                -tree.bits(_build_suffixes(seen, length - 1))
            ) * np.ones(len(seen))
            excluded_mass = np.add.reduceat(backoff_probs, starts)
            bits = np.log2(np.repeat(totals, n_symbols) / frequencies)
            level = _ContextLevel(
                seen,
                bits,
                seen[starts] >> 8,
                np.log2(totals / n_symbols * (1 - excluded_mass)),
            )
            tree = cls((*tree.levels, level))
        return tree

    def bits(self, suffixes: _Suffixes) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte given the preceding bytes."""
        bits = 8.0
        for level, (ngrams, inverse) in zip(self.levels, suffixes):
            backoff_bits = bits + _look_up(
                level.contexts, level.escape_bits, ngrams >> 8, 0.0
            )
            bits = _look_up(level.grams, level.bits, ngrams, backoff_bits)[inverse]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, aligned with the sorted ``languages``."""

    languages: Sequence[str]
    trees: Sequence[ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, starts = _encode_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        is_text = unique & 0xFF != _START_BYTE
        suffixes = _build_suffixes(unique, self.order)
        costs = (tree.bits(suffixes) * is_text for tree in self.trees)
        return np.stack(
            [np.add.reduceat(cost.take(inverse), starts) for cost in costs], axis=1
        )

    def verdict(self, text: Column | str) -> Column:
        """Predict a text's language as a struct of ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score is the likelihood normalized across languages, and ties go to the first language.
        Texts that are null or contain no letters get ``und``, a score of 0 and a null
        ``bits_per_byte``, as do all texts if the model has no languages.
        """

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._verdicts(texts[chunk])
                    for chunk in chunk_texts(texts, 2 << 20)
                )

        return identify(text)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        labels = pa.array([UNDETERMINED, *self.languages])
        fields = {
            "lang_pred": labels.take((bits.argmin(axis=1) + 1) * is_scorable),
            "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(min_bits / byte_lengths, mask=~is_scorable),
        }
        return pa.record_batch(fields).to_struct_array()


def _sample_per_language(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample each language's first distinct texts in hash order, independent of row order.

    A prefilter keeps only a small multiple of ``max_texts`` per language, regardless of input
    size. Its rate uses the distinct text count, so duplicate and empty rows cannot shrink the
    sample.
    """
    n_bytes = octet_length("text")
    texts = labelled.select("lang", "text").filter(n_bytes > 0)
    counts = materialize(
        texts.groupBy("lang").agg(count_distinct(xxhash64("text")).alias("count"))
    )
    uniform = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    lang_window = Window.partitionBy("lang").orderBy(uniform)
    return (
        texts.join(counts, "lang")
        .filter(uniform * col("count") < 4 * max_texts)
        .distinct()
        .withColumn("place", row_number().over(lang_window))
        .withColumn("bytes_before", F.sum(n_bytes).over(lang_window) - n_bytes)
        .filter((col("place") <= max_texts) & (col("bytes_before") < max_bytes))
        .select("lang", "text")
    )


def train_language_model(
    labelled: DataFrame, order: int = 4, max_texts: int = 1000, max_bytes: int = 4 << 20
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on ``(text, lang)`` rows.

    Each language is trained on a random sample of whole texts. Sampling stops once it reaches
    ``max_texts`` or ``max_bytes``, which bounds the model size. Duplicate texts count once, and
    rows with a null language or a null or empty text are skipped. Other columns are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            b[chunk] for b in batches for chunk in chunk_texts(b["text"], 2 << 20)
        ):
            for lang in rows["lang"].unique():
                ngrams, _ = _encode_ngrams(
                    rows["text"].filter(pc.equal(rows["lang"], lang)), order
                )
                seen, freqs = np.unique(
                    ngrams[ngrams & 0xFF != _START_BYTE], return_counts=True
                )
                langs = pa.repeat(lang, len(seen))
                yield pa.record_batch({"lang": langs, "gram": seen, "n": freqs})

    counts = _sample_per_language(labelled, max_texts, max_bytes)
    counts = counts.mapInArrow(count_ngrams, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_tables = (counts.filter(pc.field("lang") == lang) for lang in languages)
    trees = [
        ContextTree.from_counts(table["gram"].to_numpy(), table["n"].to_numpy(), order)
        for table in lang_tables
    ]
    return LanguageModel(languages, trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the prediction fields for every row, even with null or repeated ids."""
    scored = limit_arrow_batch_size(docs).select(
        "doc_id", model.verdict("text").alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` and compress to under 8 bits per byte."""
    prediction = model.verdict("text")
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] < 8
    )
    return limit_arrow_batch_size(docs).filter(is_confident)
