"""Vectorized word splitting and shingling for batches of texts, with no Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskflow.llm.arrays import offsets_from_counts, positions_within_runs, splitmix64

# Word character classes. Both list only ASCII characters, so they also work on UTF-8 bytes.
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SPACE_OR_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def to_utf8_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = offsets_from_counts(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """Words as spans of ``data``; text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, character_class: str = NOT_SPACE) -> "Words":
        """Lowercase A-Z and extract runs of ``character_class``. A null text has no words."""
        lowered, text_offsets = to_utf8_buffer(pc.ascii_lower(texts), after=b" ")
        data = lowered.tobytes()
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(character_class.encode(), bytes(range(256)))))
        ] = True
        word_mask = np.frombuffer(data.translate(is_word_byte.tobytes()), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data)
        words_and_separators = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            unused_bits = 8 * np.maximum(8 - (ends - starts), 0)
            remaining_bytes = (ends - starts).astype(np.uint64)
            return splitmix64(
                splitmix64(blocks[starts] << unused_bits.astype(np.uint64))
                + remaining_bytes
            )

        hashes = hash_block(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        tail_hashes = hash_block(
            self.starts[word_idx] + 8 * (positions_within_runs(n_extra_blocks) + 1),
            self.ends[word_idx],
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and offsets.

        A text with fewer words yields a single shingle of all its words.
        """
        counts = self.counts
        padded_offsets = offsets_from_counts(counts + width)
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], width), 0)
        rolling_hashes = padded.copy()
        for shift in range(1, width):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes[:-shift] += padded[shift:]
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        shingles = splitmix64(
            rolling_hashes[
                np.repeat(padded_offsets[:-1], n_shingles)
                + positions_within_runs(n_shingles)
            ]
        )
        offsets = offsets_from_counts(n_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_idx = np.flatnonzero(is_first)
        return shingles[unique_idx[:-1]], np.searchsorted(unique_idx, offsets)
