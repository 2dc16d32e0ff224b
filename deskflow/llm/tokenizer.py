"""A pretrained byte-level BPE tokenizer that can be serialized and sent to executors."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

from deskflow.functions.text import WHITE_SPACE

# The standard pre-tokenization regex for byte-level BPE.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matching the regex against a very long run of whitespace can overflow the encoder's stack.
_LONG_SPACE_MIN_CHARS = 10_000
_LONG_SPACE = re.compile(
    f"(?<![{WHITE_SPACE}])([{WHITE_SPACE}]{{{_LONG_SPACE_MIN_CHARS},}})(?![^{WHITE_SPACE}])"
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that holds its rank file in memory, so executors do not need a local copy.

    Special token strings are encoded as ordinary text.
    """

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken`` file; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
        return cls(Path(path).read_bytes())

    @property
    def first_free_id(self) -> int:
        """The first id available for special tokens."""
        return len(self.rank_file.splitlines())

    def encode(self, text: str) -> list[int]:
        """Encode the whole text as token ids."""
        if len(text) < _LONG_SPACE_MIN_CHARS:
            return self._by_rule.encode_ordinary(text)
        return [
            token
            for i, part in enumerate(_LONG_SPACE.split(text))
            for token in (
                self._in_one_piece if i % 2 else self._by_rule
            ).encode_ordinary(part)
        ]

    @cached_property
    def _by_rule(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKEN)

    @cached_property
    def _in_one_piece(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
