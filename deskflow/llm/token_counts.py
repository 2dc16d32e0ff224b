"""Incremental token counts that are updated after edits without re-encoding the whole document.

A document is split into short segments where whitespace follows non-whitespace. This is always a
pre-token boundary, and the two sides tokenize independently, so the segment counts sum exactly.
A segment tree over their character and token counts locates the segments affected by an edit and
maintains the total. Stored with the text, it limits each later edit to re-encoding a few hundred
bytes.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from deskflow.llm.arrays import limit_arrow_batch_size, chunk_texts
from deskflow.llm.tokenizer import Tokenizer

EDITS_SCHEMA = "array<struct<start: bigint, removed: bigint, inserted: string>>"
TOKEN_TREE_SCHEMA = "struct<chars: array<bigint>, tokens: array<bigint>>"
_COUNT_COLUMNS = ("n_tokens_before", "n_tokens", "n_chars_reencoded")
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


@dataclass
class TokenTree:
    """Subtree sums in heap order: node ``n`` has children ``2n`` and ``2n + 1``, and 1 is the root.

    The second half of each list holds the leaves. Empty leaves are spare capacity.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "TokenTree":
        """Build a tree from the ``(characters, tokens)`` counts of consecutive segments."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.replace(capacity, 2 * capacity - 1, leaves)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text, and its start offset."""
        node = 1
        offset = 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace the leaves from ``first`` to ``last`` inclusive, and update the subtree sums."""
        padding = last + 1 - first - len(leaves)
        if padding < 0:
            nodes = list(zip(self.chars, self.tokens))
            leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        span = slice(first, last + 1)
        self.chars[span], self.tokens[span] = zip(*leaves, *[(0, 0)] * padding)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass(frozen=True)
class TokenCounter:
    """Builds and updates token trees with segments of at least ``segment_chars`` characters."""

    tokenizer: Tokenizer
    segment_chars: int = 256

    def build(self, text: str) -> TokenTree:
        """Encode the whole text and return its token tree."""
        return TokenTree.over(self._leaves(text))

    def edit(
        self, text: str, tree: TokenTree, start: int, end: int, inserted: str
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and update ``tree`` in place.

        Returns the edited text and the number of characters re-encoded. The affected range includes
        one character on each side, because it determines whether a segment boundary is still valid.
        """
        first, first_offset = tree.leaf_at(start - 1)
        last, last_offset = tree.leaf_at(end)
        region = (
            text[first_offset:start]
            + inserted
            + text[end : last_offset + tree.chars[last]]
        )
        tree.replace(first, last, self._leaves(region))
        return text[:start] + inserted + text[end:], len(region)

    def count(
        self, docs: DataFrame, edits: str | None = None, tree: str | None = None
    ) -> DataFrame:
        """Apply each row's edits to its ``text``, and count its tokens before and after.

        ``edits`` names a column of type ``EDITS_SCHEMA``. Edits apply in order, each to the result
        of the previous one, with ``start`` as a zero-based code point offset. ``tree`` names the
        ``token_tree`` column from an earlier call with the same text and tokenizer; where it is
        null, a new tree is built.

        Returns the rows with the edited ``text``, ``token_tree``, ``n_tokens_before``, ``n_tokens``
        and ``n_chars_reencoded`` (by the edits), overwriting any columns with these names. A null
        text stays null, with a null tree and zero counts. Edits are clamped to the text; an edit
        with a null start is skipped, and a null in its other fields means nothing is removed or
        inserted. Rows are processed independently, so ids and duplicates do not matter.
        """
        tree_type = pa.struct(
            {"chars": pa.list_(pa.int64()), "tokens": pa.list_(pa.int64())}
        )
        count_fields = dict.fromkeys(_COUNT_COLUMNS, pa.int64())
        result_type = pa.struct(
            {"text": pa.string(), "token_tree": tree_type, **count_fields}
        )

        @arrow_udf(
            f"text string, token_tree {TOKEN_TREE_SCHEMA}, {' long, '.join(_COUNT_COLUMNS)} long"
        )
        def recount(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                for chunk in chunk_texts(columns[0], 2 << 20):
                    rows = zip(*(column[chunk].to_pylist() for column in columns))
                    yield pa.array([self._recount(*row) for row in rows], result_type)

        optional_cols = [
            (col(name) if name else lit(None)).cast(dtype)
            for name, dtype in ((edits, EDITS_SCHEMA), (tree, TOKEN_TREE_SCHEMA))
        ]
        result = recount("text", *optional_cols)
        return limit_arrow_batch_size(docs).withColumns(
            {name: result[name] for name in result_type.names}
        )

    def _recount(
        self, text: str | None, edits: list[dict] | None, stored_tree: dict | None
    ) -> tuple:
        if text is None:
            return None, None, 0, 0, 0
        tree = TokenTree(**stored_tree) if stored_tree else self.build(text)
        if tree.chars[1] != len(text):
            raise ValueError("a token tree was made for another text")
        n_tokens_before = tree.tokens[1]
        n_chars_reencoded = 0
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                end = min(max(edit["start"] + (edit["removed"] or 0), start), len(text))
                text, n_chars = self.edit(
                    text, tree, start, end, edit["inserted"] or ""
                )
                n_chars_reencoded += n_chars
        return (
            text,
            (tree.chars, tree.tokens),
            n_tokens_before,
            tree.tokens[1],
            n_chars_reencoded,
        )

    def _leaves(self, text: str) -> list[tuple[int, int]]:
        leaves = []
        start = 0
        search_end = len(text) - self.segment_chars
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY.search(
                text, start + self.segment_chars, search_end
            )
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, len(self.tokenizer.encode(text[start:end]))))
            start = end
        return leaves
