"""Test incremental segment tree token counts against fully re-encoding the edited text."""

from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from deskflow.llm.token_counts import EDITS_SCHEMA, TokenCounter
from deskflow.llm.workspace import materialize
from tests.compare import assert_rows
from tests.llm.corpus import create_dataframe, prose

EDITED_DOCS_SCHEMA = f"doc_id long, text string, edits {EDITS_SCHEMA}"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    *"the ing ' s ll 42 !? é 語 😀".split(),
]


@pytest.fixture
def afresh(independent_tokenizer):
    return lambda text: len(
        independent_tokenizer.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize("segment_chars", [1, 7])
def test_token_count_stays_exact_after_random_edits(tokenizer, afresh, segment_chars):
    rng = Random(segment_chars)
    counter = TokenCounter(tokenizer, segment_chars)
    for _ in range(150):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60)))
        tree = counter.build(text)
        for _ in range(20):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 3, 40]), len(text))
            inserted = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 25])))
            expected = text[:start] + inserted + text[end:]
            text, _ = counter.edit(text, tree, start, end, inserted)
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(text),
                afresh(text),
            )


def test_stored_tree_avoids_full_reencoding(spark, tokenizer, afresh):
    text = prose("long", 100_000)
    counter = TokenCounter(tokenizer)
    docs = create_dataframe(
        spark, [(1, text, [(400_000, 5, "<|endoftext|>")])], EDITED_DOCS_SCHEMA
    )
    trees = materialize(counter.count(docs))
    row = counter.count(trees, edits="edits", tree="token_tree").first()
    assert row.text == text[:400_000] + "<|endoftext|>" + text[400_005:]
    assert (row.n_tokens_before, row.n_tokens) == (afresh(text), afresh(row.text))
    assert 0 < row.n_chars_reencoded < 1_000
    with pytest.raises(PythonException, match="another text"):
        counter.count(
            trees.withColumn("text", lit("changed")), tree="token_tree"
        ).collect()


def test_handles_edge_case_rows(spark, tokenizer, afresh):
    cases = [
        (1, "", [(5, 5, "added")], "added"),
        (None, "as it was", None, "as it was"),
        *[(2, "all goes", [(-3, 99, None)], "")] * 2,
        (
            3,
            "one two",
            [None, (None, 3, "x"), (3, None, ","), (4, -2, " and")],
            "one, and two",
        ),
    ]
    docs = create_dataframe(
        spark, [*cases, (4, None, [(0, 0, "x")])], EDITED_DOCS_SCHEMA
    )
    counted = TokenCounter(tokenizer).count(docs, edits="edits")
    assert counted.columns[: len(docs.columns)] == docs.columns
    assert_rows(
        counted.select("doc_id", "text", "n_tokens_before", "n_tokens"),
        [(n, new, afresh(old), afresh(new)) for n, old, _, new in cases]
        + [(4, None, 0, 0)],
    )
    assert (
        TokenCounter(tokenizer)
        .count(create_dataframe(spark, [], EDITED_DOCS_SCHEMA), edits="edits")
        .isEmpty()
    )


def test_encodes_long_whitespace_runs(tokenizer, independent_tokenizer):
    text = "a" + "\n" * 20_001 + " b" + "\xa0\n" * 20_000
    expected = independent_tokenizer.encode(text, add_special_tokens=False)
    assert tokenizer.encode(text) == expected.ids
    assert len(tokenizer.encode(" " * 1_200_000 + "x")) == 1_200_000
