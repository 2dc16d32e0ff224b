"""Tests for PPM code lengths against a byte-by-byte reference, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from deskflow.llm import queries
from deskflow.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import documents, prose

TRAINING = {lang: [prose(n, 30, lang) for n in range(8)] for lang in ("north", "south")}


def code_length_bits(text, corpus, order):
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + training_text.encode() for training_text in corpus):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        backoff_counts = (
            context_counts[data[start:pos]] for start in range(pos - order, pos + 1)
        )
        for counts in filter(None, backoff_counts):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[data[pos]] or len(counts)))
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture
def labelled(spark):
    rows = [(0, text, lang) for lang, texts in TRAINING.items() for text in texts]
    ignored_rows = [(1, None, "west"), (2, "", "west"), (3, prose(3, 30, "east"), None)]
    return documents(spark, rows + rows[:3] + ignored_rows)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(labelled, order):
    model = train_language_model(labelled, order)
    texts = [prose("new", 20, lang) for lang in ("north", "south", "east")] + [
        "",
        "x",
        "th\0la",
    ]
    expected = [
        code_length_bits(text, corpus, order)
        for text in texts
        for corpus in TRAINING.values()
    ]
    assert model.languages == list(TRAINING)
    assert model.code_lengths(pa.array(texts)).ravel() == pytest.approx(expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in plain.table(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_documents(spark, labelled):
    mixed_language_text = f"{prose(1, 50_000)} {prose(1, 150_000, 'south')}"
    texts = [
        None,
        "",
        "12 ... 3",
        prose(9, 30, "east"),
        prose(9),
        prose(9),
        mixed_language_text,
    ]
    docs_df = documents(spark, zip([1, 2, 3, 4, 5, 5, None], texts))
    model = train_language_model(labelled)
    actual_df = identify_languages(docs_df.filter("NOT doc_id <=> 4"), model).drop(
        "bits_per_byte"
    )
    identified_rows = [(5, "north", 1.0), (5, "north", 1.0), (None, "south", 1.0)]
    assert_rows(actual_df, [(n, "und", 0.0) for n in (1, 2, 3)] + identified_rows)
    assert_rows(
        filter_by_language_score(docs_df, model),
        docs_df.filter("coalesce(doc_id, 5) = 5"),
    )


def test_tie_picks_first_language_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    tied_df = identify_languages(docs_df, train_language_model(docs_df)).select(
        "lang_pred", "score"
    )
    assert_rows(tied_df, [("a", 0.5)] * 2)
    empty_model = train_language_model(documents(spark, []))
    assert_rows(
        identify_languages(docs_df, empty_model),
        [(n, "und", 0.0, None) for n in (1, 2)],
    )


@pytest.mark.parametrize("bound", [{"max_texts": 1}, {"max_bytes": 1}], ids=str)
def test_training_sample_is_capped_per_language_without_truncating_texts(
    labelled, bound
):
    bits = train_language_model(labelled, 2, **bound).code_lengths(
        pa.array([prose("new")])
    )[0]
    for actual, texts in zip(bits, TRAINING.values(), strict=True):
        assert pytest.approx(actual) in [
            code_length_bits(prose("new"), [text], 2) for text in texts
        ]


@pytest.mark.parametrize(
    "text", [TRAINING["north"][0], "", None], ids=["copy", "empty", "null"]
)
def test_duplicate_and_empty_texts_do_not_count_toward_sample_limit(
    spark, labelled, text
):
    skewed_df = labelled.unionByName(documents(spark, [(0, text, "north")] * 5_000))
    model = train_language_model(skewed_df, 2, max_texts=8)
    assert model.languages == list(TRAINING)
    expected = [
        code_length_bits(prose("new"), corpus, 2) for corpus in TRAINING.values()
    ]
    assert model.code_lengths(pa.array([prose("new")]))[0] == pytest.approx(expected)
