"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from random import Random

import pytest

from deskflow.llm import queries
from deskflow.llm.chosen_path import ChosenPaths, sketch_documents
from deskflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from deskflow.llm.workspace import workspace
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import documents, mutate_text, near_duplicate_rows, prose


def test_query_matches_all_pairs_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in plain.table(sample_dir, "documents")}
    assert_rows(
        queries.near_duplicate_groups(spark, sample_dir), near_duplicate_rows(texts, 2)
    )


def test_finds_all_matches_with_deep_trees_dense_nodes_and_many_tiles(awkward):
    rng = Random(3)
    template = prose("template", 80)
    chain = [prose("chain", 100)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], 4, rng))
    cluster = [
        mutate_text(prose("crowd", 100), rng.randrange(8), rng) for _ in range(150)
    ]
    templated = [f"{template} {prose(n, 25)}" for n in range(100)]
    variants = [mutate_text(text, 3, rng) for text in templated[:20] + cluster[:40]]
    texts = chain + cluster + templated + variants + [prose("copied")] * 150
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = near_duplicates(
        documents(awkward, texts.items()), 2, ChosenPaths(leaf_size=40), 12_000
    )
    assert_rows(actual, near_duplicate_rows(texts, 2))


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    word_ranges = (range(0, 45), range(5, 50))
    rows = [
        (n, " ".join(f"{n // 2}-{word}" for word in word_ranges[n % 2]))
        for n in range(4_000)
    ]
    search = ChosenPaths(recall=recall)
    with workspace(spark, "trial") as store:
        sketches = store(sketch_documents(documents(spark, rows), width=1, seed=0))
        pair_count = (
            search.candidate_groups(sketches, store)
            .filter("doc_id = anchor + 1")
            .count()
        )
    assert recall <= pair_count / 2_000 and (search.trees > 1 or pair_count < 1_800)


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 200_000)
    base = "a b c d e f g h"
    cases = [
        ((1, None), (1, 0, 1, True)),
        ((2, None), (2, 0, 2, True)),
        ((3, " \n"), (3, 0, 3, True)),
        ((4, "Two\twords"), (4, 1, 4, True)),
        ((5, " two WORDS "), (5, 1, 4, False)),
        ((6, "two\xa0words"), (6, 1, 6, True)),
        ((7, base), (7, 4, 7, True)),
        ((7, base), (7, 4, 7, True)),
        ((8, f"{base} i"), (8, 5, 7, False)),
        ((9, f"z y {base}"), (9, 6, 9, True)),
        ((None, base), (None, 4, None, True)),
        ((10, long_text), (10, 199_996, 10, True)),
        ((11, f"{long_text} end"), (11, 199_997, 10, False)),
    ]
    rows, expected = zip(*cases)
    docs = documents(spark, rows)
    groups = near_duplicates(docs)
    assert_rows(groups, expected)
    deduplicated = drop_near_duplicates(docs, groups)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), zip([1, 2, 3, 4, 6, 7, 9, None, 10]))


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        ChosenPaths(recall=1)
