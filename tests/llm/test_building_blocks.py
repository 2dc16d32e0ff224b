"""Tests for word tokenization, connected components, running totals and the workspace."""

import itertools
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor

from deskflow.llm import workspace
from deskflow.llm.arrays import rebatch_by_key
from deskflow.llm.clusters import component_ids, union_components
from deskflow.llm.prefix_sums import with_running_total
from deskflow.llm.sampling import bounded_sample, hash_uniform
from deskflow.llm.set_overlap import intersection_sizes
from deskflow.llm.words import NOT_SPACE_OR_PUNCTUATION, Words
from tests.compare import assert_rows
from tests.llm.corpus import (
    connected_components,
    mutate_text,
    prose,
    get_shingles,
    tokenize,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "b",
    "\0",
    "longer-than-8",
    "12345678",
    " ",
    "\t",
    "\n",
    "\xa0",
    ",",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingle_overlaps_match_reference(texts, width):
    column = pa.array(["left out", *texts], pa.string())[1:]
    expected_words = [
        word
        for text in texts
        for word in tokenize(text, f"{NOT_SPACE_OR_PUNCTUATION}+")
    ]
    assert (
        Words.of(column, NOT_SPACE_OR_PUNCTUATION).strings().to_pylist()
        == expected_words
    )
    assert_overlaps(column, width)


def assert_overlaps(column, width):
    shingles, offsets = Words.of(column).shingle_sets(width)
    expected_sets = [get_shingles(text, width) for text in column.to_pylist()]
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    overlaps = intersection_sizes(shingles, offsets)
    for a, b in itertools.combinations(range(len(expected_sets)), 2):
        assert overlaps[a, b] == len(expected_sets[a] & expected_sets[b])


def test_overlaps_sum_rare_shingles_and_multiple_frequent_shingle_matrices():
    rng, original = Random(0), prose(0, 1_500)
    variants = [mutate_text(original, 20, rng) for _ in range(60)]
    assert_overlaps(
        pa.array([mutate_text(rng.choice(variants), 5, rng) for _ in range(210)]), 2
    )


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    columns = (pa.array(keys, "int64") for keys in ([1, 2], [], [2], [2, 3]))
    batches = [pa.record_batch({"key": column}) for column in columns]
    assert [b["key"].to_pylist() for b in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_component_id_is_min_node_for_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = list(itertools.pairwise(range(40))) + [(n, 99) for n in range(50, 99)]
    edges += itertools.pairwise(rng.sample(range(100, 140), 40))
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = connected_components(range(300), edges)
    assert union_components(np.arange(300), *np.array(edges).T).tolist() == list(
        expected.values()
    )

    edges_df = spark.createDataFrame(
        [sorted(edge)[::-1] for edge in edges], "node long, peer long"
    )
    with workspace.workspace(spark, "trial") as store:
        actual_df = component_ids(store(edges_df), store)
        assert_rows(
            actual_df, [(node, root) for node, root in expected.items() if root < node]
        )


def test_running_total_spans_buckets_and_includes_ties_and_null_groups(spark):
    rows = [(group, n // 2, n) for group in ("a", None) for n in range(30)]
    df = spark.createDataFrame(rows, "name string, place int, amount long")
    bucket = floor(df.place / 4)
    totals_df = with_running_total(df, df.name, bucket, ["place"], df.amount)
    assert_rows(totals_df, [(*row, sum(range(2 * row[1] + 2))) for row in rows])


@pytest.mark.parametrize("count", [0, 3, 5_000])
def test_bounded_sample_selects_rows_with_lowest_hashes(spark, count):
    df = spark.range(count)
    assert_rows(bounded_sample(df, 20, "id"), df.orderBy(hash_uniform("id")).limit(20))


def test_workspace_cleans_up_only_its_own_tables_on_error(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with pytest.raises(InterruptedError), workspace.workspace(spark, "doomed") as store:
        result_df = workspace.materialize(store(spark.range(2)))
        assert any(name.startswith("doomed") for name in os.listdir(checkpoint_dir))
        raise InterruptedError
    assert not any(name.startswith("doomed") for name in os.listdir(checkpoint_dir))
    assert_rows(result_df, [(0,), (1,)])


def test_skips_broadcast_when_id_count_exceeds_threshold(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_IDS", 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert (
        workspace.broadcast_if_small(small_df) is not small_df
        and workspace.broadcast_if_small(large_df) is large_df
    )
