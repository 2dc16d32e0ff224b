"""Test source targets against iterative redistribution, and sampling against expected rates."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, get, lit, when

from deskflow.llm import queries
from deskflow.llm.mixing import apply_mix, plan_mix, prose_ratio, with_source_targets
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import documents, tokenize


def compute_capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, itertools.cycle(queries.SOURCE_WEIGHTS))), {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            n: 3.0 * sizes[n] for n in weights if scale * weights[n] > 3 * sizes[n]
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {
        "Z": 10,
        "a": 9_000,
        "b": 0,
        "c": 1_500,
        "\U0001f600": 700,
        "～": 5_000,
        None: 90,
    }
    sources = spark.createDataFrame(sizes.items(), "source string, source_size long")
    expected = [
        (name, sizes[name], target)
        for name, target in compute_capped_targets(sizes).items()
    ]
    assert_rows(with_source_targets(sources, queries.SOURCE_WEIGHTS, 1.0, 3), expected)


def test_each_source_contributes_full_epochs_and_approximates_target(spark, sample_dir):
    docs = plain.table(sample_dir, "documents")
    sizes, by_source = Counter(), defaultdict(list)
    for doc in docs:
        sizes[doc["source"]] += len(tokenize(doc["text"]))
    plan = queries.source_mix(spark, sample_dir)
    targets = compute_capped_targets(sizes)
    assert_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        [
            (
                d["doc_id"],
                len(tokenize(d["text"])),
                sizes[d["source"]],
                targets[d["source"]],
            )
            for d in docs
        ],
    )
    for row in plan.collect():
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        epochs = targets[source] // sizes[source]
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(r.taken for r in rows) - targets[source])
            <= max(r.size for r in rows) / 2
        )


def test_sampling_is_quality_weighted_and_independent_of_row_order(awkward):
    docs = documents(awkward, [(n, "word", None, "web") for n in range(20_000)])
    quality = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    plan, repartitioned_plan = (
        plan_mix(df, [1], quality, 0.25) for df in (docs, docs.repartition(5))
    )
    assert_rows(repartitioned_plan, plan)
    sampled = dict(plan.groupBy(col("doc_id") % 2).sum("taken").collect())
    assert sampled[0] + sampled[1] == 5_000
    rates = [-math.log(1 - sampled[parity] / 10_000) for parity in (0, 1)]
    assert rates[0] / rates[1] == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, "word " * 200_000, None, "unwanted"), (1, 200_000, 0)),
        ((2, None, None, "empty"), (2, 0, 0)),
        ((3, "", None, None), (3, 0, 2)),
        ((None, "a\xa0b c", None, None), (None, 2, 2)),
        *[((4, "twice", None, "small"), (4, 1, 2))] * 2,
    ]
    rows, expected = zip(*cases)
    docs = documents(spark, rows)
    quality = get(lit([math.nan, -1.0, math.inf, 0.0]), col("doc_id").cast("int") - 1)
    plan = plan_mix(docs, {"empty": 9, None: 1, "small": 1}, quality, max_epochs=2)
    assert_rows(plan.select("doc_id", "size", "copies"), expected)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert_rows(mixed.select("doc_id"), zip([3, 3, None, None, 4, 4, 4, 4]))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, [1], prose_ratio("text"))).isEmpty()
    with pytest.raises(ValueError, match="none below zero"):
        plan_mix(docs, [1, -1], lit(1))
