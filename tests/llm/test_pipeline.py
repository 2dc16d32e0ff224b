"""Test each pipeline stage on synthetic documents with known outcomes."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import arrow_table
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import documents, mutate_text, prose

BENCHMARK_ITEM = prose("benchmark item", 20)
CLEAN_DOCS = [
    (n, prose(n, 200, lang), lang, "books" if n < 10 else "web")
    for n, lang in enumerate(["north", "south"] * 35)
]
EDGE_CASE_DOCS = [(None, prose("no id", 200), None, "web")]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [(100, None), (101, ""), (102, "1234 5678", None, "web")],
    "near_dedup": [
        CLEAN_DOCS[0],
        (103, CLEAN_DOCS[2][1]),
        (104, mutate_text(CLEAN_DOCS[4][1], 2, Random(0))),
    ],
    "decontamination": [
        (105, f"{prose(105, 100)} {BENCHMARK_ITEM.upper()}.", "north", "web")
    ],
}


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    items = arrow_table(
        [{"item_id": 1, "text": BENCHMARK_ITEM}], "item_id long, text string"
    )
    pq.write_table(items, f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline once and return each stage's output, keyed by stage name."""
    rows = (
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + [row for dropped in DROPPED_DOCS_BY_STAGE.values() for row in dropped]
    )
    inputs = []

    def capture_input(stage):
        return lambda session, docs, data_dir: inputs.append(docs) or stage(
            session, docs, data_dir
        )

    stages = {name: capture_input(stage) for name, stage in corpus_pipeline.STAGES}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages.items())
        data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
        result = corpus_pipeline.run(spark, data_dir)
    return dict(zip(stages, [*inputs[1:], result]))


def test_each_filter_drops_only_expected_documents(spark, results):
    for next_index, name in enumerate(DROPPED_DOCS_BY_STAGE, 1):
        dropped_later = [
            row
            for stage in list(DROPPED_DOCS_BY_STAGE)[next_index:]
            for row in DROPPED_DOCS_BY_STAGE[stage]
        ]
        assert_rows(
            results[name], documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS + dropped_later)
        )


def test_applies_source_mix_and_shards_all_rows(results):
    mixed = results["mixing"]
    sharded = results["sharding"]
    assert mixed.columns == results["language_id"].columns
    assert_rows(mixed.groupBy("source").count(), [("books", 30), ("web", 41)])
    assert_rows(sharded.drop("shard", "slot"), mixed.drop("shard", "slot"))
    assert len(set(to_tuples(sharded.select("shard", "slot")))) == 71


def test_assigns_documents_with_shared_passage_to_same_shard(spark):
    texts = [
        f"{prose(n)}\n{prose(f'passage {n // 2}', 15)}\nThe end" for n in range(80)
    ]
    texts += [f"{prose(n)}\nThe end" for n in range(80, 800)]
    sharded = corpus_pipeline.assign_shards(
        spark, documents(spark, enumerate(texts)), ""
    )
    shards = dict(sharded.select("doc_id", "shard").collect())
    assert len(shards) == 800
    assert sum(shards[n] == shards[n + 1] for n in range(0, 80, 2)) == 40


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
