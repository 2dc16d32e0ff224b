"""Test the quality classifier on held-out labels, and shrinkage on sites with known true rates."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, regexp_count

from deskflow.llm import queries
from deskflow.llm.quality import (
    estimate_prior_strength,
    score_quality,
    parse_site,
    train_quality_classifier,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, create_dataframe, prose

LABELS_SCHEMA = "doc_id long, quality int"
URL_TEMPLATE = "https://WWW.{}.example/{}/{}?a=/b/"


def junk(seed):
    """Generate synthetic low-quality text."""
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark, [(n, prose(n) if n % 2 else junk(n)) for n in range(60)] + [(60, None)]
    )
    labels = [(n, n % 2) for n in range(61)] * 2 + [(None, 1), (1, None), (99, 0)]
    return train_quality_classifier(
        docs.union(docs), create_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = train_quality_classifier(docs, labels.filter(~queries.is_held_out()))
    scored = score_quality(docs, classifier, col("source"), col("lang"))
    for result, ground_truth in (
        (scored, labels.filter(queries.is_held_out())),
        (queries.document_quality(spark, sample_dir), labels),
    ):
        assert result.count() == docs.count()
        predictions = result.select("doc_id", "kept").join(ground_truth, "doc_id")
        assert (
            predictions.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.93
        )


def test_scores_pages_by_text_and_url(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    scored = queries.page_quality(spark, sample_dir).join(pages, "page_id")
    assert scored.filter("contains(url, concat(host, path))").count() == pages.count()
    is_low_quality = regexp_count("html", lit("!! |%%% | [|] ")) > 10
    assert scored.filter(col("kept") != is_low_quality).count() >= 0.9 * pages.count()


def test_recovers_prior_strength_of_simulated_sites(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 3_000)
    hosts = np.arange(len(sizes)) % 2
    means = np.where(hosts, 0.3, 0.7)
    successes = rng.binomial(sizes, rng.beta(8 * means, 8 * (1 - means))).astype(float)
    schema = "host long, n long, total double, squares double"
    groups = create_dataframe(spark, zip(hosts, sizes, successes, successes), schema)
    assert estimate_prior_strength(groups, ["host"]) == pytest.approx(8, rel=0.15)


def test_shrinkage_keeps_only_sparse_sites_near_parent_prior(awkward, classifier):
    rng = Random(1)
    sites = [(f"h{n}", f"p{m}", 8, rng.random()) for n in range(20) for m in range(2)]
    sites += [("big", "blog", 200, 1), ("big", "spam", 100, 0), ("big", "new", 2, 0)]
    sites += [("farm", "all", 150, 0), ("farm", "more", 50, 0), ("lone", "page", 1, 0)]
    pages = [
        (host, path, rate) for host, path, count, rate in sites for _ in range(count)
    ]
    rows = [
        (
            n,
            (prose if rng.random() < rate else junk)(n),
            URL_TEMPLATE.format(host, path, n),
        )
        for n, (host, path, rate) in enumerate(pages)
    ]
    docs = create_dataframe(awkward, rows, "doc_id long, text string, url string")
    scored = score_quality(docs, classifier, *parse_site("url")).collect()
    by_site = {(row.host.removesuffix(".example"), row.path): row for row in scored}
    global_mean = np.mean([row.text_score for row in scored])

    assert by_site["lone", "/page"].path_prior == pytest.approx(global_mean, abs=0.01)
    assert (
        by_site["farm", "/all"].host_prior < 0.1
        and by_site["big", "/blog"].path_prior > 0.9
    )
    sparse_site = by_site["big", "/new"]
    assert (
        by_site["big", "/spam"].path_prior
        < 0.1
        < sparse_site.path_prior
        < sparse_site.host_prior
    )
    for row in scored:
        odds = (
            row.text_score
            / (1 - row.text_score)
            * row.path_prior
            / (1 - row.path_prior)
        )
        assert row.quality == pytest.approx(odds / (1 + odds)) and row.kept == (
            odds >= 1
        )


def test_handles_edge_case_rows(spark, classifier):
    rows = [
        (1, None, "p", "h"),
        (2, " \n", "p", "h"),
        (None, prose(0), None, "h"),
        (3, junk(3)),
    ]
    rows += [(4, prose(4, 200_000), "p", None)] * 2
    scored = score_quality(
        documents(spark, rows), classifier, col("source"), col("lang")
    )
    assert_rows(
        scored.selectExpr("doc_id", "text_score IS NULL AND quality = 0", "kept"),
        [(1, True, False), (2, True, False), (None, False, True), (3, False, False)]
        + [(4, False, True)] * 2,
    )
    assert scored.filter(
        "path IS NULL AND abs(path_prior - host_prior) > 1e-9"
    ).isEmpty()


def test_returns_neutral_scores_without_labels_and_no_rows_for_empty_input(spark):
    docs = documents(spark, [(1, prose(1)), (2, junk(2))])
    site_cols = (col("source"), col("lang"))
    untrained_model = train_quality_classifier(
        docs, create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert_rows(
        score_quality(docs, untrained_model, *site_cols).select("quality", "kept"),
        [(0.5, True)] * 2,
    )
    assert score_quality(documents(spark, []), untrained_model, *site_cols).isEmpty()
