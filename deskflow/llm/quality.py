"""Document quality scoring with a text classifier and hierarchical empirical Bayes site priors.

The classifier produces a likelihood ratio for each text, which is combined with a prior estimated
from other documents on the same site. The host mean is shrunk toward the corpus mean, and the path
mean toward the host mean. The shrinkage strength at each level is estimated from the corpus.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    lower,
    regexp_replace,
    regexp_substr,
    rlike,
    try_parse_url,
    when,
)

from deskflow.llm.arrays import limit_arrow_batch_size, chunk_texts
from deskflow.llm.sampling import bounded_sample
from deskflow.llm.words import Words, to_utf8_buffer
from deskflow.llm.workspace import Store, materialize, workspace

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_KINDS = (
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    " ",
    r"\n",
    r"[\x80-\xff]",
    r"[\x00-\x08\x0e-\x1f\x7f]",
    "[!-/:-@[-`{-~]",
    *map(re.escape, string.punctuation),
)
_FEATURES = len(_BYTE_KINDS) + 3
# Prior strength for a level whose between-group variance is explained by sampling noise alone.
_FULL_POOLING_STRENGTH = 1e15


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute sqrt byte-class frequencies, repetition rate, log word count and log bytes per word."""
    data, offsets = to_utf8_buffer(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_classes = (
        list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
        for pattern in _BYTE_KINDS
    )
    sizes = np.maximum(np.diff(offsets), 1)
    words = Words.of(texts)
    sqrt_freqs = [
        np.sqrt(histograms[:, byte_class].sum(axis=1) / sizes)
        for byte_class in byte_classes
    ]
    distinct_ratio = np.maximum(np.diff(words.shingle_sets(3)[1]), 1) / np.maximum(
        words.counts - 2, 1
    )
    log_lengths = (
        np.log1p(words.counts) / 10,
        np.log(sizes / np.maximum(words.counts, 1)) / 10,
    )
    return np.column_stack([*sqrt_freqs, 1 - distinct_ratio, *log_lengths])


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on surface text features, with the log-odds of its training labels."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of good to poor quality, or null for null or blank text."""

        @arrow_udf("double")
        def linear_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in chunk_texts(texts):
                    yield pa.array(
                        (_extract_features(texts[chunk]) * self.weights).sum(axis=1)
                    )

        log_ratio = linear_score(text) + (self.intercept - self.prior_log_odds)
        return when(rlike(text, lit(r"\S")), log_ratio)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, penalty: float = 0.1
) -> QualityClassifier:
    """Fit the classifier to a random sample of at most ``max_labels`` labelled documents.

    ``labels`` holds ``(doc_id, quality)`` with 1 for good and 0 for poor. Nulls are ignored, and
    multiple labels for a document are averaged. With no labels, every text's evidence is 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    doc_labels = bounded_sample(doc_labels, max_labels, "doc_id")

    @arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(list(_extract_features(texts[chunk])))
                for chunk in chunk_texts(texts)
            )

    texts = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .filter(col("text").rlike(r"\S"))
    )
    sample = texts.join(broadcast(doc_labels), "doc_id").withColumn(
        "features", featurize("text")
    )
    sample = sample.groupBy("doc_id", "label").agg(F.min("features").alias("features"))
    sample = sample.toArrow().sort_by("doc_id")
    targets = sample["label"].to_numpy()
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    prior = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    means = features.sum(axis=0) / max(len(features), 1)
    features = np.column_stack([features - means, np.ones(len(features))])
    *weights, bias = _fit_logistic(features, targets, prior, penalty)
    return QualityClassifier(
        np.array(weights), float(prior + bias - means @ weights), prior
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, offset: float, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights + offset
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty / 2 * weights @ weights

    weights, step = np.zeros(features.shape[1]), np.ones(features.shape[1])
    while np.abs(step).max() > 1e-6:
        probs = np.exp(-np.logaddexp(0, -(features @ weights + offset)))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host, without ``www.``, and the top-level directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_substr(try_parse_url(url, lit("PATH")), lit("^/[^/]+(?=/)"))


def estimate_prior_strength(group_stats: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the parent mean's pseudo-count as the ratio of within- to between-group variance.

    Both variances come from a one-way ANOVA on the groups' ``n``, ``total`` and ``squares``.
    """
    by_parent = group_stats.groupBy(*parent_keys).agg(
        expr("sum(squares - total * total / n) AS within"),
        expr("sum(n - 1) AS within_freedom"),
        expr("sum(total * total / n) - sum(total) * sum(total) / sum(n) AS between"),
        expr("count(*) - 1 AS between_freedom"),
        expr("sum(n) - sum(pow(n, 2)) / sum(n) AS exposure"),
    )
    sums = by_parent.select(
        [F.sum(name).alias(name) for name in by_parent.columns[len(parent_keys) :]]
    )
    sums = sums.first()
    if not sums.within_freedom or not sums.between_freedom:
        return _FULL_POOLING_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.exposure
    return (
        min(max(within_var / between_var, 1.0), _FULL_POOLING_STRENGTH)
        if between_var > 0
        else _FULL_POOLING_STRENGTH
    )


def _with_site_priors(scored: DataFrame, base_rate: float, store: Store) -> DataFrame:
    """Add leave-one-out posterior means of ``text_score`` for each row's host and path."""
    score = col("text_score")
    moments = {
        "n": count(score),
        "total": F.sum(score),
        "squares": F.sum(score * score),
    }
    path_stats = scored.filter("text_score IS NOT NULL").groupBy("host", "path")
    path_stats = store(
        path_stats.agg(*(moment.alias(name) for name, moment in moments.items()))
    )
    host_stats = store(
        path_stats.groupBy("host").agg(*(F.sum(name).alias(name) for name in moments))
    )
    total, n = host_stats.selectExpr("sum(total)", "sum(n)").first()
    prior = lit(((total or 0) + base_rate) / ((n or 0) + 1))
    for keys, group_stats in ((["host"], host_stats), (["host", "path"], path_stats)):
        strength = estimate_prior_strength(group_stats.dropna(subset=keys), keys[:-1])
        loo_count = coalesce(col("n") - isnotnull("text_score").cast("int"), lit(0))
        loo_total = coalesce(col("total") - coalesce("text_score", lit(0)), lit(0))
        posterior = (strength * prior + loo_total) / (strength + loo_count)
        scored = scored.join(group_stats, keys, "left").withColumn(
            f"{keys[-1]}_prior", posterior
        )
        scored = scored.drop(*moments)
        prior = col(f"{keys[-1]}_prior")
    return scored


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each ``(doc_id, text)`` row is good, given its text and site.

    Returns one row per input row: ``doc_id``, ``host``, ``path``, ``text_score`` (classifier only),
    ``host_prior``, ``path_prior``, ``quality`` and ``kept`` (``quality >= threshold``). A null host
    falls back to the corpus prior, and a null path to the host prior. Null or blank text has a null
    ``text_score``, is excluded from the site priors, and gets quality 0. Rows with null or
    duplicate ids are included. Other columns are ignored.
    """
    with workspace(docs.sparkSession, "quality") as store:
        evidence = classifier.evidence("text").alias("evidence")
        site_columns = host.alias("host"), path.alias("path")
        scored = store(
            limit_arrow_batch_size(docs).select("doc_id", *site_columns, evidence)
        )
        text_score = _sigmoid(col("evidence") + classifier.prior_log_odds)
        base_rate = 1 / (1 + math.exp(-classifier.prior_log_odds))
        scored = _with_site_priors(
            scored.withColumn("text_score", text_score), base_rate, store
        )
        prior = least(greatest("path_prior", lit(1e-9)), lit(1 - 1e-9))
        quality = coalesce(
            _sigmoid(col("evidence") + ln(prior / (1 - prior))), lit(0.0)
        )
        columns = ("doc_id", "host", "path", "text_score", "host_prior", "path_prior")
        return materialize(
            scored.select(
                *columns, quality.alias("quality"), (quality >= threshold).alias("kept")
            )
        )
