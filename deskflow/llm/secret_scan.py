"""Secret scanning: a broad regex finds candidates, and a random forest filters false positives.

Both training and scanning use only built-in DataFrame functions.
"""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from deskflow.llm.forest import RandomForest, train_forest
from deskflow.llm.sampling import bounded_sample
from deskflow.llm.workspace import workspace

CONTEXT_CHARS = 48
# Words common in placeholder values and code identifiers, regardless of the surrounding language.
_CODE_WORDS = (
    "access account api auth bar change client config data default dummy env example fake file foo "
    "get here insert key local manager name none null password placeholder private read redacted "
    "replace request sample secret service set string test todo token user value your"
)
# Word stems in a candidate's context or path that suggest a real credential or a false positive.
_SECRET_CUES = "auth|bearer|credential|key|passw|private|pwd|secret|token"
_HARMLESS_CUES = (
    "checksum|commit|digest|etag|example|hash|id\\b|md5|public|revision|sha|version"
)
_SECRET_PATHS = "conf|credential|deploy|\\.env|prod|secret|setting"
_HARMLESS_PATHS = "changelog|doc|example|fixture|lock|\\.md|mock|sample|test"

_KEY_CHAR = r"[\w+/-]"
_VALUE_CHAR = r"""[^\s"']"""
# These delimiters also terminate a value in query strings, connection strings and markup.
_FIELD_CHAR = r"""[^\s"'&;,<>]"""
_KEY = rf"{_KEY_CHAR}{{16,}}+={{0,2}}"
_NAME_END = rf"\w{{0,{CONTEXT_CHARS}}}"
_SECRET_NAME = rf"(?i:{_SECRET_CUES}){_NAME_END}"
# A long name is itself matched as a candidate, so it ends at \G (the end of the previous match).
_NAMED_PREFIX = rf"(?:\G(?<={_SECRET_NAME})|(?!{_KEY_CHAR}{{16}}){_KEY_CHAR}*?{_SECRET_NAME})\h++(?![=:])"
# Skip values containing a URL password or an assignment to a cue word; those match separately.
_NO_URL_CREDENTIALS = r"""(?![\w+.:-]*://[^\s"'/:]*+:[^\s"'/]+@)"""
_NESTED_ASSIGNMENT = (
    rf"(?i:{_SECRET_CUES}|{_HARMLESS_CUES}){_NAME_END}[=:]{_FIELD_CHAR}{{8}}"
)
# (prefix, candidate) pattern pairs, in order of precedence.
_CANDIDATE_PATTERNS = (
    # The password in the user info of a URL.
    (r"(?<=:)(?<=://[^\s/:]{0,255}:)", r"""[^\s"'/]+(?=@)"""),
    # A quoted value after an assignment or a secret's name.
    (
        rf"""(?:(?<=[=:])\h*+|{_NAMED_PREFIX})["']""",
        rf"""{_NO_URL_CREDENTIALS}{_VALUE_CHAR}{{8,}}+(?=["'])""",
    ),
    # A field value immediately after "=" or ":".
    (r"(?<=\w=)", rf"{_NO_URL_CREDENTIALS}{_FIELD_CHAR}{{8,}}+"),
    (
        r"(?<=[=:])(?!//)",
        rf"{_NO_URL_CREDENTIALS}(?!{_FIELD_CHAR}*?{_NESTED_ASSIGNMENT}){_FIELD_CHAR}{{8,}}+",
    ),
    # An unquoted value in YAML, INI or a command, including punctuation but not trailing delimiters.
    (
        rf"(?<=[=:])(?:\h++|(?<={_SECRET_NAME}.)(?!//))|{_NAMED_PREFIX}",
        rf"""{_KEY}(?=[.,;)\]}}]*+(?:[\s"']|</|$))"""
        rf"""|(?![\w+.:-]*://|{_VALUE_CHAR}*?{_NESTED_ASSIGNMENT}){_VALUE_CHAR}{{7,}}[^\s"',;]""",
    ),
    # Any long sequence of key characters.
    ("", _KEY),
)
_CANDIDATE = rf"(?:(?<!{_KEY_CHAR})|\G)(?:{'|'.join(f'({prefix})({value})' for prefix, value in _CANDIDATE_PATTERNS)})"
# Odd groups capture prefixes and even groups candidates; groups of unmatched alternatives are empty.
_MARKER_REPLACEMENT = "".join(
    "".join(f"${2 * n + k}" for n in range(len(_CANDIDATE_PATTERNS))) + "\0"
    for k in (1, 2)
)


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Extract candidate secrets and their surrounding context from ``(doc_id, text)`` rows.

    Returns ``doc_id``, ``path``, ``start`` (zero-based, in code points), ``candidate``, ``before``
    and ``after``. Each context spans ``CONTEXT_CHARS`` characters, may include other candidates,
    and is truncated at the text boundaries. Candidates from duplicate rows are returned once.
    """
    # Delimit candidates with NUL characters so that splitting yields alternating gaps and candidates.
    delimited = regexp_replace(
        replace("text", lit("\0"), lit(" ")), _CANDIDATE, _MARKER_REPLACEMENT
    )
    parts = col("parts")

    def build_finding(index: Column) -> Column:
        return struct(
            index.alias("place"),
            F.length(parts[index - 1]).alias("gap"),
            parts[index].alias("candidate"),
            right(parts[index - 1], lit(CONTEXT_CHARS)).alias("before"),
            left(parts[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    candidate_indices = F.filter(
        sequence(lit(0), size(parts) - 1), lambda i: i % 2 == 1
    )
    doc_keys = ["doc_id", "path", "text_hash"]
    doc_window = Window.partitionBy(doc_keys).orderBy("place")
    end = F.sum(col("gap") + F.length("candidate")).over(doc_window)
    # Candidates are never empty, so a frame of CONTEXT_CHARS rows always covers the context.
    width = lit(CONTEXT_CHARS)
    preceding = collect_list(right(concat("before", "candidate"), width))
    preceding = preceding.over(doc_window.rowsBetween(-CONTEXT_CHARS, -1))
    following = collect_list(left(concat("candidate", "after"), width))
    following = following.over(doc_window.rowsBetween(1, CONTEXT_CHARS))
    return (
        docs.select(
            "doc_id",
            path.cast("string").alias("path"),
            xxhash64("text").alias("text_hash"),
            split(delimited, "\0").alias("parts"),
        )
        .select(*doc_keys, inline(transform(candidate_indices, build_finding)))
        .distinct()
        .select(
            "doc_id",
            "path",
            (end - F.length("candidate")).alias("start"),
            "candidate",
            right(concat_ws("", preceding, "before"), width).alias("before"),
            left(concat_ws("", "after", following), width).alias("after"),
        )
    )


def _build_alternation(words: Iterable[str]) -> str:
    """Build a longest-match regex for ``words``, grouped by first letter to limit backtracking."""
    by_initial = itertools.groupby(sorted(words, reverse=True), lambda word: word[0])
    return "|".join(
        f"{first}(?:{'|'.join(word[1:] for word in group)})"
        for first, group in by_initial
    )


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build a finding's features as small integers, with ratios quantised to the range 0-20."""
    candidate = col("candidate")
    length = F.length("candidate")
    lowercased = lower(candidate)

    def scaled_ratio(count: Column) -> Column:
        return try_divide(20 * count.cast("long"), length)

    def coverage(text: Column, pattern: str) -> Column:
        return scaled_ratio(
            F.length(text) - F.length(regexp_replace(text, pattern, ""))
        )

    def matches(column: str, pattern: str) -> Column:
        return lower(column).rlike(pattern)

    run_count = regexp_count(candidate, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "length": least(length, lit(100)),
        "class_changes": scaled_ratio(run_count - 1),
        "vowel_changes": scaled_ratio(
            regexp_count(lowercased, lit("[aeiou]+|[^aeiou]+")) - 1
        ),
        "repeats": coverage(candidate, r"(.)(?=\1)"),
        "digits": coverage(candidate, "[0-9]+"),
        "separators": coverage(candidate, "[_/.-]+"),
        "dictionary_coverage": coverage(lowercased, _build_alternation(dictionary)),
        "secret_path": matches("path", _SECRET_PATHS),
        "harmless_path": matches("path", _HARMLESS_PATHS),
        "is_assigned": matches("before", r"[=:]\W{0,6}$"),
        "secret_name": matches("before", rf"(?:{_SECRET_CUES})\w*\W*$"),
        "harmless_name": matches("before", rf"(?:{_HARMLESS_CUES})\w*\W*$"),
        "secret_nearby": matches("before", _SECRET_CUES)
        | matches("after", _SECRET_CUES),
        "harmless_after": matches("after", rf"^\W*(?:\w+\W+)?(?:{_HARMLESS_CUES})"),
    }
    return {
        name: coalesce(value.cast("int"), lit(0)) for name, value in features.items()
    }


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: Sequence[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each ``(path, candidate, before, after)`` is a secret."""
        findings = findings.drop("probability")
        features = (
            value.alias(name)
            for name, value in _feature_columns(self.dictionary).items()
        )
        with_features = findings.select(struct("*").alias("finding"), *features)
        return with_features.select(
            "finding.*", self.forest.probability().alias("probability")
        )


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary_size: int = 500,
    seed: int = 0,
) -> SecretModel:
    """Train a model on ``find_candidates`` rows labelled with a boolean ``is_secret``.

    Uses a random sample of at most ``max_findings`` rows. The ``dictionary_size`` most frequent
    context words are added to the built-in dictionary. Rows with a null label or candidate are
    dropped, a null path or context is treated as empty, and duplicates are removed.
    """
    columns = ["path", "candidate", "before", "after", "is_secret"]
    findings = (
        findings.select(columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    with workspace(findings.sparkSession, "secret-model") as store:
        sample = bounded_sample(store(findings), max_findings, *columns)
        sample = sample.withColumn("example_id", xxhash64(*columns))
        parallelism = findings.sparkSession.sparkContext.defaultParallelism
        sample = store(sample.repartition(min(parallelism, 16)))
        context = lower(concat_ws(" ", "before", "after"))
        word = explode(regexp_extract_all(context, lit("[a-z]{3,}"), 0)).alias("word")
        word_counts = (
            sample.select(word).groupBy("word").count().orderBy(desc("count"), "word")
        )
        top_words = (row.word for row in word_counts.take(dictionary_size))
        dictionary = sorted({*_CODE_WORDS.split(), *top_words})
        features = _feature_columns(dictionary)
        examples = sample.withColumns(features)
        examples = examples.selectExpr("example_id", "is_secret AS label", *features)
        return SecretModel(
            train_forest(store(examples), list(features), seed=seed), dictionary
        )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: Column, threshold: float = 0.5
) -> DataFrame:
    """Scan the full text of each ``(doc_id, text)`` row and classify every candidate secret.

    Returns one row per candidate: ``doc_id``, ``path``, ``start`` and ``length`` in code points,
    ``sha256``, ``probability`` and ``is_secret`` (``probability >= threshold``). The raw value is
    omitted from the report. Null or empty text yields no candidates, a null id or path is reported
    as null, and duplicate rows are reported once. Other columns are ignored.
    """
    return model.score(find_candidates(docs, path)).select(
        "doc_id",
        "path",
        "start",
        F.length("candidate").alias("length"),
        sha2("candidate", 256).alias("sha256"),
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )
