"""Synthetic test documents and naive reference implementations of the text operators."""

import itertools
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": "th sk ing er und ack ow by".split(),
    "south": "la mi ño so ía ca re tu".split(),
    "east": "ко да ни ст ва ль ро жи".split(),
}
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "anchor block bucket candidate component_id copies count draw end evidence fingerprint host "
    "kept key length n n_shingles node page parts path peer phrase place probability quality row "
    "rows running_total score segment shard size slot start target term tile total vector verdict "
    "weight words"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, words: int = 60, lang: str = "north") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = Random(f"{seed} {lang}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(words)
    )
    return " ".join(map("".join, syllables))


def mutate_text(text: str, num_replacements: int, rng: Random) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding any missing ``CONFLICTING_COLUMNS``."""
    columns = arrow_table([], schema_ddl).column_names
    df = spark.createDataFrame(
        arrow_table([dict(zip(columns, row)) for row in rows], schema_ddl)
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` rows, optionally followed by a language and a source."""
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_rows(texts: Mapping[int, str | None], width: int) -> list[tuple]:
    """Cluster near-duplicates by brute force, linking pairs with Jaccard similarity of at least 0.8."""
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in connected_components(shingles, edges).items()
    ]
