"""Column expressions for file names and paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    forall,
    greatest,
    length,
    lit,
    regexp_extract,
    size,
    split,
    substr,
    substring_index,
    when,
)

_GLOB_TOKEN = re.compile(r"\[(!?)([^\]]+)\]|.", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": "."}


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def resolve_path(path: Column | str) -> Column:
    """Normalize ``.``, ``..`` and repeated inner slashes in ``path`` without filesystem access."""
    root = regexp_extract(path, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/+", 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        keep_parent_ref = (root == "") & forall(acc, lambda name: name == "..")
        parent_segments = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment.isin("", "."), acc)
            .when((segment == "..") & ~keep_parent_ref, parent_segments)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(path, length(root) + 1), "/")
    normalized = aggregate(segments, array().cast("array<string>"), apply_segment)
    return concat(root, array_join(normalized, "/"))


def matches_glob(name: Column, *patterns: str) -> Column:
    """Return whether ``name`` fully matches any glob pattern (``*``, ``?`` and ``[...]``)."""

    def token_to_regex(token: re.Match) -> str:
        negated, char_class = token.groups()
        if char_class:
            return (
                "["
                + "^" * len(negated)
                + re.escape(char_class).replace(r"\-", "-")
                + "]"
            )
        return _WILDCARDS.get(token[0]) or re.escape(token[0])

    alternatives = "|".join(
        _GLOB_TOKEN.sub(token_to_regex, pattern) for pattern in patterns
    )
    return name.rlike(rf"(?s)\A(?:{alternatives})\z")
