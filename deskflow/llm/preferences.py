"""Preference pairs for training: one prompt, and a chosen and a rejected completion with masks."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from deskflow.llm.tokenizer import Tokenizer
from deskflow.llm.workspace import materialize

SIDES = ("chosen", "rejected")
_BATCH_ROWS = 128


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opener``, its role and a line break, then its text, ``closer`` and a line break.

    The two markers are special tokens with the tokenizer's first free ids, so the same characters
    inside a turn cannot pass for them. Loss falls on the text and closer of ``trained_role``.
    """

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        opener, closer, newline = map(lit, (self.opener, self.closer, "\n"))
        texts = transform(
            turns,
            lambda turn: concat(opener, turn.role, newline, turn.text, closer, newline),
        )
        return array_join(texts, "")

    def encode(
        self, turns: list[dict], tokenizer: Tokenizer, opener: int
    ) -> tuple[list, list]:
        """The token ids of the turns, and which of them are trained."""
        ids, mask = [], []
        for turn in turns:
            head = [opener, *tokenizer.encode(turn["role"] + "\n")]
            body = [*tokenizer.encode(turn["text"]), opener + 1]
            tail = tokenizer.encode("\n")
            ids += head + body + tail
            mask += [False] * len(head) + [turn["role"] == self.trained_role] * len(
                body
            )
            mask += [False] * len(tail)
        return ids, mask


def _paginate_turns(turns: DataFrame) -> DataFrame:
    """One row per pair and page, with each side's ``(role, text)`` in order."""

    def gathered(side: str) -> Column:
        own = collect_set(when(col("side") == side, struct("turn", "role", "text")))
        return transform(sort_array(own), lambda turn: turn.dropFields("turn")).alias(
            side
        )

    return turns.groupBy("pair_id", "page").agg(*map(gathered, SIDES))


def _common_prefix_length() -> Column:
    """How many turns both sides of a page begin with."""
    agrees = zip_with("chosen", "rejected", lambda one, other: one.eqNullSafe(other))
    return array_position(array_append(agrees, False), False).cast("int") - 1


def _completion(side: str, shared: Column) -> Column:
    return F.slice(side, shared + 1, size(side))


def _pair_status(
    differs: Column, chosen_trains: Column, rejected_trains: Column
) -> Column:
    status = when(~differs, "identical").when(chosen_trains & rejected_trains, "ok")
    return status.otherwise("one_sided")


def _find_divergence_pages(turns: DataFrame, role: str) -> DataFrame:
    """For the rare pairs of several pages, the first on which the sides differ, and the status."""
    pages = turns.groupBy("pair_id").agg(
        (F.min("page") < F.max("page")).alias("several")
    )
    long_pairs = turns.join(materialize(pages.filter("several")), "pair_id", "semi")
    differing_page = when(col("chosen") != col("rejected"), col("page"))
    fork_page = F.min(differing_page)

    def trains(side: str) -> Column:
        past_shared = array_contains(
            _completion(side, _common_prefix_length())["role"], role
        )
        last_page = F.max(when(array_contains(col(side)["role"], role), col("page")))
        return min_by(past_shared, differing_page) | (last_page > fork_page)

    status = _pair_status(fork_page.isNotNull(), *map(trains, SIDES)).alias("status")
    return materialize(
        _paginate_turns(long_pairs)
        .groupBy("pair_id")
        .agg(fork_page.alias("fork_page"), status)
    )


def _split_prompt(turns: DataFrame, role: str) -> DataFrame:
    """Move the turns that both sides begin with into ``prompt``, and add the pair's status."""
    shared = when(col("page") > col("fork_page"), 0).otherwise(_common_prefix_length())
    trains = (array_contains(col(side)["role"], role) for side in SIDES)
    of_only_page = _pair_status(col("chosen") != col("rejected"), *trains)
    return (
        _paginate_turns(turns)
        .join(_find_divergence_pages(turns, role), "pair_id", "left")
        .withColumn("n_prompt_turns", shared)
        .withColumns(
            {"prompt": F.slice("chosen", 1, col("n_prompt_turns"))}
            | {side: _completion(side, col("n_prompt_turns")) for side in SIDES}
        )
        .withColumn("status", coalesce("status", of_only_page))
    )


def format_preferences(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
) -> DataFrame:
    """Turn ``(pair_id, side, turn, role, text)`` rows into examples for preference training.

    ``side`` is ``chosen`` or ``rejected``. The longest run of turns with which both sides begin,
    equal in role and text, is rendered once as the ``prompt``. What follows on each side is its
    completion, with a mask that is true on the tokens to train.

    Returns ``pair_id``, ``page``, ``n_prompt_turns``, ``status``, the texts ``prompt``, ``chosen``
    and ``rejected``, their ``*_ids``, ``chosen_mask`` and ``rejected_mask``. ``status`` is ``ok``,
    ``identical``, or ``one_sided`` if a completion has no trained turn. A pair is one row, on page
    0, unless its turn numbers pass ``page_turns``. Then it comes in pages of that many numbers,
    each with the whole pair's status, which join up in order. So none is too long for a task.

    Rows without a pair id or a known side belong to no pair. A repeated row counts once. Turns
    sort by number, a null first, then by role and text. A null role is ``unknown`` and a null text
    is empty. Other columns are ignored.
    """
    turns = turns.filter(isnotnull("pair_id") & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        "turn",
        floor(greatest("turn", lit(0)) / page_turns).alias("page"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    opener = tokenizer.first_free_id
    ids = pa.list_(pa.int32())
    mask = pa.list_(pa.bool_())
    fields = {"prompt_ids": ids, "chosen_ids": ids, "chosen_mask": mask}
    fields |= {"rejected_ids": ids, "rejected_mask": mask}
    kinds = {ids: "array<int>", mask: "array<boolean>"}

    @arrow_udf(", ".join(f"{name} {kinds[kind]}" for name, kind in fields.items()))
    def encode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), _BATCH_ROWS):
                parts = (
                    column.slice(start, _BATCH_ROWS).to_pylist() for column in columns
                )
                coded = (
                    [template.encode(t, tokenizer, opener) for t in part]
                    for part in parts
                )
                rows = [
                    (prompt[0], *chosen, *rejected)
                    for prompt, chosen, rejected in zip(*coded)
                ]
                yield pa.array(rows, pa.struct(fields))

    tokens = encode("prompt", *SIDES)
    return _split_prompt(turns, template.trained_role).select(
        "pair_id",
        "page",
        "n_prompt_turns",
        "status",
        *(template.render(col(part)).alias(part) for part in ("prompt", *SIDES)),
        *(tokens[name].alias(name) for name in fields),
    )
