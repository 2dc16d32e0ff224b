"""Bloom filter for pre-filtering a large table before a join, so only possible matches are shuffled.

The join keys may be too many to broadcast, but a Bloom filter of them has a bounded size: each key
sets a few bits in one of a fixed number of slots, and a row passes if all of its bits are set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from deskflow.runtime import checkpoint_dataframe

# At most 16 MiB of integers. False positives increase as slots fill; there are no false negatives.
SLOTS = 1 << 20
# Offsets of the 6-bit fields in a key's hash, each of which selects one of a slot's 64 bits.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def _slot_and_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    masks = (call_function("shiftleft", one, position) for position in bit_positions)
    return pmod(key_hash, lit(SLOTS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on ``keys`` that rules out non-matching rows without a shuffle.

    Matching is null-safe. The keys must have the same types on both sides, or their hashes differ.
    """

    keys: Sequence[str]
    slots: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Eagerly build a filter from the keys of ``df``."""
        slot, bits = _slot_and_bits(keys)
        slots = df.groupBy(slot.alias("_slot")).agg(bit_or(bits).alias("_bits"))
        return cls(keys, checkpoint_dataframe(slots))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, plus false positives that an exact join must remove."""
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        slot, bits = _slot_and_bits(self.keys)
        might_match = (slot == col("_slot")) & (
            bits.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return df.join(broadcast(self.slots), might_match, how)
