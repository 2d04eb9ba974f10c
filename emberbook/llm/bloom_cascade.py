"""Exact set membership as a column expression, using a Bloom filter cascade.

Follows Larisch et al., "CRLite" (2017): the first filter encodes the member keys, the second its
false positives, the third the members that pass the second, and so on until a filter has no false
positives. Lookups are exact for every key that the cascade was built against.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from emberbook.functions.columns import collection_literal
from emberbook.workspace import materialize

# Caps the false positive rate of each level at 1 / 2 ** MIN_PROBES.
MIN_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``salt`` makes its false positives independent of the other levels."""

    salt: int
    probes: int
    words: Sequence[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, probes: int, salt: int
    ) -> BloomFilter:
        """Build a filter from ``num_keys`` keys. Only the bit array is collected to the driver."""
        words = [0] * math.ceil(num_keys * probes / math.log(2) / 64)
        empty_filter = cls(salt, probes, words)
        bits = array(
            *(empty_filter._bit(col("key"), lit(probe)) for probe in range(probes))
        )
        words_df = (
            keys_df.select(explode(bits).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        )
        for index, word in words_df.collect():
            words[index] = word
        return cls(salt, probes, words)

    def might_contain(self, key: Column) -> Column:
        words = collection_literal(self.words, "array<bigint>")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            word = words[shiftright(bit, 6).cast("int")]
            return bit_get(word, bit.bitwiseAND(63).cast("int")) == 1

        return forall(lit(list(range(self.probes))), is_set)

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.salt), probe, key), lit(64 * len(self.words)))


@dataclass(frozen=True)
class BloomCascade:
    """A filter cascade whose size is linear in members and only logarithmic in non-members."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade that separates the keys in ``members_df`` from the rest of the universe.

        Both inputs need a ``key`` column; duplicates are allowed and nulls are ignored.
        ``universe_df`` is scanned once, and only its keys that pass the first filter are shuffled.
        ``universe_size`` tunes that filter; an inaccurate estimate only makes the cascade larger.
        """
        has_key = col("key").isNotNull()
        include_df = materialize(members_df.where(has_key).select("key").distinct())
        exclude_df = universe_df.where(has_key).select("key")
        exclude_count = universe_size
        levels = []
        while include_count := include_df.count():
            probes = max(
                MIN_PROBES, math.ceil(math.log2(max(1, exclude_count) / include_count))
            )
            levels.append(
                BloomFilter.of(include_df, include_count, probes, salt=len(levels))
            )
            false_positives_df = exclude_df.where(levels[-1].might_contain(col("key")))
            if len(levels) == 1:
                false_positives_df = _exclude_keys(false_positives_df, include_df)
            include_df, exclude_df, exclude_count = (
                materialize(false_positives_df),
                include_df,
                include_count,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership: true if the first level that rejects the key encodes non-members."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.might_contain(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _exclude_keys(keys_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return distinct keys not in ``members_df``. Hot keys are aggregated before the shuffle."""
    flagged_df = keys_df.selectExpr("key", "false AS listed").union(
        members_df.selectExpr("key", "true")
    )
    membership_df = flagged_df.groupBy("key").agg(F.max("listed").alias("listed"))
    return membership_df.where("NOT listed").select("key")
