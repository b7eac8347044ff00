"""A Bloom filter on join keys that prunes unmatched rows before a shuffle.

Spark only injects its runtime Bloom filter when there is a selective predicate, and never exposes the rejected rows.
This filter is a small table that is broadcast-joined where the rows are scanned. Each key sets a few bits in a single
64-bit word, so a membership test takes one lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import stored

_BITS_SET_PER_KEY = 5
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 5 * _WORDS_PER_BLOCK
# The 64-bit words plus array and row header overhead.
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK + 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on integer keys with a false positive rate of about 1%. Null keys never match."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_bytes: int = 64 << 20) -> BloomFilter:
        """Build a filter from the ``key`` column of ``df``, which is scanned more than once and should be checkpointed.

        The size is capped at ``max_bytes``, by default enough for 28 million keys. Beyond that the false positive rate
        rises, and the downstream exact join shuffles more rows.
        """
        n_keys = df.agg(F.approx_count_distinct(key)).first()[0]
        n_blocks = max(
            min(math.ceil(n_keys / _KEYS_PER_BLOCK), max_bytes // _BYTES_PER_BLOCK), 1
        )
        bit_locations = df.select(*_place(df[key], n_blocks)).toDF(
            "block", "word", "mask"
        )
        words = F.array(
            *(
                F.expr(f"bit_or(IF(word = {word}, mask, 0))")
                for word in range(_WORDS_PER_BLOCK)
            )
        )
        return cls(
            stored(bit_locations.groupBy("block").agg(words.alias("words"))), n_blocks
        )

    def admitted(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return self._joined(df, key, "semi")

    def refused(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter, the complement of ``admitted``."""
        return self._joined(df, key, "anti")

    def _joined(self, df: DataFrame, key: str, how: str) -> DataFrame:
        block, word, mask = _place(df[key], self.n_blocks)
        all_set = F.get(self.blocks["words"], word).bitwiseAND(mask) == mask
        return df.join(
            F.broadcast(self.blocks),
            [df[key].isNotNull(), block == self.blocks["block"], all_set],
            how,
        )


def _place(key: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Hash a key to its block index, its word index within the block, and its bitmask within the word."""
    block_hash, bit_hash = (
        F.xxhash64(key.cast("long"), F.lit(seed)) for seed in range(2)
    )
    word, *bits = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_KEY + 1)
    )
    flags = (F.call_function("shiftleft", F.expr("1L"), bit) for bit in bits)
    mask = reduce(lambda acc, flag: acc.bitwiseOR(flag), flags)
    return F.pmod(block_hash, F.lit(n_blocks)), word % _WORDS_PER_BLOCK, mask
