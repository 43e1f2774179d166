"""Bloom filter pre-filtering, so that only candidate rows are shuffled."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillhouse.operators.sequences import find_hot_keys
from tillhouse.session import limit, materialize, materialize_with_count

# Bytes per 64-bit Bloom filter word in a broadcast hash table, and the keys per word at which the filter saturates.
WORD_BYTES, KEYS_PER_WORD = 48, 16


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter that finds the rows that may match a set of keys, without a shuffle.

    There are false positives but no false negatives, so an exact check must follow. Without `words`,
    every row passes. Matching is null-safe; column names and types must match those of the keys.
    """

    words: DataFrame | None = None
    may_match: Column | None = None

    @classmethod
    def of(cls, keys: DataFrame, key_count: int | None = None) -> "Sieve":
        """Build a filter for up to `key_count` keys (counted if omitted). With too many keys, every row passes."""
        if key_count is None:
            keys, key_count = materialize_with_count(keys)
        num_words = limit(keys.sparkSession, "broadcastBytes") // WORD_BYTES
        if key_count >= num_words * KEYS_PER_WORD:
            return cls()
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
        word_index = expr(f"pmod(shiftright({hash_expr}, 18), {num_words})")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return cls(words if key_count else words.limit(0), may_match)

    @classmethod
    def of_repeats(cls, keys: DataFrame) -> "Sieve":
        """Build a filter for the duplicate keys."""
        return cls.of(find_hot_keys(keys, keys.columns, 1))

    def materialized(self) -> "Sieve":
        """Return this filter materialized for reuse across queries."""
        return (
            self if self.words is None else replace(self, words=materialize(self.words))
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.words is None
            else df.join(broadcast(self.words), self.may_match, "left_semi")
        )

    def apply(
        self, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply `transform` to candidate rows only; it must be a no-op for other keys. `df` is read twice."""
        if self.words is None:
            return transform(df)
        return df.join(broadcast(self.words), self.may_match, "left_anti").unionByName(
            transform(self.suspects(df))
        )
