"""Join a lookup table of keys to wide rows, such as texts, without shuffling the unmatched rows.

A lookup table whose measured size is small enough is broadcast. For a larger one, a
split-block Bloom filter (Putze, Sanders and Singler, 2007) of about two bytes per key is
broadcast instead. Only rows that pass the filter are shuffled, and the exact join that follows
ensures false positives never change the result. The filter is built and probed with Spark built-ins.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.limits import ConfigLimit
from furrow.llm.frames import column, unique_column_name
from furrow.operators.joins import Lookup
from furrow.sources.files import materialize

Join = Literal["inner", "left", "left_semi", "left_anti"]

# Memory limit for a broadcast Bloom filter. A lookup with too many keys for it falls back to a plain shuffle join.
MAX_FILTER_BYTES = ConfigLimit("spark.furrow.maxFilterBytes", 64 << 20)

_FILTER_WORD_COLUMNS = [f"word{i}" for i in range(8)]

# Size of one block in a broadcast hash table: its words, its index, the row header and two pointers.
_BLOCK_BYTES = 8 * (len(_FILTER_WORD_COLUMNS) + 4)

# The false positive rate is about 1% at the target number of keys per block, and about a third at the maximum.
_KEYS_PER_BLOCK = 48
_MAX_KEYS_PER_BLOCK = 128


class KeyedLookup:
    """A narrow lookup table, materialized in the shared directory and joined to wide rows on ``key``."""

    def __init__(self, rows: DataFrame, key: str):
        self.rows = materialize(rows)
        self.key = key

    def attach(self, wide_df: DataFrame, how: Join = "inner") -> DataFrame:
        """Return the equivalent of ``wide_df.join(rows, key, how)``. The join key types must match."""
        if Lookup(self.rows).fits_broadcast():
            return wide_df.join(F.broadcast(self.rows), self.key, how)
        return self.attach_by_shuffle(wide_df, how)

    def attach_by_shuffle(self, wide_df: DataFrame, how: Join = "inner") -> DataFrame:
        """Join like ``attach``, for a lookup known to be large. Adaptive query execution can split skewed keys."""
        lookup_df = self.rows.hint("merge")
        if not self._blocks:
            return wide_df.join(lookup_df, self.key, how)
        joined_df = self._probe(wide_df, "left_semi").join(lookup_df, self.key, how)
        if how in ("inner", "left_semi"):
            return joined_df
        # Spark optimises a join against an empty table into a projection with the same columns in the same order.
        return joined_df.union(
            self._probe(wide_df, "left_anti").join(self.rows.limit(0), self.key, how)
        )

    def _probe(
        self, wide_df: DataFrame, how: Literal["left_semi", "left_anti"]
    ) -> DataFrame:
        """Return the rows that pass (``left_semi``) or fail (``left_anti``) the Bloom filter."""
        block, masks = self._address(wide_df[self.key])
        bit_checks = [
            self._filter[word].bitwiseAND(mask) != 0
            for word, mask in zip(_FILTER_WORD_COLUMNS, masks)
        ]
        return wide_df.join(
            self._filter, [self._filter.block == block, *bit_checks], how
        )

    @cached_property
    def _blocks(self) -> int:
        """The number of Bloom filter blocks, or 0 if the lookup has too many keys for a filter."""
        n_keys = self.rows.count()
        max_blocks = MAX_FILTER_BYTES.of(self.rows.sparkSession) // _BLOCK_BYTES
        return (
            min(n_keys // _KEYS_PER_BLOCK + 1, max_blocks)
            if n_keys <= max_blocks * _MAX_KEYS_PER_BLOCK
            else 0
        )

    @cached_property
    def _filter(self) -> DataFrame:
        block, masks = self._address(self.rows[self.key])
        words = (
            F.bit_or(mask).alias(word)
            for word, mask in zip(_FILTER_WORD_COLUMNS, masks)
        )
        return F.broadcast(
            materialize(self.rows.groupBy(block.alias("block")).agg(*words))
        )

    def _address(self, key: Column) -> tuple[Column, list[Column]]:
        """Return the key's block index and its bit mask for each word in the block."""
        key_hash = F.xxhash64(key, F.lit(1))
        shifts = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(len(_FILTER_WORD_COLUMNS))
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ]
        return F.pmod(F.xxhash64(key), F.lit(self._blocks)), masks


def apply_dedup_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each key that ``decisions`` marks as kept.

    ``decisions`` has ``key`` and ``kept`` for every row. Only dropped or duplicate keys are
    joined to the documents, and only rows with duplicate keys are grouped.
    """
    key_col = unique_column_name(docs, "key")
    counts = decisions.groupBy(F.col("key").alias(key_col)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicate = KeyedLookup(
        counts.filter("NOT kept OR n > 1").drop("n"), key_col
    )
    keyed_df = docs.withColumn(key_col, key)
    unique_df = dropped_or_duplicate.attach(keyed_df, "left_anti").drop(key_col)
    duplicate_keys = dropped_or_duplicate.rows.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_df
    return unique_df.union(
        _deduplicate_by_key(
            KeyedLookup(duplicate_keys, key_col).attach(keyed_df, "left_semi"),
            key_col,
            docs.columns,
        )
    )


def _deduplicate_by_key(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    record = F.struct(*map(column, columns))
    return (
        rows.groupBy(key)
        .agg(F.min_by(record, F.xxhash64(record.cast("string"))).alias("row"))
        .select("row.*")
    )
