"""Join and union helpers, mainly for joining a large, skewed table to one with few rows per key."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.limits import MAX_BROADCAST_BYTES
from furrow.operators.skew import find_hot_keys, get_shuffle_partitions
from furrow.sources.files import cached, materialize

SALT_BUCKETS = 16

# Size of one bitmap word in a broadcast hash table, including its index, the row header and hash table slots.
_WORD_BYTES = 64


class Lookup:
    """A dimension table that is broadcast only if its measured size is within the limit.

    Sensor lists and registries grow with the fleet. The size is computed once from the
    rows, since file sizes are unreliable for compressed or nested data.
    Tables larger than ``MAX_BROADCAST_BYTES`` use a salted shuffle join.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self.keys = list(keys)
        self.busy: Sequence | None = None

    @cached_property
    def size_bytes(self) -> int:
        """Estimated size: the rows' length as text, plus eight bytes of memory per field."""
        row_bytes = f"octet_length(string(struct(*))) + {8 * len(self.rows.columns)}"
        return self.rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]

    def fits_broadcast(self) -> bool:
        return self.size_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    def stored(self) -> "Lookup":
        """Return a materialized copy, so that streaming queries do not recompute it in every micro-batch."""
        return Lookup(materialize(self.rows), *self.keys)

    def expecting(self, load_history: Callable[[], DataFrame], key: str) -> "Lookup":
        """Return a lookup configured with the hot values of ``key`` in ``load_history()``, if it has any rows.

        The history is loaded only if the table is too large to broadcast.
        """
        if self.fits_broadcast() or (history_df := load_history()).isEmpty():
            return self
        return self.spreading(find_hot_keys(history_df, key))

    def spreading(self, busy: Sequence) -> "Lookup":
        """Return a copy that salts only ``busy``, the fact table's hot values of the first join key."""
        lookup = copy(self)
        lookup.busy = busy
        return lookup

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts``, a batch or streaming DataFrame, to this dimension table."""
        if self.fits_broadcast():
            return facts.join(F.broadcast(self.rows), self.keys, how)
        if self.busy is None:
            return salted_join(facts, self.rows, self.keys, how)
        return salted_join(facts, self.rows, self.keys, how, self.busy, salts=1)


def salted_join(
    facts: DataFrame,
    figures: DataFrame,
    keys: list[str],
    how: str = "inner",
    busy: Sequence = (),
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Perform an inner or left join that distributes each key of ``facts`` across ``salts`` tasks.

    The salt is derived from the input partition ID, which separates even identical rows
    and is stable across task retries. Since no other operator can reuse this
    partitioning, adaptive query execution (AQE) can split skewed partitions further.
    Stateful streams run without AQE, so they pass the hot values of the first join key
    as ``busy``, and those are distributed across all tasks.
    """
    num_salts = F.when(
        F.col(keys[0]).isin(list(busy)),
        max(SALT_BUCKETS, get_shuffle_partitions(facts)),
    ).otherwise(salts)
    salted_df = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = figures.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_aggregates(rows: DataFrame, figures: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` to the aggregates in ``figures``, which were just grouped by the join keys.

    A plain join would reuse the aggregation's partitioning, which prevents AQE from
    splitting skewed partitions. Minimal salting is enough to avoid that.
    """
    return salted_join(rows, figures, keys, salts=2)


@contextmanager
def split_by_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split ``rows``, without shuffling them, into those whose ``keys`` may be in ``listed`` and the rest.

    Uses a single-hash Bloom filter that can be broadcast regardless of the number of keys. False
    positives in the first DataFrame increase as it fills. Keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 6),
        F.lit(max(MAX_BROADCAST_BYTES.of(rows.sparkSession) // _WORD_BYTES, 1)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    with cached(
        listed.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    ) as bitmap_df:
        yield rows.join(F.broadcast(bitmap_df), is_set, "left_semi"), rows.join(
            F.broadcast(bitmap_df), is_set, "left_anti"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
