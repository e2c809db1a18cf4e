"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Each input partition sorts its digests into a run with one entry per distinct text. Each
round merges ``fan_in`` runs into one, as in a binomial reduction, until a single run
remains. A merged run is sharded by digest in proportion to the number of input partitions
it covers, so every level stays fully parallel and no task holds an entire run. A merge
sees at most ``fan_in`` entries per text, regardless of how often the text occurs.

To guard against collisions, every level merges entries only if both the digest and a
secondary checksum match. The checksum (``witness``) holds the text's length and an independent
hash. Merging retains the smallest identifier. The texts themselves never enter the merge tree.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import row_key, materialise_for_join, text_or_empty
from furrow.llm.shortlists import KeyedLookup, apply_dedup_decisions
from furrow.sources.files import materialize

KeepStrategy = Literal["smallest", "largest"]

FAN_IN = 16

_FINGERPRINT_COLUMNS = ["digest", "witness"]


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepStrategy = "smallest",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Group duplicate texts and return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as an
    empty string. ``keep`` selects whether each group keeps its smallest or largest id.
    Duplicate rows each count towards ``group_size`` and get the same result. A null id is
    kept only if every id in its group is null. Empty input returns no rows.

    If ``compare_texts`` is set, the texts in each group are also compared byte for byte,
    and a mismatch raises ``RuntimeError``. This requires a second scan of the texts.
    """
    decisions_df = _compute_dedup_decisions(
        docs, id_col, text_col, keep, fan_in, compare_texts
    )
    return decisions_df.select(
        F.col("key.id").alias(id_col),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        F.col("key.id").eqNullSafe(F.col("keeper.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepStrategy = "smallest",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_exact_duplicates`` group, even if ids tie."""
    decisions_df = _compute_dedup_decisions(
        docs, id_col, text_col, keep, fan_in, compare_texts
    )
    return apply_dedup_decisions(
        docs,
        row_key(id_col, text_col),
        decisions_df.selectExpr("key", "key = keeper AS kept"),
    )


def merge_runs(entries_df: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge entries into one ``identifier`` and ``copies`` count per text. ``run`` values must be less than ``runs``."""
    merged_df = _merge_entries(entries_df, ["run"])
    shards = 1
    while shards < runs:
        shards *= fan_in
        digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
        sharded_df = merged_df.withColumns(
            {
                "run": F.expr(f"run DIV {fan_in}"),
                "shard": F.shiftright(
                    digest_prefix * _choose_shard_count(shards, runs), 32
                ),
            }
        )
        merged_df = _merge_entries(
            sharded_df.repartition("run", "shard"), ["run", "shard"]
        )
    return merged_df.select(*_FINGERPRINT_COLUMNS, "identifier", "copies")


def _choose_shard_count(shards: int, runs: int) -> int:
    """Return the shard count per run. Hash partitioning needs many more shards than tasks to avoid skew."""
    return 256 * min(shards, runs)


def _merge_entries(entries_df: DataFrame, run: list[str]) -> DataFrame:
    """Aggregate to one entry per run and text. ``min`` on a struct makes Spark sort each run and merge it in one pass."""
    return entries_df.groupBy(*run, *_FINGERPRINT_COLUMNS).agg(
        F.min("identifier").alias("identifier"), F.sum("copies").alias("copies")
    )


def _compute_dedup_decisions(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    keep: KeepStrategy,
    fan_in: int,
    compare_texts: bool,
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"),
        _ascii_lower(text_or_empty(text_col)).alias("text"),
    )
    fingerprints_df = materialize(
        texts_df.select(
            "key", *_fingerprint(F.col("text")), F.spark_partition_id().alias("run")
        )
    )
    runs = (fingerprints_df.agg(F.max("run")).first()[0] or 0) + 1

    rank = F.col("key.id") if keep == "smallest" else F.bitwise_not("key.id")
    identifier = F.struct(rank.isNull().alias("nameless"), rank.alias("rank"), "key")
    entries_df = fingerprints_df.withColumns(
        {"identifier": identifier, "copies": F.lit(1)}
    )
    merged_df = merge_runs(entries_df, runs, fan_in)
    groups_df = materialise_for_join(
        merged_df.filter("copies > 1").select(
            *_FINGERPRINT_COLUMNS, F.col("identifier.key").alias("keeper"), "copies"
        )
    )
    decisions_df = fingerprints_df.join(
        groups_df, _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "key",
        "digest",
        "coalesce(keeper, key) AS keeper",
        "coalesce(copies, 1) AS group_size",
    )
    if compare_texts:
        _check_hash_collisions(texts_df, decisions_df)
    return decisions_df


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _fingerprint(text: Column) -> tuple[Column, Column]:
    checksum = F.struct(
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash")
    )
    return F.unhex(F.sha2(text, 256)).alias("digest"), checksum.alias("witness")


def _check_hash_collisions(texts_df: DataFrame, decisions_df: DataFrame) -> None:
    duplicates_lookup = KeyedLookup(
        decisions_df.filter("group_size > 1").select("key", "keeper").distinct(), "key"
    )
    text_counts_df = (
        duplicates_lookup.attach(texts_df)
        .groupBy("keeper")
        .agg(F.count_distinct("text").alias("spellings"))
    )
    if collision := text_counts_df.filter("spellings > 1").first():
        raise RuntimeError(
            f"different texts share the fingerprint of document {collision.keeper.id}"
        )
