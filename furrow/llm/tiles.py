"""Pairwise comparison within cells, such as index buckets, using bounded-size tiles and without emitting pairs.

A large cell is split into blocks, and each pair of blocks forms a tile processed by one
task. Each pair of members is therefore compared exactly once, regardless of cell size.
A tile returns at most one row per member. The first pass finds the members that have a
candidate match. Once their full contents are joined in, the second pass computes link
counts and a spanning forest.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.limits import ConfigLimit
from furrow.llm.crowds import NO_CLUSTER
from furrow.llm.frames import broadcast_if_small
from furrow.llm.linking import find_local_roots
from furrow.llm.tasks import map_batches
from furrow.operators.skew import get_shuffle_partitions
from furrow.sources.files import materialize

# Number of cell members in a full block.
MAX_BLOCK_ROWS = ConfigLimit("spark.furrow.maxBlockRows", 1024)

_MIN_FILL_RATIO = 1 / 16
_TILES_PER_TASK = 2

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tile:
    """The members of one or two blocks. ``split`` is the second block's start index, or 0 for a single block."""

    columns: dict[str, np.ndarray]
    split: int

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def sides(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of ``values`` on the left and right sides of the comparison."""
        return values[: self.split or None], values[self.split :]

    def pairs(self, matches: np.ndarray) -> Pairs:
        """Convert a left-by-right match matrix to unique pairs of member indices."""
        left, right = np.nonzero(matches if self.split else np.triu(matches, 1))
        return left, right + self.split

    def across_crowds(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Drop pairs within the same cluster (``crowd``), which are counted without being compared."""
        left_clusters = self["crowd"][left]
        is_cross_cluster = (left_clusters == NO_CLUSTER) | (
            left_clusters != self["crowd"][right]
        )
        return left[is_cross_cluster], right[is_cross_cluster]


def deal(
    members: DataFrame, cell: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Replicate each member once per tile it belongs to, adding the tile key (``low``, ``high``) and its ``block``.

    A cell's largest cluster (``crowd``) gets dedicated blocks, which are paired only with
    the remaining blocks. ``weight`` is the extra fraction of a block that a large member
    occupies beyond its row. Blocks are underfilled if full ones would leave tasks idle.
    """
    load = F.least(
        F.lit(1 / MAX_BLOCK_ROWS.of(members.sparkSession))
        + (0 if weight is None else weight),
        F.lit(1.0),
    )
    cluster_stats = members.groupBy(*cell, "crowd").agg(
        F.sum(load).alias("load"), F.count("*").alias("rows")
    )
    cell_stats = cluster_stats.groupBy(*cell).agg(
        F.expr("struct(sum(load) AS load, sum(rows) AS rows) AS whole"),
        F.expr(
            f"max(if(crowd = {NO_CLUSTER}, NULL, struct(load, rows, crowd))) AS core"
        ),
    )
    rest_expr = "struct(whole.load - zeroifnull(core.load) AS load, whole.rows - zeroifnull(core.rows) AS rows) AS rest"
    large_cells = materialize(
        cell_stats.filter(F.col("whole.load") > _MIN_FILL_RATIO).selectExpr(
            *cell, "core", rest_expr
        )
    )
    n_full_tiles = (
        large_cells.selectExpr(
            "sum(rest.load * (rest.load / 2 + zeroifnull(core.load)))"
        ).first()[0]
        or 0
    )
    fill_ratio = min(
        max(
            math.sqrt(
                n_full_tiles / (_TILES_PER_TASK * get_shuffle_partitions(members))
            ),
            _MIN_FILL_RATIO,
        ),
        1.0,
    )
    split_cells = broadcast_if_small(
        large_cells.filter(F.isnotnull("core") | (F.col("rest.load") > fill_ratio))
    )

    core_blocks, other_blocks = (
        F.expr(
            f"int(coalesce(least(ceil({part}.load / {fill_ratio}D), {part}.rows), {default}))"
        )
        for part, default in (("core", 0), ("rest", 1))
    )
    in_core = F.col("crowd") == F.col("core.crowd")
    node_hash = F.hash("node")
    n_paired_blocks = F.when(in_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    assignments = members.join(split_cells, list(cell), "left").select(
        *members.columns,
        F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks))
        .otherwise(F.pmod(node_hash, other_blocks))
        .alias("block"),
        F.explode(
            F.when(n_paired_blocks > 0, F.sequence(F.lit(0), n_paired_blocks - 1))
        ).alias("other"),
    )
    return assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def filter_candidate_nodes(
    dealt: DataFrame, cell: Sequence[str], find_candidates: Callable[[Tile], Pairs]
) -> DataFrame:
    """Return the ``node`` and tile assignment of each row in ``dealt`` that belongs to a candidate pair."""
    output_schema = dealt.select(*cell, "low", "high", "block", "node").schema

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _align_batches_to_tiles(batches, cell):
            is_candidate = np.zeros(len(batch), bool)
            for start, tile in tiles:
                for indices in tile.across_crowds(*find_candidates(tile)):
                    is_candidate[start + indices] = True
            yield batch.select(output_schema.names).filter(is_candidate)

    return map_batches(
        _repartition_by_tile(dealt, cell),
        filter_partition,
        output_schema.toNullable().toDDL(),
    )


def link(
    dealt: DataFrame, cell: Sequence[str], links_of: Callable[[Tile], Pairs]
) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` for each linked member of each tile.

    ``root`` identifies its connected component within the tile, and ``links`` sums its neighbours' ``copies``.
    """

    def summarise_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _align_batches_to_tiles(batches, cell):
            roots, link_counts = np.zeros((2, len(batch)), np.int64)
            for start, tile in tiles:
                left, right = tile.across_crowds(*links_of(tile))
                nodes = tile["node"]
                roots[start : start + len(nodes)] = nodes[
                    find_local_roots(len(nodes), left, right)
                ]
                np.add.at(link_counts, start + left, tile["copies"][right])
                np.add.at(link_counts, start + right, tile["copies"][left])
            yield pa.record_batch(
                {"node": batch["node"], "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    return map_batches(
        _repartition_by_tile(dealt, cell),
        summarise_links,
        "node long, root long, links long",
    )


def _repartition_by_tile(dealt: DataFrame, cell: Sequence[str]) -> DataFrame:
    return dealt.repartition(*cell, "low", "high").sortWithinPartitions(
        *cell, "low", "high", "block"
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], cell: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[int, Tile]]]]:
    """Rechunk sorted batches at tile boundaries, yielding each batch with its tiles and their start rows."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = np.stack([batch[name].to_numpy() for name in (*cell, "low", "high")])
        starts = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        aligned_batch = batch[: starts[-1]]
        remainder = batch[starts[-1] :]
        yield aligned_batch, _iter_tiles(aligned_batch, starts)
    if remainder is not None:
        yield remainder, _iter_tiles(remainder, [0, len(remainder)])


def _iter_tiles(
    batch: pa.RecordBatch, boundaries: list[int]
) -> Iterator[tuple[int, Tile]]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    low, high, block = (columns.pop(name) for name in ("low", "high", "block"))
    for start, end in pairwise(boundaries):
        if (
            end - start > 1
            and block[start] == low[start]
            and block[end - 1] == high[start]
        ):
            split = int(np.searchsorted(block[start:end], high[start]))
            yield start, Tile(
                {name: values[start:end] for name, values in columns.items()}, split
            )
