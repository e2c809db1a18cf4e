"""Read WARC files in byte ranges, verifying record boundaries by following the record chain.

A task that starts mid-file cannot distinguish a record from a payload that looks like one,
such as an archived WARC file. Tasks therefore emit only candidates: each offset that parses
as a record, along with the offset of its successor. A candidate is a real record if it is
reachable from offset 0 through the chain of successors.

Reachability is computed by pointer jumping at two levels. Within a range, numpy finds where
each candidate's chain exits the range. Across ranges, iterative joins double the distance
covered from offset 0 at each step. Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tasks import SLICE_BYTES, map_batches
from furrow.llm.warc_records import WarcFile, extract_payload
from furrow.sources.files import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_TASK_BYTES = 128 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = 4 << 20,
    allow_damage: bool = False,
) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record. ``path`` is a file, directory or glob pattern.

    The columns are ``path``, ``offset``, ``headers`` (keyed by lower-case name), ``payload``, and the
    header values ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``page_id``. Revisit records
    have an empty payload. A file whose record chain breaks before EOF raises an error, unless
    ``allow_damage`` is set, in which case the records before the break are returned. Empty
    files and directories produce no rows. Tasks open the files through Arrow filesystems.
    """
    files = materialize(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    max_file_bytes, total_bytes = (
        size or 1 for size in files.agg(F.max("length"), F.sum("length")).first()
    )
    num_partitions = max(
        total_bytes // _TASK_BYTES,
        min(2 * spark.sparkContext.defaultParallelism, -(-total_bytes // range_bytes)),
    )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges = files.select("path", starts).repartition(num_partitions)
    schema = "path string, start long, offset long, successor long, exit long"
    candidates = materialize(
        map_batches(ranges, partial(_scan_candidate_records, range_bytes), schema)
    )

    entry_points = _find_range_entry_points(
        candidates, steps=((max_file_bytes - 1) // range_bytes).bit_length()
    )
    if not allow_damage:
        _validate_record_chains(files, entry_points)
    link = F.array("offset", "successor")
    links = candidates.groupBy("path", "start").agg(
        F.sort_array(F.collect_list(link)).alias("links")
    )
    splits = links.join(
        entry_points.select("path", "start", "offset"), ["path", "start"]
    ).repartition(num_partitions)
    return map_batches(
        splits,
        _read,
        "path string, offset long, headers map<string, string>, payload binary",
    ).selectExpr(
        "*",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['page-id'] AS long) AS page_id",
    )


def _scan_candidate_records(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*batch.to_pydict().values()):
            with closing(WarcFile(path)) as archive:
                candidates = list(archive.candidates(start, start + range_bytes))
            if candidates:
                offsets, successors = np.array(candidates).T
                *_, chain_ends = _iter_jump_pointers(offsets, successors)
                range_columns = {
                    "path": [path] * len(candidates),
                    "start": [start] * len(candidates),
                }
                yield pa.record_batch(
                    range_columns
                    | {
                        "offset": offsets,
                        "successor": successors,
                        "exit": successors[chain_ends],
                    }
                )


def _iter_jump_pointers(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... steps along each candidate's chain, clamped to its last candidate in the range."""
    pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield pointers
        pointers = pointers[pointers]


def _find_range_entry_points(candidates: DataFrame, steps: int) -> DataFrame:
    """Return the candidates where the chain from offset 0 enters each range, for up to 2 ** ``steps`` ranges per file."""
    entry_offsets = candidates.select(
        "path", F.explode(F.array("exit", F.lit(0))).alias("offset")
    ).distinct()
    edges = candidates.join(entry_offsets, ["path", "offset"], "left_semi")
    edges = materialize(
        edges.selectExpr(
            "path", "start", "offset", "exit", "exit AS target", "offset = 0 AS reached"
        )
    )
    for _ in range(steps):
        reached_targets = edges.filter("reached").selectExpr(
            "path", "target AS offset", "true AS arrived"
        )
        next_edges = edges.selectExpr("path", "offset AS target", "target AS beyond")
        joined = edges.join(reached_targets, ["path", "offset"], "left").join(
            next_edges, ["path", "target"], "left"
        )
        updates = {
            "target": F.coalesce("beyond", "target"),
            "reached": F.coalesce("arrived", "reached"),
        }
        edges = materialize(joined.withColumns(updates).select(edges.columns))
    return edges.filter("reached")


def _validate_record_chains(files: DataFrame, entry_points: DataFrame) -> None:
    chain_ends = entry_points.groupBy("path").agg(F.max("exit").alias("end"))
    if (
        corrupt_file := files.join(chain_ends, "path", "left")
        .filter("NOT end <=> length")
        .first()
    ):
        raise ValueError(
            f"{corrupt_file.path} is damaged: no record starts at offset {corrupt_file.end or 0}"
        )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, links, entry_offset in zip(
            batch["path"].tolist(), batch["links"], batch["offset"].tolist()
        ):
            offsets, successors = links.values.flatten().to_numpy().reshape(-1, 2).T
            reachable = offsets == entry_offset
            for pointers in _iter_jump_pointers(offsets, successors):
                reachable[pointers[reachable]] = True
            for row in _read_rows(path, offsets[reachable].tolist()):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 1024
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_rows(path: str, offsets: list[int]) -> Iterator[dict]:
    with closing(WarcFile(path)) as archive:
        for offset in offsets:
            for headers, block in archive.records_at(offset):
                yield {
                    "path": path,
                    "offset": offset,
                    "headers": headers,
                    "payload": extract_payload(headers, block),
                }
