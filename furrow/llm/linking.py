"""Compute each row's link count and connected component from links between distinct items.

Rows with identical content are first collapsed into one node, so exact duplicates are counted but never paired.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.limits import ConfigLimit
from furrow.llm.crowds import build_cluster_forests
from furrow.llm.shortlists import KeyedLookup
from furrow.llm.tasks import map_batches
from furrow.llm.text import splitmix64_hash
from furrow.operators.joins import join_aggregates
from furrow.sources.files import materialize

# Maximum number of edges that a single task contracts at a time.
MAX_TASK_EDGES = ConfigLimit("spark.furrow.maxTaskEdges", 1_000_000)


def assign_nodes_by_digest(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add ``node``, its row count ``copies``, its minimum key ``first`` and a ``represents`` flag.

    Rows with the same ``digest`` share a node. A row with a null digest gets its own node and is never a representative.
    """
    indexed = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    aggregates = (
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        _min_key_nulls_last("key").alias("first"),
    )
    duplicate_groups = (
        indexed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aggregates)
        .filter("copies > 1")
    )
    return (
        KeyedLookup(duplicate_groups, "digest")
        .attach(indexed, "left")
        .selectExpr(
            *df.columns,
            "coalesce(node, row) AS node",
            "coalesce(copies, 1) AS copies",
            "coalesce(first, key) AS first",
            "digest IS NOT NULL AND row = coalesce(node, row) AS represents",
        )
    )


def assign_components(df: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``n_links`` to the output of ``assign_nodes_by_digest`` and set ``first`` to the component's minimum ``key``.

    ``forests`` contains ``node``, a ``root`` connected to it, and ``links``, a partial count of its linked rows.
    Links within each ``crowd`` cluster are added by this function.
    """
    forests = materialize(forests.union(build_cluster_forests(df.filter("represents"))))
    degrees = forests.groupBy("node").agg(F.sum("links").alias("links"))
    labels = find_connected_components(forests.select("node", "root"))
    keyed_labels = labels.join(df.filter("represents").select("node", "first"), "node")
    component_keys = keyed_labels.groupBy("component").agg(
        _min_key_nulls_last("first").alias("leader")
    )
    nodes = join_aggregates(
        labels.join(degrees, "node"), component_keys, ["component"]
    ).drop("component")
    output_columns = {
        "first": F.coalesce("leader", "first"),
        "n_links": F.expr("copies - 1 + coalesce(links, 0)"),
    }
    return (
        df.join(nodes, "node", "left")
        .withColumns(output_columns)
        .drop("leader", "links")
    )


def _min_key_nulls_last(key_col: str) -> Column:
    """Aggregate to the minimum key, ordering keys with a null id last."""
    return F.expr(f"min(struct({key_col}.id IS NULL, {key_col})).{key_col}")


def find_connected_components(edges: DataFrame, step: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint in ``edges``, a materialised table with two long columns.

    Edges are partitioned evenly regardless of node degree, with at most ``MAX_TASK_EDGES`` per task.
    Each task finds its local components, and every node is labelled with the lowest-hashing node
    across its local components. The graph is then contracted onto those labels until it fits in
    one partition. Rehashing at each step makes even long chains shrink geometrically.
    """
    num_partitions = max(1, -(-edges.count() // MAX_TASK_EDGES.of(edges.sparkSession)))
    candidate_labels = map_batches(
        edges.repartition(num_partitions),
        partial(_propose_component_labels, step),
        "node long, component long, draw long",
    )
    if num_partitions == 1:
        return materialize(candidate_labels.drop("draw"))

    labels = materialize(
        candidate_labels.groupBy("node").agg(
            F.min_by("component", "draw").alias("component")
        )
    )
    edges = edges.toDF("source", "target")
    for endpoint_col in edges.columns:
        edges = (
            edges.join(labels.toDF(endpoint_col, "adopted"), endpoint_col)
            .drop(endpoint_col)
            .withColumnRenamed("adopted", endpoint_col)
        )
    contracted_labels = find_connected_components(
        materialize(edges.filter("source != target").distinct()), step + 1
    )
    merged = labels.join(
        contracted_labels.toDF("component", "merged"), "component", "left"
    )
    return materialize(
        merged.selectExpr("node", "coalesce(merged, component) AS component")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _propose_component_labels(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (
        edge_arrays := [
            np.stack([endpoint_col.to_numpy() for endpoint_col in batch.columns])
            for batch in batches
        ]
    ):
        return
    endpoints = np.hstack(edge_arrays).ravel()
    hashes = splitmix64_hash(
        splitmix64_hash(endpoints.view(np.uint64)) + np.uint64(step)
    ).view(np.int64)
    hashes, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = find_local_roots(len(hashes), *local_ids.reshape(2, -1))
    yield pa.record_batch(
        {
            "node": endpoints[first_indices],
            "component": endpoints[first_indices[roots]],
            "draw": hashes[roots],
        }
    )
