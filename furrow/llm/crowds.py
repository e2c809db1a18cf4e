"""Link very large clusters of near-duplicates without pairwise comparison of their members.

Angular and Jaccard distances satisfy the triangle inequality, so all items within half the
distance threshold of a centre form a fully connected cluster (the ``crowd`` column), and only
its size is needed. Members are compared only with non-members, which avoids quadratic cost when
one cluster holds, say, a third of all rows. Centres are chosen from a sample. This is only an
optimisation: a cluster that the sample misses is compared in tiles like any other cell.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_CLUSTER = -1

# Number of rows sampled to find cluster centres. Each cluster needs four samples, so there are at most 128.
CLUSTER_SAMPLE_SIZE = 512
_MIN_CLUSTER_SAMPLES = 4


def find_dense_clusters(
    adjacency: np.ndarray, min_fraction: float
) -> Iterator[np.ndarray]:
    """Yield disjoint clusters, each a centre and its neighbours, that hold at least ``min_fraction`` of the sample."""
    unassigned = np.ones(len(adjacency), bool)
    while unassigned.any():
        cluster = np.flatnonzero(
            adjacency[(adjacency[:, unassigned].sum(axis=1) * unassigned).argmax()]
            & unassigned
        )
        if len(cluster) < max(_MIN_CLUSTER_SAMPLES, min_fraction * len(adjacency)):
            return
        unassigned[cluster] = False
        yield cluster


def build_cluster_forests(nodes_df: DataFrame) -> DataFrame:
    """Return each clustered ``node``, its cluster's ``root``, and ``links``, the number of other rows in the cluster."""
    members_df = nodes_df.filter(F.col("crowd") != NO_CLUSTER)
    totals_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return members_df.join(F.broadcast(totals_df), "crowd").selectExpr(
        "node", "root", "total - copies AS links"
    )
