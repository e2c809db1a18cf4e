"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.sources.files import checkpoint_reliably


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an undirected (``source``, ``target``) edge list.

    Each iteration maps every node to a representative, the node with the lowest hash among
    itself and its neighbours, and rewrites the edges to connect representatives. This removes
    a constant fraction of the nodes on average regardless of topology, so even a long chain
    converges in a logarithmic number of iterations, and the edge list never grows. Each
    component is labelled with the ID of one of its nodes.
    """
    directed_edges_df = edges_df.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    mapping_dfs = []
    for iteration in count():
        hash_exprs = (
            f"struct(xxhash64({endpoint}, {iteration}) AS draw, {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        representative = F.expr(
            f"min(least({', '.join(hash_exprs)})).node AS component"
        )
        mapping_df = checkpoint_reliably(
            directed_edges_df.groupBy(F.col("source").alias("node")).agg(representative)
        )
        mapping_dfs.append(mapping_df)
        for endpoint in ("source", "target"):
            directed_edges_df = (
                directed_edges_df.join(mapping_df.toDF(endpoint, "adopted"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("adopted", endpoint)
            )
        directed_edges_df = checkpoint_reliably(
            directed_edges_df.filter("source != target").distinct()
        )
        if directed_edges_df.isEmpty():
            break

    labels_df = mapping_dfs.pop()
    for prev_mapping_df in reversed(mapping_dfs):
        labels_df = prev_mapping_df.join(
            labels_df.toDF("component", "merged"), "component", "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels_df
