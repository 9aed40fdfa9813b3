"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with path length, and a component is never collected into a single
task, so one component may span most of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import fits_broadcast, lookup
from airledger.runtime import materialize, scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges_df`` has two columns of node ids. Root nodes, which are their own label, are omitted.
    """
    src_col, dst_col = edges_df.columns
    ordered_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with scratch(edges_df.sparkSession) as retain:
        graph_df = materialize(
            ordered_df.filter(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(graph_df):
            # Neither step adds edges, so the graph's size is an upper bound for both steps' parent tables.
            use_broadcast = fits_broadcast(graph_df)
            large_star_df = _large_star(graph_df, use_broadcast)
            graph_df = materialize(
                _small_star(
                    (
                        large_star_df
                        if use_broadcast
                        else materialize(large_star_df.distinct())
                    ),
                    use_broadcast,
                )
            )
        return retain(
            graph_df.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        )


def add_component_labels(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``, defaulting to the node's own id."""
    labelled_df = lookup(
        df, components_df.withColumnRenamed("node", node_col), [node_col]
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _with_parent(
    graph_df: DataFrame, endpoint_col: str, use_broadcast: bool
) -> DataFrame:
    """Add the ``parent`` of one endpoint of each edge: its smallest neighbour, or null if it has no smaller one."""
    parents_df = graph_df.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("parent")
    )
    return (
        graph_df.join(F.broadcast(parents_df), endpoint_col, "left")
        if use_broadcast
        else lookup(graph_df, parents_df, [endpoint_col])
    )


def _large_star(graph_df: DataFrame, use_broadcast: bool) -> DataFrame:
    """Link each node's larger neighbours to its parent, if it has one. May produce duplicate edges."""
    return _with_parent(graph_df, "low", use_broadcast).select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(graph_df: DataFrame, use_broadcast: bool) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    with_parent_df = _with_parent(graph_df, "high", use_broadcast)
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_parent_df.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(graph_df: DataFrame) -> bool:
    """Return whether every node is either a root (no parent) or a leaf with exactly one parent."""
    endpoints_df = graph_df.unpivot([], ["high", "low"], "role", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count_if(F.col("role") == "high").alias("parents"), F.count("*").alias("all")
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("all") > 1)).isEmpty()
