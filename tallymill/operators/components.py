"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and it converges in few iterations even
on long chains, where label propagation would need one iteration per edge. Each iteration is
materialized once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import summarize
from tallymill.operators.skew import salted_join
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import fits_broadcast


def component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    edges_df = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        materialized_df = materialize(edges_df.distinct(), "edges")
        if _is_star_forest(materialized_df):
            return materialized_df.toDF("node", "root")
        edges_df = _small_star(_large_star(materialized_df), materialized_df)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    nodes_df = summarize(
        endpoints_df, "node", degree=F.count("*"), is_high=F.bool_or(F.col("end") == 0)
    )
    return not nodes_df.filter("is_high AND degree > 1").count()


def _with_min_neighbour(
    edges_df: DataFrame, endpoint_col: str, materialized_df: DataFrame
) -> DataFrame:
    """Add `least`, the minimum of the given endpoint's smaller neighbours, or null if it has none.

    `materialized_df` has the same nodes in `endpoint_col`, so it gives a cheap estimate of size
    and skew.
    """
    min_neighbours_df = summarize(edges_df, "high", least=F.min("low")).toDF(
        endpoint_col, "least"
    )
    if fits_broadcast(materialized_df):
        return edges_df.join(F.broadcast(min_neighbours_df), endpoint_col, "left")
    return salted_join(
        edges_df,
        min_neighbours_df,
        endpoint_col,
        "left",
        unique_right=True,
        left_keys=materialized_df,
    )


def _large_star(materialized_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(materialized_df, "low", materialized_df).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") != F.col("least"), F.col("low")).otherwise(
        F.col("high")
    )
    return _with_min_neighbour(edges_df, "high", materialized_df).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
