"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import materialize, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the edge list `(a, b)` to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Nodes may be of any orderable type.
    """
    links_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links_df = materialize(links_df.distinct())
    while not _is_star_forest(links_df):
        previous_df = links_df
        links_df = materialize(_small_star(_large_star(links_df)))
        release(previous_df)
    return links_df


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    min_neighbor_df = (
        links_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return join_lookup(links_df, min_neighbor_df, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbor_df = links_df.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = join_lookup(links_df, min_neighbor_df, ["node"], "inner")
    return joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = links_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    ).groupBy("node")
    return (
        endpoints.agg(expr("bool_or(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
