"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges in a
number of iterations logarithmic in its length. Each step is a per-node minimum and a join, so the
neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves, and therefore isolated nodes, get no output row.
    """
    edges_df = (
        pairs_df.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its lower endpoint points to."""
    min_roots_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges_df, min_roots_df, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that one."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup_join(edges_df, min_roots_df, ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has either a single edge to a root or only incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, points)"
    )
    return (
        endpoints_df.groupBy("end")
        .agg(expr("bool_or(points) AND count(1) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
