"""Connected components by alternating large-star/small-star steps (Kiveris et al., SoCC 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from kerbline.llm.tables import TempWorkspace, broadcast_or_salted_join


def connected_components(input_edges: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Label each `node` of an edge list (`node`, `other`) with `root`, its component's minimum.

    Edges are rewired until every component is a star. The edge count never grows, and a path
    converges in a number of iterations logarithmic in its length. Self-loops are ignored.
    """
    edges = input_edges.filter("node != other").select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    for star_step in cycle([_large_star, _small_star]):
        edges = workspace.store(edges.distinct(), "edges")
        junctions = workspace.store(_find_non_star_nodes(edges), "junctions")
        if junctions.isEmpty():
            break
        edges = star_step(edges, junctions)
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the junctions (neither a star's centre nor a leaf) with their minimum neighbours."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("n_rows")
    )
    return nodes.filter("lowest < node AND n_rows > 1")


def _large_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Reconnect each junction's larger neighbours to its minimum neighbour."""
    junctions = junctions.withColumnRenamed("node", "low")
    joined = broadcast_or_salted_join(edges, junctions, "low", col("high"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Reconnect each junction's other smaller neighbours to its minimum neighbour."""
    junctions = junctions.withColumnRenamed("node", "high")
    joined = broadcast_or_salted_join(edges, junctions, "high", col("low"), "left")
    return joined.selectExpr(
        "IF(lowest < low, low, high) AS high", "coalesce(lowest, low) AS low"
    )
