"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from barcast.functions.columns import exprs
from barcast.llm.frames import stored, with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    edge_structs = "struct(node, root AS other), struct(root AS node, node AS other)"
    return edges.selectExpr(f"inline(array({edge_structs}))")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", lowest="min(other)"
    )
    return neighbours.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(edges, "node", "root", lowest="min(root)")
    return neighbours.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    counts = exprs("count_if(other < node) AS roots", "count(*) AS neighbours")
    degrees = _symmetrize_edges(edges).groupBy("node").agg(*counts)
    return degrees.filter("roots > 0 AND neighbours > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's minimum id.

    Root nodes have no row of their own. The iteration count is logarithmic in the longest path.
    Each iteration is materialised to shared storage, and no task collects all of a node's
    neighbours.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    oriented_edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    # A checkpoint would propagate Spark's size estimate, whose digit count multiplies every pass.
    edges = stored(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges
