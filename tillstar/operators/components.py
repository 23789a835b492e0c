"""Connected components of a graph stored as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each pass every vertex merges into the vertex with the lowest hash among itself
and its neighbours. The graph shrinks by a constant factor per pass regardless of shape, so long
chains take a logarithmic number of passes. Neighbours of a high-degree vertex are only aggregated,
never collected into a list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges (``a``, ``b``) with its ``component``.

    A label is one of the component's own vertices. Self-loops are ignored.
    """
    edges = _materialize_edges(edges)
    merges = []
    while not edges.isEmpty():
        merges.append(_merge_targets(edges, seed=len(merges)))
        edges = _materialize_edges(
            _relabel_vertices(
                _relabel_vertices(edges, "a", merges[-1]), "b", merges[-1]
            )
        )

    labels = merges.pop() if merges else edges.toDF("vertex", "component")
    for previous_merge in reversed(merges):
        labels = _relabel_vertices(previous_merge, "component", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to the lowest-ranked vertex among itself and its neighbours."""

    def rank_vertex(endpoint: str) -> Column:
        # The first pass ranks by vertex value. Callers link each group to its smallest member,
        # so the resulting star graph contracts in a single pass regardless of size.
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("vertex"))

    min_endpoint = F.least(rank_vertex("a"), rank_vertex("b")).alias("target")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("vertex"), min_endpoint)
        .groupBy("vertex")
        .agg(F.min("target")["vertex"].alias("component"))
    )


def _relabel_vertices(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the vertex in ``column`` with its merge target, if any."""
    targets = merges.toDF(column, "_target")
    joined = lookup_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
