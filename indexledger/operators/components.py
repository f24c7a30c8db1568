"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from indexledger.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes` that labels the connected component of each `node`.

    `edges` holds undirected edges in columns `a` and `b`. The label is an arbitrary node of the
    component.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then
    contracts those groups into a smaller graph. A new pseudo-random order per iteration shrinks
    even a long chain by a constant factor, and fully contracted components drop out. Only min
    aggregations and joins are used, so a high-degree node's edges are never collected in one task.
    """
    graph = _materialize_edges(edges)
    mappings: list[DataFrame] = []
    while not graph.isEmpty():
        mappings.append(
            materialize(
                _select_representatives(graph, len(mappings)), "component-leaders"
            )
        )
        graph = _materialize_edges(
            _relabel(_relabel(graph, "a", mappings[-1]), "b", mappings[-1])
        )

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse order so that the smallest joins run first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "leader", labels)
    return _relabel(labelled, "component", labels)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "component-links")


def _select_representatives(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    The first iteration uses natural ordering, which immediately contracts a star centred on its
    smallest node.
    """
    rank = (
        f"(xxhash64(neighbour, {iteration}), neighbour)" if iteration else "neighbour"
    )
    return (
        graph.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, {rank}) AS leader"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each value in `column` with its representative, leaving unmapped values unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "leader AS _leader")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )
