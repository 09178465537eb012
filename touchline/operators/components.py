"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hashing node among itself and its neighbors. The graph shrinks by a
constant fraction per iteration regardless of topology, so even a billion-node chain takes only a few dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from touchline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each non-null ``node`` in the two-column, undirected edge list ``edges``."""
    symmetric_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    all_edges = materialize(symmetric_edges.filter("node IS NOT NULL").distinct())
    active_edges = all_edges.filter("node <> other")
    mappings = []
    while not active_edges.isEmpty():
        ranks = (
            struct(xxhash64(lit(len(mappings)), endpoint), col(endpoint).alias("name"))
            for endpoint in ("node", "other")
        )
        mappings.append(
            materialize(
                active_edges.groupBy("node").agg(
                    F.min(least(*ranks))["name"].alias("component")
                )
            )
        )
        contracted_edges = _relabel_merged_nodes(
            _relabel_merged_nodes(active_edges, "node", mappings[-1]),
            "other",
            mappings[-1],
        )
        active_edges = materialize(contracted_edges.filter("node <> other").distinct())
    # Later iterations have fewer nodes, so compose the mappings in reverse order to keep the joins small.
    labels, *earlier_mappings = (
        *reversed(mappings),
        all_edges.selectExpr("node", "node AS component").distinct(),
    )
    for mapping in earlier_mappings:
        labels = _relabel_merged_nodes(mapping, "component", labels)
    return labels


def _relabel_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS _into")
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_into", column))
        .drop("_into")
    )
