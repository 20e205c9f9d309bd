"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from clickloom.runtime import Materializer


def connected_components(edges_df: DataFrame, store: Materializer) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list with columns ``a`` and ``b``, ignoring self-loops.

    Each iteration relabels every node with the minimum-hash member of its neighbourhood and drops the resulting
    self-loops. This converges in a logarithmic number of iterations, even on long chains. Neighbourhoods are only
    aggregated, never collected into lists. Each iteration is materialized with ``store`` to avoid recomputation.
    """
    mappings = []
    edges_df = store(_distinct_links(edges_df))
    while not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        representative = min_by("near", xxhash64(lit(len(mappings)), "near"))
        mapping_df = store(
            neighbours_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping_df)
        source_mapped_df = edges_df.join(mapping_df.toDF("a", "new_a"), "a")
        contracted_df = source_mapped_df.join(
            mapping_df.toDF("b", "new_b"), "b"
        ).selectExpr("new_a AS a", "new_b AS b")
        edges_df = store(_distinct_links(contracted_df))

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        resolved_df = mapping_df.toDF("node", "via").join(
            components_df.toDF("via", "final"), "via", "left"
        )
        components_df = resolved_df.selectExpr(
            "node", "coalesce(final, via) AS component"
        )
    return components_df


def _distinct_links(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
