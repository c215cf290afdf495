"""Connected components by iterative graph contraction, using skew-aware joins to handle high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.joins import skew_aware_join
from backshelf.scratch import materialize, get_table_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration merges every node into its smallest neighbour and drops the resulting
    self-loops. Node ids should be hashes, so that chains collapse in a logarithmic number of iterations.
    """
    roots = None
    while get_table_size(edges).n_rows:
        parents = materialize(
            edges.groupBy(F.expr("greatest(a, b) AS node")).agg(
                F.expr("min(least(a, b)) AS root")
            )
        )
        if roots is None:
            roots = parents
        else:
            new_mappings = parents.join(roots.select("node"), "node", "left_anti")
            roots = materialize(
                replace_with_roots(roots, parents, "root").unionByName(new_mappings)
            )
        contracted_edges = replace_with_roots(
            replace_with_roots(edges, parents, "a"), parents, "b"
        )
        edges = materialize(contracted_edges.filter("a != b").distinct())
    return (
        edges.selectExpr("a AS node", "b AS root") if roots is None else roots
    ).filter("node != root")


def replace_with_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    salted = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    root_lookup = roots.selectExpr(f"node AS {node_col}", "root AS _root")
    joined = skew_aware_join(
        salted, root_lookup, node_col, "left", spread_by="_row_hash", bounded_by=roots
    )
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )
