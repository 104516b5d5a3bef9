"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Each edge points from a `child` to a smaller `parent`. The edge count never grows and paths shorten
geometrically, so even long chains converge in a few iterations. Neighbours are aggregated to their
minimum and never collected, so a node with millions of them does not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txmart.operators.joins import lookup_join
from txmart.scratch import ScratchDirectory


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, ["parent"], ["child"]).selectExpr(
        "child", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame, count_in: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = lookup_join(
        edges,
        _find_min_parents(edges),
        ["child"],
        ["parent"],
        "inner",
        count_in=count_in,
    )
    return joined.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_child) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .count()
        == 0
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (`child`) to the minimum node of its component (`parent`). The minimum itself gets no row."""
    scratch_dir = ScratchDirectory(edges.sparkSession, "edges")
    edges = scratch_dir.store(edges.where("child <> parent").distinct())
    while not _is_star_forest(edges):
        previous_dir = scratch_dir
        scratch_dir = ScratchDirectory(edges.sparkSession, "edges")
        edges = scratch_dir.store(
            _small_star(_large_star(edges).distinct(), count_in=edges)
        )
        previous_dir.discard()
    return edges
