"""Connected components using alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path and the edge list never grows. A node's neighbours
are only ever aggregated to their minimum, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.iteration import iterate_to_fixed_point
from jobledger.operators.joins import lookup
from jobledger.sources.scratch import Scratch


def _star_step(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges from a `node` to a smaller `root`."""
    parents = aggregate_by(edges, ["node"], parent="min(root)").withColumnRenamed(
        "node", "root"
    )
    large_star = lookup(edges, parents, ["root"]).selectExpr(
        "node", "coalesce(parent, root) AS root"
    )
    min_roots = aggregate_by(large_star, ["node"], smallest="min(root)")
    return (
        lookup(large_star, min_roots, ["node"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def with_component(
    df: DataFrame,
    node_col: str,
    links: DataFrame,
    scratch: Scratch,
    output_col: str = "component",
) -> DataFrame:
    """Add each row's component id: the smallest node reachable from `node_col` through `links`.

    `links` is an edge list with two non-null columns. An isolated node is its own component.
    """
    edges = (
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    components = iterate_to_fixed_point(edges, _star_step, scratch).toDF(
        node_col, output_col
    )
    return with_columns(
        lookup(df, components, [node_col]),
        **{output_col: f"coalesce({output_col}, {node_col})"},
    )
