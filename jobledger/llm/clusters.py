"""Build clusters from the edges found in each tile, without shuffling the full edge list.

A tile of n rows can produce n * n edges but emits at most n rows: each node's degree and the
smallest id in its component within the tile. These star graphs preserve the original connectivity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.components import with_component
from jobledger.operators.joins import lookup
from jobledger.sources.scratch import Scratch

STAR_SCHEMA = "node long, root long, links long"


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given undirected (src, dst) edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        crosses_components = roots[src] != roots[dst]
        src = roots[src[crosses_components]]
        dst = roots[dst[crosses_components]]
    return roots


def build_tile_stars(
    ids: np.ndarray, degrees: np.ndarray, edges: list[np.ndarray]
) -> pa.Table:
    """Build a tile's `STAR_SCHEMA` table. Each item in `edges` is a 2 x n array of node indices."""
    components = connected_components(
        len(ids), *np.hstack([np.empty((2, 0), np.int64), *edges])
    )
    roots = ids.copy()
    np.minimum.at(roots, components, ids)
    has_edges = degrees > 0
    return pa.table(
        {
            "node": ids[has_edges],
            "root": roots[components[has_edges]],
            "links": degrees[has_edges],
        }
    )


def with_clusters(
    members: DataFrame, stars: DataFrame, id_col: str, scratch: Scratch
) -> DataFrame:
    """Add `n_links` and `component_id` to every row, using the representatives' star graphs.

    `members` has the columns `id_col`, `copies` (the size of the row's exact-duplicate group) and
    `representative` (the smallest id in that group). `stars` is read twice, so materialise it first.
    """
    degrees = aggregate_by(stars, ["node"], links="sum(links)")
    nodes = with_component(
        degrees, "node", stars.select("node", "root"), scratch, "root"
    )
    return with_columns(
        lookup(
            members,
            nodes.withColumnRenamed("node", "representative"),
            ["representative"],
        ),
        n_links="coalesce(links, 0) + coalesce(copies, 1) - 1",
        component_id=f"coalesce(root, representative, {id_col})",
    )
