"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold, so covering
radii can accept or prune whole groups of vectors.

1. Deduplicate identical vectors, keeping one representative of each.
2. Assign each vector to the nearest of a bounded number of well-separated centres. These cells
   form the top of the tree, and two cells are paired only if their radii allow a match.
3. Split each cell into blocks of bounded size and build one cover tree per block.
4. Run a dual-tree traversal for each candidate pair of blocks (a tile). Node pairs entirely within
   the threshold are counted in bulk, so a dense cluster is never expanded into individual pairs.

Pruning requires clustered data. If vectors are uniformly distributed over many dimensions, no
metric tree can prune anything and the cost is quadratic in the row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, to_matrix
from jobledger.llm.clusters import STAR_SCHEMA, build_tile_stars, with_clusters
from jobledger.llm.cover_tree import (
    MARGIN,
    CoverTree,
    find_close_node_pairs,
    build_tree,
    level_radii,
)
from jobledger.llm.frames import StepMaterializer, finite_vector, deduplicate_by_id
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup

BLOCK_VECTORS = 4096

# Maximum number of top-level cells. Centres are chosen from a sample of four vectors per cell.
MAX_CELLS = 1024


def cosine_clusters(
    embeddings: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`), linking pairs with cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (number of other vectors linked directly),
    `component_id` (smallest id in the connected component) and `kept` (whether `vec_id` equals
    `component_id`).

    Similarity is computed in double precision, and shorter vectors are zero-padded. Vectors that
    are null, empty or zero, or contain a null or non-finite element, have no links. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored.
    `block_vectors` affects task sizes only, not the result.
    """
    if not -1 < threshold < 1:
        raise ValueError("threshold must lie strictly between -1 and 1")
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vector = F.when(
        F.exists("embedding", lambda value: value != 0), finite_vector("embedding")
    )
    vectors = deduplicated.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    valid_vectors = vectors.dropna()
    with StepMaterializer(embeddings.sparkSession) as steps:
        distinct = steps.write(
            aggregate_by(
                valid_vectors,
                ["vector"],
                representative="min(vec_id)",
                copies="count(1)",
            ),
            width="coalesce(max(size(vector)), 1)",
        )
        members = lookup(vectors, distinct.rows, ["vector"]).drop("vector")
        dim = distinct.metrics["width"]
        distance = (2 - 2 * threshold) ** 0.5
        num_cells = min(MAX_CELLS, 1 + distinct.count // (4 * block_vectors))
        centres = _select_farthest_first_centres(distinct.rows, num_cells, dim)
        assignments = steps.keep(_assign_cells(distinct.rows, centres))
        layout = F.broadcast(
            _compute_cell_layout(assignments, centres, distance, block_vectors)
        )
        trees = steps.keep(
            _build_cover_trees(assignments.join(layout, "cell"), dim, distance)
        )
        stars = steps.keep(_traverse_tiles(trees.join(layout, "cell"), dim, threshold))
        result = with_clusters(members, stars, "vec_id", steps).selectExpr(
            "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
        )
        return StepMaterializer(embeddings.sparkSession).keep(result)


def _rescale_vectors(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Scale each vector exactly, by a power of two, to avoid overflow or underflow when squaring."""
    vectors = to_matrix(column, dim)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _select_farthest_first_centres(
    vectors: DataFrame, num_centres: int, dim: int
) -> np.ndarray:
    """Select centres by farthest-first traversal, the order in which cover tree levels add points."""
    sample = (
        vectors.orderBy(F.xxhash64("representative"))
        .limit(4 * num_centres)
        .select("vector")
    )
    unit_vectors = _l2_normalize(_rescale_vectors(sample.toArrow()["vector"], dim))
    centre_indices = []
    max_similarity = np.full(len(unit_vectors), -2.0)
    for _ in range(min(num_centres, len(unit_vectors))):
        centre_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[centre_indices[-1]]
        )
    return unit_vectors[centre_indices]


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's nearest `cell` and its distance to that cell's centre as `offset`."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                _l2_normalize(_rescale_vectors(batch["vector"], centres.shape[1]))
                @ centres.T
            )
            batch = batch.append_column("cell", pa.array(cosines.argmax(1)))
            yield batch.append_column(
                "offset", pa.array(_cosine_to_euclidean(cosines.max(1)))
            )

    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, cell long, offset double"
    )


def _compute_cell_layout(
    assignments: DataFrame, centres: np.ndarray, distance: float, block_vectors: int
) -> DataFrame:
    """Return each cell's block id range and the ranges of all cells that may contain a match.

    The result has at most `MAX_CELLS` rows of at most `MAX_CELLS` integer pairs each, so it is safe
    to collect and broadcast.
    """
    stats = aggregate_by(
        assignments, ["cell"], size="count(1)", radius="max(offset)"
    ).toArrow()
    cells, sizes, radii = (
        column.to_numpy() for column in stats.sort_by("cell").columns
    )
    block_offsets = sizes_to_offsets(-(-sizes // block_vectors)).astype(np.int32)
    gaps = (
        _cosine_to_euclidean(centres[cells] @ centres[cells].T) - radii - radii[:, None]
    )
    adjacency = np.minimum(gaps, gaps.T) <= distance + MARGIN
    neighbours = np.nonzero(adjacency)[1]
    bounds = sizes_to_offsets(adjacency.sum(1))
    layout = {
        "cell": cells,
        "first_block": block_offsets[:-1],
        "blocks": np.diff(block_offsets),
        "other_firsts": Ragged(block_offsets[neighbours], bounds).to_arrow(),
        "other_lasts": Ragged(block_offsets[neighbours + 1] - 1, bounds).to_arrow(),
    }
    return assignments.sparkSession.createDataFrame(pa.table(layout))


def _build_cover_trees(vectors: DataFrame, dim: int, distance: float) -> DataFrame:
    """Add each vector's `block`, and its `position` and `level` in that block's cover tree."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("representative")
        order, levels = build_tree(
            _l2_normalize(_rescale_vectors(block["vector"], dim)), level_radii(distance)
        )
        block = block.take(order).append_column(
            "position", pa.array(np.arange(len(order)))
        )
        return block.append_column("level", pa.array(levels))

    block_sql = "int(first_block + pmod(xxhash64(representative, 1), blocks)) AS block"
    rows = vectors.selectExpr("representative", "copies", "vector", "cell", block_sql)
    schema = f"{rows.schema.toDDL()}, position long, level int"
    return rows.groupBy("block").applyInArrow(build_block_tree, schema)


def _traverse_tiles(trees: DataFrame, dim: int, threshold: float) -> DataFrame:
    rows = with_columns(trees, others="explode(arrays_zip(other_firsts, other_lasts))")
    rows = with_columns(
        rows, other="explode(sequence(others.other_firsts, others.other_lasts))"
    )
    rows = with_columns(rows, low="least(block, other)", high="greatest(block, other)")
    columns = ("representative", "copies", "vector", "block", "position", "level")
    tiles = rows.select("low", "high", *columns).groupBy("low", "high")
    return tiles.applyInArrow(
        lambda tile: _traverse_tile(tile, dim, threshold), STAR_SCHEMA
    )


def _traverse_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Find the links between a tile's two blocks, or within the block if it has only one."""
    tile = tile.sort_by([("block", "ascending"), ("position", "ascending")])
    ids, copies, blocks, levels = (
        tile[name].to_numpy() for name in ("representative", "copies", "block", "level")
    )
    vectors = _rescale_vectors(tile["vector"], dim)
    distance = (2 - 2 * threshold) ** 0.5
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    radii = level_radii(distance)
    split = int(np.searchsorted(blocks, blocks[-1]))
    right = CoverTree(unit_vectors[split:], levels[split:], radii)
    left = CoverTree(unit_vectors[:split], levels[:split], radii) if split else right

    cumulative_copies = sizes_to_offsets(copies)
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    linked_sizes = np.zeros(len(ids), np.int64)
    edges = []
    for pairs in find_close_node_pairs(left, right, distance):
        pairs[2] += split
        borderline = np.flatnonzero(pairs[4] == 0)
        a, b = pairs[0, borderline], pairs[2, borderline]
        pairs[4, borderline] = (vectors[a] * vectors[b]).sum(1) / (
            norms[a] * norms[b]
        ) >= threshold
        pairs = pairs[:, pairs[4] == 1]
        edges.append(pairs[[0, 2]])
        # A block self-join already yields every pair in both directions.
        directions = [(pairs[:2], pairs[2:4]), (pairs[2:4], pairs[:2])][
            : 2 if split else 1
        ]
        for (starts, sizes), (other_starts, other_sizes) in directions:
            added_links = (
                cumulative_copies[other_starts + other_sizes]
                - cumulative_copies[other_starts]
            )
            np.add.at(link_deltas, starts, added_links)
            np.subtract.at(link_deltas, starts + sizes, added_links)
            np.maximum.at(linked_sizes, starts, sizes)
    positions = np.arange(len(ids))
    edges.append(
        np.stack(
            [np.repeat(positions, linked_sizes), concat_ranges(positions, linked_sizes)]
        )
    )
    return build_tile_stars(
        ids, np.cumsum(link_deltas[:-1]) - (0 if split else copies), edges
    )
