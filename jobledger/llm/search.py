"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of length * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han
and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). The statistics
preserve a vector's norm, so they also give an upper bound on the inner product. Long segments give
a cheap, loose bound and short ones a tight bound; candidates that pass them all are scored exactly.

Queries and candidates are partitioned into blocks, and each pair of blocks is a task of bounded
size that returns k rows per query. Nothing is broadcast, so both sides can scale with the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobledger.llm.arrays import from_lists, to_matrix
from jobledger.llm.frames import StepMaterializer, deduplicate_by_id
from jobledger.operators.columns import with_columns

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192

# Bounds are computed in floating point, so widen them by this fraction of the squared norms.
_BOUND_TOLERANCE = 1e-9

# At each resolution, the top `_TRIAL_FACTOR * k` candidates by bound are scored exactly to set the
# pruning threshold.
_TRIAL_FACTOR = 4


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    query_block_size: int = QUERY_BLOCK,
    candidate_block_size: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer array `vector`. The score is the inner product for
    'inner_product' and the negated squared distance for 'euclidean'. Ranks start at 1 and ties go
    to the smaller id. A query never matches its own id. Shorter vectors are zero-padded, and a
    score that overflows 64 bits raises an error. Vectors that are null or contain a null are
    excluded. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be at least 1, and metric 'inner_product' or 'euclidean'"
        )
    materializer = StepMaterializer(queries.sparkSession)
    valid_queries, valid_candidates = (
        materializer.write(_filter_valid_vectors(side))
        for side in (queries, candidates)
    )
    grid_rows, grid_cols = (
        max(1, -(-side.count // block_size))
        for side, block_size in (
            (valid_queries, query_block_size),
            (valid_candidates, candidate_block_size),
        )
    )
    left = with_columns(
        valid_queries.rows,
        row=_hash_block_sql(grid_rows),
        column=_explode_blocks_sql(grid_cols),
    )
    right = with_columns(
        valid_candidates.rows,
        row=_explode_blocks_sql(grid_rows),
        column=_hash_block_sql(grid_cols),
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    tile_results = tiles.applyInArrow(
        lambda query_table, candidate_table: _search_tile(
            query_table, candidate_table, k, metric == "euclidean"
        ),
        "query_id long, vec_id long, score long",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return tile_results.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<LONG>) AS vector"
    )
    return deduplicate_by_id(typed, "vec_id", "vector").filter(
        "forall(vector, x -> x IS NOT NULL)"
    )


def _hash_block_sql(num_blocks: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_blocks}))"


def _explode_blocks_sql(num_blocks: int) -> str:
    return f"explode(sequence(0, {num_blocks - 1}))"


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so Euclidean distance gives the bound."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


class _VectorBlock:
    """A block of vectors with their squared norms and segment statistics, from coarse to fine."""

    def __init__(self, table: pa.Table, width: int):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = to_matrix(table["vector"], width)
        self.norms = np.square(self.vectors, dtype=np.float64).sum(1)
        segment_lengths = [length for length in (512, 128, 32, 8, 2) if length < width]
        self.statistics = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, euclidean: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            from_lists(side["vector"]).sizes().max() for side in (queries, candidates)
        )
        query_block = _VectorBlock(queries, width)
        candidate_block = _VectorBlock(candidates, width)
        results += [
            _search_query(query_block, row, candidate_block, k, euclidean)
            for row in range(len(queries))
        ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_query(
    queries: _VectorBlock, row: int, candidates: _VectorBlock, k: int, euclidean: bool
) -> np.ndarray:
    """Return one query's top `k` as an array of three rows: query id, candidate ids and scores."""
    query = queries.vectors[row]
    norm_sums = queries.norms[row] + candidates.norms

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        vectors = candidates.vectors[indices]
        scores = -np.square(vectors - query).sum(1) if euclidean else vectors @ query
        if norm_sums[indices].max(initial=0) >= 2.0**61:
            products = vectors @ query.astype(np.float64)
            float_scores = 2 * products - norm_sums[indices] if euclidean else products
            if (np.abs(float_scores - scores) > 2.0**62).any():
                raise OverflowError(
                    f"a score of query {queries.ids[row]} does not fit in 64 bits"
                )
        return scores

    remaining = np.flatnonzero(candidates.ids != queries.ids[row])
    threshold = -np.inf
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        if len(remaining) <= _TRIAL_FACTOR * k:
            break
        bounds = candidate_stats.take(remaining, axis=0) @ query_stats[row]
        if euclidean:
            bounds = 2 * bounds - norm_sums[remaining]
        shortlist = remaining[
            np.argpartition(-bounds, _TRIAL_FACTOR * k)[: _TRIAL_FACTOR * k]
        ]
        threshold = max(threshold, np.sort(compute_exact_scores(shortlist))[-k])
        remaining = remaining[
            bounds + _BOUND_TOLERANCE * norm_sums[remaining] >= threshold
        ]
    ids = candidates.ids[remaining]
    scores = compute_exact_scores(remaining)
    top_indices = np.lexsort((ids, ~scores))[:k]
    return np.stack(
        [
            np.full(len(top_indices), queries.ids[row]),
            ids[top_indices],
            scores[top_indices],
        ]
    )
