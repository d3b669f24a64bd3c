import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from jobledger.llm.search import segment_statistics, top_k
from tests.builders import records
from tests.llm.corpora import vectors


def collect_sorted_rows(df):
    return sorted(tuple(row.values()) for row in records(df))


def test_finer_segments_give_tighter_lower_bounds():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 500, 37))
    bounds = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(1)
        for length in (32, 8, 2)
    ]
    assert (np.diff([*bounds, np.square(left - right).sum(1)], axis=0) >= -1e-6).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, metric):
    rng = np.random.default_rng(1)
    points = np.cumsum(rng.integers(-2, 3, (900, 37)), axis=1)
    points[rng.choice(900, 300)] = points[20]
    vectors_df = vectors(spark, points.tolist(), "vector", pa.int64())
    expected = []
    for query_id in range(0, 900, 20):
        distances = np.square(points - points[query_id]).sum(1)
        scores = points @ points[query_id] if metric == "inner_product" else -distances
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank + 1, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5])
        ]
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, metric, 16, 300
    )
    assert collect_sorted_rows(result_df) == expected


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    large_value = 2**31 + 1
    vectors_df = vectors(
        spark,
        [[large_value, 1], [large_value], None, [1, None], [], [large_value, 1]],
        "vector",
        pa.int64(),
    )
    expected = [(0, 1, 5, large_value**2 + 1), (0, 2, 1, large_value**2), (0, 3, 4, 0)]
    assert (
        collect_sorted_rows(top_k(vectors_df.filter("vec_id IN (0, 2, 3)"), vectors_df))
        == expected
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = vectors(spark, [[2**40], [2**40]], "vector", pa.int64())
    with pytest.raises(PythonException, match="64 bits"):
        top_k(vectors_df, vectors_df).collect()
