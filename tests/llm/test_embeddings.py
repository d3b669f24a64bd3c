import numpy as np
import pytest

from jobledger.llm.cover_tree import (
    CoverTree,
    find_close_node_pairs,
    build_tree,
    level_radii,
)
from jobledger.llm.embeddings import cosine_clusters
from tests.llm.corpora import brute_force_clusters, index_by_id, vectors


def make_clustered_vectors(seed, count, dim, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))[rng.zipf(1.6, count) % 12]
    points = centres + spread * rng.random((count, 1)) * rng.normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(unit_vectors, distance):
    order, levels = build_tree(unit_vectors, level_radii(distance))
    return CoverTree(unit_vectors[order], levels, level_radii(distance))


def test_levels_are_nested_and_radii_halve():
    tree = build_cover_tree(make_clustered_vectors(0, 900, 4, 1.0), 0.4)
    radii = level_radii(0.4)
    for parent_level, level, radius in zip(tree.levels, tree.levels[1:], [*radii, 0]):
        assert set(parent_level.starts) <= set(level.starts)
        assert level.radii.max() <= radius + 1e-7
    assert [2 * radius for radius in radii[1:]] == radii[:-1]


@pytest.mark.parametrize(
    "width, distance", [(2, 0.1), (3, 0.45), (16, 0.45), (64, 0.45), (8, 1.3)]
)
def test_traversal_covers_only_close_pairs_exactly_once(width, distance):
    unit_vectors = make_clustered_vectors(width, 1200, width, 0.8)
    left = build_cover_tree(unit_vectors[:700], distance)
    right = build_cover_tree(unit_vectors[700:], distance)
    coverage = np.zeros((700, 500), int)
    node_pairs = np.hstack(list(find_close_node_pairs(left, right, distance)))
    is_close = left.units @ right.units.T >= 1 - distance**2 / 2
    for i, left_size, j, right_size, all_close in node_pairs.T:
        coverage[i : i + left_size, j : j + right_size] += all_close or is_close[i, j]
    assert (coverage == is_close).all()
    assert node_pairs.shape[1] < coverage.sum()


@pytest.mark.parametrize("width", [3, 64])
def test_clusters_match_brute_force(spark, width):
    unit_vectors = make_clustered_vectors(1, 300, width, 0.7)
    unit_vectors = np.vstack(
        [unit_vectors, unit_vectors[:20], np.tile(unit_vectors[7], (80, 1))]
    )
    similarities = unit_vectors @ unit_vectors.T
    scaled = unit_vectors * (1 + np.arange(len(unit_vectors)) % 3)[:, None]
    actual = index_by_id(
        cosine_clusters(vectors(spark, scaled.tolist()), block_vectors=20), "vec_id"
    )
    expected = brute_force_clusters(
        len(unit_vectors), lambda a, b: similarities[a, b] >= 0.9
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == expected
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in actual.items()
    )


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [[1e300, 0.0], [1e-300], [3.0, 4.0], [3.0, -4.000001]]
    actual = index_by_id(
        cosine_clusters(vectors(spark, invalid + valid), threshold=0.6), "vec_id"
    )
    assert [actual[vec_id]["n_links"] for vec_id in range(16)] == [0] * 12 + [
        2,
        2,
        2,
        0,
    ]
    assert [actual[vec_id]["component_id"] for vec_id in range(16)] == [
        *range(12),
        12,
        12,
        12,
        15,
    ]
