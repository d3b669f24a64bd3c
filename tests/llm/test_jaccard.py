import random
from fractions import Fraction

import numpy as np
import pytest

from jobledger.llm import jaccard
from jobledger.llm.arrays import Ragged, sizes_to_offsets
from jobledger.llm.jaccard import (
    build_bitmaps,
    drop_near_duplicates,
    jaccard_clusters,
    intersection_sizes,
)
from tests.llm.corpora import (
    brute_force_clusters,
    index_by_id,
    make_documents,
    apply_random_edits,
    make_overlapping_texts,
    make_random_words,
    shingle_set,
)


def assert_equals_brute_force(spark, texts, width, threshold, **options):
    sets = [shingle_set(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    expected = brute_force_clusters(
        len(sets),
        lambda a, b: sets[a]
        and len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b]),
    )
    docs_df = make_documents(spark, texts)
    actual = index_by_id(
        jaccard_clusters(docs_df, width, threshold, count_links=True, **options)
    )
    assert {
        doc_id: (row["n_links"], row["component_id"]) for doc_id, row in actual.items()
    } == expected
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(sets))] == list(
        map(len, sets)
    )
    without_counts = index_by_id(jaccard_clusters(docs_df, width, threshold, **options))
    assert {
        doc_id: {**row, "n_links": expected[doc_id][0]}
        for doc_id, row in without_counts.items()
    } == actual
    return expected


@pytest.mark.parametrize(
    "width, threshold, vocabulary", [(4, 0.85, 500), (2, 0.5, 12), (5, 1, 500)]
)
def test_clusters_match_brute_force(spark, width, threshold, vocabulary):
    texts = make_overlapping_texts(width, vocabulary=vocabulary)
    expected = assert_equals_brute_force(spark, texts, width, threshold, block_sets=5)
    assert sum(n_links for n_links, _ in expected.values()) > 40


def test_handles_skewed_groups_boilerplate_and_long_texts(spark):
    rng = random.Random(1)
    page = make_random_words(rng, 100)
    boilerplate = make_random_words(rng, 60)
    long_doc = make_random_words(rng, 20_000)
    texts = [page] * 30 + [apply_random_edits(rng, page, 2) for _ in range(60)]
    texts += [
        boilerplate + make_random_words(rng, rng.randrange(30)) for _ in range(40)
    ]
    texts += [long_doc, apply_random_edits(rng, long_doc, 100)]
    assert_equals_brute_force(
        spark, [" ".join(words) for words in texts], 4, 0.85, block_sets=16
    )


def test_tile_assignments_are_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(5)
    assignment_counts = []
    compare_tiles = jaccard._compare_tiles

    def compare_tiles_spy(texts_df, assignments_df, *args):
        assignment_counts.append(assignments_df.selectExpr("sum(meets)").first()[0])
        return compare_tiles(texts_df, assignments_df, *args)

    monkeypatch.setattr(jaccard, "_compare_tiles", compare_tiles_spy)
    page = make_random_words(rng, 120)
    docs_df = make_documents(spark, [" ".join([*page, str(i)]) for i in range(2000)])
    actual = index_by_id(jaccard_clusters(docs_df, block_sets=20))
    assert {row["component_id"] for row in actual.values()} == {0}
    assert sum(assignment_counts) < 5 * 2000


def test_threshold_is_inclusive(spark):
    text_specs = [("a", 17), ("a", 20), ("b", 84), ("b", 100)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in text_specs
    ]
    expected = assert_equals_brute_force(spark, texts, 1, 0.85)
    assert [component for _, component in expected.values()] == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = " ".join(make_random_words(random.Random(2), 80))
    docs_df = make_documents(
        spark, [None, text, text.upper(), text + " more", "", "other words"]
    )
    assert sorted(index_by_id(drop_near_duplicates(docs_df))) == [0, 1, 4, 5]


def test_bitmap_hamming_distance_bounds_overlap_and_prunes_disjoint_sets():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 600)
    rows = [np.sort(hashes[start : start + 200]) for start in range(0, 400, 20)]
    sets = Ragged(np.concatenate(rows), sizes_to_offsets([200] * len(rows)))
    upper_bounds = (
        400 - np.bitwise_count(build_bitmaps(sets) ^ build_bitmaps(sets)[0]).sum(1)
    ) // 2
    overlaps = intersection_sizes(rows[0], sets)
    assert overlaps.tolist() == [max(0, 200 - start) for start in range(0, 400, 20)]
    assert (upper_bounds >= overlaps).all() and (
        upper_bounds[overlaps == 0] < 120
    ).all()
