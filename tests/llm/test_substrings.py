import random

import pytest

from jobledger.llm.substrings import (
    DIFFERENCE_COVERS,
    select_cover,
    remove_repeats,
    build_repeat_report,
    find_repeated_spans,
)
from jobledger.operators.columns import with_columns
from tests.llm.corpora import (
    brute_force_kept_words,
    index_by_id,
    make_documents,
    make_overlapping_texts,
    make_random_words,
    words_of,
)


def assert_equals_brute_force(spark, texts, window):
    actual = index_by_id(build_repeat_report(make_documents(spark, texts), window))
    for doc_id, (text, kept_words) in enumerate(
        zip(texts, brute_force_kept_words(texts, window))
    ):
        n_words = len(words_of(text))
        expected = {
            "n_words": n_words,
            "n_removed": n_words - len(kept_words),
            "kept_words": " ".join(kept_words),
        }
        assert actual[doc_id] == {"doc_id": doc_id, **expected}
    return [actual[doc_id]["n_removed"] for doc_id in range(len(texts))]


def test_difference_covers_generate_all_residues():
    for period, residues in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(
            range(period)
        )
    assert all(select_cover(window).anchor >= 1 for window in range(1, 200))
    assert (select_cover(50).period, select_cover(50).anchor) == (31, 20)


@pytest.mark.parametrize("window, vocabulary", [(50, 500), (10, 2), (1, 500)])
def test_removal_matches_brute_force(spark, window, vocabulary):
    texts = make_overlapping_texts(window, length=400, vocabulary=vocabulary)
    assert sum(assert_equals_brute_force(spark, texts, window)) > 1000


def test_detects_window_length_repeats_at_every_offset_and_ignores_shorter(spark):
    passage = [f"p{i}" for i in range(50)]
    texts = [
        " ".join([*(f"x{offset}.{size}.{n}" for n in range(offset)), *passage[:size]])
        for size in (49, 50)
        for offset in range(63)
    ]
    assert assert_equals_brute_force(spark, texts, 50) == [0] * 64 + [50] * 62


def test_handles_periodic_and_long_texts(spark):
    long_doc = make_random_words(random.Random(4), 30_000)
    texts = [
        "a " * 400,
        "a b " * 200,
        "a " * 70 + "b a " * 40,
        " ".join(long_doc + long_doc[:90]),
    ]
    texts += [" ".join(long_doc[29_000:] + long_doc[5:9_000]), "a " * 49]
    assert assert_equals_brute_force(spark, texts, 50) == [0, 0, 150, 0, 9_995, 0]


def test_remove_repeats_preserves_remaining_whitespace(spark):
    texts = ["a b c d", " x\ny  a b\tc z\n\nb c d é ", "a b c", None, "a  b"]
    docs_df = with_columns(make_documents(spark, texts), n_chars="bigint(length(text))")
    spans = index_by_id(find_repeated_spans(docs_df, 3))
    assert {doc_id: (row["starts"], row["ends"]) for doc_id, row in spans.items()} == {
        1: ([2, 6], [5, 9]),
        2: ([0], [3]),
    }
    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in remove_repeats(docs_df, 3).collect()
    }
    assert actual == {
        0: ("a b c d", 7),
        1: ("x\ny  z\n\né ", 10),
        3: (None, None),
        4: ("a  b", 4),
    }
