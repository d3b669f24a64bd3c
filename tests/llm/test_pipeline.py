from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import records
from tests.llm.corpora import (
    brute_force_clusters,
    brute_force_kept_words,
    shingle_set,
    words_of,
)
from tests.llm.test_odd_tables import ROWS, make_edge_case_table


def collect_stage_results(spark, docs_df, data_dir, scratch):
    """Return the input rows and each stage's output rows, sorted by document ID."""
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], str(data_dir))))
    return [records(df.orderBy("doc_id")) for df in stage_dfs]


def test_each_stage_transforms_previous_stage_output(spark, data_root, scratch):
    data_dir = data_root / "sf0.001"
    docs_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    raw, clean, deduplicated, trimmed, mixed, encoded = collect_stage_results(
        spark, docs_df, data_dir, scratch
    )
    assert 0.8 * len(raw) < len(clean) < len(raw) and all(row in raw for row in clean)

    sets = [shingle_set(row["text"], 5) for row in clean]
    clusters = brute_force_clusters(
        len(sets),
        lambda a, b: sets[a]
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]),
    )
    assert (
        deduplicated
        == [row for i, row in enumerate(clean) if clusters[i][1] == i]
        != clean
    )

    kept_words = brute_force_kept_words([row["text"] for row in deduplicated], 50)
    assert [words_of(row["text"]) for row in trimmed] == [
        words for words in kept_words if words
    ]
    assert trimmed != deduplicated

    mixed_word_count = sum(len(words_of(row["text"])) for row in mixed)
    assert mixed_word_count == pytest.approx(sum(map(len, kept_words)), abs=10)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert len(copy_counts) < len(trimmed) and max(copy_counts.values()) == 3
    assert Counter(row["doc_id"] for row in encoded) == copy_counts

    pipeline_output = records(corpus_pipeline.run(spark, str(data_dir)))
    assert sorted(map(repr, pipeline_output)) == sorted(map(repr, encoded))


@pytest.mark.parametrize("rows, sizes", [(ROWS, [7, 7, 2, 2, 1, 1]), ([], [0] * 6)])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, data_root, scratch, rows, sizes
):
    results = collect_stage_results(
        spark, make_edge_case_table(spark, rows), data_root / "sf0.001", scratch
    )
    assert list(map(len, results)) == sizes
