import math
import random
from collections import Counter, defaultdict

import pytest

from jobledger.llm.sharding import assign_shards, link_identical_texts
from tests.llm.corpora import index_by_id, make_documents, table


def check_balanced_shards(result_df, num_shards):
    """Assert that shards are balanced and slots contiguous, then return each document's shard."""
    rows_by_id = index_by_id(result_df)
    slots_by_shard = defaultdict(list)
    for row in rows_by_id.values():
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {doc_id: row["shard"] for doc_id, row in rows_by_id.items()}


def test_identical_texts_share_shard_regardless_of_partitioning(spark, configured):
    texts = [f"text {i % 560}" for i in range(700)] + ["text 1"] * 9 + ["", "", None]
    docs_df = make_documents(spark, texts)
    edges_df = link_identical_texts(docs_df)
    shards = check_balanced_shards(assign_shards(docs_df, edges_df, 7), 7)
    assert len(shards) == len(texts)
    assert len({(text, shards[doc_id]) for doc_id, text in enumerate(texts)}) == len(
        set(texts)
    )
    configured({"spark.sql.shuffle.partitions": "3"})
    assert (
        check_balanced_shards(assign_shards(docs_df.repartition(5), edges_df, 7), 7)
        == shards
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    docs_df = make_documents(
        spark, ["hot" if i % 3 == 0 else str(i) for i in range(300)]
    )
    shards = check_balanced_shards(
        assign_shards(docs_df, link_identical_texts(docs_df), 6), 6
    )
    assert max(Counter(shards[doc_id] for doc_id in range(0, 300, 3)).values()) == 50


@pytest.mark.parametrize("groups", [[70, 2, 2, 3], [95, 61, 44, 30, 9, 5]])
def test_large_groups_span_few_shards(spark, groups):
    texts = [
        f"group {group_id}" for group_id, size in enumerate(groups) for _ in range(size)
    ]
    texts += map(str, range(485 - len(texts)))
    docs_df = make_documents(spark, texts)
    shards = check_balanced_shards(
        assign_shards(docs_df, link_identical_texts(docs_df), 12), 12
    )
    shard_counts = Counter(
        text
        for text, _ in {(text, shards[doc_id]) for doc_id, text in enumerate(texts)}
    )
    for group_id, size in enumerate(groups):
        assert shard_counts[f"group {group_id}"] <= math.ceil(size / 40) + 1


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (a, b) for a in range(160) for b in range(a % 4, a, 4) if rng.random() < 0.4
    ]
    invalid_edges = [(1, 1), (None, 2), (3, 999), *edges[:9]]
    edges_df = table(spark, edges + invalid_edges, a="int64", b="int64")
    shards = check_balanced_shards(
        assign_shards(make_documents(spark, [""] * 160), edges_df, 4, max_passes=6), 4
    )
    assert len(shards) == 160
    assert sum(shards[a] != shards[b] for a, b in edges) < 0.3 * len(edges)
