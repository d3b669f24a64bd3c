import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from jobledger.llm import queries
from jobledger.queries.catalogue import get_reference_sql
from tests.builders import assert_same_rows, read_rows
from tests.llm.corpora import index_by_id
from tests.llm.test_sharding import check_balanced_shards

WITH_SQL = [
    queries.embedding_clusters,
    queries.shingle_clusters,
    queries.top_inner_products,
    queries.repeated_passages,
    queries.archive_round_trip,
]


@pytest.mark.parametrize("query", WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.register(name, pq.read_table(data_root / "sf0.01" / f"{name}.parquet"))
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    result_df = query(spark, str(data_root / "sf0.01"))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def test_shard_metadata_matches_documents(spark, data_root):
    result_df = queries.balanced_shards(spark, str(data_root / "sf0.01"))
    shards = check_balanced_shards(result_df, 24)
    actual = index_by_id(result_df)
    rows = read_rows(data_root / "sf0.01", "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    for doc_id, data in texts.items():
        metadata = [
            actual[doc_id][name]
            for name in ("size", "text_crc32", "law", "grown_shard")
        ]
        assert metadata == [len(data) + 8, zlib.crc32(data), "rows", None]
    assert len({(data, shards[doc_id]) for doc_id, data in texts.items()}) == len(
        set(texts.values())
    )


def test_source_mix_preserves_corpus_size(spark, data_root):
    rows = index_by_id(queries.source_mix(spark, str(data_root / "sf0.001"))).values()
    sources = {row["source"] for row in rows}
    assert abs(sum(row["taken"] - row["size"] for row in rows)) <= len(sources) / 2
