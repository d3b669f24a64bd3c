"""Test every operator with empty input, null IDs, duplicate rows and column name collisions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobledger.llm import bpe, mixing, sharding, toxicity, warc
from jobledger.llm.embeddings import cosine_clusters
from jobledger.llm.frames import StepMaterializer, deduplicate_by_id
from jobledger.llm.jaccard import jaccard_clusters
from jobledger.llm.licenses import scan_licenses
from jobledger.llm.queries import RANKS_FILE, UNKNOWN_CAPTURE_TIME
from jobledger.llm.search import top_k
from jobledger.llm.substrings import build_repeat_report
from tests.builders import records
from tests.llm.corpora import table

CONFLICTING_COLUMNS = """row rank rows count size score shard slot source_size target taken weight position
              epoch whole rest starts ends words new_text n_words n_links n_tokens component_id kept
              copies first digest original payload matches terms token_ids _key0 _order
              a.b""".split()

ROWS = [
    (None, "no id", "a", [1, 0]),
    (1, "the same text", None, [1, 1]),
    (1, "the same text", None, [1, 1]),
    (2, "the same text", "a", [1, 1]),
    (2, "this one loses", "b", [2, 0]),
    (2, None, "b", None),
    (3, None, None, None),
]


def make_edge_case_table(spark, rows):
    column_types = {
        "text": pa.string(),
        "source": pa.string(),
        "vector": pa.list_(pa.int64()),
    }
    aliases = ("vec_id", "doc_id"), ("page_id", "doc_id"), ("embedding", "vector")
    aliases += ("html", "text"), ("url", "source")
    extra_columns = {
        name: F.create_map(F.lit("x"), F.lit(1)) for name in CONFLICTING_COLUMNS
    }
    columns = {name: F.col(column) for name, column in aliases} | extra_columns
    return table(spark, rows, doc_id=pa.int64(), **column_types).withColumns(columns)


def shard(rows):
    return sharding.assign_shards(rows, sharding.link_identical_texts(rows), 24)


def mix(rows):
    return mixing.plan_mix(rows, mixing.assign_cyclic_weights(rows, [1]))


def archive(rows):
    warc_dir = StepMaterializer(rows.sparkSession).new_path("warc")
    warc.write_warc(rows, warc_dir, UNKNOWN_CAPTURE_TIME)
    return warc.build_page_index(warc.read_warc(rows.sparkSession, warc_dir))


def encode(rows):
    return bpe.encode(rows, bpe.load_ranks(RANKS_FILE))


def classify(rows):
    model = toxicity.train_on_labels(
        rows, rows.selectExpr("doc_id", "nullif(doc_id, 2) AS toxic")
    )
    return rows.select("doc_id", (model.score(rows.text) < 0.5).alias("clean"))


PER_ROW_IDS = [None, 1, 1, 2, 2, 2, 3]
CASES = {
    "licenses": (scan_licenses, "terms", zip(PER_ROW_IDS, [None] * 7)),
    "bpe": (encode, "n_tokens", zip(PER_ROW_IDS, [2, 3, 3, 3, 3, 0, 0])),
    "toxicity": (classify, "clean", zip(PER_ROW_IDS, [True] * 7)),
    "sharding": (shard, "slot", [(1, 0), (2, 0), (3, 0)]),
    "embeddings": (cosine_clusters, "component_id", [(1, 1), (2, 1), (3, 3)]),
    "jaccard": (jaccard_clusters, "component_id", [(1, 1), (2, 1), (3, 3)]),
    "search": (lambda rows: top_k(rows, rows), "score", [(1, 2), (2, 2)]),
    "mixing": (mix, "taken", [(1, 3), (2, 3), (3, 0)]),
    "substrings": (
        lambda rows: build_repeat_report(rows, 3),
        "n_removed",
        [(1, 0), (2, 3), (3, 0)],
    ),
    "warc": (archive, "payload_bytes", [(1, 13), (2, 13), (3, 0)]),
}


@pytest.mark.parametrize("operator, column, expected", CASES.values(), ids=CASES)
def test_operator_handles_edge_case_and_empty_tables(spark, operator, column, expected):
    result_df = operator(make_edge_case_table(spark, ROWS))
    actual = [(row[result_df.columns[0]], row[column]) for row in records(result_df)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    empty_df = operator(make_edge_case_table(spark, []))
    assert empty_df.dtypes == result_df.dtypes and not records(empty_df)


def test_deduplicate_by_id_preserves_all_columns(spark):
    df = make_edge_case_table(spark, ROWS)
    deduplicated_df = deduplicate_by_id(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(deduplicated_df.select("doc_id", "source").collect()) == [
        (1, None),
        (2, "a"),
        (3, None),
    ]


def test_table_is_broadcast_only_below_size_threshold(spark):
    with StepMaterializer(spark) as materializer:
        plans = [
            materializer.keep_for_join(spark.range(5), nested_size)
            ._jdf.queryExecution()
            .logical()
            .toString()
            for nested_size in ("0", "1000000")
        ]
    assert ["broadcast" in plan for plan in plans] == [True, False]
