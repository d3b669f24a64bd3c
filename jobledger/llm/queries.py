"""Queries that run each corpus operator on a data directory, with DuckDB SQL where expressible."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import bpe, mixing, sharding, toxicity, warc
from jobledger.llm.embeddings import cosine_clusters
from jobledger.llm.frames import finite_vector, select_id_and_text, deduplicate_by_id
from jobledger.llm.jaccard import jaccard_clusters
from jobledger.llm.licenses import scan_licenses
from jobledger.llm.search import top_k
from jobledger.llm.substrings import build_repeat_report
from jobledger.operators.columns import with_columns
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import table_path

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Selects the 20% holdout set, whose labels must not be used for training.
HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"

# Placeholder: `pages` has no fetch timestamp, but a WARC record requires a date.
UNKNOWN_CAPTURE_TIME = datetime.fromtimestamp(0, timezone.utc)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the Parquet tables `documents`, `embeddings`, `pages` or `labels`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their strictest terms, and the match locations."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size(matches) AS n_matches",
        "array_join(licenses, ',') AS licenses",
        "terms",
        "to_json(matches) AS matches",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into 24 shards of equal row counts, co-locating identical texts."""
    docs = deduplicate_by_id(
        select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    )
    assignments = sharding.assign_shards(
        docs, sharding.link_identical_texts(docs), NUM_SHARDS
    )
    doc_metadata = with_columns(docs, data="binary(coalesce(text, ''))").selectExpr(
        "doc_id",
        "length(data) + 8L AS size",
        "crc32(data) AS text_crc32",
        "'rows' AS law",
    )
    return with_columns(
        doc_metadata.join(assignments, "doc_id"), grown_shard="int(NULL)"
    )


EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.9
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of 0.9 or more, marking one each as kept."""
    return cosine_clusters(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


SHINGLE_CLUSTERS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1),
        lambda i: concat_ws(' ', w[i], w[i+1], w[i+2], w[i+3])
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, any_value(n) AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def shingle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_clusters(docs, width=4, threshold=0.85)


TOP_INNER_PRODUCTS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by quantized inner product for every 100th embedding."""
    quantized = F.transform(
        finite_vector("embedding"), lambda value: F.floor(1024 * value)
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS pos FROM split
), windows AS (
    SELECT *, CASE WHEN pos + 50 <= n THEN sha256(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS digest
    FROM words
), seen AS (
    SELECT *, digest IS NOT NULL AND min(doc_id) OVER (PARTITION BY digest) < doc_id AS repeated
    FROM windows
), marked AS (
    SELECT doc_id, word, pos, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM seen
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    report = build_repeat_report(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    return with_columns(report, kept_sha256="sha2(kept_words, 256)").drop("kept_words")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE ids and decode it, returning digests of the ids and the text."""
    ranks = bpe.load_ranks(RANKS_FILE)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).selectExpr(
        "doc_id", "n_tokens", "sha2(token_ids, 256) AS ids_sha256", "token_ids"
    )
    return with_columns(
        bpe.decode(encoded, ranks), decoded_sha256="sha2(decoded, 256)"
    ).drop("decoded")


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, then read them back and index them."""
    with Scratch(spark) as scratch:
        warc_dir = scratch.new_path("warc")
        warc.write_warc(
            read_corpus_table(spark, data_dir, "pages"), warc_dir, UNKNOWN_CAPTURE_TIME
        )
        return warc.build_page_index(warc.read_warc(spark, warc_dir))


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the non-holdout `docs`, using the `labels` table in `data_dir`."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_FILTER})"
    )
    return toxicity.train_on_labels(
        select_id_and_text(docs).filter(f"NOT ({HOLDOUT_FILTER})"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the 80% training split."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    scored = with_columns(
        docs,
        held_out=HOLDOUT_FILTER,
        score=train_toxicity(docs, data_dir).score(docs.text),
    )
    return with_columns(scored.drop("text"), predicted="int(score >= 0.5)")
