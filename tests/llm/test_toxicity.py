import random
import shutil
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from jobledger.llm.arrays import Ragged, sizes_to_offsets
from jobledger.llm.queries import toxicity_scores
from jobledger.llm.toxicity import drop_toxic, minimise_risk, train, train_on_labels
from tests.builders import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    make_random_words,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["Grumblewort", "snargle!", "«blörf»"]


def make_examples(*groups):
    rows = [features for features, count in groups for _ in range(count)]
    return Ragged(
        np.array(sum(rows, []), np.int64), sizes_to_offsets([len(row) for row in rows])
    )


def make_random_text(rng, count):
    # Random words share almost no stems, so each adds about four features.
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)
    )


def test_class_prior_corrects_for_unlabelled_positives():
    positives = make_examples(([0], 60), ([0, 1], 40))
    unlabelled = make_examples(([0], 180), ([0, 1], 120), ([1], 200), ([], 500))
    weights, bias = minimise_risk(positives, unlabelled, np.full(2, 50.0), prior=0.3)
    assert bias + weights[0] > 2 and bias + weights[1] < -2


def test_detects_all_toxic_documents_from_few_labelled_positives(spark):
    rng = random.Random(0)
    texts = [make_random_words(rng, rng.randrange(5, 120)) for _ in range(900)] + [
        make_random_words(rng, 50_000)
    ] * 2
    toxic_ids = set(range(0, len(texts), 5))
    texts = [
        " ".join(words + rng.choices(INSULTS, k=n in toxic_ids))
        for n, words in enumerate(texts)
    ]
    docs = make_documents(spark, texts + EDGE_CASE_TEXTS)
    model = train(
        docs.filter("doc_id % 5 = 0 AND doc_id < 300"),
        docs,
        prior=0.2,
        max_examples=600,
    )
    assert (
        set(index_by_id(drop_toxic(docs, model)))
        == set(range(len(texts) + len(EDGE_CASE_TEXTS))) - toxic_ids
    )


def test_detects_unseen_variant_of_known_insult(spark):
    rng = random.Random(1)
    variants = [f"snarg{suffix}" for suffix in ("le", "ing", "ed", "ard")]
    texts = [
        " ".join(make_random_words(rng, 30) + rng.choices(variants, k=3 * (n % 5 == 0)))
        for n in range(600)
    ]
    docs = make_documents(spark, texts)
    model = train(docs.filter("doc_id % 10 = 0"), docs, prior=0.2)
    unseen_docs = make_documents(spark, ["w4 snargoid w8", "w4 snail w8"])
    assert set(index_by_id(drop_toxic(unseen_docs, model))) == {1}


def test_model_includes_all_discriminative_features(spark):
    rng = random.Random(2)
    discriminative_text = make_random_text(rng, 2000)
    docs = make_documents(
        spark, [f"{discriminative_text if n < 5 else ''} {n}" for n in range(100)]
    )
    model = train(docs.filter("doc_id < 5"), docs, prior=0.05)
    prefixes = {
        word[:size] for word in discriminative_text.split() for size in (4, 5, 6, 8)
    }
    assert len(model.features) == len(prefixes)


def test_training_deduplicates_copies_of_long_toxic_text(spark):
    rng = random.Random(3)
    texts = [
        " ".join(make_random_words(rng, 30) + rng.choices(INSULTS, k=n % 7 == 0))
        for n in range(3500)
    ]
    docs = make_documents(spark, texts)
    long_text_df = make_documents(
        spark, [f"{make_random_text(rng, 1500)} {INSULTS[0]}"]
    ).select("text")

    def train_with_copies(num_copies):
        duplicates_df = (
            spark.range(3500, 3500 + num_copies).toDF("doc_id").crossJoin(long_text_df)
        )
        corpus = docs.filter("doc_id >= 500").union(duplicates_df)
        label_expr = "int(doc_id % 7 = 0 OR doc_id >= 3500) AS toxic"
        return train_on_labels(
            corpus, corpus.filter("doc_id % 5 < 2").selectExpr("doc_id", label_expr)
        )

    model = train_with_copies(1000)
    clean_docs = index_by_id(drop_toxic(docs.filter("doc_id < 500"), model))
    assert set(clean_docs) == {n for n in range(500) if n % 7}
    assert all(map(np.array_equal, model, train_with_copies(1)))


def test_learns_insult_among_many_more_frequent_words(spark):
    neutral_text = make_random_text(random.Random(4), 70_000)
    texts = [
        f"{neutral_text if n < 30 else ''} {INSULTS[0] if n < 8 else ''} {n}"
        for n in range(60)
    ]
    docs = make_documents(spark, texts)
    model = train(docs.filter("doc_id < 9"), docs, prior=0.15)
    assert set(index_by_id(drop_toxic(docs, model).select("doc_id"))) == set(
        range(8, 60)
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    scores = index_by_id(toxicity_scores(spark, str(data_root / "sf0.1")))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = read_rows(data_root / "sf0.1", "labels")
    labels = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    y_true, y_pred = np.array(
        [(row["toxic"], scores[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.88


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    labels = read_rows(data_root / "sf0.01", "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(data_root / "sf0.01" / "documents.parquet", tmp_path)
    scores = [
        index_by_id(toxicity_scores(spark, str(path)))
        for path in (tmp_path, data_root / "sf0.01")
    ]
    assert scores[0] == scores[1]
