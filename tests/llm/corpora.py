"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
import string

import pyarrow as pa

from tests.builders import records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "ONE",
    "é É x",
    "a\x00 b",
    "a b",
    "😀 😀",
]


def table(spark, rows, num_partitions=3, **column_types):
    columns = [
        pa.array(values, dtype) for *values, dtype in zip(*rows, column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types))).repartition(
        num_partitions
    )


def make_documents(spark, texts):
    return table(spark, list(enumerate(texts)), doc_id=pa.int64(), text=pa.string())


def vectors(spark, values, column_name="embedding", element_type=None):
    column_types = {
        "vec_id": pa.int64(),
        column_name: pa.list_(element_type or pa.float64()),
    }
    return table(spark, list(enumerate(values)), **column_types)


def index_by_id(df, id_column="doc_id"):
    rows = records(df)
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng, count, vocabulary=500):
    return [
        f"w{word_id}" * (1 + word_id % 4)
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = make_random_words(rng, rng.randrange(2))
    return words


def make_overlapping_texts(seed, count=120, length=150, vocabulary=500):
    """Generate a shuffled mix of duplicate, edited, self-repeating, spliced and edge-case texts."""
    rng = random.Random(seed)
    texts = [
        make_random_words(rng, rng.randrange(1, length), vocabulary)
        for _ in range(count // 6)
    ]
    while len(texts) < count:
        first, second = rng.choices(texts, k=2)
        split = rng.randrange(len(first) + 1)
        variants = [first, first[split:] + second[:split], first + first[:split]]
        texts.append(
            apply_random_edits(
                rng, rng.choices(variants, [4, 2, 1])[0], rng.randrange(3)
            )
        )
    corpus = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rng.shuffle(corpus)
    return corpus


def shingle_set(text, width):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = words_of((text or "").translate(ascii_lower))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(num_nodes, has_edge):
    """Map each node to its degree and the smallest node ID in its connected component."""
    neighbours = [
        [b for b in range(num_nodes) if a != b and has_edge(a, b)]
        for a in range(num_nodes)
    ]
    component_ids = {}
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node: (len(neighbours[node]), component_ids[node]) for node in range(num_nodes)
    }


def brute_force_kept_words(texts, window):
    seen, kept_words = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        kept_words.append(
            [word for pos, word in enumerate(words) if pos not in removed]
        )
        seen.update(ngrams)
    return kept_words
