import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from jobledger.llm import bpe, merging
from jobledger.llm.arrays import from_strings
from jobledger.llm.characters import LETTER, NUMBER, SPACE, classify_bytes
from jobledger.llm.pretokenize import find_piece_starts
from jobledger.llm.queries import RANKS_FILE, token_round_trip
from tests.builders import read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_documents

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''strevmlldS   \n\t 　\x1c\x85\x00é中9²!😀́"


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=30), min_size=1, max_size=5
    )
)
def test_pretokenization_matches_regex(texts):
    data = "".join(texts).encode()
    starts = find_piece_starts(from_strings(pa.array(texts))).tolist()
    pieces = [
        data[start:end].decode() for start, end in zip(starts, [*starts[1:], None])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "pattern, kind", [(r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)]
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    data = np.frombuffer(text.encode(), np.uint8)
    assert data[classify_bytes(data) == kind].tobytes() == bytes(
        matcher.encode_ordinary(text)
    )


def test_merges_match_tiktoken_batched_individually_and_after_cache_eviction(
    ranks, library, monkeypatch
):
    monkeypatch.setattr(merging, "CACHE_BYTES", 600_000)
    rng = random.Random(1)
    merger = merging.CachedMerger(ranks, merging.build_pair_ranks(ranks))
    for alphabet in ("ab", "etaoin", "aé中", "etaoin"):
        words = list(
            {"".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(2000)}
        )
        expected = [
            np.array(library.encode_ordinary(word), "<u4").tobytes() for word in words
        ]
        assert merger.packed_ids(pa.array(words, pa.binary())).to_pylist() == expected


def test_token_ids_and_offsets_match_tiktoken_and_text_round_trips(
    spark, ranks, library
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        " " * 5_000 + "x",
        "We'll see. " * 250_000,
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=200)) for _ in range(50)]
    encoded_df = bpe.encode(make_documents(spark, texts), ranks).selectExpr(
        "*", "token_ids AS ids"
    )
    actual = index_by_id(bpe.decode(encoded_df, ranks))
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        token_lengths = [len(token) for token in library.decode_tokens_bytes(ids)]
        assert actual[doc_id]["n_tokens"] == len(ids)
        assert actual[doc_id]["ids"] == np.array(ids, bpe.PACKED).tobytes()
        offsets = np.cumsum([0, *token_lengths], dtype=bpe.PACKED)[:-1]
        assert actual[doc_id]["token_offsets"] == offsets.tobytes()
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_unpacks_token_ids_and_round_trips_invalid_utf8(spark, ranks, library):
    texts = ["", "Hello wörld 😀"]
    df = bpe.encode(make_documents(spark, texts), ranks).withColumn(
        "ids", bpe.unpack_token_ids("token_ids")
    )
    assert [
        index_by_id(df)[doc_id]["ids"] for doc_id in (0, 1)
    ] == library.encode_ordinary_batch(texts)
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'8061FFC3F0') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded.hex()
        == "8061ffc3f0"
    )


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT X'FFFFFF00' AS token_ids"), ranks).collect()


def test_sample_corpus_encoding_matches_tiktoken(spark, data_root, library):
    actual = index_by_id(token_round_trip(spark, str(data_root / "sf0.001")))
    for row in read_rows(data_root / "sf0.001", "documents"):
        ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        assert list(actual[row["doc_id"]].values())[1:] == [len(ids), *digests]
