import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from jobledger.llm.arrays import chunk_batches
from jobledger.llm.words import (
    tokenize_alphanumeric,
    hash_shingles,
    tokenize_whitespace,
)
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \n\x0b\x1c\x00É9. 😀中", max_size=40), min_size=1
)


def decode_words(words):
    tokens = [
        words.texts.values[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(tokenize_whitespace(column)) == [
        words_of(text) for text in texts
    ]
    expected = [regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()) for text in texts]
    assert decode_words(tokenize_alphanumeric(column)) == expected


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    hashes = hash_shingles(
        tokenize_whitespace(pa.array(texts, pa.string())).hashes(), 2
    ).values.tolist()
    shingles = [
        tuple(words[start : start + 2])
        for words in map(words_of, texts)
        for start in range(max(len(words) - 1, bool(words)))
    ]
    assert len(hashes) == len(shingles)
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_long_words_with_swapped_blocks_hash_differently():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a",
        "a\x00",
        "a" * 9,
    ]
    assert len(
        set(tokenize_whitespace(pa.array([" ".join(words)])).hashes().values)
    ) == len(words)


def test_chunk_batches_does_not_split_rows():
    texts = [None, "x" * 25, "", "abc", "defgh", "y" * 9, None]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})], size=10))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
