"""Byte-level BPE encoding and decoding from a rank file, as two map-only jobs.

Each chunk of texts is split into pieces by `pretokenize`. Every distinct piece is merged once and
cached, and vectorised gathers reassemble the token ids in text order. Ids and offsets are packed as
little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    chunk_batches,
    from_strings,
    to_binary,
)
from jobledger.llm.frames import select_id_and_text, limit_arrow_batch_size
from jobledger.llm.merging import PACKED, CachedMerger, build_pair_ranks
from jobledger.llm.pretokenize import find_piece_starts

# Larger than the default chunk size because the cache is indexed once per chunk.
_CHUNK_BYTES = 1 << 21


def load_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Load a rank file of base64 tokens and their ids from `directory` (default: TOKENIZER_DIR).

    The file is only needed on the driver. All 256 single-byte tokens must have a rank.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode the full text of each row without special tokens, matching tiktoken's output.

    Returns `doc_id`, `n_tokens`, `token_ids` and `token_offsets` (each token's starting byte
    offset). The last two are packed; see `unpack_token_ids`. A null or empty text has no tokens.
    Every row is encoded, including duplicates and null ids. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_pair_ranks(ranks))
    )
    token_sizes = from_strings(_tokens_by_id(ranks)).sizes().astype(np.int32)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = CachedMerger(*broadcast_ranks.value)
        for batch in chunk_batches(batches, size=_CHUNK_BYTES):
            texts = from_strings(batch["text"])
            piece_starts = find_piece_starts(texts)
            pieces = to_binary(
                Ragged(texts.values, np.append(piece_starts, len(texts.values)))
            )
            ids_by_piece = from_strings(merger.packed_ids(pieces))
            doc_bounds = (
                ids_by_piece.bounds[np.searchsorted(piece_starts, texts.bounds)]
                // PACKED.itemsize
            )
            token_ids = Ragged(ids_by_piece.values.view(PACKED), doc_bounds)
            offsets = sizes_to_offsets(token_sizes[token_ids.values])[:-1]
            offsets -= np.repeat(texts.bounds[:-1], token_ids.sizes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_ids.sizes(),
                    "token_ids": to_binary(token_ids),
                    "token_offsets": to_binary(
                        Ragged(offsets.astype(PACKED), doc_bounds)
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, token_ids binary, token_offsets binary"
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace the packed `token_ids` column with a binary `decoded` column.

    The output is binary because a token sequence can end mid-character. Null decodes to empty
    bytes, and an out-of-vocabulary id raises an error. Other columns pass through, except that an
    existing `decoded` column is overwritten.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "token_ids", _CHUNK_BYTES):
            packed_ids = from_strings(batch["token_ids"])
            tokens = broadcast_vocab.value.take(packed_ids.values.view(PACKED))
            if tokens.null_count or (packed_ids.bounds % PACKED.itemsize).any():
                raise ValueError(
                    "token_ids holds something other than ids of this vocabulary"
                )
            token_bytes = from_strings(tokens)
            decoded = to_binary(
                Ragged(
                    token_bytes.values,
                    token_bytes.bounds[packed_ids.bounds // PACKED.itemsize],
                )
            )
            yield batch.append_column("decoded", decoded).drop_columns("token_ids")

    df = df.drop("decoded")
    schema = (
        df.withColumn("decoded", F.lit(None).cast("binary")).drop("token_ids").schema
    )
    return df.mapInArrow(decode_batches, schema)


def unpack_token_ids(column: str) -> Column:
    """Unpack a binary column of little-endian uint32 values into an array of longs."""

    def read_uint32(index: Column) -> Column:
        hex_bytes = (
            F.hex(F.substring(column, index * 4 + byte_pos, 1))
            for byte_pos in (4, 3, 2, 1)
        )
        return F.conv(F.concat(*hex_bytes), 16, 10).cast("long")

    count = (F.octet_length(column) / PACKED.itemsize).cast("int")
    return F.transform(
        F.array_repeat(F.lit(0), count), lambda _, index: read_uint32(index)
    )
