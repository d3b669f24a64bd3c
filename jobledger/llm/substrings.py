"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo p is a small set of residues whose differences yield every residue. For
any alignment of two copies of a passage, both reach a cover position at the same offset within p
words (Burkhardt and Karkkainen, 2003). Hashing `window - p + 1` words at cover positions only,
about a fifth of all positions, therefore gives every match of `window` words a shared anchor.

1. An anchor's first occurrence in the corpus is its source. Every other occurrence is a seed.
2. Each seed is extended word by word, in both directions, against its source. A passage in a
   million documents therefore costs a million comparisons instead of an all-pairs comparison.
3. Two seeds may share a longer match with each other than with their source. Windows left
   unresolved around anchors with multiple seeds are compared by their 128-bit hashes.

Words are compared by 64-bit hash. Anchor hash collisions add work but do not affect the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    chunk_batches,
    from_lists,
    concat_ranges,
    to_binary,
)
from jobledger.llm.frames import (
    StepMaterializer,
    select_id_and_text,
    deduplicate_by_id,
    pack_rows,
    unpack_rows,
)
from jobledger.llm.words import hash_windows, tokenize_whitespace
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup

# Perfect difference covers by period: every non-zero residue occurs as a difference exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Source documents are shuffled in pages of this many words, to avoid copying long ones in full.
PAGE_WORDS = 128

# Number of seeds compared per batch. Bounds a task's working memory.
_SEED_BATCH_SIZE = 4096


class DifferenceCover(NamedTuple):
    """Anchor sampling parameters for matches of at least `window` words."""

    window: int
    period: int

    @property
    def anchor(self) -> int:
        """Number of words hashed at each cover position."""
        return self.window - self.period + 1

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past either end of an anchor it contains."""
        return self.period - 1


def select_cover(window: int) -> DifferenceCover:
    """Return the sparsest cover whose anchors exceed a third of a window, so few are shared."""
    if window < 1:
        raise ValueError("window must be at least 1")
    return DifferenceCover(
        window,
        max(
            period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) > window
        ),
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find spans covered by runs of `window` words that also occur under a smaller `doc_id`.

    Returns one row per affected document: `doc_id` and the word offsets `starts` and `ends`
    (exclusive) of its sorted, disjoint spans. Words are split on ASCII whitespace and compared
    exactly. Repeats within a document are ignored, and null, empty or shorter texts have no spans.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    cover = select_cover(window)
    texts = deduplicate_by_id(select_id_and_text(docs))
    with StepMaterializer(docs.sparkSession) as materializer:
        seeds = materializer.keep(
            _find_seeds(materializer.keep(_hash_anchors(texts, cover)), materializer)
        )
        candidate_ids = seeds.selectExpr(
            "explode(array(doc_id, source)) AS doc_id"
        ).distinct()
        texts = texts.join(materializer.keep_for_join(candidate_ids), "doc_id", "semi")
        spans = materializer.keep(
            _extend_seeds(_with_source_pages(texts, seeds, cover), cover)
        )
        matched = spans.filter("high IS NULL").unionByName(
            _resolve_open_windows(spans.filter("high IS NOT NULL"))
        )
        return StepMaterializer(docs.sparkSession).keep(_merge_spans(matched))


def build_repeat_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and `kept_words` for each document.

    `n_removed` counts the words in the spans from `find_repeated_spans`. `kept_words` is the
    remaining words joined by single spaces, or '' if there are none.
    """

    def build_report_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = tokenize_whitespace(batch["text"])
            starts = from_lists(batch["starts"])
            ends = from_lists(batch["ends"])
            span_starts = words.bounds[starts.owners()] + starts.values
            removed_idx = concat_ranges(span_starts, ends.values - starts.values)
            kept_idx = np.delete(np.arange(len(words.starts)), removed_idx)
            byte_offsets = np.stack(
                [words.starts[kept_idx], words.ends[kept_idx]], 1
            ).reshape(-1)
            words_and_gaps = to_binary(
                Ragged(words.texts.values, np.append(0, byte_offsets))
            )
            word_lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(kept_idx, words.bounds), pa.int32()),
                words_and_gaps.take(np.arange(1, len(byte_offsets), 2)),
            )
            n_words = np.diff(words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "n_removed": n_words - word_lists.value_lengths().to_numpy(),
                    "kept_words": pc.binary_join(word_lists, b" ").view(pa.string()),
                }
            )

    df = _with_spans(deduplicate_by_id(select_id_and_text(docs)), docs, window)
    return df.mapInArrow(
        build_report_batches,
        "doc_id long, n_words long, n_removed long, kept_words string",
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans from `find_repeated_spans` from each text, keeping all columns.

    Spacing and line breaks in the remaining text are preserved, and `n_chars` is updated if
    present. Documents that lose all their words are dropped; those that had none are unchanged.
    """
    df = _with_spans(pack_rows(deduplicate_by_id(docs), "doc_id"), docs, window)
    df = df.select(
        "row", F.when(F.isnotnull("starts"), _text_outside_spans()).alias("rest")
    )
    return unpack_rows(df.filter("rest IS DISTINCT FROM ''"), F.col("rest"))


def _with_spans(df: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    spans = find_repeated_spans(docs, window)
    spans = StepMaterializer(docs.sparkSession).keep_for_join(
        spans, nested="size(starts) + 4"
    )
    return df.join(spans, "doc_id", "left")


def _text_outside_spans() -> Column:
    """Return `row.text` without its spans. Trailing whitespace is kept or removed with its word."""
    words_expr = r"regexp_extract_all(row.text, r'\S+\s*', 0)"
    segments_expr = """zip_with(concat(array(0), ends), concat(starts, array(size(words))),
                            (first, last) -> slice(words, first + 1, last - first))"""
    return F.expr(
        f"transform(array({words_expr}), words -> array_join(flatten({segments_expr}), ''))[0]"
    )


def _hash_anchors(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Hash the anchor at each cover position of every text with at least `cover.window` words."""
    residues = np.array(DIFFERENCE_COVERS[cover.period])

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = tokenize_whitespace(batch["text"]).hashes()
            max_position = np.where(
                words.sizes() >= cover.window, words.sizes() - cover.anchor, -1
            )
            counts = (max_position // cover.period + 1) * len(residues)
            period_idx, residue_idx = np.divmod(concat_ranges(0, counts), len(residues))
            row_idx = np.repeat(np.arange(len(batch)), counts)
            positions = period_idx * cover.period + residues[residue_idx]
            in_bounds = positions <= max_position[row_idx]
            row_idx = row_idx[in_bounds]
            positions = positions[in_bounds]
            yield pa.record_batch(
                {
                    "anchor": hash_windows(
                        words.values, words.bounds[row_idx] + positions, cover.anchor
                    ),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "at": positions.astype(np.int32),
                }
            )

    return texts.mapInArrow(hash_batches, "anchor long, doc_id long, at int")


def _find_seeds(anchors: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Find later occurrences of anchors shared across documents, grouped by source page."""
    anchor_stats = aggregate_by(
        anchors,
        ["anchor"],
        first="min(struct(doc_id, at))",
        last_doc="max(doc_id)",
        crowded="count(1) > 2",
    )
    sources = materializer.keep(
        anchor_stats.filter("last_doc > first.doc_id").selectExpr(
            "anchor", "first.doc_id AS source", "first.at AS source_at", "crowded"
        )
    )
    seeds = anchors.join(sources, "anchor").filter(
        "doc_id <> source OR at <> source_at"
    )
    return aggregate_by(
        with_columns(seeds, page=f"int(source_at div {PAGE_WORDS})"),
        ["doc_id", "source", "page"],
        seeds=f"collect_list(struct(at, source_at % {PAGE_WORDS} AS page_at, crowded))",
    )


def _pad_texts(
    words: Ragged, pad_width: int, filler: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words with `pad_width` fillers around each text, and each text's start offset."""
    starts = sizes_to_offsets(words.sizes() + pad_width) + pad_width
    padded = np.full(starts[-1], filler, np.int64)
    padded[concat_ranges(starts[:-1], words.sizes())] = words.values
    return padded, starts[:-1]


def _with_source_pages(
    texts: DataFrame, seeds: DataFrame, cover: DifferenceCover
) -> DataFrame:
    """Join each text that has seeds to the source `pages` those seeds reference."""
    page_length = PAGE_WORDS + cover.reach + cover.window

    def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            padded, starts = _pad_texts(
                tokenize_whitespace(batch["text"]).hashes(), page_length, filler=1
            )
            pages = from_lists(batch["pages"])
            page_starts = (
                starts[pages.owners()] + pages.values * PAGE_WORDS - cover.reach
            )
            words = sliding_window_view(padded, page_length)[page_starts].reshape(-1)
            yield pa.record_batch(
                {
                    "source": batch["doc_id"].take(pages.owners()),
                    "page": pages.values,
                    "words": to_binary(
                        Ragged(words, np.arange(len(page_starts) + 1) * page_length)
                    ),
                }
            )

    required_pages = aggregate_by(seeds, ["source"], pages="collect_set(page)").toDF(
        "doc_id", "pages"
    )
    pages = texts.join(required_pages.hint("merge"), "doc_id").mapInArrow(
        extract_pages, "source long, page int, words binary"
    )
    pages_by_doc = aggregate_by(
        seeds.join(pages.hint("merge"), ["source", "page"]),
        ["doc_id"],
        pages="collect_list(struct(source < doc_id AS earlier, words, seeds))",
    )
    return texts.join(pages_by_doc.hint("merge"), "doc_id")


def _interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark which of `size` positions lie in any closed interval, ignoring empty intervals."""
    non_empty = starts <= ends
    start_counts = np.bincount(starts[non_empty], minlength=size + 1)
    return (
        np.cumsum(start_counts - np.bincount(ends[non_empty] + 1, minlength=size + 1))[
            :size
        ]
        > 0
    )


def _match_lengths(
    target: np.ndarray,
    target_pos: np.ndarray,
    source: np.ndarray,
    source_pos: np.ndarray,
    cover: DifferenceCover,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the consecutive matching words before, and starting at, each pair of positions."""
    target, source = (
        sliding_window_view(words, cover.reach + cover.window)
        for words in (target, source)
    )
    backward_len, forward_len = np.empty((2, len(target_pos)), np.int64)
    for start in range(0, len(target_pos), _SEED_BATCH_SIZE):
        chunk = slice(start, start + _SEED_BATCH_SIZE)
        equal = (
            target[target_pos[chunk] - cover.reach]
            == source[source_pos[chunk] - cover.reach]
        )
        equal = np.pad(equal, ((0, 0), (1, 1)))
        backward_len[chunk] = equal[:, cover.reach :: -1].argmin(1)
        forward_len[chunk] = equal[:, cover.reach + 1 :].argmin(1)
    return backward_len, forward_len


def _extend_seeds(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Extend seeds into confirmed spans, and emit open windows with a hash in `high` and `low`.

    An open window is one that extension leaves unresolved. No match is missed: the first document
    containing a window cannot match it against an earlier one. So either it is the source of the
    anchor it shares with a later copy, and extension finds the copy, or both are seeds of that
    anchor and both emit the window as open.
    """

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = tokenize_whitespace(batch["text"]).hashes()
            target, doc_starts = _pad_texts(words, cover.window, filler=0)
            pages = batch["pages"].flatten()
            seeds = pages.field("seeds").flatten()
            page_idx = np.repeat(
                np.arange(len(pages)), pages.field("seeds").value_lengths()
            )
            row_idx = np.repeat(np.arange(len(batch)), batch["pages"].value_lengths())[
                page_idx
            ]
            source = np.frombuffer(b"".join(pages.field("words").to_pylist()), np.int64)
            source_pos = page_idx * (len(source) // len(pages)) + np.asarray(
                seeds.field("page_at")
            )
            target_pos = doc_starts[row_idx] + np.asarray(seeds.field("at"))
            backward_len, forward_len = _match_lengths(
                target, target_pos, source, source_pos + cover.reach, cover
            )

            source_is_earlier = np.asarray(pages.field("earlier"))[page_idx]
            starts = target_pos - backward_len
            last_starts = target_pos + forward_len - cover.window
            matched = _interval_mask(
                len(target), starts[source_is_earlier], last_starts[source_is_earlier]
            )
            multi_seed_pos = target_pos[np.asarray(seeds.field("crowded"))]
            unresolved = (
                _interval_mask(
                    len(target), multi_seed_pos - cover.reach, multi_seed_pos
                )
                & ~matched
            )
            unresolved &= _interval_mask(
                len(target), doc_starts, doc_starts + words.sizes() - cover.window
            )

            runs = np.flatnonzero(
                np.diff(matched, prepend=False, append=False)
            ).reshape(-1, 2)
            open_starts = np.flatnonzero(unresolved)
            starts = np.concatenate([runs[:, 0], open_starts])
            ends = np.concatenate([runs[:, 1] - 1, open_starts]) + cover.window
            row_idx = np.searchsorted(doc_starts, starts, "right") - 1
            hashes = (
                hash_windows(target, open_starts, cover.window, hash_seed)
                for hash_seed in (1, 2)
            )
            high, low = (
                pa.concat_arrays([pa.nulls(len(runs), pa.int64()), pa.array(hash_half)])
                for hash_half in hashes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": (starts - doc_starts[row_idx]).astype(np.int32),
                    "end": (ends - doc_starts[row_idx]).astype(np.int32),
                    "high": high,
                    "low": low,
                }
            )

    return texts.mapInArrow(
        extend_batches, "doc_id long, start int, end int, high long, low long"
    )


def _resolve_open_windows(windows: DataFrame) -> DataFrame:
    """Return the open windows whose hash was also emitted by a document with a smaller id."""
    doc_id_ranges = aggregate_by(
        windows, ["high", "low"], first="min(doc_id)", last="max(doc_id)"
    )
    shared_windows = lookup(
        windows, doc_id_ranges.filter("first < last"), ["high", "low"], "inner"
    )
    return shared_windows.filter("doc_id > first").select(*windows.columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = "PARTITION BY doc_id ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return aggregate_by(
        with_columns(spans.select("doc_id", "start", "end"), reached=prev_max_end),
        ["doc_id"],
        starts="sort_array(collect_list(if(start > coalesce(reached, -1), start, NULL)))",
        ends="sort_array(collect_list(if(start > reached, reached, NULL))) || array(max(end))",
    )
