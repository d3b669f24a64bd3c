"""License notice detection using MinHash LSH over sliding windows.

A notice is a small fraction of its document, so whole-document similarity is very low. Texts are
therefore split into windows with 50% overlap, sized by template length so that one window always
contains the whole notice. This gives a lower bound on the Jaccard similarity between a true match
and its window, which determines the number of LSH bands. Candidate templates are retrieved from the
band index and verified by exact containment: the fraction of their shingles found in the window.

The job is map-only. Index size depends on the templates, not on the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobledger.llm.arrays import (
    Ragged,
    chunk_batches,
    sorted_unique_per_row,
    concat_ranges,
)
from jobledger.llm.characters import is_char_start
from jobledger.llm.frames import select_id_and_text, limit_arrow_batch_size
from jobledger.llm.license_templates import LICENSE_TERMS, Template, common_templates
from jobledger.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    mix64,
    hash_shingles,
)

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# Maximum ratio of notice length to template length, to allow for inserted words.
MAX_SPAN_RATIO = 1.25

MATCHES_SCHEMA = "array<struct<license: string, terms: string, start: int, end: int, containment: double>>"

_MIN_STRIDE = 4
_SHINGLE_BATCH_SIZE = 256


def required_bands(similarity: float, miss_rate: float) -> int:
    """Return the LSH band count for a false negative rate <= `miss_rate` at Jaccard `similarity`."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND)))


class _Match(NamedTuple):
    """A verified match, with `found` and `missing` shingle counts and the matched text positions."""

    template: int
    found: int
    missing: int
    positions: tuple[int, ...]


class _BandIndex:
    """LSH band index for templates that fit in `stride` shingles. Window size is 2 * `stride`."""

    def __init__(
        self,
        stride: int,
        sets: dict[int, np.ndarray],
        containment: float,
        miss_rate: float,
    ):
        self.stride = stride
        self.sets = {
            template_id: set(values.tolist()) for template_id, values in sets.items()
        }
        self.needed = {
            key: math.ceil(round(containment * len(sets[key]), 9)) for key in sets
        }
        self.vocabulary = np.unique(np.concatenate(list(sets.values())))
        min_similarity = min(
            n / (2 * stride + len(sets[key]) - n) for key, n in self.needed.items()
        )
        num_bands = required_bands(min_similarity, miss_rate)
        self.factors = mix64(np.arange(num_bands * ROWS_PER_BAND)) | 1
        keys = np.concatenate([self.band_keys(values) for values in sets.values()])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = np.repeat(list(sets), num_bands)[order]

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set and return one key per band."""
        starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        batches = [hashes[start : start + _SHINGLE_BATCH_SIZE] for start in starts]
        signature = np.min(
            [np.outer(batch, self.factors).min(0) for batch in batches], axis=0
        )
        return signature.reshape(ROWS_PER_BAND, -1).sum(0)

    def windows(
        self, shingles: Ragged, vocabulary_hits: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the row and start of each window with enough template shingles to be a candidate."""
        positions = vocabulary_hits[
            np.isin(shingles.values[vocabulary_hits], self.vocabulary)
        ]
        row_starts = shingles.bounds[
            np.searchsorted(shingles.bounds, positions, "right") - 1
        ]
        aligned_starts = positions - (positions - row_starts) % self.stride
        window_starts = np.concatenate(
            [aligned_starts, aligned_starts[aligned_starts > row_starts] - self.stride]
        )
        starts, counts = np.unique(window_starts, return_counts=True)
        starts = starts[counts >= min(self.needed.values())]
        rows = np.searchsorted(shingles.bounds, starts, "right") - 1
        return zip(rows.tolist(), (starts - shingles.bounds[rows]).tolist())

    def matches(self, shingles: np.ndarray, start: int) -> Iterator[_Match]:
        """Look up templates that share a band key with the window at `start`, and verify them."""
        window = shingles[start : start + 2 * self.stride]
        keys = np.sort(self.band_keys(window))
        key_starts, key_ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        values = window.tolist()
        for template_id in np.flatnonzero(
            np.bincount(self.holders[concat_ranges(key_starts, key_ends - key_starts)])
        ):
            template_shingles = self.sets[template_id]
            overlap = template_shingles.intersection(values)
            if len(overlap) >= self.needed[template_id]:
                positions = tuple(
                    start + offset
                    for offset in _find_tightest_positions(values, overlap)
                )
                yield _Match(
                    int(template_id),
                    len(overlap),
                    len(template_shingles) - len(overlap),
                    positions,
                )


def _find_tightest_positions(values: list[int], targets: set[int]) -> list[int]:
    """Return one position in `values` for each of `targets`, minimizing the total span."""
    last_seen, best = {}, None
    for position, value in enumerate(values):
        if value in targets:
            last_seen[value] = position
            if len(last_seen) == len(targets):
                if (
                    best is None
                    or position - min(last_seen.values()) < best[-1] - best[0]
                ):
                    best = sorted(last_seen.values())
    return best


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Keep the best match among those that mostly overlap, such as two versions of a license."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (m.missing - m.found, m.template, m.positions)
    ):
        if 2 * len(covered_positions.intersection(match.positions)) < match.found:
            selected.append(match)
            covered_positions.update(match.positions)
    return sorted(selected, key=lambda match: match.positions)


def _match_to_dict(
    match: _Match, template: Template, words: TokenizedTexts, row: int
) -> dict:
    first_word = words.bounds[row] + match.positions[0]
    last_word = (
        min(
            words.bounds[row] + match.positions[-1] + SHINGLE_WORDS,
            words.bounds[row + 1],
        )
        - 1
    )
    start, end = (
        np.count_nonzero(
            is_char_start(words.texts.values[words.texts.bounds[row] : byte_offset])
        )
        for byte_offset in (words.starts[first_word], words.ends[last_word])
    )
    return {
        "license": template.license,
        "terms": template.terms,
        "start": start,
        "end": end,
        "containment": match.found / (match.found + match.missing),
    }


def _build_index(
    templates: Sequence[Template], containment: float, miss_rate: float
) -> list[_BandIndex]:
    words = tokenize_alphanumeric(
        pa.array([template.text for template in templates], pa.string())
    ).hashes()
    if not templates or words.sizes().min() < SHINGLE_WORDS:
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    if unknown_terms := {template.terms for template in templates} - set(LICENSE_TERMS):
        raise ValueError(f"unknown terms: {', '.join(sorted(unknown_terms))}")
    hashes = hash_shingles(words, SHINGLE_WORDS)
    sets = sorted_unique_per_row(hashes)
    sets_by_stride = defaultdict(dict)
    for template_id, length in enumerate(hashes.sizes().tolist()):
        stride = max(
            _MIN_STRIDE, 1 << (math.ceil(MAX_SPAN_RATIO * length) - 1).bit_length()
        )
        sets_by_stride[stride][template_id] = sets.row(template_id)
    return [
        _BandIndex(stride, stride_sets, containment, miss_rate)
        for stride, stride_sets in sets_by_stride.items()
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find passages that contain at least the fraction `containment` of a template's shingles.

    Case, punctuation and line breaks are ignored. For notices up to `MAX_SPAN_RATIO` times the
    length of their template, the false negative rate is at most `miss_rate`. Every reported match
    is verified. `templates` defaults to `common_templates()`; ties go to the earlier template.

    Returns `doc_id`, the distinct `licenses`, their most restrictive `terms` (null if none) and the
    `matches` in text order, with zero-based character offsets. Null and empty texts have no
    matches. Every input row produces an output row, including duplicate and null ids. Other columns
    are ignored.
    """
    if not (0 < containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("containment must be in (0, 1] and miss_rate in (0, 1)")
    templates = common_templates() if templates is None else list(templates)
    indexes = _build_index(templates, containment, miss_rate)
    vocabulary = pa.array(np.concatenate([index.vocabulary for index in indexes]))
    matches_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            shingles = hash_shingles(words.hashes(), SHINGLE_WORDS)
            vocabulary_hits = np.flatnonzero(
                pc.is_in(pa.array(shingles.values), vocabulary)
            )
            matches_by_row = defaultdict(set)
            for index in indexes:
                for row, start in index.windows(shingles, vocabulary_hits):
                    matches_by_row[row].update(index.matches(shingles.row(row), start))
            match_records = [[] for _ in range(len(batch))]
            for row, matches in matches_by_row.items():
                for match in _resolve_overlapping_matches(matches):
                    match_records[row].append(
                        _match_to_dict(match, templates[match.template], words, row)
                    )
            matches = pa.array(match_records, matches_type)
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    scanned = texts.mapInArrow(scan_partition, f"doc_id long, matches {MATCHES_SCHEMA}")
    matched_terms = F.array_intersect(F.lit(list(LICENSE_TERMS)), "matches.terms")
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.try_element_at(matched_terms, F.lit(-1)).alias("terms"),
        "matches",
    )
