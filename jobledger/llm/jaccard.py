"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Apply a lossless prefix filter to assign each set to the few candidate groups where it may have
   a match. Most sets have no candidates and are never shuffled.
3. Partition each candidate group into size bands, and large bands into tiles of bounded size.
4. Within a tile, use the Hamming distance between hashed bitmaps to get an upper bound on overlap
   (Sandes et al., "Bitmap Filter", 2017). Verify the remaining pairs by sorted-array intersection.
5. Unless link counts are requested, first compare a large band against only one of its blocks.
   Sets connected by this pass need not be compared with each other, so a large cluster of
   near-duplicates takes linear time.

Shingles are compared by 64-bit hash. Threshold checks use integer arithmetic to avoid rounding.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobledger.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    chunk_batches,
    from_lists,
    gather,
    sorted_unique_per_row,
)
from jobledger.llm.clusters import STAR_SCHEMA, build_tile_stars, with_clusters
from jobledger.llm.frames import (
    StepMaterializer,
    select_id_and_text,
    deduplicate_by_id,
    pack_rows,
    unpack_rows,
)
from jobledger.llm.words import hash_shingles, tokenize_whitespace
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.components import with_component
from jobledger.operators.joins import lookup

# Set sizes within a size band differ by less than this factor.
BAND_RATIO = 1.5

# Approximate set and shingle limits per block, whichever is reached first. A tile is a block pair.
BLOCK_SETS = 400
BLOCK_SHINGLES = 500_000


def jaccard_clusters(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have Jaccard similarity >= `threshold`.

    Returns one row per document: `doc_id`, `n_shingles` and `component_id` (smallest id in the
    connected component). `count_links` adds `n_links`, the number of other documents linked
    directly, at the cost of verifying every pair of near-duplicates.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. A text with fewer than `width`
    words produces one shingle. Null, empty or blank texts have no shingles and no links. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored. `block_sets`
    affects task sizes only, not the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be in (0, 1] and width at least 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(select_id_and_text(docs))
    with StepMaterializer(docs.sparkSession) as steps:
        signatures = steps.keep(_compute_set_signatures(texts, width, min_similarity))
        members = steps.keep(_group_identical_sets(signatures))
        duplicate_ids = steps.keep_for_join(
            members.filter("doc_id <> representative").select("doc_id")
        )
        candidates = _assign_leaders(
            signatures.join(duplicate_ids, "doc_id", "anti"),
            members,
            min_similarity,
            steps,
        )
        assignments = steps.write(
            _assign_blocks(_explode_size_bands(candidates, min_similarity), block_sets),
            split="any(block > 0)",
        )

        def compare_blocks(block_assignments: DataFrame) -> DataFrame:
            return steps.keep(
                _compare_tiles(texts, block_assignments, width, min_similarity, steps)
            )

        if count_links or not assignments.metrics["split"]:
            stars = compare_blocks(assignments.rows)
        else:
            stars = compare_blocks(
                with_columns(assignments.rows, meets="if(block = 0, meets, 1)")
            )
            remaining = _mark_unconnected_sets(
                assignments.rows.filter("block > 0"), stars, steps
            )
            remaining = steps.write(_assign_blocks(remaining, block_sets))
            stars = (
                stars.union(compare_blocks(remaining.rows))
                if remaining.count
                else stars
            )
        columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
        result = with_clusters(members, stars, "doc_id", steps).select(*columns)
        return StepMaterializer(docs.sparkSession).keep(result)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster found by `jaccard_clusters`.

    All columns are preserved. Documents with no words never match, so they are all retained.
    """
    duplicates = jaccard_clusters(docs, width, threshold).filter(
        "doc_id <> component_id"
    )
    duplicates = StepMaterializer(docs.sparkSession).keep_for_join(
        duplicates.select("doc_id")
    )
    return unpack_rows(
        pack_rows(deduplicate_by_id(docs), "doc_id").join(duplicates, "doc_id", "anti")
    )


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return sorted_unique_per_row(
        hash_shingles(tokenize_whitespace(pc.ascii_lower(texts)).hashes(), width)
    )


def _min_overlap_sql(size: str, least: Fraction) -> str:
    """Return SQL for the minimum overlap a set of `size` needs to reach similarity `least`."""
    return f"(({size} * {least.numerator} + {least.denominator - 1}) div {least.denominator})"


def _compute_set_signatures(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Compute each shingle set's size, fingerprint and prefix-filter `probes`.

    If a match can be missing up to d of a set's shingles, the probes are the set's 2d + 1 smallest
    hashes.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            sizes = sets.sizes()
            max_missing = (
                sizes * (least.denominator - least.numerator) // least.denominator
            )
            probes = gather(
                sets.values, sets.bounds[:-1], np.minimum(sizes, 2 * max_missing + 1)
            )
            digests = [
                hashlib.sha256(sets.row(row)).digest()[:16] for row in range(len(batch))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": digests,
                    "probes": probes.to_arrow(),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, probes array<long>"
    return texts.mapInArrow(compute_signatures, schema)


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    groups = aggregate_by(
        signatures.filter("n_shingles > 0"),
        ["fingerprint"],
        representative="min(doc_id)",
        copies="count(1)",
    )
    return lookup(signatures.drop("probes"), groups, ["fingerprint"]).drop(
        "fingerprint"
    )


def _assign_leaders(
    signatures: DataFrame, members: DataFrame, least: Fraction, steps: StepMaterializer
) -> DataFrame:
    """Return candidate sets with their `leaders` (blocking keys). Matching sets share a leader.

    Two matching sets share more probes than the number of shingles the smaller may be missing.
    Each can therefore drop that many of its most frequent probes, typically boilerplate, and both
    still retain their rarest common probe. A probe's leader is the smallest id that contains it.
    Near-duplicates share hundreds of probes but only a few leaders, so each set is replicated only
    a few times in the shuffle.
    """
    probes = signatures.selectExpr("doc_id", "explode(probes) AS probe")
    probe_counts = aggregate_by(
        probes, ["probe"], holders="count(1)", leader="min(doc_id)"
    )
    shared_probes = steps.keep(probe_counts.filter("holders > 1"))
    ranked_leaders = aggregate_by(
        probes.join(shared_probes, "probe"),
        ["doc_id"],
        leaders="sort_array(collect_list(struct(holders, probe, leader))).leader",
    )
    min_match_size = _min_overlap_sql("n_shingles", least)
    prefix_length = f"size(leaders) - ({min_match_size} - {_min_overlap_sql(min_match_size, least)})"
    candidates = ranked_leaders.join(members, "doc_id").filter(f"{prefix_length} > 0")
    leaders_sql = f"sort_array(array_distinct(slice(leaders, 1, int({prefix_length})))) AS leaders"
    return steps.keep(
        candidates.selectExpr("doc_id", "n_shingles", "copies", leaders_sql)
    )


def _explode_size_bands(candidates: DataFrame, least: Fraction) -> DataFrame:
    """Explode to one row per set, leader and size band.

    Each pair is compared in the `home` band of its smaller set.
    """
    band_sql = f"int(log({BAND_RATIO}D, {{}}))".format
    home_band = band_sql("n_shingles")
    min_band = band_sql(_min_overlap_sql("n_shingles", least))
    band_rows = with_columns(candidates, leader="explode(leaders)")
    band_rows = with_columns(
        band_rows, band=f"explode(sequence({min_band}, {home_band}))"
    )
    return with_columns(band_rows, home=f"band = {home_band}", open="true")


def _assign_blocks(band_rows: DataFrame, block_sets: int) -> DataFrame:
    """Assign each row a `block`, to be compared against the first `meets` blocks of its band.

    Sets marked `open` go in the leading blocks and are compared against all blocks. The remaining
    sets are compared only against those leading blocks.
    """

    def block_count_sql(condition: str) -> str:
        set_count = f"count_if({condition})"
        shingle_count = f"sum(if({condition}, n_shingles, 0))"
        return f"int(ceil(greatest({set_count} / {block_sets}, {shingle_count} / {BLOCK_SHINGLES})))"

    band_stats = aggregate_by(
        band_rows,
        ["leader", "band"],
        useful="count(1) > 1 AND any(home) AND any(open)",
        firsts=block_count_sql("open"),
        others=block_count_sql("NOT open"),
    )
    hash_sql = "xxhash64(doc_id, firsts, others)"
    return with_columns(
        lookup(band_rows, band_stats.filter("useful"), ["leader", "band"], "inner"),
        block=f"int(if(open, pmod({hash_sql}, firsts), firsts + pmod({hash_sql}, others)))",
        meets="if(open, firsts + others, firsts)",
    ).drop("useful", "firsts", "others")


def _mark_unconnected_sets(
    band_rows: DataFrame, stars: DataFrame, steps: StepMaterializer
) -> DataFrame:
    """Mark as `open` only the sets not yet connected to their band's largest component."""
    labelled = steps.keep(
        with_component(band_rows, "doc_id", stars.select("node", "root"), steps)
    )
    sizes = aggregate_by(labelled, ["leader", "band", "component"], size="count(1)")
    largest = aggregate_by(
        sizes, ["leader", "band"], main="max(struct(size, component)).component"
    )
    return with_columns(
        lookup(labelled, largest, ["leader", "band"]), open="component <> main"
    )


def _compare_tiles(
    texts: DataFrame,
    places: DataFrame,
    width: int,
    least: Fraction,
    steps: StepMaterializer,
) -> DataFrame:
    """Shingle the texts with block assignments in `places`, group them by tile and find links."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            yield batch.drop_columns("text").append_column("shingles", sets.to_arrow())

    candidate_ids = steps.keep_for_join(places.select("doc_id").distinct())
    assignments_sql = "collect_list(struct(leader, band, home, block, meets))"
    doc_assignments = aggregate_by(
        places, ["doc_id", "copies", "leaders"], places=assignments_sql
    )
    texts = texts.join(candidate_ids, "doc_id", "semi").join(
        doc_assignments.hint("merge"), "doc_id"
    )
    schema = (
        texts.drop("text")
        .selectExpr("*", "CAST(NULL AS ARRAY<LONG>) AS shingles")
        .schema
    )
    rows = texts.mapInArrow(add_shingles, schema).selectExpr(
        "* EXCEPT (places)", "inline(places)"
    )
    rows = with_columns(
        with_columns(rows, partner="explode(sequence(0, meets - 1))"),
        low="least(block, partner)",
        high="greatest(block, partner)",
        leaders="filter(leaders, other -> other < leader)",
        size="size(shingles)",
    )
    tiles = rows.groupBy("leader", "band", "low", "high")
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, least), STAR_SCHEMA)


def build_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap per set, with at least two bits per shingle of the largest set."""
    num_bits = max(64, 1 << int(2 * sets.sizes().max()).bit_length())
    bitmaps = np.zeros((len(sets.bounds) - 1, num_bits // 64), np.uint64)
    bit_indices = sets.values & (num_bits - 1)
    masks = np.uint64(1) << (bit_indices & 63).view(np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        sets.owners() * (num_bits // 64) + (bit_indices >> 6),
        masks,
    )
    return bitmaps


def intersection_sizes(sorted_values: np.ndarray, others: Ragged) -> np.ndarray:
    """Count the values that each row of `others` shares with `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(others.bounds) - 1, np.int64)
    is_shared = (
        sorted_values.take(np.searchsorted(sorted_values, others.values), mode="clip")
        == others.values
    )
    return np.diff(sizes_to_offsets(is_shared)[others.bounds])


def _compare_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Find the links in one tile, skipping pairs that are handled under a smaller shared leader."""
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    ids, copies, blocks, is_home_band = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block", "home")
    )
    is_single_block = tile["low"][0] == tile["high"][0]
    sets = from_lists(tile["shingles"])
    smaller_leaders = from_lists(tile["leaders"])
    sizes, bitmaps = sets.sizes(), build_bitmaps(sets)

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return overlap * least.denominator >= (size_sums - overlap) * least.numerator

    link_counts = np.zeros(len(ids), np.int64)
    edges = []
    ends = np.searchsorted(sizes, sizes * least.denominator // least.numerator, "right")
    for row in np.flatnonzero(is_home_band & (ends > np.arange(len(ids)) + 1)):
        candidates = np.arange(row + 1, ends[row])
        candidates = candidates[is_single_block | (blocks[candidates] != blocks[row])]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            1, np.int64
        )
        size_sums = sizes[row] + sizes[candidates]
        candidates = candidates[
            meets_threshold((size_sums - hamming_distances) // 2, size_sums)
        ]
        candidates = candidates[
            intersection_sizes(
                smaller_leaders.row(row), smaller_leaders.take(candidates)
            )
            == 0
        ]
        overlap = intersection_sizes(sets.row(row), sets.take(candidates))
        candidates = candidates[
            meets_threshold(overlap, sizes[row] + sizes[candidates])
        ]
        link_counts[row] += copies[candidates].sum()
        link_counts[candidates] += copies[row]
        edges.append(np.stack([np.full_like(candidates, row), candidates]))
    return build_tile_stars(ids, link_counts, edges)
