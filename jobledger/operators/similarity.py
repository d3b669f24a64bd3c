"""An exact edit-distance join that avoids all-pairs comparison within large blocks."""

from pyspark.sql import DataFrame

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import drop_matching, keep_matching, lookup

# Blocks with at most this many directory texts are compared pairwise; larger ones are indexed.
SMALL_BLOCK_SIZE = 32

# A segment is too skewed to be a join key if it occurs in more than this share of a block's texts.
SKEW_SHARE_THRESHOLD = 0.02


def find_similar_pairs(
    probes: DataFrame,
    directory: DataFrame,
    chars_per_edit: int,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs within a block that differ by at most one edit per `chars_per_edit` characters.

    `probes` has distinct (`block`, `probe`) and `directory` distinct (`block`, `text`). The limit is
    based on the longer string. The result has those three columns and the Levenshtein `distance`.
    """
    max_edits = f"int(greatest(length(probe), length(text)) div {chars_per_edit})"
    pairs = generate_candidate_pairs(
        probes, directory, chars_per_edit, small_block_size
    )
    return with_columns(
        pairs, distance=f"levenshtein(probe, text, {max_edits})"
    ).filter("distance >= 0")


def generate_candidate_pairs(
    probes: DataFrame,
    directory: DataFrame,
    chars_per_edit: int,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return a deduplicated superset of the similar pairs, using equi-joins for large blocks.

    Most texts are joined on whole segments, the most selective key. A segment that is a common word
    would match every probe containing it, so such texts are joined on their rarest trigrams instead.
    """
    large_blocks = (
        directory.groupBy("block").count().filter(f"count > {small_block_size}")
    )
    small_block_pairs = probes.join(
        drop_matching(directory, large_blocks, ["block"]), "block"
    )
    probes = with_columns(
        keep_matching(probes, large_blocks, ["block"]), own="length(probe)"
    )
    texts = with_columns(
        lookup(directory, large_blocks, ["block"], "inner"), size="length(text)"
    )

    segments = with_columns(
        _split_into_segments(texts, chars_per_edit),
        segment="substr(text, offset + 1, width)",
    )
    segment_counts = aggregate_by(
        segments, ["block", "segment"], holders="count(1)", texts="max(count)"
    )
    hot_keys = segment_counts.filter(
        f"holders > greatest({small_block_size}, {SKEW_SHARE_THRESHOLD} * texts)"
    )
    skewed_texts = keep_matching(
        segments.filter("size div 3 > edits div 2"), hot_keys, ["block", "segment"]
    )
    skewed_texts = skewed_texts.select("block", "text", "size").distinct()
    regular_segments = drop_matching(segments, skewed_texts, ["block", "text"])
    indexed_pairs = _candidates_by_segment(
        probes, regular_segments, chars_per_edit
    ).union(_candidates_by_rare_trigram(probes, skewed_texts, chars_per_edit))
    return small_block_pairs.unionByName(indexed_pairs.distinct())


def _split_into_segments(df: DataFrame, chars_per_edit: int) -> DataFrame:
    exploded = with_columns(
        with_columns(df, edits=f"int(size div {chars_per_edit - 1})"),
        n="explode(sequence(0, edits))",
    )
    return with_columns(
        exploded,
        offset="int(n * size div (edits + 1))",
        width="int((n + 1) * size div (edits + 1) - n * size div (edits + 1))",
    )


def _candidate_lengths_sql(length_col: str, chars_per_edit: int) -> str:
    shorter_by = f"int({length_col} div {chars_per_edit})"
    longer_by = f"int({length_col} div {chars_per_edit - 1})"
    return f"explode(sequence({length_col} - {shorter_by}, {length_col} + {longer_by}))"


def _candidates_by_segment(
    probes: DataFrame, segments: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Find candidate pairs that share an unedited segment (Li et al., "Pass-Join", 2011).

    A text that allows `edits` edits is split into `edits` + 1 segments. In any similar probe, some
    segment n (zero-based) is unedited, with at most n edits before it and `edits` - n after it,
    which limits the offsets to check.
    """
    index_keys = segments.selectExpr(
        "block", "text", "xxhash64(size, n, segment) AS key"
    )
    offset_ranges = with_columns(
        _split_into_segments(
            with_columns(probes, size=_candidate_lengths_sql("own", chars_per_edit)),
            chars_per_edit,
        ),
        low="greatest(0, offset - n, offset + own - size - (edits - n))",
        high="least(own - width, offset + n, offset + own - size + (edits - n))",
    ).filter("low <= high")
    probe_keys = with_columns(
        offset_ranges, offset="explode(sequence(low, high))"
    ).selectExpr(
        "block", "probe", "xxhash64(size, n, substr(probe, offset + 1, width)) AS key"
    )
    return probe_keys.join(index_keys, ["block", "key"]).select(
        "block", "probe", "text"
    )


def _candidates_by_rare_trigram(
    probes: DataFrame, texts: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Find candidate pairs with a prefix filter on trigrams ordered by ascending frequency.

    Among a text's `edits` / 2 + 1 rarest disjoint trigrams, at least one has at most one edit. Two
    of its letters then appear in the probe, adjacent or around the substituted one, shifted no more
    than the other edits allow. The join key is those letters plus a coarse position bucket, `zone`.
    """
    trigrams = with_columns(
        with_columns(texts, offset="explode(sequence(0, size - 3, 3))"),
        trigram="substr(text, offset + 1, 3)",
    )
    trigram_counts = aggregate_by(trigrams, ["block", "trigram"], holders="count(1)")
    ranked = with_columns(
        lookup(trigrams, trigram_counts, ["block", "trigram"]),
        rarer="row_number() OVER (PARTITION BY block, text ORDER BY holders, offset) - 1",
    )
    prefixes = with_columns(
        with_columns(ranked, own=_candidate_lengths_sql("size", chars_per_edit)),
        edits=f"greatest(size, own) div {chars_per_edit}",
        outer_letters="left(trigram, 1) || right(trigram, 1)",
    ).filter("rarer <= edits div 2")
    letter_pairs_sql = """stack(4, left(trigram, 2), 1, offset, right(trigram, 2), 1, offset + 1,
                       outer_letters, 1, offset, outer_letters, 2, offset) AS (letters, gap, was)"""
    zone_sql = f"({{}} div (own div {chars_per_edit} + 1))".format
    offset_ranges = with_columns(
        prefixes.selectExpr("block", "text", "size", "own", "edits", letter_pairs_sql),
        low="greatest(0, was + ceil((own - size - edits) / 2))",
        high="greatest(0, was + floor((own - size + edits) / 2))",
    )
    index_keys = with_columns(
        offset_ranges, zone=f"explode(sequence({zone_sql('low')}, {zone_sql('high')}))"
    )
    positions = with_columns(
        with_columns(probes, at="explode(sequence(0, own - 1))"),
        gap="explode(array(1, 2))",
    )
    probe_keys = with_columns(
        positions.filter("at + gap < own"),
        letters="substr(probe, at + 1, 1) || substr(probe, at + gap + 1, 1)",
        zone=zone_sql("at"),
    )
    joined = probe_keys.join(index_keys, ["block", "own", "letters", "gap", "zone"])
    return joined.filter("at BETWEEN low AND high").select("block", "probe", "text")
