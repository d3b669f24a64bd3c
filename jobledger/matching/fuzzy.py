"""Matching employers to the directory inside the cluster, by postcode and similar name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.text import ascii_lower, stripped
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.operators.similarity import SMALL_BLOCK_SIZE, find_similar_pairs

# A listing qualifies with at most one edit per this many characters of the longer name.
CHARS_PER_EDIT = 5


def _with_match_keys(rows: DataFrame, name: str) -> DataFrame:
    postcode = F.translate(ascii_lower(stripped("postcode")), " ", "")
    return with_columns(rows, block=postcode, **{name: ascii_lower(stripped("name"))})


def match_by_name(
    employers: DataFrame, listings: DataFrame, small_block: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Give rows with `name` and `postcode` the most similarly named listing at that postcode.

    Adds the number of `qualifying` listings, and `listing_id` and `similarity` of the best one,
    ties going to the smallest id. An empty name or postcode matches nothing.
    """
    keyed = _with_match_keys(employers, "probe")
    probes = (
        keyed.filter("block <> '' AND probe <> ''").select("block", "probe").distinct()
    )
    directory = aggregate_by(
        _with_match_keys(listings, "text").filter("block <> '' AND text <> ''"),
        ["block", "text"],
        branches="count(1)",
        listing_id="min(listing_id)",
    )
    pairs = with_columns(
        find_similar_pairs(
            probes, directory.select("block", "text"), CHARS_PER_EDIT, small_block
        ),
        similarity="1 - distance / greatest(length(probe), length(text))",
    )
    best = aggregate_by(
        lookup(pairs, directory, ["block", "text"]),
        ["block", "probe"],
        qualifying="sum(branches)",
        listing_id="min_by(listing_id, struct(-similarity, listing_id))",
        similarity="max(similarity)",
    )
    matched = lookup(keyed, best, ["block", "probe"]).drop("block", "probe")
    return with_columns(matched, qualifying="coalesce(qualifying, 0)")


@dataclass(frozen=True)
class DirectoryMatcher:
    """A source of answers for the publish stage that uses `match_by_name` and calls nobody."""

    listings: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return with_columns(
            match_by_name(requests, self.listings),
            listingId="coalesce(listing_id, '')",
            score="100 * similarity",
            textMatch="if(qualifying > 0, if(similarity = 1, 'exact', 'similar'), NULL)",
            near="if(qualifying > 0, 'same postcode', NULL)",
            notes="format_string('%d qualifying', qualifying)",
        )
