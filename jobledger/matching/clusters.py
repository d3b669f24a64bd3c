"""Cluster employer name variants by the listings they were matched to."""

from pyspark.sql import DataFrame

from jobledger.matching.responses import explode_listing_ids
from jobledger.operators.columns import aggregate_by
from jobledger.operators.components import with_component
from jobledger.operators.joins import lookup
from jobledger.sources.scratch import Scratch


def cluster_names(responses: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster names into connected components, linking any names that share a listing id.

    Returns one row per non-empty `name`, with `cluster_name` (the cluster's smallest name) and the
    counts `cluster_names` and `cluster_listings`. Each listing is represented by its smallest name,
    so the graph has only name vertices and one edge per name-listing pair, however many names share
    a listing.
    """
    named_responses = responses.filter("name <> ''")
    matches = scratch.keep(
        explode_listing_ids(named_responses).select("name", "listing_id").distinct()
    )
    representatives = aggregate_by(matches, ["listing_id"], owner="min(name)")
    edges = lookup(matches, representatives, ["listing_id"]).select("name", "owner")
    listing_counts = named_responses.selectExpr("name", "0L AS owned").union(
        representatives.selectExpr("owner", "1L")
    )
    vertices = aggregate_by(listing_counts, ["name"], owned="sum(owned)")
    members = with_component(vertices, "name", edges, scratch, "cluster_name")
    cluster_sizes = aggregate_by(
        members,
        ["cluster_name"],
        cluster_names="count(1)",
        cluster_listings="sum(owned)",
    )
    return lookup(members.drop("owned"), cluster_sizes, ["cluster_name"])
