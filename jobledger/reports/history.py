"""Reports on the raw history: advert versions and connected components of related rows."""

from pyspark.sql import DataFrame

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.components import with_component
from jobledger.operators.joins import lookup
from jobledger.schemas import ADVERT_KEY, IS_ACTIVE, POSTING_KEY
from jobledger.sources.scratch import Scratch


def build_version_history(jobs: DataFrame) -> DataFrame:
    """Add `version`, `versions`, `valid_from` and `valid_to` to rows with a URL and scrape date.

    An advert's rows with the same scrape date share a version. The window runs over distinct
    dates, so its partitions stay small regardless of the advert's row count.
    """
    valid_df = jobs.dropna(subset=["url", "scrapeDate"])
    partition_clause = f"PARTITION BY {', '.join(ADVERT_KEY)}"
    versions_df = with_columns(
        valid_df.select(*ADVERT_KEY, "scrapeDate").distinct(),
        version=f"row_number() OVER ({partition_clause} ORDER BY scrapeDate)",
        versions=f"int(count(1) OVER ({partition_clause}))",
        valid_from="scrapeDate",
        valid_to=f"lead(scrapeDate) OVER ({partition_clause} ORDER BY scrapeDate)",
    )
    return lookup(valid_df, versions_df, [*ADVERT_KEY, "scrapeDate"])


def assign_families(jobs: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each row a family: the connected component of rows linked by URL or posting key.

    Null and empty values create no links. Each URL and posting is a node identified by its
    smallest `_id`, so each row is an edge between two nodes, and most rows are just self-loops.
    """
    has_posting_key = " AND ".join(f"{name} <> ''" for name in POSTING_KEY)
    url_nodes_df = aggregate_by(jobs.filter("url <> ''"), ["url"], by_url="min(_id)")
    posting_nodes_df = aggregate_by(
        jobs.filter(has_posting_key), POSTING_KEY, by_posting="min(_id)"
    )
    edges_df = scratch.keep(
        lookup(
            lookup(jobs, url_nodes_df, ["url"]), posting_nodes_df, POSTING_KEY
        ).selectExpr(
            "_id",
            "website",
            f"{IS_ACTIVE} AS active",
            "coalesce(by_posting, by_url, _id) AS node",
            "coalesce(by_url, by_posting, _id) AS other_node",
        )
    )
    members_df = with_component(
        edges_df, "node", edges_df.select("node", "other_node"), scratch, "family_id"
    )
    family_stats_df = aggregate_by(
        members_df,
        ["family_id"],
        family_rows="count(1)",
        family_sites="count(DISTINCT website)",
        family_active="bool_or(active)",
    )
    return lookup(members_df.select("_id", "family_id"), family_stats_df, ["family_id"])
