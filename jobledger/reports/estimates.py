"""Approximate reports based on HyperLogLog sketches, quantile sketches and Bloom filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.times import parse_iso_date
from jobledger.operators.adverts import with_tracking_columns
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.sketches import BloomFilter
from jobledger.schemas import POSTING_KEY
from jobledger.sources.store import TableStore

SITE_SKETCHES = "site_sketches"
VERSION_FILTER = "version_filter"

# 2**13 HyperLogLog buckets give a standard error of about 1.2%. Small sites use far less space.
_LG_BUCKETS = 13
# Limits the quantile rank error to 0.1% of a site's row count.
_QUANTILE_ACCURACY = 1000


def store_site_sketches(crawls: DataFrame, location: str) -> None:
    """Upsert HyperLogLog sketches per website and crawl date.

    Expects complete crawls, because a resubmitted crawl overwrites its previous sketches.
    """
    # xxhash64 skips nulls, so hash each field together with a null indicator.
    posting_hash_args = ", ".join(f"{name}, {name} IS NULL" for name in POSTING_KEY)
    keys = ["website", "crawl_date"]
    sketches_df = aggregate_by(
        crawls,
        keys,
        row_count="count(1)",
        urls=f"hll_sketch_agg(if(url IS NULL, NULL, xxhash64(url)), {_LG_BUCKETS})",
        postings=f"hll_sketch_agg(xxhash64({posting_hash_args}), {_LG_BUCKETS})",
    )
    store = TableStore(crawls.sparkSession, location)
    store.upsert(SITE_SKETCHES, sketches_df, keys)
    store.commit()


def estimate_site_cardinality(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Estimate distinct URLs and postings per website and overall, using only stored sketches.

    `since` and `until` are optional, inclusive bounds on the crawl date.
    """
    sketches_df = TableStore(spark, location).read(SITE_SKETCHES)
    if since:
        sketches_df = sketches_df.filter(F.col("crawl_date") >= since)
    if until:
        sketches_df = sketches_df.filter(F.col("crawl_date") <= until)
    agg_exprs = {
        "row_count": "coalesce(sum(row_count), 0)",
        "urls": "hll_sketch_estimate(hll_union_agg(urls))",
        "postings": "hll_sketch_estimate(hll_union_agg(postings))",
    }
    per_site_df = aggregate_by(sketches_df, ["website"], **agg_exprs).selectExpr(
        "'site' AS level", "*"
    )
    overall_df = aggregate_by(sketches_df, [], level="'all'", **agg_exprs)
    return per_site_df.unionByName(overall_df, allowMissingColumns=True)


def estimate_age_quantiles(crawls: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of advert age in days per website."""
    dated_df = with_columns(crawls, posted=parse_iso_date("left(postedDate, 10)"))
    age_expr = "datediff(crawl_date, posted)"
    per_site_df = aggregate_by(
        dated_df,
        ["website"],
        dated_rows="count(posted)",
        undated_rows="count_if(posted IS NULL)",
        ages=f"percentile_approx({age_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return with_columns(
        per_site_df, p50_days="ages[0]", p90_days="ages[1]", p99_days="ages[2]"
    ).drop("ages")


def store_version_bloom_filter(jobs: DataFrame, location: str) -> None:
    """Build and save a Bloom filter of all stored version keys. It contains no advert text."""
    bloom_filter = BloomFilter.of(
        with_tracking_columns(jobs), "versionKey", capacity=jobs.count()
    )
    store = TableStore(jobs.sparkSession, location)
    store.replace(VERSION_FILTER, bloom_filter.words)
    store.properties["filter_words"] = bloom_filter.word_count
    store.commit()


def flag_known_versions(snapshot: DataFrame, location: str) -> DataFrame:
    """Add `maybe_known` using the stored Bloom filter. False guarantees that the version is new."""
    store = TableStore(snapshot.sparkSession, location)
    bloom_filter = BloomFilter(
        store.read(VERSION_FILTER), store.properties["filter_words"]
    )
    return bloom_filter.screen(
        with_tracking_columns(snapshot), "versionKey", "maybe_known"
    )
