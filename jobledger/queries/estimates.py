"""Approximate queries based on sketches, and predictions from trained models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobledger.models import expiry_risk, listing_matcher
from jobledger.operators.sketches import find_frequent_values
from jobledger.queries.workspace import Workspace
from jobledger.reports import estimates
from jobledger.schemas import JOBS
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import read_table

log = logging.getLogger(__name__)


def approx_site_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs and postings per site and overall from stored daily sketches."""
    workspace = Workspace(spark, data_dir)
    estimates.store_site_sketches(workspace.table("daily_crawls"), workspace.location)
    return estimates.estimate_site_cardinality(spark, workspace.location)


def approx_posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate advert age quantiles per site, to detect sites that never remove adverts."""
    return estimates.estimate_age_quantiles(read_table(spark, data_dir, "daily_crawls"))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites, employers, titles and locations that occur in at least 1% of crawl rows."""
    crawls = read_table(spark, data_dir, "daily_crawls")
    frequent = find_frequent_values(
        crawls, ["website", "issuer", "jobTitle", "location"], percent=1
    )
    return frequent.selectExpr(
        "field", "value", "value_rows AS estimated_rows", "total_rows"
    )


def approx_known_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly known snapshot rows using a stored Bloom filter of the full history."""
    workspace = Workspace(spark, data_dir)
    estimates.store_version_bloom_filter(workspace.table(JOBS), workspace.location)
    flagged = estimates.flag_known_versions(
        workspace.table("scrape_snapshot"), workspace.location
    )
    return flagged.select("row_id", "website", "url", "maybe_known")


def learned_listing_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on past matcher responses and predict listings for held-out requests."""
    workspace = Workspace(spark, data_dir)
    evaluation = listing_matcher.train(
        workspace.table("match_responses"),
        workspace.table("listings"),
        workspace.location,
        Scratch(spark),
    )
    log.info(
        "model saved in %s; held-out accuracy %s",
        workspace.location,
        evaluation.accuracy,
    )
    return evaluation.predictions.select(
        "call_id", "name", "label", "predicted", "confidence"
    )


def predict_unanswered_listings(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict a listing for each active employer that the matcher has not answered.

    `model` is the path to a saved model. If it is omitted, a new model is trained first.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.table("match_responses")
    listings = workspace.table("listings")
    if model is None:
        model = workspace.location
        with Scratch(spark) as scratch:
            listing_matcher.train(responses, listings, model, scratch)
    return listing_matcher.predict_unanswered(
        workspace.table(JOBS), responses, listings, model
    )


def learned_expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that held-out adverts from the first crawl are removed by the last crawl."""
    workspace = Workspace(spark, data_dir)
    model_path = f"{workspace.folder}/model"
    evaluation = expiry_risk.train(
        workspace.table("daily_crawls"), model_path, Scratch(spark)
    )
    log.info(
        "model saved in %s; held-out ROC area %.3f",
        model_path,
        evaluation.area_under_roc,
    )
    return evaluation.predictions.select("row_id", "website", "url", "vanished", "risk")
