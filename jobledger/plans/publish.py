"""The publish stage: sync `postedjobs` with the active rows of `jobs`.

The active raw rows are deduplicated to one canonical row per posting. Published rows that match no
canonical row are marked as vanished. Canonical rows that match no published row are candidates:
they are enriched with their listing, and only the earliest fetched per title, listing and employer
are published. Later ones are treated as duplicates.

Planning uses only keys and fingerprints. Full rows are fetched last, by id.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.keys import fingerprint, stable_id
from jobledger.functions.listing_ids import normalize_listing_id
from jobledger.matching.enrich import MATCH_COLUMNS, AnswerSource, attach_listings
from jobledger.operators.adverts import (
    first_url_per_posting,
    latest_per_posting,
    with_tracking_columns,
)
from jobledger.operators.broadcasts import small_broadcasts
from jobledger.operators.columns import (
    conform_to_schema,
    with_columns,
    require_columns,
    aggregate_by,
)
from jobledger.operators.dedup import all_with_minimum
from jobledger.operators.joins import drop_matching, keep_matching, mark_matching
from jobledger.operators.ordering import with_dense_rank
from jobledger.operators.small import is_small, union_by_name
from jobledger.plans.runs import (
    STANDARD_RULES,
    Rules,
    Run,
    with_run_metadata,
    record_run,
)
from jobledger.schemas import ACTIVE, IS_ACTIVE, JOB, JOBS, LISTING_KEY, POSTEDJOBS
from jobledger.session import run_in_parallel
from jobledger.sources.files import WriteResult
from jobledger.sources.ledger import PLANNING_COLUMNS, UNSETTLED, StageResult, Ledger
from jobledger.sources.scratch import BatchScratch, Scratch

IS_PUBLISHABLE = "jobTitle IS NOT NULL AND issuer IS NOT NULL"
EXPIRY_EFFECT_EXPR = (
    f"if({IS_ACTIVE}, if(vanished, 'vanished', 'collateral'), 'inactive')"
)


@dataclass(frozen=True)
class PublishChanges:
    """The changes planned by a publish.

    publications: the rows to insert, as returned by `build_publications`.
    expiries: the rows to expire, in the format `Ledger.apply` expects.
    unsettled: the `postingKey` of at least every canonical row that was deferred or unpublished, or
        None if the next publish must scan all postings.
    """

    publications: DataFrame
    expiries: DataFrame
    unsettled: DataFrame | None


def _with_match_key(df: DataFrame, rules: Rules) -> DataFrame:
    return with_columns(
        with_tracking_columns(df),
        matchKey=fingerprint("url") if rules.by_url else "publishKey",
    )


def diff_published(
    jobs: DataFrame, postedjobs: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Diff the canonical raw rows against the active published rows by `matchKey`.

    A published key that has `vanished` appears once, with its `url`. Every other row is a publishable
    canonical row with no published match, with the columns needed to decide whether to publish it.
    """
    canonical = (
        first_url_per_posting(jobs) if rules.by_url else latest_per_posting(jobs)
    )
    source = _with_match_key(canonical, rules).select(
        "matchKey", "postingKey", "jobTitle", "timestamp", "website", *MATCH_COLUMNS
    )
    published = _with_match_key(postedjobs.filter(IS_ACTIVE), rules)
    target = aggregate_by(published, ["matchKey"], url="first(url)", shown="true")
    if rules.by_url:
        # Any number of canonical rows can share a URL, and Spark cannot split a skewed key in a full join.
        source_only = drop_matching(source, target, ["matchKey"])
        target_only = drop_matching(target, source, ["matchKey"])
        unmatched = source_only.unionByName(target_only, allowMissingColumns=True)
    else:
        unmatched = source.join(target, "matchKey", "full").filter(
            "_id IS NULL OR shown IS NULL"
        )
    labelled = with_columns(unmatched.drop("shown"), vanished="_id IS NULL")
    return labelled.filter(f"vanished OR {IS_PUBLISHABLE}")


def skip_if_no_active_jobs(diff: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return an empty diff if no raw row is active, which more likely means a failure than no open jobs."""
    return diff.filter(jobs.filter(IS_ACTIVE).exists())


def get_vanished_urls(diff: DataFrame) -> DataFrame:
    """Return the `url` of every vanished key."""
    return diff.filter("vanished").select("url")


def find_rows_to_expire(
    expiry_candidates: DataFrame, diff: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select the rows to expire among the published rows with a URL from `get_vanished_urls`.

    The added `effect` is 'vanished' for an active row that matches no canonical row. A row that only
    shares its URL with such a row is 'collateral', or 'inactive' if it was not active.
    """
    vanished = diff.filter("vanished")
    marked = mark_matching(
        _with_match_key(expiry_candidates, rules), vanished, ["matchKey"], "vanished"
    )
    expiries = with_columns(marked, effect=EXPIRY_EFFECT_EXPR)
    return (
        expiries if rules.expire_shared_urls else expiries.filter("effect = 'vanished'")
    )


def find_candidates(
    postedjobs: DataFrame,
    diff: DataFrame,
    answers: AnswerSource,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the candidates for publication, each with its `jobId`, timestamp and listing."""
    candidates = _enrich_candidates(diff.filter("NOT vanished"), answers)
    if not rules.skip_listed_copies:
        return candidates
    published = _with_match_key(postedjobs.filter(IS_ACTIVE), rules)
    still_published = drop_matching(published, diff.filter("vanished"), ["matchKey"])
    normalized_listing = normalize_listing_id("listingId")
    return drop_matching(
        with_columns(candidates, listing=normalized_listing),
        with_columns(still_published, listing=normalized_listing),
        ["jobTitle", "listing", "issuer"],
    ).drop("listing")


def _enrich_candidates(df: DataFrame, answers: AnswerSource) -> DataFrame:
    enriched = attach_listings(df.filter(IS_PUBLISHABLE), answers)
    return enriched.selectExpr(
        "_id AS jobId", *LISTING_KEY, "timestamp", "website", "matchingResults"
    )


def get_earliest_candidates(candidates: DataFrame) -> DataFrame:
    """Return the earliest fetched candidates per title, listing and employer, including ties."""
    return all_with_minimum(candidates, LISTING_KEY, "timestamp")


def build_publications(
    accepted: DataFrame, run_id: Column | str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add `addedBy` and a deterministic `_id`, stable across retries, to the accepted candidates."""
    new_id = (
        "jobId" if rules.by_url else stable_id(f"'{POSTEDJOBS}'", "addedBy", "jobId")
    )
    return with_columns(with_columns(accepted, addedBy=run_id), _id=new_id)


def build_published_rows(raw_rows: DataFrame, publications: DataFrame) -> DataFrame:
    """Join each publication to its raw row to build the full rows to append to `postedjobs`."""
    publication_cols = ["_id", "addedBy", "listingId", "matchingResults"]
    source = (
        with_tracking_columns(raw_rows)
        .withColumnRenamed("_id", "jobId")
        .drop(*publication_cols)
    )
    joined = source.join(publications.select("jobId", *publication_cols), "jobId")
    return with_columns(joined, isExpired=F.lit(ACTIVE))


def _fetch_published_rows(ledger: Ledger, publications: DataFrame) -> DataFrame:
    """Run `build_published_rows` on a ledger. The raw row may have expired later in the same batch."""
    raw_rows = ledger.read(JOBS, buckets=ledger.buckets_for(JOBS, publications))
    return build_published_rows(raw_rows.filter(IS_ACTIVE), publications)


def write_publish(ledger: Ledger, changes: PublishChanges) -> StageResult:
    """Write the planned changes to `postedjobs`, leaving the commit to the caller."""
    ledger.forget(UNSETTLED)
    inserts = _fetch_published_rows(ledger, changes.publications)
    is_small_batch = is_small(changes.publications)
    writes = [
        partial(ledger.apply, POSTEDJOBS, inserts, changes.expiries, is_small_batch)
    ]
    if changes.unsettled is not None and ledger.active_count(JOBS):
        writes.append(
            partial(ledger.append, UNSETTLED, changes.unsettled.select("postingKey"))
        )
    return run_in_parallel(ledger.spark, *writes)[0]


def read_affected_rows(
    ledger: Ledger, postings: DataFrame | None, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows of `postings` and the unexpired published rows with any of their URLs.

    The latter include all active published rows of the postings, since each has a matching raw row
    after a publish. Both are materialized, unless `postings` is None and they are the full tables.
    """
    if postings is None:
        return ledger.raw_rows_of(None), ledger.unexpired(POSTEDJOBS).select(
            *PLANNING_COLUMNS
        )
    raw = scratch.keep(ledger.raw_rows_of(postings))
    published = ledger.unexpired(POSTEDJOBS, raw.select("url"))
    return raw, scratch.keep(published.select(*PLANNING_COLUMNS))


def _compute_diff_and_expiries(
    ledger: Ledger, scratch: Scratch, rules: Rules = STANDARD_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the diff of the unsettled postings (empty if no raw row is active) and the rows to expire."""
    # A URL can match across postings, so URL-keyed rules always need a full scan.
    postings = None if rules.by_url else ledger.unsettled_postings()
    raw, published = read_affected_rows(ledger, postings, scratch)
    published_in_scope = (
        published if postings is None else keep_matching(published, raw, ["postingKey"])
    )
    diff = diff_published(raw.filter("expiredBy IS NULL"), published_in_scope, rules)
    diff = scratch.keep(diff.filter(F.lit(ledger.active_count(JOBS) > 0)))
    expiry_candidates = keep_matching(published, get_vanished_urls(diff), ["url"])
    return diff, find_rows_to_expire(expiry_candidates, diff, rules)


def apply_expiry(ledger: Ledger, run_id: str) -> WriteResult:
    """Write only the expiries of a publish, leaving the commit to the caller."""
    with small_broadcasts(ledger.spark), BatchScratch(ledger.spark) as scratch:
        _, expiries = _compute_diff_and_expiries(ledger, scratch)
        return ledger.expire(
            POSTEDJOBS, with_columns(expiries, expiredBy=F.lit(run_id))
        )


def apply_publish(
    ledger: Ledger, answers: AnswerSource, run_id: str, rules: Rules = STANDARD_RULES
) -> StageResult:
    """Plan and write one publish, leaving the commit to the caller."""
    with small_broadcasts(ledger.spark), BatchScratch(ledger.spark) as scratch:
        diff, expiries = _compute_diff_and_expiries(ledger, scratch, rules)
        postedjobs = ledger.unexpired(POSTEDJOBS)
        candidates, expiries = run_in_parallel(
            ledger.spark,
            partial(scratch.keep, find_candidates(postedjobs, diff, answers, rules)),
            partial(scratch.keep, expiries),
        )
        collateral_expiries = expiries.filter("effect = 'collateral'")
        unsettled = union_by_name(diff.filter("NOT vanished"), collateral_expiries)
        changes = PublishChanges(
            publications=build_publications(
                get_earliest_candidates(candidates), F.lit(run_id), rules
            ),
            expiries=with_columns(expiries, expiredBy=F.lit(run_id)),
            unsettled=None if rules.by_url else unsettled,
        )
        return write_publish(ledger, changes)


def publish(
    spark: SparkSession,
    location: str,
    answers: AnswerSource,
    run: Run,
    rules: Rules = STANDARD_RULES,
) -> Ledger:
    """Run only the publish stage on the ledger at `location`, unless the run is already recorded.

    The counts of inserted and modified rows are in `recorded(run.id)` of the returned ledger.
    """
    ledger = Ledger.existing(spark, location)
    if not ledger.recorded(run.id):
        record_run(ledger, run, published=apply_publish(ledger, answers, run.id, rules))
        ledger.commit()
    return ledger


def publish_until_converged(
    spark: SparkSession, location: str, answers: AnswerSource, run: Run
) -> Ledger:
    """Update `postedjobs` as if publish were repeated until it made no more changes.

    Only the first publish can expire rows. Each later one inserts the next timestamp per title,
    listing and employer, so a single dense rank computes all of them, however many there are.
    The n-th publish, for n >= 2, is recorded as the run `<run.id>/<n>` with `seq` n.
    """
    ledger = Ledger(spark, location)
    if ledger.recorded(run.id):
        return ledger
    first_result = apply_publish(ledger, answers, run.id)
    with small_broadcasts(spark), BatchScratch(spark) as scratch:
        diff, _ = _compute_diff_and_expiries(ledger, scratch)
        deferred = scratch.keep(_enrich_candidates(diff, answers))
        ranked = with_dense_rank(deferred, LISTING_KEY, "timestamp", scratch)
        run_id = F.concat_ws("/", F.lit(run.id), F.expr("string(seq)"))
        later_publications = scratch.write(
            build_publications(with_columns(ranked, seq="rank + 1"), run_id)
        )
        ledger.insert(
            POSTEDJOBS, _fetch_published_rows(ledger, later_publications.rows)
        )
        counts = aggregate_by(
            later_publications.rows.withColumnRenamed("addedBy", "run_id"),
            ["run_id", "seq"],
            posted_inserted="count(1)",
            posted_modified="0L",
        )
        record_run(ledger, run, published=first_result)
        ledger.record(with_run_metadata(counts, run))
    if ledger.active_count(JOBS):
        ledger.mark_settled()
    ledger.commit()
    return ledger


def load_published(
    raw_rows: DataFrame, location: str, answers: AnswerSource, run: Run
) -> Ledger:
    """Append raw rows directly to `postedjobs`: attach listings, drop later duplicates, assign new ids.

    The number of rows appended is `posted_inserted` in `recorded(run.id)` of the returned ledger.
    """
    require_columns(raw_rows, MATCH_COLUMNS, "the input")
    raw_rows = conform_to_schema(raw_rows, JOB)
    ledger = Ledger(raw_rows.sparkSession, location)
    if ledger.recorded(run.id):
        return ledger
    with Scratch(ledger.spark) as scratch:
        accepted = get_earliest_candidates(
            scratch.keep(_enrich_candidates(raw_rows, answers))
        )
        publications = build_publications(accepted, F.lit(run.id))
        write_result = ledger.insert(
            POSTEDJOBS, build_published_rows(raw_rows, publications)
        )
    ledger.forget(UNSETTLED)
    counts = aggregate_by(
        write_result.rows, [], run_id=F.lit(run.id), posted_inserted="count(1)"
    )
    ledger.record(with_run_metadata(counts, run))
    ledger.commit()
    return ledger
