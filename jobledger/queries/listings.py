"""Matching adverts to directory listings: requests, responses, enrichment and reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from jobledger.matching.clusters import cluster_names
from jobledger.matching.enrich import (
    attach_listings,
    request_states,
    build_requests,
    write_unanswered,
)
from jobledger.matching.fuzzy import match_by_name
from jobledger.matching.resolver import LOOKUP_TABLE, LiveMatcher, stand_in_matcher
from jobledger.matching.responses import store_responses
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import Workspace
from jobledger.reports.listings import (
    compute_match_quality,
    count_openings_by_listing,
    find_unstable_answers,
)
from jobledger.schemas import (
    ADDRESS_COLUMNS,
    IS_ACTIVE,
    JOBS,
    MATCH_EVIDENCE,
    POSTEDJOBS,
)
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import read_table


def listing_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich active adverts with their listing and match evidence, joined on name and address."""
    workspace = Workspace(spark, data_dir)
    enriched = attach_listings(
        workspace.table(JOBS).filter(IS_ACTIVE), workspace.answers()
    )
    return enriched.select("_id", *ADDRESS_COLUMNS, "listingId", "matchingResults.*")


LISTING_ENRICH_SQL = f"""
WITH {sql.ACTIVE_CTE}, {sql.ANSWERS_CTE}
SELECT _id, {", ".join(ADDRESS_COLUMNS)}, found AS listingId, score, textMatch, near, notes
FROM ({sql.join_answers("active")})"""


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct match requests for active adverts and write out the unanswered ones."""
    workspace = Workspace(spark, data_dir)
    active = workspace.table(JOBS).filter(IS_ACTIVE)
    requests = Scratch(spark).keep(
        request_states(active, workspace.table("match_responses"))
    )
    write_unanswered(requests, f"{workspace.folder}/unanswered")
    return requests


def parse_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each matcher response into a listing id and evidence. Failed calls are quarantined."""
    workspace = Workspace(spark, data_dir)
    calls = store_responses(
        workspace.table("match_responses"), workspace.location
    ).read("calls")
    return calls.select("call_id", "kind", "listingId", *MATCH_EVIDENCE.names)


PARSE_MATCH_RESPONSES_SQL = f"""
WITH {sql.CALLS_CTE}
SELECT call_id, kind, answer AS listingId, score, textMatch, near, notes FROM calls"""


def resolve_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table by calling the stub matcher for each active employer."""
    workspace = Workspace(spark, data_dir)
    requests = build_requests(workspace.table(JOBS).filter(IS_ACTIVE))
    return (
        LiveMatcher(stand_in_matcher, workspace.location)
        .resolve(requests)
        .read(LOOKUP_TABLE)
    )


RESOLVE_LISTINGS_SQL = f"""
WITH {sql.ACTIVE_CTE}, {sql.REQUESTS_CTE}, {sql.STUB_ANSWERS_CTE}
SELECT name, postcode, street, region_locality, answer AS listingId, score, textMatch, near, notes
FROM answers"""


def fuzzy_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each active employer to the most similarly named listing at the same postcode."""
    workspace = Workspace(spark, data_dir)
    requests = build_requests(workspace.table(JOBS).filter(IS_ACTIVE))
    return match_by_name(
        requests.select("name", "postcode").distinct(), workspace.table("listings")
    )


def _normalize_text_sql(text: str) -> str:
    return f"translate({sql.strip(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"


_COMPARABLE = f"{_normalize_text_sql('name')} AS n, replace({_normalize_text_sql('postcode')}, ' ', '') AS p"

FUZZY_LISTING_MATCH_SQL = f"""
WITH {sql.ACTIVE_CTE}, {sql.REQUESTS_CTE},
employers AS (SELECT DISTINCT name, postcode, {_COMPARABLE} FROM requests),
directory AS (SELECT listing_id, {_COMPARABLE} FROM listings),
pairs AS (
    -- The built-in distance counts bytes, so each pair is first respelt in one-byte characters.
    SELECT name, postcode, listing_id, greatest(length(e.n), length(d.n)) AS longer,
        array_to_string(list_distinct(regexp_extract_all(e.n || d.n, '(?s).')), '') AS used,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain,
        levenshtein(translate(e.n, used, plain), translate(d.n, used, plain)) AS distance
    FROM employers e JOIN directory d USING (p) WHERE p <> '' AND e.n <> '' AND d.n <> '')
SELECT name, postcode, count(listing_id) AS qualifying,
    first(listing_id ORDER BY distance / longer, listing_id) AS listing_id,
    max(1 - distance / longer) AS similarity
FROM employers LEFT JOIN (SELECT * FROM pairs WHERE 5 * distance <= longer) USING (name, postcode)
GROUP BY name, postcode"""


def listing_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published openings per listing, separating unambiguous and ambiguous matches."""
    workspace = Workspace(spark, data_dir)
    return count_openings_by_listing(
        workspace.table(POSTEDJOBS), workspace.table("listings")
    ).select(
        "listing_id", "in_directory", "name", "sure_rows", "ambiguous_rows", "titles"
    )


LISTING_OPENINGS_SQL = rf"""
WITH {sql.PUBLISHED_CTE},
mentions AS (
    SELECT jobTitle, listingId LIKE '[%]' AS listed,
        unnest(if(listed, list_distinct(regexp_extract_all(listingId, '[^\[\]''", ]+')),
            [listingId])) AS listing_id
    FROM published WHERE listingId NOT IN ('', 'None'))
SELECT m.listing_id, l.listing_id IS NOT NULL AS in_directory, name,
    count(*) FILTER (NOT listed) AS sure_rows, count(*) FILTER (listed) AS ambiguous_rows,
    count(DISTINCT jobTitle) AS titles
FROM mentions m LEFT JOIN listings l ON m.listing_id = l.listing_id GROUP BY ALL"""


def match_quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directory match quality per site, to find scrapers with poor address data."""
    workspace = Workspace(spark, data_dir)
    return compute_match_quality(
        workspace.table(JOBS), workspace.table("match_responses")
    )


MATCH_QUALITY_BY_SITE_SQL = f"""
WITH {sql.ACTIVE_CTE}, {sql.ANSWERS_CTE}
SELECT website, count(*) AS active_rows, count(*) FILTER (kind IS NULL) AS unanswered,
    count(*) FILTER (kind = 'no_match') AS no_match, count(*) FILTER (kind = 'several') AS several,
    count(*) FILTER (kind = 'single') AS single, avg(score) FILTER (kind = 'single') AS mean_score
FROM ({sql.join_answers("active")}) GROUP BY website"""


def unstable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose latest matcher response differs from the most frequent one."""
    return find_unstable_answers(read_table(spark, data_dir, "match_responses"))


UNSTABLE_MATCHES_SQL = f"""
WITH {sql.CALLS_CTE},
voted AS (
    SELECT *, if(kind = 'no_match', '', answer) AS listing,
        count(*) OVER (PARTITION BY name, postcode, street, region_locality, listing) AS votes
    FROM calls WHERE kind <> 'failed')
SELECT name, postcode, street, region_locality,
    last(listing ORDER BY call_id) AS latest_listing, last(votes ORDER BY call_id) AS latest_votes,
    last(listing ORDER BY votes, call_id) AS usual_listing, max(votes) AS usual_votes
FROM voted GROUP BY ALL HAVING latest_votes < usual_votes"""


def issuer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employer name variants that the matcher has linked to the same listings."""
    return cluster_names(read_table(spark, data_dir, "match_responses"), Scratch(spark))
