"""Reusable DuckDB SQL fragments for building this package's `*_SQL` statements."""

from collections.abc import Sequence

from jobledger.schemas import ADVERT_COLUMNS, PUBLISH_KEY
from jobledger.sources.messages import ENVELOPE_FIELDS

ADVERT_COLUMNS_SQL = ", ".join(ADVERT_COLUMNS)
POSTING_KEY_SQL = "jobTitle, issuer, location"
WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
PADDING_PATTERN = rf"[{WHITESPACE_CHARS}\x1c-\x1f]"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe equality condition on `columns` between aliases `left` and `right`."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from `expr` and maps null to ''."""
    return f"regexp_replace(coalesce({expr}, ''), '^{PADDING_PATTERN}+|{PADDING_PATTERN}+$', '', 'g')"


def parse_iso_date(expr: str) -> str:
    """Build SQL that parses `expr` as a YYYY-MM-DD date, or yields null if it is invalid."""
    return rf"CASE WHEN {expr} ~ '\d{{4}}-\d\d-\d\d' THEN try_cast({expr} AS DATE) END"


def parse_posted_date(expr: str) -> str:
    """Build SQL that parses `expr` as a date if it starts with YYYY-MM-DD or is DD/MM/YYYY."""
    return rf"""if({expr} ~ '\d\d/\d\d/\d{{4}}', try_strptime({expr}, '%d/%m/%Y')::DATE,
        {parse_iso_date(f"{expr}[:10]")})"""


def json_or_null(expr: str) -> str:
    """Build SQL that casts `expr` to JSON, or yields null if it is invalid."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def join_answers(relation: str) -> str:
    """Build a query that left-joins `relation` to the matcher results in `answers`."""
    return f"""
    SELECT r.*, coalesce(a.answer, '') AS found, a.kind, a.score, a.textMatch, a.near, a.notes
    FROM {relation} r LEFT JOIN answers a
      ON a.name = {strip("r.issuer")} AND a.postcode = {strip("r.postalCode")}
     AND a.street = {strip("r.street")} AND a.region_locality = {strip("r.regionLocality")}"""


def filter_earliest(relation: str) -> str:
    """Build a query for the earliest enriched rows per title, listing and employer, with ties."""
    return f"""
    SELECT * FROM {relation} WHERE jobTitle IS NOT NULL AND issuer IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY jobTitle, found, issuer ORDER BY timestamp NULLS LAST) = 1"""


def normalize_listing_id(expr: str) -> str:
    """Build SQL that normalizes a legacy listing ID to the current format."""
    return f"""CASE WHEN {expr} IS NULL OR {expr} = 'None' THEN ''
        WHEN {expr} LIKE '[%]' THEN replace(replace({expr}, ' ', ''), '''', '"') ELSE {expr} END"""


ACTIVE_CTE = "active AS (SELECT * FROM jobs WHERE isExpired = 'False')"

PUBLISHED_CTE = "published AS (SELECT * FROM postedjobs WHERE isExpired = 'False')"

SCOPE_CTE = f"""{ACTIVE_CTE},
scope AS (
    SELECT * FROM active j
    WHERE EXISTS (SELECT 1 FROM scrape_snapshot s WHERE {null_safe_equal("s", "j", ["website"])}))"""

WINNERS_CTE = f"""{ACTIVE_CTE},
winners AS (
    SELECT DISTINCT ON ({POSTING_KEY_SQL}) * FROM active
    ORDER BY postedDate DESC NULLS LAST, url NULLS LAST, _id)"""

FIRST_URLS_CTE = f"""{ACTIVE_CTE},
located AS (
    SELECT * FROM active
    WHERE jobTitle IS NOT NULL AND issuer IS NOT NULL AND location IS NOT NULL),
first_urls AS (SELECT DISTINCT ON ({POSTING_KEY_SQL}) * FROM located ORDER BY url NULLS LAST, _id)"""

PUBLISH_DIFF_CTE = f"""{WINNERS_CTE}, {PUBLISHED_CTE},
vanished AS (
    SELECT * FROM published p ANTI JOIN winners w ON {null_safe_equal("p", "w", PUBLISH_KEY)}
    WHERE EXISTS (SELECT 1 FROM active)),
unpublished AS (SELECT * FROM winners w ANTI JOIN published p ON {null_safe_equal("p", "w", PUBLISH_KEY)})"""

CALLS_CTE = f"""
replies AS (SELECT DISTINCT *, {json_or_null("response")} -> 'results' AS r FROM match_responses),
calls AS (
    SELECT *,
        CASE WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'failed'
             WHEN coalesce((r -> 'listingId')::VARCHAR, 'null') IN ('null', '""', '[]')
                 THEN 'no_match'
             WHEN json_type(r, 'listingId') = 'ARRAY' THEN 'several' ELSE 'single' END AS kind,
        CASE WHEN kind <> 'failed' THEN coalesce(r ->> 'listingId', '') END AS answer,
        CASE WHEN json_type(r, 'score') IN {NUMBER_TYPES} THEN (r ->> 'score')::DOUBLE END AS score,
        r ->> 'textMatch' AS textMatch, r ->> 'near' AS near, r ->> 'notes' AS notes
    FROM replies)"""

ANSWERS_CTE = f"""{CALLS_CTE},
answers AS (
    SELECT DISTINCT ON (name, postcode, street, region_locality) * FROM calls
    WHERE kind <> 'failed' ORDER BY call_id DESC)"""

REQUESTS_CTE = f"""
requests AS (
    SELECT {strip("issuer")} AS name, {strip("postalCode")} AS postcode,
        {strip("street")} AS street, {strip("regionLocality")} AS region_locality,
        count(*) AS job_rows
    FROM active GROUP BY 1, 2, 3, 4)"""

STUB_ANSWERS_CTE = """
answers AS (
    SELECT name, postcode, street, region_locality, 'single' AS kind,
        if(name = '', '', sha256(name || '|' || postcode)[:16]) AS answer,
        len([f FOR f IN [name, postcode, street, region_locality] IF f <> '']) AS filled,
        if(name = '', 0, 25 * filled)::DOUBLE AS score,
        name AS textMatch, region_locality AS near, if(name = '', 'no name', 'stand-in') AS notes
    FROM requests)"""

_REQUIRED_JSON_PATHS = ", ".join(
    f"'$.{name}'" for name in (*ENVELOPE_FIELDS, "data.request", "data.data")
)

MESSAGES_CTE = f"""
envelopes AS (SELECT *, {json_or_null("body")} AS raw FROM bus_messages),
checked AS (
    SELECT *,
        CASE WHEN list_bool_and([coalesce(t NOT IN ('NULL', 'ARRAY', 'OBJECT'), false)
            FOR t IN json_type(raw, [{_REQUIRED_JSON_PATHS}]) || json_type(raw, '$.data.*')]) THEN raw END AS e
    FROM envelopes),
opened AS (
    SELECT *, e ->> 'id' AS message_id, e ->> 'source' AS source, e ->> '$.data.request' AS request,
        e ->> '$.data.data' AS data, {json_or_null("data")} AS payload
    FROM checked),
classified AS (
    SELECT *,
        CASE WHEN e IS NULL THEN 'bad_envelope' WHEN request <> 'upsert' OR data = '' THEN 'ignored'
             WHEN json_type(payload) = 'OBJECT'
                 AND list_has_all(['OBJECT'], json_type(payload, '$.*')) THEN 'applied'
             ELSE 'bad_payload' END AS verdict
    FROM opened),
messages AS (
    SELECT *,
        CASE WHEN verdict = 'applied'
            AND arrival_seq > min(arrival_seq) OVER (PARTITION BY message_id, verdict)
            THEN 'duplicate' ELSE verdict END AS status
    FROM classified)"""

_CELL_PIVOT_EXPRS = ", ".join(
    f"max(cell.value ->> '$') FILTER (col.key = '{name}') AS {name}"
    for name in ADVERT_COLUMNS
)

DECODED_CTE = rf"""{MESSAGES_CTE},
cells AS (
    SELECT arrival_seq, received_at, cell.key AS row_label, {_CELL_PIVOT_EXPRS}
    FROM (SELECT * FROM messages WHERE status = 'applied'),
        json_each(payload) col, json_each(col.value) cell
    GROUP BY ALL),
clocks AS (
    SELECT *,
        CASE WHEN timestamp ~ '-?\d+(\.\d+)?([eE][+-]?\d+)?'
            THEN try_cast(timestamp AS DECIMAL(30, 6)) END AS number,
        CASE WHEN timestamp ~ '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                 THEN epoch_ms(try_cast(timestamp AS TIMESTAMPTZ))
             WHEN timestamp ~ '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?'
                 THEN epoch_ms(try_cast(timestamp AS TIMESTAMP)) END AS iso,
        CASE WHEN timestamp IS NULL THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
             WHEN abs(number) < 1e10 THEN 's' WHEN abs(number) < 1e13 THEN 'ms'
             WHEN abs(number) < 1e16 THEN 'us' WHEN number IS NOT NULL THEN 'ns'
             ELSE 'unreadable' END AS unit
    FROM cells),
decoded AS (
    SELECT * REPLACE (
        CASE unit WHEN 's' THEN floor(number * 1000)::BIGINT WHEN 'ms' THEN floor(number)::BIGINT
                  WHEN 'us' THEN floor(number * 0.001)::BIGINT
                  WHEN 'ns' THEN floor(number * 0.000001)::BIGINT ELSE iso END AS timestamp)
    FROM clocks)"""
