"""Schemas, key columns and flag values shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
TEXT_MAP = MapType(TEXT, TEXT)


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields` as nullable columns."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Identifies an advert version. Ingest detects an edit only if one of these columns changes.
VERSION_KEY = ("url", "description", "jobTitle", "location", "postalCode", "postedDate")
# Identifies a published version. Unlike VERSION_KEY, it includes the employer but not the postcode.
PUBLISH_KEY = ("url", "description", "jobTitle", "location", "issuer", "postedDate")
# Identifies a vacancy across all sites that advertise it.
POSTING_KEY = ("jobTitle", "issuer", "location")
# Deduplication key for adverts after the employer lookup.
LISTING_KEY = ("jobTitle", "listingId", "issuer")
# Identifies an advert across all its versions.
ADVERT_KEY = ("website", "url", "location")
# Listing matcher request fields, and the advert columns that populate them.
REQUEST_KEY = ("name", "postcode", "street", "region_locality")
ADDRESS_COLUMNS = ("issuer", "postalCode", "street", "regionLocality")

# The two valid values of `isExpired`. A row with any other value is neither active nor expired.
ACTIVE, EXPIRED = "False", "True"
IS_ACTIVE = f"isExpired <=> '{ACTIVE}'"
IS_EXPIRED = f"isExpired <=> '{EXPIRED}'"

# Columns expected from every scraper. Extra columns pass through all stages unchanged.
ADVERT = build_struct(
    description=TEXT,
    issuer=TEXT,
    jobTitle=TEXT,
    location=TEXT,
    postalCode=TEXT,
    postedDate=TEXT,
    regionLocality=TEXT,
    street=TEXT,
    timestamp=LONG,
    url=TEXT,
    website=TEXT,
)
EXTRA_COLUMNS = ("employmentType",)
SCRAPED_ADVERT = build_struct(ADVERT, **dict.fromkeys(EXTRA_COLUMNS, TEXT))
ADVERT_COLUMNS = tuple(SCRAPED_ADVERT.names)
# JSON object holding a message row's extra fields whose names cannot be used as column names.
OTHER_COLUMNS = "otherColumns"

MATCH_EVIDENCE = build_struct(score=DoubleType(), textMatch=TEXT, near=TEXT, notes=TEXT)
MATCH_REQUEST = build_struct(**dict.fromkeys(REQUEST_KEY, TEXT))
MATCH_ANSWER = build_struct(MATCH_REQUEST, build_struct(listingId=TEXT), MATCH_EVIDENCE)

CRAWL = build_struct(build_struct(row_id=LONG, crawl_date=DATE), SCRAPED_ADVERT)
JOB = build_struct(
    build_struct(_id=TEXT), SCRAPED_ADVERT, scrapeDate=TEXT, isExpired=TEXT
)
POSTED_JOB = build_struct(JOB, listingId=TEXT, matchingResults=MATCH_EVIDENCE)

# Lineage columns: the run that added the row, its source feed, and its position in that feed.
# All four are null for legacy rows written before this library managed the table.
LINEAGE = build_struct(addedBy=TEXT, origin=TEXT, originSeq=LONG, originLabel=TEXT)

JOBS, POSTEDJOBS = "jobs", "postedjobs"

TABLES = {
    JOBS: JOB,
    POSTEDJOBS: POSTED_JOB,
    "scrape_snapshot": build_struct(build_struct(row_id=LONG), SCRAPED_ADVERT),
    "daily_crawls": CRAWL,
    "later_crawls": CRAWL,
    "bus_messages": build_struct(arrival_seq=LONG, received_at=TIME, body=TEXT),
    "direct_requests": build_struct(
        request_seq=LONG, received_at=TIME, request=TEXT, data=TEXT
    ),
    "match_responses": build_struct(
        build_struct(call_id=LONG, answered_at=TIME), MATCH_REQUEST, response=TEXT
    ),
    "listings": build_struct(build_struct(listing_id=TEXT), MATCH_REQUEST),
    "job_documents": build_struct(line_id=LONG, doc=TEXT),
}
