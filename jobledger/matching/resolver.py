"""Call an external matcher from Spark tasks, once per distinct request."""

import hashlib
import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from jobledger.operators.joins import drop_matching
from jobledger.schemas import MATCH_ANSWER, REQUEST_KEY
from jobledger.sources.store import TableStore

# Maps a request (name, postcode, street, region_locality) to an answer (listingId, score,
# textMatch, near, notes). Must be idempotent, because Spark may retry a task.
Matcher = Callable[[dict[str, str]], Mapping[str, Any]]

LOOKUP_TABLE = "listing_lookup"


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings for matcher calls.

    tasks: number of parallel Spark tasks; defaults to one per cluster core.
    calls_per_task: number of concurrent calls in each task.
    attempts: maximum attempts per request before the task fails.
    first_pause: delay in seconds before the first retry. Doubles with each further retry.
    """

    tasks: int | None = None
    calls_per_task: int = 8
    attempts: int = 4
    first_pause: float = 0.25

    def call(self, matcher: Matcher, request: dict[str, str]) -> Mapping[str, Any]:
        """Call `matcher`, retrying with exponential backoff. Raises if the last attempt fails."""
        for attempt in range(self.attempts - 1):
            try:
                return matcher(dict(request))
            except Exception:
                time.sleep(self.first_pause * 2**attempt)
        return matcher(dict(request))


def stand_in_matcher(request: dict[str, str]) -> dict[str, Any]:
    """Stub matcher for deployments without the service. Hashes name and postcode into an id."""
    echoed_fields = {"textMatch": request["name"], "near": request["region_locality"]}
    if not request["name"]:
        return {"listingId": "", "score": 0, "notes": "no name", **echoed_fields}
    digest = hashlib.sha256(
        f"{request['name']}|{request['postcode']}".encode()
    ).hexdigest()
    score = 25 * sum(map(bool, request.values()))
    return {
        "listingId": digest[:16],
        "score": score,
        "notes": "stand-in",
        **echoed_fields,
    }


def http_matcher(url: str, timeout_seconds: float = 30) -> Matcher:
    """Build a matcher that POSTs the request as JSON and returns the response's `results`."""

    def post_request(request: dict[str, str]) -> Mapping[str, Any]:
        http_request = urllib.request.Request(
            url, json.dumps(request).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(http_request, timeout=timeout_seconds) as response:
            return json.load(response)["results"]

    return post_request


def _answer_to_row(
    request: dict[str, str], answer: Mapping[str, Any]
) -> dict[str, Any]:
    """Convert an answer to a row, using the same type coercion as `responses.parse_responses`."""

    def get_as_string(name: str) -> str | None:
        value = answer.get(name)
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    score = answer.get("score")
    is_number = isinstance(score, (int, float)) and not isinstance(score, bool)
    return {
        **request,
        **{name: get_as_string(name) for name in ("textMatch", "near", "notes")},
        "listingId": get_as_string("listingId") or "",
        "score": float(score) if is_number else None,
    }


def call_matcher(
    requests: DataFrame, matcher: Matcher, policy: CallPolicy
) -> DataFrame:
    """Return the matcher's answer to each request. Every action on the result repeats the calls.

    Calls are slow and requests are small, so the input is repartitioned across all tasks
    regardless of its size.
    """
    schema = to_arrow_schema(MATCH_ANSWER)

    def fetch_answer(request: dict[str, str]) -> dict[str, Any]:
        return _answer_to_row(request, policy.call(matcher, request))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_answer, batch.to_pylist())), schema
                )

    num_partitions = (
        policy.tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = requests.select(*REQUEST_KEY).repartition(
        num_partitions, *REQUEST_KEY
    )
    return repartitioned.mapInArrow(process_batches, MATCH_ANSWER)


@dataclass(frozen=True)
class StoredAnswers:
    """Answer source that reloads the lookup table at `location` on every run.

    Use it when another job, such as `streaming.adverts.start_listing_lookup`, maintains the table.
    """

    location: str

    def __call__(self, requests: DataFrame) -> DataFrame:
        return TableStore(requests.sparkSession, self.location).read(
            LOOKUP_TABLE, requests
        )


@dataclass(frozen=True)
class LiveMatcher:
    """Answer source that calls `matcher` and caches its answers in a table at `location`.

    Only uncached requests are sent, and their answers are committed before use. If retries are
    exhausted, the run fails and the table is left unchanged.
    """

    matcher: Matcher
    location: str
    policy: CallPolicy = CallPolicy()

    def __call__(self, requests: DataFrame) -> DataFrame:
        return self.resolve(requests).read(LOOKUP_TABLE, requests)

    def resolve(self, requests: DataFrame) -> TableStore:
        """Fetch and commit answers for any requests missing from the lookup table."""
        store = TableStore(requests.sparkSession, self.location)
        store.declare(LOOKUP_TABLE, MATCH_ANSWER)
        cached = store.read(LOOKUP_TABLE, requests.select(*REQUEST_KEY))
        cache_misses = drop_matching(
            requests.select(*REQUEST_KEY).distinct(), cached, REQUEST_KEY
        )
        store.append(
            LOOKUP_TABLE, call_matcher(cache_misses, self.matcher, self.policy)
        )
        store.commit()
        return store
