"""Pure-Python reference implementation of the pipeline, one row and one snapshot at a time.

It deliberately favours clarity over speed because the Spark jobs are tested against it.
"""

import json
import math
import re
from dataclasses import field
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from jobledger.schemas import (
    ADDRESS_COLUMNS,
    ADVERT_COLUMNS,
    POSTED_JOB,
    REQUEST_KEY,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def get_values(row, columns):
    return tuple(row.get(name) for name in columns)


def group_rows_by(rows, key_columns):
    groups = {}
    for row in rows:
        groups.setdefault(get_values(row, key_columns), []).append(row)
    return groups


def json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_timestamp(value):
    """Parse a raw timestamp value into (unit, epoch milliseconds)."""
    text = as_text(value)
    if text is None:
        return "missing", None
    if re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII):
        number = Decimal(text)
        for unit, upper_bound, exponent in (
            ("s", 1e10, 3),
            ("ms", 1e13, 0),
            ("us", 1e16, -3),
        ):
            if abs(number) < upper_bound:
                return unit, math.floor(number.scaleb(exponent))
        millis = math.floor(number.scaleb(-6))
        return ("ns", millis) if -(2**63) <= millis < 2**63 else ("unreadable", None)
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text
    ):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return "unreadable", None
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        return "iso", (timestamp - EPOCH) // timedelta(milliseconds=1)
    return "unreadable", None


def parse_command(request, data):
    if request != "upsert" or not data:
        return "ignored", None
    payload = json_object(data)
    if payload is None or not all(
        isinstance(cells, dict) for cells in payload.values()
    ):
        return "bad_payload", None
    return "applied", payload


def decode(payload):
    rows = []
    for label in {label for cells in payload.values() for label in cells}:
        row = {
            name: as_text(payload.get(name, {}).get(label)) for name in ADVERT_COLUMNS
        }
        row["unit"], row["timestamp"] = parse_timestamp(row["timestamp"])
        cells = {name: as_text(column.get(label)) for name, column in payload.items()}
        extra_columns = cells.keys() - POSTED_JOB.names | {"employmentType"}
        row["extras"] = {
            name: cells[name] for name in extra_columns if cells.get(name) is not None
        }
        rows.append({**row, "row_label": label})
    return rows


def get_request_key(row):
    return tuple((value or "").strip() for value in get_values(row, ADDRESS_COLUMNS))


def parse_results(response):
    results = (json_object(response) or {}).get("results")
    return results if isinstance(results, dict) else None


def get_latest_answers(responses):
    answers = {}
    for call in sorted(responses, key=lambda call: call["call_id"]):
        if (results := parse_results(call["response"])) is not None:
            score = results.get("score")
            answers[get_values(call, REQUEST_KEY)] = {
                "listingId": as_text(results.get("listingId")) or "",
                "score": float(score) if type(score) in (int, float) else None,
            }
    return answers


def normalize_listing_id(listing_id):
    if listing_id in (None, "None"):
        return ""
    if listing_id.startswith("[") and listing_id.endswith("]"):
        return listing_id.replace(" ", "").replace("'", '"')
    return listing_id


def active(rows):
    return [row for row in rows if row["isExpired"] == "False"]


def expire(rows):
    for row in rows:
        row["isExpired"] = "True"


def get_first_by_url(rows):
    def sort_key(row):
        arrival_order = (
            (1, row["seq"], row["label"] or "") if "seq" in row else (0, 0, row["_id"])
        )
        return row["url"] is None, row["url"] or "", arrival_order

    return min(rows, key=sort_key)


def select_winner(rows):
    latest_date = max(
        (row["postedDate"] for row in rows if row["postedDate"] is not None),
        default=None,
    )
    return get_first_by_url([row for row in rows if row["postedDate"] == latest_date])
