"""Tests for the sources of listing matches. The employers and the service URL are fictional."""

import io
import json
import random
import string
import time
import urllib.request
import uuid

import pytest

from jobledger.matching.enrich import attach_listings, request_states, write_unanswered
from jobledger.matching.fuzzy import DirectoryMatcher
from jobledger.matching.resolver import (
    LOOKUP_TABLE,
    CallPolicy,
    LiveMatcher,
    StoredAnswers,
    http_matcher,
)
from jobledger.models import listing_matcher
from jobledger.operators.similarity import generate_candidate_pairs, find_similar_pairs
from jobledger.sources.store import TableStore
from jobledger.sources.tables import read_table
from tests import serial_model as model
from tests.builders import make_df, make_job, make_empty_answers


def make_adverts(spark, *issuers):
    return make_df(
        spark,
        "jobs",
        [make_job(str(n), issuer=issuer) for n, issuer in enumerate(issuers)],
    )


def get_matched_listing_scores(adverts_df, answer_source):
    enriched_df = attach_listings(adverts_df, answer_source).orderBy("_id")
    return enriched_df.select("listingId", "matchingResults.score").collect()


def test_requests_are_deduplicated_and_cached_across_runs(spark, location, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def matcher(request):
        (calls_dir / uuid.uuid4().hex).write_text(request["name"])
        return {"listingId": [request["name"], 7], "score": 80}

    live_matcher = LiveMatcher(matcher, location)
    assert (
        get_matched_listing_scores(make_adverts(spark, "A", " A\t", "A"), live_matcher)
        == [('["A",7]', 80.0)] * 3
    )
    assert (
        len(get_matched_listing_scores(make_adverts(spark, "A", "B"), live_matcher))
        == 2
    )
    assert sorted(path.read_text() for path in calls_dir.iterdir()) == ["A", "B"]
    cached_matches = get_matched_listing_scores(
        make_adverts(spark, "B", "C"), StoredAnswers(location)
    )
    assert cached_matches == [('["B",7]', 80.0), ("", None)]


def test_matcher_error_does_not_create_lookup_table(spark, location):
    def matcher(request):
        if request["name"] == "B":
            raise ConnectionError("matcher is down")
        return {}

    with pytest.raises(Exception, match="matcher is down"):
        attach_listings(
            make_adverts(spark, "A", "B", "C"), LiveMatcher(matcher, location)
        )
    assert not TableStore(spark, location).has(LOOKUP_TABLE)


def test_matcher_calls_are_retried_and_run_concurrently(spark, location):
    failed_names, in_flight = set(), []

    def matcher(request):
        if request["name"] not in failed_names:
            failed_names.add(request["name"])
            raise TimeoutError
        in_flight.append(request)
        time.sleep(0.2)
        return {
            "listingId": request["name"],
            "score": len(in_flight),
            "notes": in_flight.pop(),
        }

    policy = CallPolicy(tasks=1, calls_per_task=3, attempts=2, first_pause=0.01)
    live_matcher = LiveMatcher(matcher, location, policy)
    scores = dict(
        get_matched_listing_scores(make_adverts(spark, *"ABCDEFG"), live_matcher)
    )
    assert list(scores) == list("ABCDEFG") and 1 < max(scores.values()) <= 3


def test_common_word_does_not_cause_cross_join_within_block(spark):
    rng = random.Random(0)

    def add_typos(name):
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice(["", "q", "q" + name[pos]]) + name[pos + 1 :]
        return name

    names = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1100)]
    names = [f"{name} community church" for name in names]
    names_by_column = {
        "probe": names[600:] + [*map(add_typos, names[:100])],
        "text": names[:600],
    }
    probes_df, directory_df = (
        spark.createDataFrame(
            [(1, name) for name in set(values)], f"block INT, {column} STRING"
        )
        for column, values in names_by_column.items()
    )
    assert (
        generate_candidate_pairs(probes_df, directory_df, 5).count() < 0.1 * 600 * 600
    )
    distances_df = probes_df.join(directory_df, "block").selectExpr(
        "*", "levenshtein(probe, text) AS edits"
    )
    expected = distances_df.filter(
        "5 * edits <= greatest(length(probe), length(text))"
    ).collect()
    assert len(expected) > 60
    assert sorted(find_similar_pairs(probes_df, directory_df, 5).collect()) == sorted(
        expected
    )


def test_candidates_cover_every_maximal_agreement_pattern(spark):
    rng = random.Random(1)

    def make_employer():
        name = "".join(
            map(rng.choice, (["harbour", "hilltop"], "abcd", ["mills", "works"]))
        )
        address = {
            field: rng.choice("12")
            for field in ("postcode", "street", "region_locality")
        }
        return {"name": name, **address}

    def compute_agreement_pattern(*pair):
        match_keys = [
            (name, name[:7], name[-5:], *address)
            for name, *address in map(dict.values, pair)
        ]
        return sum(
            (left == right) << bit for bit, (left, right) in enumerate(zip(*match_keys))
        )

    requests = [make_employer() for _ in range(30)]
    listings = [make_employer() for _ in range(60)]
    candidates = listing_matcher._generate_candidates(
        make_df(
            spark,
            "match_responses",
            [{**row, "call_id": n} for n, row in enumerate(requests)],
        ),
        "call_id",
        make_df(
            spark,
            "listings",
            [{**listings[n], "listing_id": f"{n:02}"} for n in range(60)],
        ),
    ).collect()
    for call_id, request in enumerate(requests):
        patterns = [compute_agreement_pattern(request, listing) for listing in listings]
        listing_by_pattern = {
            row.agreement: int(row.listing_id)
            for row in candidates
            if row.call_id == call_id
        }
        assert all(
            patterns.index(agreement) == index
            for agreement, index in listing_by_pattern.items()
        )
        maximal_patterns = {
            p
            for p in patterns
            if not any(p != other and p & other == p for other in patterns)
        }
        assert maximal_patterns <= listing_by_pattern.keys()


def test_http_matcher_posts_request_and_parses_results(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.StringIO(
            json.dumps({"results": {"listingId": json.loads(request.data)["name"]}})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_matcher("http://matcher.example")({"name": "A"}) == {"listingId": "A"}


def test_directory_matcher_can_replace_matching_service(spark):
    listings_df = make_df(
        spark, "listings", [{"listing_id": "L1", "name": "ACMES", "postcode": "p 1"}]
    )
    matches = get_matched_listing_scores(
        make_adverts(spark, "Acme", "Other"), DirectoryMatcher(listings_df)
    )
    assert matches == [("L1", 80.0), ("", None)]


def test_input_without_match_columns_is_returned_unchanged(spark):
    adverts_df = make_adverts(spark, "A").drop("street")
    assert attach_listings(adverts_df, make_empty_answers(spark)) is adverts_df


def test_unanswered_requests_are_written_as_json_lines(spark, location):
    states_df = request_states(
        make_adverts(spark, " A", "A", None), make_df(spark, "match_responses", [])
    )
    write_unanswered(states_df, location)
    assert sorted(row.name for row in spark.read.json(location).collect()) == ["", "A"]
