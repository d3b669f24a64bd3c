"""Link employers to listings with a model trained on the matcher's past answers.

Record linkage based on Fellegi and Sunter (1969). The fields on which a request and a listing
agree form an agreement pattern. The model is a small table that counts, for each pattern, how
often the listing was the matcher's answer and how often the answer was no match.

Listings with the same agreement pattern are indistinguishable to the model, so the directory is
aggregated once per field combination and requests are joined to it on those blocking keys. This
finds every pattern in the directory without a pairwise comparison within each block.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from jobledger.functions.keys import fingerprint
from jobledger.matching.enrich import request_states
from jobledger.matching.responses import get_latest_answers
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.schemas import IS_ACTIVE, REQUEST_KEY
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore

HOLDOUT_FILTER = "call_id % 5 = 0"
MODEL_TABLE = "agreement_patterns"

# A leading "the" or a trailing legal suffix, which appear inconsistently in employer names.
_NAME_NOISE_PATTERN = r"^\W*the\b|\b(inc|ltd|llc|limited|corp|co)\W*$"


def _normalize_text_sql(expr: str) -> str:
    return rf"nullif(regexp_replace(lower({expr}), r'[^\p{{L}}\p{{N}}]', ''), '')"


# Comparison fields. `core` is the normalized name without noise words; a typo leaves its prefix or
# suffix intact. Postcodes may have lost leading zeros, and streets may have a unit before a comma.
_MATCH_FIELDS = {
    "whole_name": "core",
    "name_start": "left(core, 7)",
    "name_end": "right(core, 5)",
    "zone": "ltrim('0', " + _normalize_text_sql("postcode") + ")",
    "road": _normalize_text_sql("substring_index(street, ',', -1)"),
    "town": _normalize_text_sql("region_locality"),
}
_FIELD_BITS = {field: 1 << index for index, field in enumerate(_MATCH_FIELDS)}
# Every possible name agreement pattern, combined with every subset of the address fields.
_NAME_AFFIX_FIELDS = ["name_start", "name_end"]
_NAME_FIELD_SETS = (
    ["whole_name", *_NAME_AFFIX_FIELDS],
    _NAME_AFFIX_FIELDS,
    ["name_start"],
    ["name_end"],
    [],
)
_FIELD_COMBINATIONS = [
    sum(field_sets, [])
    for field_sets in product(
        _NAME_FIELD_SETS, (["zone"], []), (["road"], []), (["town"], [])
    )
    if any(field_sets)
]


@dataclass(frozen=True)
class Evaluation:
    """Holdout examples with `predicted` and `confidence`, and the overall accuracy."""

    predictions: DataFrame
    accuracy: float | None


def label_requests(responses: DataFrame) -> DataFrame:
    """Label each request with its latest answer ('' for no match), excluding array answers."""
    answers = get_latest_answers(responses).filter("kind <> 'several'")
    label_expr = "if(kind = 'single', listingId, '') AS label"
    return answers.selectExpr("call_id", *REQUEST_KEY, label_expr)


def _build_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return one hashed blocking `key` per row and field combination with no null values."""
    core_name = _normalize_text_sql(
        f"regexp_replace(lower(name), r'(?U){_NAME_NOISE_PATTERN}', '')"
    )
    key_structs = ", ".join(
        f"""struct({sum(map(_FIELD_BITS.get, fields))} AS agreement,
                   if(concat({", ".join(fields)}) IS NULL, NULL,
                      xxhash64({index}, {", ".join(fields)})) AS key)"""
        for index, fields in enumerate(_FIELD_COMBINATIONS)
    )
    normalized = with_columns(with_columns(df, core=core_name), **_MATCH_FIELDS)
    return normalized.selectExpr(id_col, f"inline(array({key_structs}))").filter(
        "key IS NOT NULL"
    )


def _generate_candidates(
    requests: DataFrame, id_col: str, listings: DataFrame
) -> DataFrame:
    """Return candidate request-listing pairs with their `agreement` bitmask and `alone` flag.

    `alone` is true if no other listing agrees on those fields. Every pattern has its own blocking
    key, so taking the smallest id per key only breaks ties. A request with no candidates gets one
    row with a null listing, so that the model is trained on that case too.
    """
    listing_keys = _build_blocking_keys(listings, "listing_id")
    directory = aggregate_by(
        listing_keys, ["key"], listing_id="min(listing_id)", peers="count(1)"
    )
    pairs = aggregate_by(
        lookup(_build_blocking_keys(requests, id_col), directory, ["key"], "inner"),
        [id_col, "listing_id"],
        agreement="bit_or(agreement)",
        alone="min(peers) = 1",
    )
    candidates = requests.select(id_col).distinct().join(pairs, id_col, "left")
    return candidates.fillna({"agreement": 0, "alone": False})


def _select_best_listing(
    requests: DataFrame, id_col: str, candidates: DataFrame, model: DataFrame
) -> DataFrame:
    """Select the most probable listing per request, or '' if no match is at least as probable."""
    # Smooth with one pseudo-count, so an unseen pattern favours a match if many fields agree.
    prior = f"bit_count(agreement) / {len(_MATCH_FIELDS) + 1}"
    scored = with_columns(
        lookup(candidates, model, ["agreement", "alone"]),
        right=f"(zeroifnull(hits) + {prior}) / (zeroifnull(examples) + 1)",
        unlisted=f"(zeroifnull(no_matches) + (1 - {prior}) / 2) / (zeroifnull(examples) + 1)",
    )
    best_candidates = aggregate_by(
        scored,
        [id_col],
        best="min(struct(-right AS rank, listing_id, right, unlisted))",
    )
    return with_columns(
        requests.join(best_candidates, id_col, "left"),
        predicted="if(best.right > best.unlisted, best.listing_id, '')",
        confidence="greatest(best.right, best.unlisted)",
    ).drop("best")


def train(
    responses: DataFrame, listings: DataFrame, location: str, scratch: Scratch
) -> Evaluation:
    """Fit the model on the training split and commit it to `location`.

    The holdout accuracy is saved in the same commit, as the store property `accuracy`.
    """
    examples = scratch.keep(label_requests(responses))
    candidates = scratch.keep(_generate_candidates(examples, "call_id", listings))
    pattern_counts = aggregate_by(
        candidates.join(examples.filter(f"NOT {HOLDOUT_FILTER}"), "call_id"),
        ["agreement", "alone"],
        examples="count(1)",
        hits="count_if(label = listing_id)",
        no_matches="count_if(label = '')",
    )
    store = TableStore(scratch.spark, location)
    model = store.replace(MODEL_TABLE, pattern_counts).rows
    holdout_result = scratch.write(
        _select_best_listing(
            examples.filter(HOLDOUT_FILTER),
            "call_id",
            candidates.filter(HOLDOUT_FILTER),
            model,
        ),
        accuracy="avg(double(predicted = label))",
    )
    store.properties.update(holdout_result.metrics)
    store.commit()
    return Evaluation(holdout_result.rows, holdout_result.metrics["accuracy"])


def predict(requests: DataFrame, listings: DataFrame, location: str) -> DataFrame:
    """Add `predicted` (a listing id, or '') and `confidence` to requests, using a saved model."""
    model = TableStore(requests.sparkSession, location).read(MODEL_TABLE)
    keyed = with_columns(requests, _request=fingerprint(*REQUEST_KEY))
    candidates = _generate_candidates(keyed, "_request", listings)
    return _select_best_listing(keyed, "_request", candidates, model).drop("_request")


def predict_unanswered(
    jobs: DataFrame, responses: DataFrame, listings: DataFrame, location: str
) -> DataFrame:
    """Run `predict` on the requests from active adverts that the matcher has never answered."""
    requests = request_states(jobs.filter(IS_ACTIVE), responses).drop("request_json")
    unanswered = Scratch(jobs.sparkSession).keep(requests.filter("state <> 'answered'"))
    return predict(unanswered, listings, location)
