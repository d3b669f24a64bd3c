import random
import re

import pytest

from jobledger.llm.license_templates import Template, common_templates
from jobledger.llm.licenses import ROWS_PER_BAND, required_bands, scan_licenses
from jobledger.llm.queries import license_scan
from tests.builders import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    apply_random_edits,
    make_random_words,
    shingle_set,
)


@pytest.mark.parametrize("similarity", [0.1, 0.16, 0.5])
def test_required_bands_is_minimal_for_false_negative_rate(similarity):
    bands = required_bands(similarity, 1e-6)
    band_miss_rate = 1 - similarity**ROWS_PER_BAND
    assert band_miss_rate**bands <= 1e-6 < band_miss_rate ** (bands - 1)


def test_detects_every_template_regardless_of_offset(spark):
    rng = random.Random(0)
    templates = common_templates()
    lengths = [*range(len(templates) - 1), 100_000]
    prefixes = [
        " ".join(["É😀", *make_random_words(rng, length), ""]) for length in lengths
    ]
    notices = [template.text.upper().replace(" ", "\n * ") for template in templates]
    texts = [f"{prefix}{notice} w1 w2" for prefix, notice in zip(prefixes, notices)]
    actual = index_by_id(scan_licenses(make_documents(spark, texts + EDGE_CASE_TEXTS)))
    for doc_id, template in enumerate(templates):
        (match,) = actual[doc_id]["matches"]
        assert (match["license"], match["containment"]) == (template.license, 1)
        assert texts[doc_id][match["start"] : match["end"]] == notices[doc_id].rstrip(
            "."
        )
    for doc_id in range(len(texts), len(actual)):
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "licenses": [],
            "terms": None,
            "matches": [],
        }


def test_edited_notice_detection_matches_brute_force(spark):
    rng = random.Random(1)
    template_words = [
        make_random_words(rng, length) for length in (12, 30, 31, 70, 200)
    ]
    templates = [
        Template(str(n), "reserved", " ".join(words))
        for n, words in enumerate(template_words)
    ]
    texts = [
        " ".join(
            make_random_words(rng, offset)
            + apply_random_edits(rng, words, rng.randrange(len(words) // 5))
        )
        for offset, words in enumerate(template_words * 60)
    ]
    actual = index_by_id(scan_licenses(make_documents(spark, texts), templates))
    num_matches = 0
    for doc_id, text in enumerate(texts):
        template_shingles = shingle_set(templates[doc_id % 5].text, 3)
        containment = len(template_shingles & shingle_set(text, 3)) / len(
            template_shingles
        )
        expected = [(str(doc_id % 5), containment)] if containment >= 0.8 else []
        assert [
            (m["license"], m["containment"]) for m in actual[doc_id]["matches"]
        ] == expected
        num_matches += len(expected)
    assert 100 < num_matches < 280


def test_reports_all_adjacent_notices_with_strictest_terms(spark):
    text = "Licensed under the MIT License. Licensed under CC BY-NC 4.0. Licensed under CC0 1.0"
    (row,) = index_by_id(scan_licenses(make_documents(spark, [text]))).values()
    assert [match["license"] for match in row["matches"]] == [
        "MIT",
        "CC-BY-NC-4.0",
        "CC0-1.0",
    ]
    assert row["terms"] == "non_commercial"


def test_sample_corpus_scan_matches_substring_search(spark, data_root):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license version 2",
        "CC-BY-NC-4.0": "licensed under cc by nc 4",
        "GPL-3.0": "under the gnu general public license version 3",
        "MIT": "released under the mit license",
    }
    actual = index_by_id(license_scan(spark, str(data_root / "sf0.01")))
    for row in read_rows(data_root / "sf0.01", "documents"):
        normalized = " ".join(re.findall(r"\w+", row["text"].lower()))
        expected = ",".join(
            name for name, phrase in license_phrases.items() if phrase in normalized
        )
        assert actual[row["doc_id"]]["licenses"] == expected
    assert sum(row["n_matches"] for row in actual.values()) > 10
