"""Small random test tables with frequent key collisions.

Values are drawn from low-cardinality pools, so URLs, postings and versions are shared across sites
and appear and disappear between snapshots. All data is synthetic, including the malformed JSON.
"""

import json
import random
from datetime import date
from tests.builders import payload

SITES = ["a", "a", "b", "c", "A", None]
UNICODE_FORM_VARIANTS = ["Caf\xe9", "Cafe\N{COMBINING ACUTE ACCENT}"]
UTF16_SORT_EDGE_CASES = ["\N{SEEDLING}", "\N{FULLWIDTH TILDE}"]
VALUE_POOLS = {
    "description": ["d", "d", 'two\nlines "quoted" \\ \N{SEEDLING}', "", None],
    "issuer": ["Acme"] * 5
    + ["\tAcme\N{NO-BREAK SPACE}", *UNICODE_FORM_VARIANTS, "", None],
    "jobTitle": ["Cook"] * 6 + ["cook ", "", None],
    "location": ["North", "South", "East", "", None],
    "postalCode": ["P1", "P1", "007", None],
    "postedDate": [
        "2024-01-01",
        "2024-01-01T08:00:00",
        "2024-02-30",
        "Today",
        "",
        None,
    ],
    "regionLocality": ["R", "R", None],
    "street": ["1 Main St", "1 Main St", " 1 Main St\x1f"],
    "url": [f"u{number}" for number in range(14)] + [*UTF16_SORT_EDGE_CASES, "", None],
    "employmentType": ["Casual", None],
}
TIMESTAMPS = [1_700_000_000_000 + 1000 * number for number in range(6)] + [None]
FLAGS = ["False"] * 7 + ["True", "True", "false", "", None]
SCRAPE_DATES = ["2024-01-05", "2024-02-01", "2024-02-01", "2024-02-30", "soon", None]
STORED_LISTING_IDS = [
    "L1",
    "L2",
    "['L1', 'L2']",
    "['L1', 'L1']",
    "[]",
    "None",
    "",
    None,
]
RAW_TIMESTAMPS = [
    1_700_000_000,
    1_700_000_000.25,
    -1.5,
    "1700000001000",
    1_700_000_002_000_999,
]
RAW_TIMESTAMPS += [1_700_000_003_000_999_999, "2023-11-14", "2023-11-14 22:13:24"]
RAW_TIMESTAMPS += ["2023-11-14T17:13:25.5-05:00", "2023-02-30", "n/a", "", True, None]
