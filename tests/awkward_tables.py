"""Raw tables sampled from small pools of edge-case values to force ties and key collisions.

All names and numbers are synthetic, and many are deliberately malformed.
"""

import math
import random
from datetime import date, timedelta

# Each pair is (valid values that staging accepts, invalid values that it must reject or null out).
AMOUNTS = (
    [
        "0",
        "100",
        "100.0",
        " 250.5 ",
        "007",
        "10000000",
        "10000000.01",
        "999999999999.99",
    ],
    [
        None,
        "",
        "  ",
        "$5",
        "1,500",
        "-5",
        "1e3",
        "1.234",
        "5.",
        "5\n",
        "\t5",
        "٥",
        "1" * 13,
    ],
)
DATES = (
    [
        "2022-09-30",
        "10/1/2022",
        "02/28/2023",
        " 2023-10-01 ",
        "2024-02-29",
        "9/30/1990",
    ],
    [
        None,
        "",
        "2023-02-29",
        "2022-1-1",
        "13/1/2022",
        "1899-12-31",
        "2100-01-01",
        "2022-01-01\n",
    ],
)
TEXTS = {
    "borrname": [
        None,
        " ",
        "Ada's Café",
        " ADA'S CAFÉ ",
        "Bo\nCo",
        "木 Grill",
        "x" * 3000,
    ],
    "borrstreet": [None, "", "1 Main St", "1 MAIN ST", "2 Main St", "9 Side Rd"],
    "borrzip": [None, "", "10001", " 10001", "1000", "10001-1234"],
    "borrstate": [None, "NY", "ny", "TX", "PR"],
    "projectstate": [None, "", "NY", "NY", " tx", "TX", "ZZ"],
    "projectcounty": [None, "Kings", "KINGS", "Orange", "Loving", "Nowhere"],
    "naicscode": [
        None,
        "722511",
        " 722511",
        "722513",
        "441110",
        "001234",
        "7225",
        "72251x",
    ],
    "naicsdescription": [None, "", "Diners", " Diners", "diners", "Éateries"],
    "businesstype": [None, "corporation", "INDIVIDUAL", "TRUST"],
    "loanstatus": [None, "PAID", "paid ", "CHARGED_OFF", "ACTIVE", "LOST"],
    "jobssupported": [None, "0", " 3", "10000", "10001", "1234567", "2.0"],
    "terminmonths": [None, "", "0", "1", "360", "361", "0084", "12.5"],
    "revolverstatus": [None, " ", "0", " 1", "Y"],
    "thirdpartylender": [None, " ", "Other Bank"],
    "program": [None, "7A", "504", "other"],
}
LENDERS = [
    None,
    "",
    "First Harbor Bank",
    "FIRST HARBOR BANK",
    "First Harbour Bank",
    "Éclair",
    "Z",
]
VALUES = [
    "1",
    "1.00",
    " 1.25",
    "1.5",
    "6",
    "50",
    "0",
    "-2.5",
    ".",
    "NaN",
    "1,2",
    "1.1234567",
    None,
]
PULLS = [
    (date(2025, 6, 30), date(2025, 8, 5)),
    (date(2025, 9, 30), date(2026, 4, 30)),
    (date(2025, 12, 31), date(2026, 2, 3)),
    (date(2025, 12, 31), date(2026, 4, 28)),
]


def _sample_mostly_valid(rng, pools):
    return rng.choice(pools[rng.random() < 0.15])


def _make_loans(rng, files_per_stem):
    rows = []
    for stem, n_files in files_per_stem.items():
        for as_of, pull_date in PULLS[:n_files]:
            for _ in range(150):
                random_date = str(date(2021, 1, 1) + timedelta(rng.randrange(1800)))
                row = {column: rng.choice(pool) for column, pool in TEXTS.items()}
                row.update(row_id=len(rows), stem=stem, as_of=as_of, pulled=pull_date)
                row["approvaldate"] = rng.choice(
                    [_sample_mostly_valid(rng, DATES), random_date]
                )
                row["firstdisbursementdate"] = _sample_mostly_valid(rng, DATES)
                row["bankname"] = row["cdcname"] = rng.choice(LENDERS)
                for column in (
                    "grossapproval",
                    "guaranteedapproval",
                    "thirdpartydollars",
                ):
                    row[column] = _sample_mostly_valid(rng, AMOUNTS)
                rows.append(row)
    return rows


def _make_payloads(rng, series_ids, column, make_item):
    pull_dates = [
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 3, 31),
        date(2026, 5, 5),
    ]
    rows = []
    for series_id in series_ids * 4:
        items = [make_item() for _ in range(rng.choice([1, 3, 40]))] + [None]
        rows.append(
            {
                "payload_id": 1000 - len(rows),
                "series_id": series_id,
                "pulled": rng.choice(pull_dates),
                "extracted_at": "2026-01-01T00:00:00+00:00",
                column: rng.choice([items, items, items, items, [], None]),
            }
        )
    return rows


def _make_macro_item(rng):
    obs_date = (
        f"{rng.randint(2021, 2024)}-{rng.randint(1, 12):02d}-{rng.choice(['01', '30'])}"
    )
    edge_case_dates = [
        None,
        "2022-1-1",
        " 2022-01-01",
        "1899-12-31",
        "1900-01-01",
        "2099-12-31",
    ]
    return {
        "date": _sample_mostly_valid(rng, ([obs_date], edge_case_dates)),
        "value": rng.choice(VALUES),
    }


def _make_labor_item(rng):
    years = (
        ["2006", "2007", "2022", "2023", "2026"],
        [None, "26", " 2022", "2027", "2100"],
    )
    periods = (
        ["M01", "M04", "M10", "M12"],
        [None, "M13", "M00", "M14", "m04", "M1", "Q01"],
    )
    return {
        "year": _sample_mostly_valid(rng, years),
        "period": _sample_mostly_valid(rng, periods),
        "value": rng.choice(VALUES),
    }


def _make_formation_rows(rng):
    weeks, counts = [], []
    geographies = [
        ("us", "US"),
        ("region", "South"),
        ("state", "NY"),
        ("state", "TX"),
        ("state", "QQ"),
    ]
    for year in range(2020, 2027):
        for week_no in range(1, 53):
            key = {"week_year": year, "week_no": week_no}
            end_date = date.fromisocalendar(year, week_no, 6)
            if rng.random() < 0.99:
                weeks.append(
                    {**key, "start_date": end_date - timedelta(6), "end_date": end_date}
                )
            for level, geo in geographies * 2 + [("state", None), ("metro", "NY")]:
                count_text = "0" if geo == "QQ" else f" {rng.randrange(90)}"
                text = (
                    count_text
                    if rng.random() < 0.96
                    else rng.choice([None, "(S)", "-1"])
                )
                pull_date = rng.choice([date(2026, 3, 1), date(2026, 4, 1)])
                row = {
                    "geo_level": level,
                    "geo": geo,
                    "applications": text,
                    "pulled": pull_date,
                }
                if (geo, year) != ("TX", 2022):
                    counts.append({**key, **row})
    return weeks, counts + [{**counts[0], "week_no": None}]


def _make_county_patterns(rng):
    naics_codes = [
        "00",
        "72",
        "44",
        "722",
        "7225",
        "72251",
        "722511",
        "722513",
        "001",
        "7",
        "44-45",
    ]
    rows = [
        {
            "county_code": county,
            "survey_year": year,
            "naics": naics,
            "establishments": rng.choice([None, 0, 2, 2, 4, 4, 7]),
            "suppressed": rng.choice([None] * 6 + ["", "D"]),
        }
        for county in ["36047", "36071", "48361", "48301", "99999"]
        for year in (2022, 2023)
        for naics in naics_codes
        if rng.random() < 0.9
    ]
    return rows + rows[::7]


def _make_embeddings(rng):
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    invalid = [None, [], [1.0] * 63, [0.0] * 64]
    invalid += [
        [1.0] * 63 + [bad_value] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = valid + [valid[0]] * 30 + [[2 * x for x in valid[1]]] + invalid
    rows = [
        {"embedding": vector, "label": rng.choice([None, 1, 2])} for vector in vectors
    ]
    rows += [
        {"embedding": [sign * x for x in valid[2]], "label": 3} for sign in (1, -1)
    ]
    return [{"vec_id": 50 - index, **row} for index, row in enumerate(rows)]


def build():
    """Build the raw, lookup, document and vector tables, keyed by table name."""
    rng = random.Random(7)
    weeks, counts = _make_formation_rows(rng)
    macro_ids = [
        "FEDFUNDS",
        "DGS10",
        "UNRATE",
        "CPIAUCSL",
        "RECPROUSM156N",
        "fedfunds",
        "M_GOOD",
    ]
    labor_ids = ["LNS14000000", "FEDFUNDS", "L_GOOD", "L_STALE"]
    counties = [
        ("36047", "NY", "KINGS", "Harbor"),
        ("36071", "NY", "ORANGE", "Valley"),
        ("48361", "TX", "ORANGE", "Évier"),
        ("48301", "TX", "LOVING", None),
        ("48999", "TX", "LOVING", "Listed twice"),
    ]
    texts = [
        None,
        "",
        "?! _",
        "Ünï ünï x_y é ٣3 ² 木",
        "same words " * 201,
        "same words " * 201,
    ]
    return {
        "raw_loans_7a": _make_loans(
            rng, {"foia_7a_fy2020_present": 4, "a/b=c '%": 3, "": 1}
        ),
        "raw_loans_504": _make_loans(
            rng, {"foia_504_fy2010_present": 3, "a/b=c '%\0" * 40: 2}
        ),
        "raw_macro": _make_payloads(
            rng, macro_ids, "observations", lambda: _make_macro_item(rng)
        ),
        "raw_labor": _make_payloads(
            rng, labor_ids, "data", lambda: _make_labor_item(rng)
        ),
        "raw_formation": counts,
        "formation_weeks": weeks,
        "state_regions": [
            {"state": state, "region": region}
            for state, region in [
                ("NY", "Northeast"),
                ("TX", "South"),
                ("VT", "Northeast"),
            ]
        ],
        "county_metros": [
            dict(zip(("county_code", "state", "county", "metro"), county))
            for county in counties
        ],
        "county_patterns": _make_county_patterns(rng),
        "embeddings": _make_embeddings(rng),
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    }
