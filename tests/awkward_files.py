"""Landed file and response test cases for each validation rule and boundary, with expected results.

All content is synthetic, and much of it is deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta

from lendmark import feeds
from tests.support import landed

MISSING_FILE_MESSAGE = "file missing for today's run"
INVALID_JSON_MESSAGE = "file is not valid JSON"
NO_OBSERVATIONS_MESSAGE = "no observations in payload"
MALFORMED_PAYLOAD_MESSAGE = "malformed payload"


def _make_macro_json(*dates, **fields):
    items = [{"date": obs_date, "value": "1.5"} for obs_date in dates]
    return json.dumps({"series_id": "@", "observations": items, **fields})


def _make_labor_json(*periods, year="2026", **fields):
    items = [{"year": year, "period": period, "value": "4"} for period in periods]
    metadata = {"series_id": "@", "extracted_at": "2026-03-08T04:30:00.5+02:00"}
    return json.dumps({**metadata, "data": items, **fields})


# Entity -> (body, expected message). "@" is a placeholder for the entity. Max age is 3 days.
MACRO_CASES = {
    "M_GOOD": (
        _make_macro_json("2026-05-01", "2022-01-01", "2026-05-01"),
        "3 obs, latest 2026-05-01 (3d old)",
    ),
    "M_STALE": (
        _make_macro_json("2026-04-30"),
        "stale — latest obs 2026-04-30 (4d old, max 3d)",
    ),
    "M_FUTURE": (_make_macro_json("2026-05-06"), "1 obs, latest 2026-05-06 (-2d old)"),
    "M_NAN": (
        _make_macro_json("2026-05-04", gap=float("nan")),
        "1 obs, latest 2026-05-04 (0d old)",
    ),
    "M_TWICE": (
        '\n{"series_id": "X", ' + _make_macro_json("2026-05-04")[1:],
        "1 obs, latest 2026-05-04 (0d old)",
    ),
    "M-DASH": (_make_macro_json("", "2026-05-04"), "2 obs, latest 2026-05-04 (0d old)"),
    "M_BOM": (
        "\ufeff" + _make_macro_json("2026-05-04"),
        "1 obs, latest 2026-05-04 (0d old)",
    ),
    "M_BOMS": ("\ufeff\ufeff" + _make_macro_json("2026-05-04"), INVALID_JSON_MESSAGE),
    "M_ABSENT": (None, MISSING_FILE_MESSAGE),
    "M_EMPTY": ("", INVALID_JSON_MESSAGE),
    "M_CUT": (_make_macro_json("2026-05-04")[:-3], INVALID_JSON_MESSAGE),
    "M_TRAILING": (_make_macro_json("2026-05-04") + " ok", INVALID_JSON_MESSAGE),
    "M_QUOTES": (
        _make_macro_json("2026-05-04").replace('"', "'"),
        INVALID_JSON_MESSAGE,
    ),
    "M_DEEP": ("[" * 100_000, INVALID_JSON_MESSAGE),
    "M_ARRAY": ("[1]", MALFORMED_PAYLOAD_MESSAGE),
    "M_NULL": (_make_macro_json(observations=None), NO_OBSERVATIONS_MESSAGE),
    "M_BOTH": (_make_macro_json(series_id="OTHER"), NO_OBSERVATIONS_MESSAGE),
    "M_CASE": (
        _make_macro_json("2026-05-04", series_id="m_case"),
        "series_id mismatch (got m_case)",
    ),
    "M_NO_ID": (
        _make_macro_json("2026-05-04", series_id=None),
        "series_id mismatch (got None)",
    ),
    "M_DATELESS": (_make_macro_json("2026-05-04", None), MALFORMED_PAYLOAD_MESSAGE),
    "M_SHORT": (_make_macro_json("2026-05-04", "2026-5-1"), MALFORMED_PAYLOAD_MESSAGE),
    "M_UNREAL": (_make_macro_json("2026-02-30"), MALFORMED_PAYLOAD_MESSAGE),
    "M_TEXT": (_make_macro_json(observations="soon"), MALFORMED_PAYLOAD_MESSAGE),
    "M_MIXED": (
        _make_macro_json(observations=[7, None, {"date": "2026-05-04", "value": 2.5}]),
        MALFORMED_PAYLOAD_MESSAGE,
    ),
}
LABOR_CASES = {
    "L_GOOD": (
        _make_labor_json("M13", "M05", "Q02", "m12"),
        "4 obs, latest 2026-05-01 (3d old)",
    ),
    "L_STALE": (
        _make_labor_json("M04"),
        "stale — latest obs 2026-04-01 (33d old, max 3d)",
    ),
    "L_UNTIMED": (
        _make_labor_json("M05", extracted_at="noon"),
        "1 obs, latest 2026-05-01 (3d old)",
    ),
    "L_ABSENT": (None, MISSING_FILE_MESSAGE),
    "L_HTML": ("<html></html>", INVALID_JSON_MESSAGE),
    "L_SCALAR": ("null", MALFORMED_PAYLOAD_MESSAGE),
    "L_BOTH": (_make_labor_json(series_id="OTHER"), "series_id mismatch (got OTHER)"),
    "L_EMPTY": (_make_labor_json(), NO_OBSERVATIONS_MESSAGE),
    "L_ANNUAL": (_make_labor_json("M13", "Q01"), "no monthly observations found"),
    "L_M14": (_make_labor_json("M05", "M14"), MALFORMED_PAYLOAD_MESSAGE),
    "L_LOOSE": (
        _make_labor_json("M +5 ", "M001", year=" 02026"),
        "2 obs, latest 2026-05-01 (3d old)",
    ),
    "L_M013": (_make_labor_json("M05", "M013"), MALFORMED_PAYLOAD_MESSAGE),
    "L_YEAR_0": (_make_labor_json("M05", year="0"), MALFORMED_PAYLOAD_MESSAGE),
    "L_NULL_YEAR": (
        _make_labor_json("Q01", year=None),
        "no monthly observations found",
    ),
    "L_YEARLESS": (
        _make_labor_json(data=[{"period": "Q01"}]),
        MALFORMED_PAYLOAD_MESSAGE,
    ),
    "L_NO_PERIOD": (_make_labor_json("M05", None), MALFORMED_PAYLOAD_MESSAGE),
    "L_NO_YEAR": (_make_labor_json("M05", year="20x6"), MALFORMED_PAYLOAD_MESSAGE),
}

# The minimum row count is 2. The header plus one row is exactly 100 characters.
HEAD = "state,year,week,applications\n"
ROW = "NY,2026,1," + "0" * 60 + "\n"
FORMATION_CASES = {
    "f_floor": (HEAD + ROW * 2, "2 rows, 4 columns"),
    "f_few": (HEAD + ROW, "only 1 rows (expected ≥2)"),
    "f_small": (HEAD + ROW[1:], "file too small (99 bytes)"),
    "f_accents": ("é" * 99, "file too small (99 bytes)"),
    "f_bad_bytes": (b"\xff\xe2\x82 \xed\xa0\x80", "file too small (6 bytes)"),
    "f_empty": ("", "file too small (0 bytes)"),
    "f_absent": (None, MISSING_FILE_MESSAGE),
    "f_header": ("applications," * 10, "file has no data rows"),
    "f_many": (HEAD + ROW * 4000, "4,000 rows, 4 columns"),
    "f_blank": ("\n" + HEAD + "\r\n" + ROW, "3 rows, 0 columns"),
    "f_quoted": (HEAD + '"N\r\nY","a""b",,"\r"\r\n' + ROW[:-1], "2 rows, 4 columns"),
    "f_open": (HEAD + ROW + 'TX,1,1,"open\n' + ROW, "2 rows, 4 columns"),
    "f_ragged": ("\ufeff" + HEAD + ROW + "NY\n" + "a,b,c,d,e\n", "3 rows, 4 columns"),
    "f_return": (HEAD + ROW * 2500 + "N\rY,1,1,1\n", "CSV parse error"),
    "f_longest": (HEAD + ROW + "x" * 131_072, "2 rows, 4 columns"),
    "f_overlong": (HEAD + ROW + "x" * 131_073, "CSV parse error"),
    "f_both": (
        "region,state,week,week,end_date\n" + "West,,1,2,x\n" * 9,
        "9 rows, 5 columns",
    ),
    "f_wide": (
        "year,week,TX,NY,TX\n" + " 2026,x, 5 ,(S),7\n1,2\n" * 5,
        "10 rows, 5 columns",
    ),
    "f_not_wide": ("year,week,TX,PR\n" + "2026,1,5,6\n" * 9, "9 rows, 4 columns"),
}

LOAN_HEADER = ",".join([*feeds.CORE_COLUMNS, "bankname"]) + "\n"
LOAN_ROW = (
    ',7A,"Ada, Inc.",NY,10001,500,10/1/2021,,722511,,ny,Kings,,PAID,2,First Bank\n'
)
LOAN_FILES = {
    "good": LOAN_HEADER + LOAN_ROW * 2,
    "many": LOAN_HEADER + LOAN_ROW * 4001,
    "quarter_mb": (LOAN_HEADER + LOAN_ROW * 2).ljust(2**18, "x"),
    "crlf": (LOAN_HEADER + LOAN_ROW * 2).replace("\n", "\r\n"),
    "unterminated": LOAN_HEADER + LOAN_ROW + LOAN_ROW[:-1],
    "breaks": LOAN_HEADER + LOAN_ROW.replace(", Inc", "\nInc") + "\n" + "short,row\n",
    "stray_return": LOAN_HEADER
    + LOAN_ROW.replace("Kings", "Ki\rngs")
    + LOAN_ROW.replace("500", "?"),
    "bad_bytes": (LOAN_HEADER + LOAN_ROW * 2).encode().replace(b"Bank", b"B\xe4nk\xf0"),
    "bom": "\ufeff" + LOAN_HEADER + LOAN_ROW * 2,
    "upper": LOAN_HEADER.upper() + LOAN_ROW * 2,
    "renamed": LOAN_HEADER.replace("borrzip", "zip").replace("naicscode", "cdcname")
    + LOAN_ROW * 2,
    "padded": " \t" + LOAN_HEADER.replace("program", '"program"') + LOAN_ROW * 2,
    "blank_header": " \n" + LOAN_HEADER + LOAN_ROW,
    "split_header": LOAN_HEADER.replace("program", "pro\rgram") + LOAN_ROW,
    "one_line": LOAN_HEADER[:-1],
    "html": "<html>\n<body>Not found</body>\n</html>\n",
    "empty": "",
    "absent": None,
}
UNEXPECTED_KEYS = [
    "fred-data-raw/series_m_good_20261340.json",
    "fred-data-raw/series_M_GOOD_20260504.json",
    "fred-data-raw/series_m_good_20260504.json\n",
    "old/census-data-raw/f_floor_20260504.csv",
    "sba-7a-raw/good_asof_250231_pulled_20260504.csv",
    "sba-data-dictionary/columns_asof_251231_pulled_20260504.xlsx",
    "notes",
]
CSV_PARTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "b c",
    "é",
    "😀",
    "\ufeff",
]


def generate_random_csv(seed, count):
    """Generate short CSV strings with random combinations of quotes, commas and line breaks."""
    rng = random.Random(seed)
    return ["".join(rng.choices(CSV_PARTS, k=rng.randrange(14))) for _ in range(count)]


def _add_manifest_entry(manifest, feed, prefix, entity, **thresholds):
    ordinal = 100 - len(manifest) // 2
    manifest.append(
        {"entity": entity, "feed": feed, "ord": ordinal, "prefix": prefix, **thresholds}
    )


def _make_files_and_manifest():
    files = {key: "{}" for key in UNEXPECTED_KEYS}
    manifest = []
    for feed, folder, cases in [
        (feeds.MACRO, feeds.MACRO_FOLDER, MACRO_CASES),
        (feeds.LABOR, feeds.LABOR_FOLDER, LABOR_CASES),
    ]:
        for entity, (body, _) in cases.items():
            _add_manifest_entry(manifest, feed, folder, entity, max_age_days=3)
            date_suffix = "20260503" if body is None else "20260504"
            content = (body or "").replace("@", entity)
            files[f"{folder}/series_{entity.lower()}_{date_suffix}.json"] = content
    for entity, (body, _) in FORMATION_CASES.items():
        folder = feeds.FORMATION_FOLDER
        _add_manifest_entry(
            manifest, feeds.FORMATION, folder, entity, min_rows=2, label="weekly"
        )
        files[f"{folder}/{entity}_20260504.csv"] = body
        files[f"{folder}/{entity}_20260506.csv"] = HEAD + ROW
    thresholds = [
        (0.0001, 0.25, 2),
        (None, 50.0, 4002),
        (0.25, None, None),
        (None, None, 2),
    ]
    for index, (entity, body) in enumerate(LOAN_FILES.items()):
        folder = feeds.LOANS_504_FOLDER if index % 3 else feeds.LOANS_7A_FOLDER
        min_mb, max_mb, min_rows = (
            thresholds[index] if index < len(thresholds) else thresholds[0]
        )
        _add_manifest_entry(
            manifest,
            feeds.LOANS,
            folder,
            entity,
            min_mb=min_mb,
            max_mb=max_mb,
            min_rows=min_rows,
        )
        files[f"{folder}/{entity}_asof_251231_pulled_20260504.csv"] = body
        files[f"{folder}/{entity}_asof_250930_pulled_20260505.csv"] = (
            LOAN_HEADER + LOAN_ROW
        )
    _add_manifest_entry(manifest, feeds.MACRO, feeds.MACRO_FOLDER, "FEDFUNDS")
    _add_manifest_entry(manifest, "weather", "elsewhere", "rain")
    return [
        landed(key, body) for key, body in files.items() if body is not None
    ], manifest


def _make_labor_batch(rng):
    series = [
        {"seriesID": rng.choice(["L_GOOD", "l_good", "L_STALE", "NEW", None]), **data}
        for data in rng.choices(
            [{}, {"data": None}, {"data": [{"year": "2026"}] * 2}], k=3
        )
    ]
    return {
        "status": rng.choice([feeds.LABOR_SUCCESS] * 3 + ["REQUEST_FAILED", None]),
        "message": rng.choice([None, [], ["cut short", None, "cut short"]]),
        "Results": rng.choice([{"series": series}, {"series": series}, {}]),
    }


def _make_responses():
    """Build responses received around midnight and the North American spring DST transition."""
    rng, rows = random.Random(11), []
    entities = [
        "GDP",
        "gdp",
        "foia_504_x",
        "foia_7a_x",
        "foia_504_dictionary",
        "../up",
        "n" * 300,
    ]
    for response_id in range(240):
        feed = feeds.FEEDS[response_id % 4]
        valid_json = (
            json.dumps(_make_labor_batch(rng))
            if feed == feeds.LABOR
            else _make_macro_json("2026-01-01")
        )
        rows.append(
            {
                "response_id": response_id,
                "run_id": response_id // 16,
                "feed": feed,
                "entity": rng.choice(entities * 2 + [None]),
                "as_of": rng.choice(["251231"] * 8 + ["250930", None]),
                "received_at": datetime(2026, 3, 7, 23, 30)
                + timedelta(hours=rng.randrange(5)),
                "http_status": rng.choice([200] * 16 + [399, 400, None]),
                "body": rng.choice(
                    [valid_json.encode()] * 16 + [None, b"", b"[]", b"{}", b"\xff"]
                ),
            }
        )
    return rows


def build_tables():
    """Build landed_files, feed_manifest and source_responses, keyed by table name."""
    files, manifest = _make_files_and_manifest()
    return {
        "landed_files": files,
        "feed_manifest": manifest,
        "source_responses": _make_responses(),
    }
