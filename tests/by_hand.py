"""Naive reference implementations of the file jobs that share no code with the library."""

import codecs
import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal

from lendmark.feeds import CORE_COLUMNS
from tests.support import read_table, run_sql_definition

CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]+|"")*+)"?)?((?:[^,\r\n]+|\r(?!\n))*+)(,|\r?\n|\Z)'
)
MONTHS = {f"M{month:02d}": month for month in range(1, 13)}
INVALID_JSON = object()


def split_csv(text):
    """Return the CSV records and whether any field has an unquoted carriage return.

    Blank lines are returned as empty lists.
    """
    records, fields, has_unquoted_cr = [], [], False
    for match in CSV_FIELD_PATTERN.finditer(text):
        quoted, unquoted, delimiter = match.groups()
        is_blank_line = (
            not fields and quoted is None and not unquoted and delimiter != ","
        )
        has_unquoted_cr |= "\r" in (
            unquoted if delimiter == "," else unquoted.rstrip("\r")
        )
        fields.append((quoted or "").replace('""', '"') + unquoted)
        if delimiter != ",":
            if delimiter or not is_blank_line:
                records.append([] if is_blank_line else fields)
            fields = []
    return records, has_unquoted_cr


def enumerate_records(texts):
    """Yield (key, record number, fields) per record, or (key, 0, None) for a text with none."""
    for index, text in enumerate(texts):
        records = list(filter(None, split_csv(text.removeprefix("\ufeff"))[0]))
        yield from (
            (f"{index:05d}", *record) for record in enumerate(records or [None])
        )


def _parse_csv_strict(body):
    records, has_unquoted_cr = split_csv(body.decode(errors="replace"))
    has_oversized_field = any(
        len(field) > 131_072 for record in records for field in record
    )
    return None if has_unquoted_cr or has_oversized_field else records


class JsonNumber(float):
    """A JSON number that preserves its source text."""

    def __init__(self, written):
        self.written = written
        if "Infinity" in written:
            raise ValueError(written)


def parse_json(body):
    """Parse the body as JSON, returning INVALID_JSON on failure."""
    try:
        return json.loads(
            body.decode(),
            parse_float=JsonNumber,
            parse_int=JsonNumber,
            parse_constant=JsonNumber,
        )
    except (ValueError, RecursionError):
        return INVALID_JSON


def parse_json_allowing_bom(body):
    """Parse the body as JSON, ignoring a leading byte order mark as the validation checks do."""
    return parse_json(body.removeprefix(codecs.BOM_UTF8))


def get_field_text(item, name):
    """Return a JSON object's field as text or None, serializing non-string values as JSON."""
    value = item.get(name) if isinstance(item, dict) else None
    if isinstance(value, JsonNumber):
        return value.written
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def _parse_month(item):
    return _parse_date(
        f"{get_field_text(item, 'year')}-{MONTHS.get(get_field_text(item, 'period'), 0):02d}-01"
    )


def _parse_month_lenient(item):
    try:
        return date(
            int(get_field_text(item, "year")),
            int(get_field_text(item, "period")[1:]),
            1,
        )
    except (TypeError, ValueError):
        return None


def _requires_date(item):
    period = get_field_text(item, "period")
    return period is None or "year" not in item or re.match(r"M(?!13\Z)", period)


def read_file_bodies(data_dir):
    """Return the body of each landed file by object key."""
    return {
        row["object_key"]: row["body"] for row in read_table(data_dir, "landed_files")
    }


def get_feed_files(data_dir, feed):
    """Return the catalog rows for a feed, each with its file body attached."""
    bodies = read_file_bodies(data_dir)
    catalog = run_sql_definition("landed_file_catalog", data_dir)
    return [
        {**row, "body": bodies[row["object_key"]]}
        for row in catalog
        if row["feed"] == feed
    ]


def _check_series_file(entry, body, run_date):
    """Yield (passed, message) results; callers must consume only the first."""
    payload = parse_json_allowing_bom(body)
    if not isinstance(payload, dict):
        yield False, (
            "file is not valid JSON" if payload is INVALID_JSON else "malformed payload"
        )
    is_macro = entry["feed"] == "macro"
    items = payload.get("observations" if is_macro else "data")
    series_id = payload.get("series_id")
    checks = [
        (items, "no observations in payload"),
        (series_id == entry["entity"], f"series_id mismatch (got {series_id})"),
    ]
    yield from (
        (False, message)
        for passed, message in checks[:: 1 if is_macro else -1]
        if not passed
    )
    if is_macro:
        date_texts = [get_field_text(item, "date") for item in items]
        obs_dates = [None] if None in date_texts else [_parse_date(max(date_texts))]
    else:
        obs_dates = list(map(_parse_month_lenient, filter(_requires_date, items)))
    if None in obs_dates or not obs_dates:
        yield False, (
            "malformed payload" if obs_dates else "no monthly observations found"
        )
    age = (run_date - max(obs_dates)).days
    max_age = entry["max_age_days"]
    if max_age is not None and age > max_age:
        yield False, f"stale — latest obs {max(obs_dates)} ({age}d old, max {max_age}d)"
    yield True, f"{len(items)} obs, latest {max(obs_dates)} ({age}d old)"


def _check_formation_file(entry, body, _):
    n_chars = len(body.decode(errors="replace"))
    records = _parse_csv_strict(body)
    if n_chars < 100:
        yield False, f"file too small ({n_chars} bytes)"
    if records is None or len(records) == 1:
        yield False, "file has no data rows" if records else "CSV parse error"
    if len(records) <= (entry["min_rows"] or 0):
        yield False, f"only {len(records) - 1} rows (expected ≥{entry['min_rows']})"
    yield True, f"{len(records) - 1:,} rows, {len(records[0])} columns"


def parse_loan_header(body):
    """Return the column names in a loan file's header, or None if it is unreadable."""
    if b"\n" not in body:
        return []
    records, has_unquoted_cr = split_csv(
        body[: body.index(b"\n")].decode(errors="replace").strip()
    )
    return records[0] if records and not has_unquoted_cr else None


def _format_size_bound(size_mb):
    return (
        "None" if size_mb is None else format(Decimal(repr(size_mb)).normalize(), "f")
    )


def check_loan_file(entry, body):
    """Validate a loan file and return (passed, message) by check name."""
    if body is None:
        return {"file_exists": (False, "file missing for today's pull date")}
    size_mb = len(body) / 2**20
    min_mb = entry["min_mb"]
    max_mb = entry["max_mb"]
    min_rows = entry["min_rows"]
    columns = parse_loan_header(body)
    n_rows = max(body.count(b"\n") - 1, 0)
    checks = {"file_exists": (True, "OK"), "file_size": (True, f"{size_mb:.1f} MB")}
    if (min_mb is not None and size_mb < min_mb) or (
        max_mb is not None and size_mb > max_mb
    ):
        checks["file_size"] = (
            False,
            f"{size_mb:.1f} MB (expected {_format_size_bound(min_mb)}-{_format_size_bound(max_mb)} MB)",
        )
    if columns is None:
        return {**checks, "readable": (False, "stream read failed")}
    checks["readable"] = True, f"{len(columns)} columns parsed"
    checks["row_count"] = True, f"{n_rows:,} rows"
    checks["schema"] = True, "OK (all shared core columns present)"
    if n_rows < (min_rows or 0):
        checks["row_count"] = False, f"only {n_rows:,} rows (expected ≥{min_rows:,})"
    if missing_columns := [name for name in CORE_COLUMNS if name not in columns]:
        checks["schema"] = False, f"missing core columns: {missing_columns}"
    return checks


def validate_manifest_entries(data_dir, run_date, as_of="251231"):
    """Yield a validation result for each manifest entry of the four feeds.

    Each result extends the entry with ``missing``, ``passed``, and ``message`` or ``checks``.
    """
    bodies = read_file_bodies(data_dir)
    date_suffix = run_date.strftime("%Y%m%d")
    for entry in read_table(data_dir, "feed_manifest"):
        feed, entity = entry["feed"], entry["entity"]
        keys = {
            "macro": f"fred-data-raw/series_{entity.lower()}_{date_suffix}.json",
            "labor": f"bls-data-raw/series_{entity.lower()}_{date_suffix}.json",
            "formation": f"census-data-raw/{entity}_{date_suffix}.csv",
            "loans": f"{entry['prefix']}/{entity}_asof_{as_of}_pulled_{date_suffix}.csv",
        }
        if feed not in keys:
            continue
        body = bodies.get(keys[feed])
        result = {
            **entry,
            "run_date": run_date,
            "key": keys[feed],
            "missing": body is None,
        }
        if feed == "loans":
            checks = check_loan_file(entry, body)
            yield {
                **result,
                "checks": checks,
                "passed": all(ok for ok, _ in checks.values()),
            }
        elif body is None:
            yield {**result, "passed": False, "message": "file missing for today's run"}
        else:
            check_file = (
                _check_formation_file if feed == "formation" else _check_series_file
            )
            passed, message = next(check_file(entry, body, run_date))
            yield {**result, "passed": passed, "message": message}


def get_valid_files(data_dir, feed):
    """Return a feed's files that pass validation for their own pull date and as-of date."""
    files = get_feed_files(data_dir, feed)
    pulls = {(file["pulled"], f"{file['as_of'] or date.min:%y%m%d}") for file in files}
    valid_keys = {
        row["key"]
        for pull in pulls
        for row in validate_manifest_entries(data_dir, *pull)
        if row["passed"]
    }
    return [file for file in files if file["object_key"] in valid_keys]


def _parse_utc_timestamp(text):
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def parse_series_rows(file):
    """Parse a macro or labor file into raw rows."""
    payload = parse_json(file["body"])
    is_macro = file["feed"] == "macro"
    items_field = "observations" if is_macro else "data"
    items = payload.get(items_field) if isinstance(payload, dict) else None
    error = None
    indexed_items = enumerate(items) if isinstance(items, list) and items else None
    if indexed_items is None:
        error = "invalid_json" if payload is INVALID_JSON else "no_observations"
        payload, indexed_items = None, [(-1, None)]
    for position, item in indexed_items:
        row = {
            "object_key": file["object_key"],
            "position": position,
            "pulled": file["pulled"],
        }
        row.update(
            series_id=get_field_text(payload, "series_id"),
            value_text=get_field_text(item, "value"),
        )
        if is_macro:
            row.update(date_text=get_field_text(item, "date"))
        else:
            row.update(
                extracted_at=_parse_utc_timestamp(
                    get_field_text(payload, "extracted_at")
                ),
                obs_date=_parse_month(item),
            )
            row.update(
                year_text=get_field_text(item, "year"),
                period=get_field_text(item, "period"),
            )
        yield {**row, "problem": error}


def parse_header_and_records(file):
    """Split a CSV file into its header and records as the loaders do.

    Both are empty for an unparseable formation file.
    """
    if file["feed"] == "formation" and _parse_csv_strict(file["body"]) is None:
        return [], []
    records, _ = split_csv(file["body"].decode(errors="replace").removeprefix("\ufeff"))
    header, *data_records = [record for record in records if record] or [[]]
    return header, data_records


def parse_csv_rows(file):
    """Parse a formation or loan file into raw rows."""
    header, records = parse_header_and_records(file)
    metadata = {
        "object_key": file["object_key"],
        "stem": file["name"],
        "pulled": file["pulled"],
    }
    if file["feed"] == "loans":
        header, marker_columns = [name.lower() for name in header], CORE_COLUMNS
        column_mapping = {name: [name] for name in CORE_COLUMNS} | {
            "lender": ["bankname", "cdcname"]
        }
        metadata["as_of"] = file["as_of"]
    else:
        marker_columns = ["applications", "end_date"]
        column_mapping = {
            "geo": ["state", "region"],
            "year_text": ["year"],
            "week_text": ["week"],
        }
        column_mapping |= {name: [name] for name in ["start_date", *marker_columns]}
    for record_no, record in enumerate(
        records if set(header) & set(marker_columns) else [], 1
    ):
        row = {**metadata, "record_no": record_no, "ragged": len(record) != len(header)}
        for column, aliases in column_mapping.items():
            indices = [
                header.index(name)
                for name in aliases
                if name in header and not row["ragged"]
            ]
            row[column] = (record[indices[0]] or None) if indices else None
        yield row


def parse_raw_rows(file):
    """Parse a file from any feed into raw rows."""
    return (
        parse_series_rows(file)
        if file["file_format"] == "json"
        else parse_csv_rows(file)
    )


def parse_whole_number(text, max_digits):
    """Parse up to ``max_digits`` digits as an int, ignoring surrounding spaces; None if invalid."""
    return (
        int(text) if re.fullmatch(rf" *[0-9]{{1,{max_digits}}} *", text or "") else None
    )


def to_state_week_row(row):
    """Convert a raw formation file row to a state-level raw_formation row."""
    year, week = (
        parse_whole_number(row[name], 4) for name in ("year_text", "week_text")
    )
    return row | {"geo_level": "state", "week_year": year, "week_no": week}
