"""Fuzz tests comparing the JSON and CSV readers with Python's standard library parsers.

All file bodies are synthetic, and most are deliberately corrupted.
"""

import csv
import io
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lendmark.sources import csv_bodies, json_bodies
from lendmark.sources.schemas import LABOR_RESPONSE_SCHEMA, MACRO_SNAPSHOT_SCHEMA
from tests import by_hand
from tests.awkward_files import generate_random_csv
from tests.support import collect_rows

VALID_JSON = (
    '{"series_id": "A\\u00e9", "n": [1.5, NaN, true],'
    ' "observations": [{"date": "d", "value": "1"}, {"date": null}, null]}'
)


def _files(spark, bodies):
    keys = [f"{index:05d}" for index in range(len(bodies))]
    return spark.createDataFrame(
        pa.table({"object_key": keys, "body": pa.array(bodies, "binary")})
    )


def _collect_sorted(df):
    return sorted(collect_rows(df), key=lambda row: row["object_key"])


def _make_mutated_json(rng):
    text = VALID_JSON
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(text) + 1)
        insert = rng.choice(
            ["", "", " ", ",", "]", "}", "[", "{", '"', "'", "\\", "\t", "0", "7,"]
        )
        text = text[:start] + insert + text[start + rng.choice([0, 0, 1, 5, 30, 200]) :]
    return text.encode()


def _parse_observation(item):
    if isinstance(item, dict):
        return {name: by_hand.get_field_text(item, name) for name in ("date", "value")}
    return None


def test_json_validation_and_parsing_match_stdlib(spark):
    rng = random.Random(3)
    bodies = [_make_mutated_json(rng) for _ in range(3000)]
    bodies += [
        b"",
        b" ",
        b"{} {}",
        b"{},{}",
        b'{}],"x":[1',
        b'{},1],"x":[1',
        b"7",
        b'"a"',
        b"null",
    ]
    bodies += [b"\r\n{}\t", b"\xef\xbb\xbf{}", b'{"series_id": "\xff"}']
    values = [
        "+INF",
        "-INF",
        "Infinity",
        "-NaN",
        "01",
        "1.",
        "NaN",
        "0.0001",
        "-1E+400",
        "9" * 2000,
    ]
    bodies += [
        f'{{"observations": [{{"value": {value}}}]}}'.encode() for value in values
    ]
    bodies += [
        b'{"a": NaN, 1: 2}',
        b'{"series_id": "NaN, 1]"}',
        b'{},{"frame":"end"}]} <html>',
    ]
    mistyped_values = ["null", '""', "{}", "0", "0.0", "false"]
    mistyped_values += ['"[{}]"', '"{}"', '"0"', "true", "[NaN]", '{"a": 1}']
    bodies += [f'{{"observations": {value}}}'.encode() for value in mistyped_values]
    parsed_rows = _collect_sorted(
        json_bodies.read_json_bodies(_files(spark, bodies), MACRO_SNAPSHOT_SCHEMA)
    )

    for body, row in zip(bodies, parsed_rows, strict=True):
        document = by_hand.parse_json(body)
        if not isinstance(document, dict):
            shape = "invalid" if document is by_hand.INVALID_JSON else "not_an_object"
            actual = row["shape"], row["series_id"], row["observations"]
            assert actual == (shape, None, None), body
            continue
        items = document.get("observations")
        expected = (
            list(map(_parse_observation, items)) if isinstance(items, list) else []
        )
        assert row["shape"] == ("misfit" if items and not expected else "object"), body
        assert row["series_id"] == by_hand.get_field_text(document, "series_id"), body
        assert (row["observations"] or []) == expected, body


def test_nested_type_mismatch_does_not_affect_other_fields(spark):
    series = [7, {"seriesID": "A", "data": [{"year": "2026", "notes": [{}]}]}]
    body = json.dumps(
        {"Results": {"series": series}, "message": "one", "status": "OK"}
    ).encode()
    (row,) = collect_rows(
        json_bodies.read_json_bodies(_files(spark, [body]), LABOR_RESPONSE_SCHEMA)
    )
    invalid_series, valid_series = row["Results"]["series"]
    assert (row["status"], row["message"], invalid_series) == ("OK", None, None)
    assert json.loads(valid_series["data"]) == series[1]["data"]


def test_set_json_field_preserves_other_fields_without_duplicating_keys(spark):
    bodies = [
        b"{}",
        b" { }\n",
        b'{"a": {"b": "}"}} ',
        b'{"series_id": 1, "a": {"series_id": 2}}',
    ]
    bodies += [
        b'{"series_id": 1}',
        b'{"a": ["series_id", ","], "series_id": [{}, 2], "b": 1}',
    ]
    updated = json_bodies.set_json_field("body", "series_id", lit('[É"\\]'))
    for body, row in zip(
        bodies, _collect_sorted(_files(spark, bodies).withColumn("body", updated))
    ):
        expected = {**json.loads(body), "series_id": '[É"\\]'}
        assert json.loads(row["body"]) == expected
        assert len(json.loads(row["body"], object_pairs_hook=list)) == len(expected)


def test_strict_csv_validation_and_counts_match_stdlib(spark):
    texts = generate_random_csv(5, 4000)
    text_col = csv_bodies.decode_utf8("body")
    metrics_df = _files(spark, [text.encode() for text in texts]).select(
        "object_key",
        csv_bodies.fails_strict_parsing(text_col).alias("broken"),
        csv_bodies.count_records(text_col).alias("n_records"),
        csv_bodies.count_first_record_fields(text_col).alias("width"),
    )
    for text, row in zip(texts, _collect_sorted(metrics_df), strict=True):
        try:
            records = list(csv.reader(io.StringIO(text)))
        except csv.Error:
            assert row["broken"], repr(text)
            continue
        expected = False, len(records), len(records[0]) if records else 0
        assert (row["broken"], row["n_records"], row["width"]) == expected, repr(text)


@pytest.mark.parametrize("records_per_block", [None, 2])
def test_parsed_records_are_independent_of_block_size(
    spark, monkeypatch, records_per_block
):
    if records_per_block:
        monkeypatch.setattr(csv_bodies, "MAX_UNCUT_BYTES", 0)
        monkeypatch.setattr(csv_bodies, "RECORDS_PER_BLOCK", records_per_block)
    texts = [text * 3 for text in generate_random_csv(6, 1500)]
    blocks_df = csv_bodies.read_csv_blocks(
        _files(spark, [t.encode() for t in texts]), strict=False
    )
    records_df = csv_bodies.explode_records(blocks_df).select(
        "object_key", "record_no", "fields"
    )
    assert sorted(records_df.collect()) == list(by_hand.enumerate_records(texts))
