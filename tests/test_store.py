"""Tests for landing snapshots in an object store or a table and reading them back."""

import hashlib
import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from lendmark import feeds, scaling
from lendmark.operators.loading import read_loan_files
from lendmark.operators.snapshots import filter_by_feeds
from lendmark.plans import landing, loading, quality, refresh
from lendmark.sources.csv_bodies import (
    explode_records,
    summarize_files,
    read_csv_blocks,
)
from lendmark.sources.object_store import ObjectStore, key_to_relative_path
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.tables import Tables
from lendmark.streaming import ingest
from tests import by_hand
from tests.awkward_files import generate_random_csv
from tests.support import (
    assert_same_rows,
    landed,
    read_table,
    collect_rows,
    write_tables,
)


def _stored(root):
    paths = Path(root).rglob("*")
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in paths
        if path.is_file()
    }


def _read_responses_by_id(folder):
    return {row["response_id"]: row for row in read_table(folder, "source_responses")}


def _to_canonical_json(document):
    return json.dumps(document, sort_keys=True)


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    """Return an object store of edge-case files whose root path requires URI escaping."""
    object_store = ObjectStore(
        spark, str(tmp_path_factory.mktemp("snapshots") / "raw zone+1")
    )
    object_store.put(Tables(spark, awkward_dir).read("landed_files"))
    return object_store


def test_macro_snapshots_contain_response_body_and_series_id(spark, data_dir, tmp_path):
    outcomes = landing.land_macro_series(spark, data_dir, store=str(tmp_path))
    responses = _read_responses_by_id(data_dir)
    expected = {
        key_to_relative_path(row.object_key): _to_canonical_json(
            {**json.loads(responses[row.response_id]["body"]), "series_id": row.entity}
        )
        for row in outcomes.filter("outcome = 'landed'").collect()
    }
    assert expected
    assert {
        key: _to_canonical_json(json.loads(body))
        for key, body in _stored(tmp_path).items()
    } == expected


def test_labor_snapshots_preserve_series_data(spark, data_dir, tmp_path):
    landed_rows = landing.land_labor_series(
        spark, data_dir, store=str(tmp_path)
    ).collect()
    responses = _read_responses_by_id(data_dir)
    stored = _stored(tmp_path)
    assert landed_rows and stored.keys() == {row.object_key for row in landed_rows}
    for row in landed_rows:
        response, snapshot = responses[row.response_id], json.loads(
            stored[row.object_key]
        )
        series_by_id = {
            series["seriesID"]: series
            for series in json.loads(response["body"])["Results"]["series"]
        }
        extracted_at = datetime.fromisoformat(snapshot.pop("extracted_at"))
        assert extracted_at == response["received_at"].replace(tzinfo=UTC)
        data = series_by_id[row.series_id].get("data", [])
        assert snapshot == {"series_id": row.series_id, "data": data}


def _write_responses(folder, feed, bodies):
    common_fields = {
        "feed": feed,
        "http_status": 200,
        "received_at": datetime(2026, 5, 4),
    }
    rows = [
        {
            **common_fields,
            "response_id": n,
            "run_id": n,
            "entity": f"S{n}",
            "body": body.encode(),
        }
        for n, body in enumerate(bodies)
    ]
    return write_tables(folder, source_responses=rows, feed_manifest=rows)


def test_labor_data_of_any_json_type_lands_verbatim(spark, tmp_path):
    payloads = [
        "null",
        '"[1,2]"',
        '"null"',
        "7",
        "true",
        '{"data":null,"b":{"data":"x"}}',
    ]
    payloads += ['[{"value":NaN},0.0001,28624069.50,123456789012345678901234567890.5]']
    series = ",".join(
        f'{{"seriesID": "S{n}", "data": {data}}}' for n, data in enumerate(payloads)
    )
    status_fields = f'"status": "{feeds.LABOR_SUCCESS}", "message": [1.0]'
    batch = f'{{{status_fields}, "Results": {{"series": [{series}]}}}}'
    folder = _write_responses(tmp_path, feeds.LABOR, [batch] * len(payloads))
    counts = (
        landing.land_labor_series(spark, folder, target=folder)
        .orderBy("series_id")
        .collect()
    )
    assert [row.n_items for row in counts] == [0] * 6 + [4]
    stored = [
        body.decode() for _, body in sorted(by_hand.read_file_bodies(folder).items())
    ]
    assert [body.partition('"data": ')[2][:-1] for body in stored] == payloads
    assert landing.labor_response_messages(spark, folder).first().message == "1.0"


def test_invalid_body_fails_only_its_run_and_numbers_load_verbatim(spark, tmp_path):
    values = ["+INF", "NaN", "0.0001", "28624069.5", "1" * 5000]
    bodies = [
        f'{{"series_id": "X", "observations": [{{"value": {value}}}]}}'
        for value in values
    ]
    folder = _write_responses(tmp_path, feeds.MACRO, bodies)
    outcomes = sorted(landing.land_macro_series(spark, folder, target=folder).collect())
    assert [row.outcome for row in outcomes] == ["failed"] + ["landed"] * 4
    loaded = sorted(loading.load_macro_files(spark, folder).collect())
    assert [(row.series_id, row.value_text) for row in loaded] == [
        (f"S{n}", value) for n, value in enumerate(values) if n
    ]


def test_key_exceeding_filename_limit_round_trips(spark, tmp_path):
    key = f"census-data-raw/{'_' * 400}+/+{'é' * 60}_20260504.csv"
    store = ObjectStore(spark, str(tmp_path), [date(2026, 5, 4)])
    store.put(spark.createDataFrame([landed(key, "x")], TABLE_SCHEMAS["landed_files"]))
    assert store.files().first().object_key == store.sizes().first().object_key == key


@pytest.mark.parametrize(
    "land", [landing.land_formation_files, landing.land_loan_files]
)
def test_downloads_are_stored_byte_for_byte_inside_the_store(
    spark, data_dir, tmp_path, land
):
    outcomes = land(spark, data_dir, store=str(tmp_path / "store")).filter(
        "outcome = 'landed'"
    )
    expected = {
        f"store/{key_to_relative_path(row.object_key)}": row.sha256
        for row in outcomes.collect()
    }
    assert expected
    assert {
        k: hashlib.sha256(body).hexdigest() for k, body in _stored(tmp_path).items()
    } == expected


@pytest.mark.parametrize("home", ["store", "target"])
def test_rerun_overwrites_same_day_snapshot_only_on_success(spark, tmp_path, home):
    root = str(tmp_path / "landed")

    def land_downloads(run_id, *downloads):
        responses = [
            {
                "response_id": 10 * run_id + index,
                "run_id": run_id,
                "feed": feeds.FORMATION,
                "entity": stem,
                "received_at": datetime(2026, 5, day, run_id),
                "http_status": status,
                "body": f"run {run_id}".encode(),
            }
            for index, (stem, day, status) in enumerate(downloads)
        ]
        folder = write_tables(tmp_path / "data", source_responses=responses)
        outcomes = landing.land_formation_files(
            spark, folder, runs=[run_id], **{home: root}
        )
        assert outcomes.count() == len(downloads)

    land_downloads(1, ("a", 3, 200), ("a", 4, 200), ("b", 4, 200))
    land_downloads(2, ("b", 4, 503), ("a", 4, 200))
    assert (_stored(root) if home == "store" else by_hand.read_file_bodies(root)) == {
        "census-data-raw/a_20260503.csv": b"run 1",
        "census-data-raw/a_20260504.csv": b"run 2",
        "census-data-raw/b_20260504.csv": b"run 1",
    }
    daily_snapshots = Tables(spark, root, root if home == "store" else None).landed(
        [date(2026, 5, 3)]
    )
    assert daily_snapshots.files().count() == daily_snapshots.sizes().count() == 1


def test_table_and_store_contain_identical_snapshots(spark, awkward_dir, tmp_path):
    for land in (
        landing.land_macro_series,
        landing.land_labor_series,
        landing.land_loan_files,
    ):
        land(spark, awkward_dir, target=str(tmp_path / "tables"))
        land(spark, awkward_dir, store=str(tmp_path / "store"))
    bodies_by_key = by_hand.read_file_bodies(tmp_path / "tables")
    assert {
        key_to_relative_path(key): body for key, body in bodies_by_key.items()
    } == _stored(tmp_path / "store")


@pytest.mark.parametrize("as_files", [True, False])
def test_task_retries_store_each_snapshot_exactly_once(
    spark, tmp_path, monkeypatch, as_files
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    monkeypatch.setattr(scaling, "has_few_splits", lambda _: False)
    files = [
        landed(f"census-data-raw/f{n}_20260504.csv", f"file {n}") for n in range(40)
    ]
    files_df = spark.createDataFrame(files, TABLE_SCHEMAS["landed_files"])
    storage = Tables(spark, str(tmp_path), str(tmp_path) if as_files else None).landed()
    storage.put(files_df.mapInArrow(fail_on_first_attempt, files_df.schema))
    assert_same_rows(
        collect_rows(storage.files().drop("landed_at")),
        collect_rows(files_df.drop("landed_at")),
    )


@pytest.mark.parametrize("key", ["../x", "/etc/x", "folder/..", "folder/", ".."])
def test_rejects_unsafe_object_keys(key):
    with pytest.raises(ValueError, match="not a snapshot key"):
        key_to_relative_path(key)


def test_stored_files_round_trip(spark, awkward_dir, store):
    expected_df = Tables(spark, awkward_dir).read("landed_files").drop("landed_at")
    assert_same_rows(
        collect_rows(store.files().drop("landed_at")), collect_rows(expected_df)
    )


def test_byte_range_summaries_match_whole_file_summaries(spark, awkward_dir, store):
    expected_df = summarize_files(Tables(spark, awkward_dir).read("landed_files"))
    assert_same_rows(
        collect_rows(store.outlines(range_bytes=2**12)), collect_rows(expected_df)
    )


@pytest.mark.parametrize("piece_bytes", [61, 2**16])
def test_chunked_loan_reads_match_whole_file_reads(
    spark, awkward_dir, store, piece_bytes
):
    chunks_df = store.csv_pieces(
        lambda listing_df: filter_by_feeds(listing_df, feeds.LOANS), piece_bytes
    )
    whole_files_df = filter_by_feeds(
        Tables(spark, awkward_dir).read("landed_files"), feeds.LOANS
    )
    assert_same_rows(
        collect_rows(read_loan_files(chunks_df)),
        collect_rows(read_loan_files(whole_files_df)),
    )


@pytest.mark.parametrize("range_bytes", [4, 19])
def test_csv_chunks_preserve_records_for_any_quote_position(
    spark, tmp_path, range_bytes
):
    # Synthetic files with quotes, commas and line breaks in random order.
    texts = [csv_text * 4 for csv_text in generate_random_csv(8, 400)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:05d}").write_bytes(text.encode())
    chunks_df = ObjectStore(spark, str(tmp_path)).csv_pieces(
        lambda listing_df: listing_df, range_bytes
    )
    records_df = explode_records(read_csv_blocks(chunks_df, strict=False))
    actual = records_df.select("object_key", "record_no", "fields").collect()
    assert sorted(actual) == list(by_hand.enumerate_records(texts))


@pytest.mark.parametrize(
    "job",
    [
        quality.daily_check_summary,
        quality.landed_file_catalog,
        quality.unexpected_files,
        loading.load_loan_files,
        refresh.quarterly_loan_refresh,
        ingest.auto_ingest_stream,
    ],
)
def test_job_results_match_between_store_and_table(spark, awkward_dir, store, job):
    results = job(spark, awkward_dir, store=store.root), job(spark, awkward_dir)
    assert_same_rows(*[collect_rows(result.drop("landed_at")) for result in results])


def test_nonexistent_store_reports_all_files_missing(spark, tmp_path):
    checks_df = quality.check_macro_series(
        spark, str(tmp_path), store=str(tmp_path / "none")
    )
    assert [row.message for row in checks_df.collect()] == [
        "file missing for today's run"
    ] * 8
