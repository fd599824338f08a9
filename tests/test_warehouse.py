"""Tests that warehouse writes modify only affected partitions and lose no rows if interrupted."""

import pytest

from tests.support import list_data_files, stopped_after_moves

SCHEMA = "key int, value string, part int"


@pytest.fixture
def put(spark, house):
    """Return a function that upserts rows and returns the table's values in key order."""

    def upsert(*rows):
        df = spark.createDataFrame(rows, SCHEMA)
        house.replace_rows("table", df, ["part"], df.select("key", "part"))
        return [row.value for row in sorted(house.read("table", SCHEMA).collect())]

    return upsert


def test_upsert_appends_new_keys_and_rewrites_partitions_of_existing_keys(put, house):
    put((1, "a", 1), (2, "b", 2))
    initial_files = list_data_files(house.path("table"))
    assert put((3, "c", 1)) == ["a", "b", "c"]
    assert initial_files < list_data_files(house.path("table"))

    assert put((1, "A", 1)) == ["A", "b", "c"]
    assert {
        name[:6] for name in initial_files & list_data_files(house.path("table"))
    } == {"part=2"}


def test_next_write_completes_interrupted_partition_swap(put, house):
    put((1, "a", 1), (2, "b", 1))
    with stopped_after_moves(1):
        put((1, "A", 1))
    assert not list_data_files(house.path("table"))
    assert put((3, "c", 1)) == ["A", "b", "c"]


def test_partition_rewrite_writes_each_row_once(put, house):
    put((1, "a", 1), (2, "b", 1))
    initial_files = list_data_files(house.path("table"))
    put((1, "A", 1))
    assert list_data_files(house.path("table.versions")) == {
        f"1/old/{name}" for name in initial_files
    }


def test_read_complete_rejects_incomplete_table(spark, house):
    df = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    house.write("table", df)
    assert house.read_complete("table").count() == 1

    with pytest.raises(Exception, match="stopped"):
        house.write("table", df.filter("raise_error('stopped') = key"))
    with pytest.raises(FileNotFoundError, match="not been published"):
        house.read_complete("table")


def test_rejects_partitioned_writes_to_unpartitioned_table(spark, put, house):
    df = house.write("table", spark.createDataFrame([(1, "a", 1)], SCHEMA))
    with pytest.raises(ValueError, match="has no partitions"):
        put((2, "b", 2))
    with pytest.raises(ValueError, match="has no partitions"):
        house.replace_partitions("table", df, ["part"])
    assert house.read("table").collect() == [(1, "a", 1)]
