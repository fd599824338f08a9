"""Check query plans and results when inputs are too large for small-data optimizations."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, md5, when

from lendmark import feeds, scaling, session
from lendmark.operators import file_checks, geography, landing, ranking
from lendmark.plans import economy, indicators, inputs, lending, loading, quality
from lendmark.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    landed,
    collect_rows,
    run_sql_definition,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan (the final plan once executed)."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every input as too large to broadcast or need repartitioning."""
    for module in (scaling, inputs):
        monkeypatch.setattr(module, "has_few_splits", lambda _: False)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return new_session


def test_mart_prunes_columns_and_pushes_down_current_file_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(lending.naics_rollup(spark, sample_dir))
    assert "borrname" not in plan
    assert re.search(r"PushedFilters: .*stem.*as_of.*pulled", plan)


def test_file_check_prunes_partitions_by_date_and_feed(spark, tmp_path, plan_of):
    folders = feeds.FORMATION_FOLDER, feeds.LOANS_7A_FOLDER
    files = [landed(f"{folder}/a_20260504.csv", "x") for folder in folders]
    source_tables = Tables(
        spark, write_tables(tmp_path / "delivered", landed_files=files)
    )
    target = str(tmp_path / "target")
    Tables(spark, target).landed().put(source_tables.read("landed_files"))
    plan = plan_of(
        quality.check_formation_files(spark, target, run_date=date(2026, 5, 4))
    )
    assert re.search(f"PartitionFilters: .*2026-05-04.*{feeds.FORMATION_FOLDER}", plan)
    assert Tables(spark, target).landed(feed=feeds.LOANS).files().count() == 1


def test_as_of_join_uses_only_broadcast_hash_joins(large, sample_dir, plan_of):
    plan = plan_of(economy.loans_with_macro(large, sample_dir))
    assert set(re.findall(r"\w+Join\b|CartesianProduct", plan)) == {"BroadcastHashJoin"}
    assert re.search(r"PushedFilters: .*series_id", plan)


@pytest.mark.parametrize(
    "job",
    [
        quality.check_macro_series,
        quality.check_labor_series,
        quality.check_formation_files,
        quality.check_loan_files,
        quality.snapshot_size_changes,
        loading.melt_formation_files,
    ],
)
def test_file_bodies_are_parsed_in_the_jvm_and_never_shuffled(
    large, sample_dir, plan_of, job
):
    plan = plan_of(job(large, sample_dir))
    assert not re.search(r"Python|InArrow|InPandas", plan)
    assert not re.search(r"\) Exchange\nInput [^\n]*\b(body|text|block)#", plan)


def test_file_bodies_are_not_shuffled_when_selected_keys_exceed_broadcast_threshold(
    large, tmp_path, plan_of
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    base_response = {
        "feed": "formation",
        "http_status": 200,
        "received_at": datetime(2026, 5, 4),
    }
    responses = [
        {**base_response, "response_id": n, "entity": f"f{n % 19_990}"}
        for n in range(20_000)
    ]
    files = [landed(f"census-data-raw/f{n}_20260504.csv", "x") for n in range(20_000)]
    tables = Tables(
        large, write_tables(tmp_path, source_responses=responses, landed_files=files)
    )
    responses = tables.read("source_responses")
    outcomes_df = scaling.checkpoint_to_parquet(
        landing.download_outcomes(responses, "formation")
    )
    check_results_df = outcomes_df.withColumn("passed", lit(True))
    for selected_df in (
        landing.landed_responses(responses, "formation", outcomes_df),
        file_checks.passing_files(tables.read("landed_files"), check_results_df),
    ):
        assert (
            ") Exchange" not in plan_of(selected_df) and selected_df.count() == 19_990
        )


def test_has_few_splits_does_not_trigger_a_spark_job(spark, sample_dir):
    sc = spark.sparkContext
    files_df = Tables(spark, sample_dir).read("landed_files")
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    assert scaling.has_few_splits(
        files_df.join(files_df.groupBy("object_key").count(), "object_key")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("planning")


@pytest.mark.parametrize("job", [lending.similar_metros])
def test_nearest_neighbor_search_avoids_cross_join(large, sample_dir, plan_of, job):
    assert not re.search("NestedLoop|Cartesian", plan_of(job(large, sample_dir)))


def test_older_vintages_are_dropped_before_the_shuffle(large, awkward_dir, plan_of):
    latest_df = indicators.series_latest(large, awkward_dir)
    assert re.search(r"row_number\(\), 1, Partial", plan_of(latest_df))
    assert_same_rows(
        collect_rows(latest_df), run_sql_definition("series_latest", awkward_dir)
    )


def test_summary_join_splits_skewed_partition(large, plan_of):
    large.conf.set("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = large.range(60_000, numPartitions=8).select(
        key, md5(F.hex("id")).alias("load")
    )
    joined_df = scaling.join_summary(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] for row in collect_rows(joined_df)) == 20_000**2 + 40_000
    assert "skew=true" in plan_of(joined_df)


def test_county_join_splits_skewed_partition_when_lookup_cannot_be_broadcast(
    large, sample_dir, plan_of
):
    large.conf.set("spark.sql.shuffle.partitions", "32")
    county = when(col("id") % 3 == 0, "HOT").otherwise(F.hex("id")).alias("county")
    df = large.range(60_000, numPartitions=8).select(
        left(county, lit(2)).alias("state"), county, md5(F.hex("id")).alias("load")
    )
    joined_df = geography.with_county(
        df, Tables(large, sample_dir).read("county_metros")
    )
    assert len(collect_rows(joined_df)) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_bucketed_and_single_window_ranks_match_brute_force(spark, max_rows):
    rng = random.Random(1)
    cents = [rng.choice([0, 500, rng.randrange(10**5), 10**13]) for _ in range(400)]
    amounts = [Decimal(value) / 100 for value in cents]
    rows = [(n % 2, amount) for n, amount in enumerate(amounts)]
    expected = [
        (
            key,
            amount,
            1 + sum(other > amount for other in amounts[key::2]),
            sum(amounts[key::2]),
        )
        for key, amount in rows
    ]
    df = spark.createDataFrame(rows, "key int, amount decimal(28,2)")
    ranked_df = ranking.with_amount_rank(df, ["key"], "amount", "place", max_rows)
    assert sorted(ranked_df.collect()) == sorted(expected)


@pytest.mark.parametrize("max_keys", [1, 100])
def test_filter_by_keys_returns_same_rows_with_predicate_or_join(spark, max_keys):
    keys = [("it's \\ ${x}", date(1, 1, 1)), (None, date(2026, 3, 8)), ("", None)]
    unmatched_keys = [("", date(1, 1, 1)), (None, None)]
    schema = "name string, day date"
    df = spark.createDataFrame(keys + unmatched_keys, schema)
    keys_df = spark.createDataFrame(keys, schema)
    assert set(scaling.filter_by_keys(df, keys_df, max_keys).collect()) == set(keys)


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        scaling.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_checkpoints_are_written_to_shared_folder(spark):
    folder = Path(session.shared_folder(spark).removeprefix("file:"))
    (file,) = scaling.checkpoint_to_parquet(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    for uri in (file, spark.sparkContext.getCheckpointDir()):
        assert Path(re.sub(r"\Afile:/*", "/", uri)).is_relative_to(folder)


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster_session)
