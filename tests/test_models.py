"""Evaluate models on held-out years and check that no data from those years leaks into training."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lendmark.plans import learning
from tests.support import group_rows, make_loan, run_sql_definition, write_tables


def _write_loan_tables(folder, rows, **extra_tables):
    return write_tables(
        folder, raw_loans_7a=rows, raw_loans_504=[], raw_macro=[], **extra_tables
    )


def test_risk_model_ranks_holdout_charge_offs_and_saved_model_reproduces_scores(
    spark, sample_dir, house
):
    scores = learning.chargeoff_risk_model(
        spark, sample_dir, warehouse=house.root
    ).collect()
    holdout = [
        row
        for row in run_sql_definition("stage_loans", sample_dir)
        if row["fiscal_year"] >= 2015
    ]
    expected = {(row["program"], row["row_id"], row["status"]) for row in holdout}
    assert {row[:3] for row in scores} == expected and len(scores) == len(expected)
    assert all(0 <= row.risk <= 1 for row in scores)

    charged_off, paid = (
        [row.risk for row in scores if row.status == s] for s in ("CHARGED_OFF", "PAID")
    )
    auc = (np.sign(np.subtract.outer(charged_off, paid)).mean() + 1) / 2
    assert auc >= 0.65
    assert house.read(learning.RISK_QUALITY).first().auc == pytest.approx(
        auc, abs=1e-12
    )

    rescored_df = learning.chargeoff_risk_model(
        spark, sample_dir, model=house.path(learning.RISK_MODEL)
    )
    assert sorted(rescored_df.collect()) == sorted(scores)


def test_risk_model_ignores_holdout_labels(spark, tmp_path):
    def score_loans(version, holdout_status):
        outcomes = ["CHARGED_OFF", "PAID"] * 15
        rows = [
            make_loan(
                n,
                approvaldate="2014-09-30",
                bankname=f"Bank {n % 2}",
                loanstatus=status,
            )
            for n, status in enumerate(outcomes)
        ]
        rows += [
            make_loan(
                100 + n,
                approvaldate="2014-10-01",
                bankname=name,
                loanstatus=holdout_status,
            )
            for n, name in enumerate(["Bank 0", None, "Bank 1"])
        ]
        scores_df = learning.chargeoff_risk_model(
            spark, _write_loan_tables(tmp_path / version, rows)
        )
        return [row.risk for row in sorted(scores_df.collect())]

    high_risk, unknown_risk, low_risk = score_loans("first", "PAID")
    assert high_risk > unknown_risk > low_risk
    assert score_loans("second", "CHARGED_OFF") == pytest.approx(
        [high_risk, unknown_risk, low_risk]
    )


def test_high_cardinality_lenders_are_encoded_without_a_feature_per_lender(
    spark, tmp_path, house
):
    # Synthetic lenders: each even-numbered lender's training loan was charged off.
    n_lenders = 6000
    outcomes = ["CHARGED_OFF", "PAID"]
    rows = [
        make_loan(
            n,
            approvaldate="2014-09-30",
            bankname=f"Bank {n}",
            loanstatus=outcomes[n % 2],
        )
        for n in range(n_lenders)
    ]
    rows += [
        make_loan(n_lenders + n, bankname=f"Bank {n}") for n in range(n_lenders + 1)
    ]
    folder = _write_loan_tables(tmp_path / "data", rows)
    model_path = house.path(learning.RISK_MODEL)
    # After observing metrics, the session can no longer be serialized into task closures.
    spark.range(1).observe(Observation(), count("*")).collect()

    scores = sorted(
        learning.chargeoff_risk_model(spark, folder, warehouse=house.root).collect()
    )
    assert PipelineModel.load(model_path).stages[-1].numFeatures < n_lenders
    *seen_risks, unseen_risk = [row.risk for row in scores]
    assert len(seen_risks) == n_lenders and min(seen_risks[::2]) > unseen_risk > max(
        seen_risks[1::2]
    )
    assert (
        sorted(learning.chargeoff_risk_model(spark, folder, model=model_path).collect())
        == scores
    )


def test_risk_defaults_to_one_half_for_single_class_training_data(spark, tmp_path):
    rows = [
        make_loan(1, approvaldate="2010-01-01", loanstatus="PAID"),
        make_loan(2, loanstatus="CHARGED_OFF"),
    ]
    scores_df = learning.chargeoff_risk_model(spark, _write_loan_tables(tmp_path, rows))
    assert scores_df.select("row_id", "risk").collect() == [(2, 0.5)]


def test_sector_model_predicts_holdout_sectors_from_borrower_names(
    spark, sample_dir, house
):
    predictions = learning.sector_from_name_model(
        spark, sample_dir, warehouse=house.root
    ).collect()
    loans = run_sql_definition("stage_loans", sample_dir)
    expected = [row for row in loans if row["fiscal_year"] >= 2020 or not row["sector"]]
    assert sorted(row[:2] for row in predictions) == sorted(
        (r["program"], r["row_id"]) for r in expected
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)

    accuracy = np.mean(
        [row.sector == row.predicted_sector for row in predictions if row.sector]
    )
    assert accuracy >= 0.6
    assert house.read(learning.SECTOR_QUALITY).first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    "n_examples, sectors", [(0, {None}), (1, {"72"}), (4, {"72", "44"})]
)
def test_every_name_gets_a_sector_seen_in_training(
    spark, tmp_path, n_examples, sectors
):
    examples = [("Al Diner", "722511"), ("Bo Cars", "441110")] * 2
    rows = [
        make_loan(n, approvaldate="2019-09-30", borrname=name, naicscode=code)
        for n, (name, code) in enumerate(examples[:n_examples])
    ]
    names = ["cy diner", "CY DINER", "Cy Cars", "木", None]
    rows += [
        make_loan(10 + n, borrname=name, naicscode="999999")
        for n, name in enumerate(names)
    ]
    predictions = sorted(
        learning.sector_from_name_model(
            spark, _write_loan_tables(tmp_path, rows)
        ).collect()
    )
    assert len(predictions) == len(names) and predictions[0][3:] == predictions[1][3:]
    assert {row.predicted_sector for row in predictions} == sectors


def test_sector_model_uses_rarest_token_in_large_vocabulary(spark, tmp_path):
    common_tokens = " ".join(map("".join, product("ABCDEFGHIJKL", repeat=4)))
    examples = [(common_tokens, "722511")] * 3 + [("Zither", "441110")] * 2
    rows = [
        make_loan(n, approvaldate="2019-09-30", borrname=name, naicscode=code)
        for n, (name, code) in enumerate(examples)
    ]
    folder = _write_loan_tables(tmp_path, [*rows, make_loan(9, borrname="Zither Shop")])
    assert (
        learning.sector_from_name_model(spark, folder).first().predicted_sector == "44"
    )


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, sample_dir, house
):
    forecasts = learning.approval_volume_forecast(
        spark, sample_dir, warehouse=house.root
    ).collect()
    monthly_loans = group_rows(
        run_sql_definition("current_loans", sample_dir), "state", "month_start"
    )
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 51 * 12
    assert all(
        row.actual == len(monthly_loans[row[:2]]) and row.forecast >= 0
        for row in forecasts
    )

    error = sum(abs(row.forecast - row.actual) for row in forecasts)
    naive_forecasts = [
        len(monthly_loans[row.state, row.month_start.replace(year=2024)])
        for row in forecasts
    ]
    naive_error = sum(
        abs(predicted - row.actual)
        for predicted, row in zip(naive_forecasts, forecasts)
    )
    assert error <= 1.1 * naive_error
    metrics = house.read(learning.FORECAST_QUALITY).first()
    assert metrics.error_ratio == pytest.approx(error / naive_error)


@pytest.mark.parametrize("n_earlier", [0, 1, 300])
def test_forecast_ignores_holdout_year(spark, tmp_path, n_earlier):
    training_dates = [
        f"{2024 - n // 120}-{12 - n // 10 % 12:02d}-15" for n in range(n_earlier)
    ]

    def run_forecast(version, n_holdout):
        rows = [
            make_loan(n, approvaldate=day)
            for n, day in enumerate(training_dates + ["2025-01-01"] * n_holdout)
        ]
        states = [{"state": "NY"}, {"state": "VT"}]
        folder = _write_loan_tables(tmp_path / version, rows, state_regions=states)
        forecast_rows = sorted(
            learning.approval_volume_forecast(spark, folder).collect()
        )
        return [row.forecast for row in forecast_rows]

    forecasts = run_forecast("first", 0)
    assert forecasts == pytest.approx([min(n_earlier, 10)] * 12 + [0] * 12)
    assert run_forecast("second", 50) == pytest.approx(forecasts)


def test_lender_segments_are_a_converged_clustering_of_sector_profiles(
    spark, sample_dir
):
    loans = [
        r
        for r in run_sql_definition("stage_loans", sample_dir)
        if r["lender"] and r["sector"]
    ]
    groups = group_rows(loans, "lender", "sector")
    sectors = {row["sector"] for row in loans}
    assignments = learning.lender_segments(spark, sample_dir).collect()
    assert sorted(row.lender for row in assignments) == sorted(
        {row["lender"] for row in loans}
    )

    counts = np.array(
        [[len(groups[row.lender, sector]) for sector in sectors] for row in assignments]
    )
    assert counts.sum(axis=1).tolist() == [row.loans for row in assignments]
    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments = np.array([row.segment for row in assignments])
    assert set(segments) == set(range(8))

    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), segments]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances - distances.min(axis=1) <= 0.001) >= 0.98
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_profiles", [1, 3, 9])
def test_few_distinct_profiles_produce_no_empty_segments(spark, tmp_path, n_profiles):
    rng = random.Random(8)
    sectors = [*range(n_profiles), *rng.choices(range(min(n_profiles, 2)), k=200)]
    rows = [
        make_loan(n, bankname=f"B{n}", naicscode=f"1{code}0000")
        for n, code in enumerate(sectors)
    ]
    assignments = learning.lender_segments(
        spark, _write_loan_tables(tmp_path, rows)
    ).collect()
    assert {row.segment for row in assignments} == set(range(min(n_profiles, 8)))
    assert (
        len({(sectors[int(row.lender[1:])], row.segment) for row in assignments})
        == n_profiles
    )
