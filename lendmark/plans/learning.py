"""Jobs for feature engineering, model training and out-of-time evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmark import feeds
from lendmark.models import chargeoff, forecast, sectors, segments
from lendmark.operators import features, macro
from lendmark.plans import reports
from lendmark.plans.inputs import Inputs
from lendmark.plans.registry import job
from lendmark.scaling import checkpoint, ensure_parallelism, checkpoint_to_parquet
from lendmark.sources.warehouse import Warehouse

LOAN_FEATURES = "features/loans"
RISK_MODEL = "models/chargeoff"
RISK_QUALITY = "models/chargeoff_quality"
FORECAST_QUALITY = "models/forecast_quality"
SECTOR_QUALITY = "models/sector_quality"


@job()
def loan_features(
    spark: SparkSession,
    data_dir: str,
    *,
    staged: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write per-loan features: rate level and changes, lender volume and state formation growth."""
    inputs = Inputs(spark, data_dir, staged=staged)
    rates = inputs.observations_of([feeds.FUNDS_RATE])
    features_df = features.loan_features(inputs.loans(), rates, inputs.weeks())
    return Warehouse(spark, warehouse).write(LOAN_FEATURES, features_df)


@job()
def lender_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 8,
    staged: str | None = None,
) -> DataFrame:
    """Cluster the lenders into segments by the sectors they lend to."""
    return segments.segment_lenders(
        Inputs(spark, data_dir, staged=staged).loans(), n_segments
    )


@job(report=reports.table_rows("held-out years", RISK_QUALITY))
def chargeoff_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = 2014,
    category_slots: int | None = None,
    model: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a charge-off model on resolved loans from earlier fiscal years and score later loans.

    The fitted model and its holdout metrics are saved to the warehouse. Pass a saved model's path
    as ``model`` to score without training. Lender and other categorical features are hashed into
    ``category_slots`` buckets, by default far more than the number of categories. If that option is
    unset and there are thousands of lenders, the model uses a per-lender weight table instead of
    hashing them.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, warehouse)
    observations = inputs.observations_of(
        indicator.series for indicator in macro.ECONOMY
    )
    loans = ensure_parallelism(inputs.loans_with(chargeoff.RAW_COLUMNS), "row_id")
    features_df = checkpoint_to_parquet(
        chargeoff.build_approval_features(loans, observations)
    )
    is_training = col("fiscal_year") <= last_training_year
    if model:
        risk_model = chargeoff.RiskModel.load(spark, model)
    else:
        risk_model = chargeoff.fit_risk_model(
            features_df.filter(is_training), category_slots
        )
        risk_model.save(spark, wh.path(RISK_MODEL))
    scores = checkpoint_to_parquet(
        chargeoff.score_loans(risk_model, features_df.filter(~is_training))
    )
    wh.write(RISK_QUALITY, chargeoff.evaluate_risk_scores(scores))
    return scores


@job(report=reports.table_rows("forecast year", FORECAST_QUALITY))
def approval_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2025,
    staged: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast a year's monthly approvals by state from prior years, and include the actuals.

    Error metrics for the forecast and a seasonal naive baseline are written to the warehouse.
    """
    inputs = Inputs(spark, data_dir, staged=staged)
    counts = checkpoint(forecast.monthly_counts(inputs.loans()))
    observations = inputs.observations_of(
        indicator.series for indicator in forecast.ECONOMIC_FEATURES
    )
    states = inputs.read("state_regions")
    forecasts = checkpoint(
        forecast.forecast_approvals(counts, observations, states, year)
    )
    Warehouse(spark, warehouse).write(
        FORECAST_QUALITY, forecast.evaluate_forecasts(forecasts)
    )
    return forecasts.drop("year_before")


@job(report=reports.table_rows("held-out years", SECTOR_QUALITY))
def sector_from_name_model(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = 2019,
    staged: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict sectors from borrower names for unlabeled loans and loans in the holdout years.

    Holdout accuracy is written to the warehouse.
    """
    loans = ensure_parallelism(Inputs(spark, data_dir, staged=staged).loans(), "row_id")
    names = checkpoint(
        loans.select("program", "row_id", "borrower", "sector", "fiscal_year")
    )
    is_training = (col("fiscal_year") <= last_training_year) & col("sector").isNotNull()
    sector_model = sectors.fit_sector_model(names.filter(is_training))
    predictions = checkpoint(
        sectors.predict_sectors(sector_model, names.filter(~is_training))
    )
    Warehouse(spark, warehouse).write(
        SECTOR_QUALITY, sectors.evaluate_sector_predictions(predictions)
    )
    return predictions
