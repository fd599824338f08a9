"""Estimate a loan's charge-off probability from the features available at approval time."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    lit,
    log1p,
    sequence,
    sort_array,
    struct,
    tanh,
    when,
)

from lendmark import feeds
from lendmark.functions.numbers import null_to_zero, safe_divide, total
from lendmark.functions.parsing import clean_text, parse_count
from lendmark.operators.asof import join_readings_asof
from lendmark.operators.macro import ECONOMY
from lendmark.session import scratch_path
from lendmark.sources.warehouse import Warehouse

# Raw source columns required on the input loans.
RAW_COLUMNS = ("terminmonths", "revolverstatus")

CATEGORICAL_FEATURES = (
    "program",
    "sector",
    "business_type",
    "lender",
    "state",
    "term_years",
    "revolving",
)
NUMERIC_FEATURES = ("size", "rate_level", "labor_slack", "recession_odds")

# Default number of feature hashing slots per distinct category, chosen to keep collisions rare.
SLOTS_PER_CATEGORY = 32

# The optimizer keeps dozens of copies of the coefficient vector on one machine. If hashing lenders
# would exceed this many slots, their weights are fitted separately and stored in a table.
MAX_SLOTS = 2**17

LENDER_WEIGHTS = "lender_weights"

# Loans are aggregated into log-odds bands to limit the number of rows per lender.
_BANDS_PER_UNIT = 20
_NEWTON_STEPS = 16

# Precision of the Gaussian prior on each weight. Shrinks the weights of rare lenders toward zero.
PRIOR_STRENGTH = 8.0

# Scores are partitioned into this many bands for ranking, to avoid a global sort in one task.
RISK_BANDS = 100_000


def _scale_feature(value: Column, typical: float, step: float) -> Column:
    """Center on ``typical``, scale by ``step`` and soft-clip to [-4, 4] to dampen outliers."""
    return 4 * tanh(null_to_zero(value - typical) / (4 * step))


def build_approval_features(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the features and the ``charged_off`` label: 1 or 0 if resolved, otherwise null."""
    status = col("status")
    return (
        join_readings_asof(loans, "approval_date", observations, ECONOMY)
        .withColumns(
            {
                "term_years": ceil(parse_count("terminmonths", 3) / 12).cast("string"),
                "revolving": clean_text("revolverstatus"),
                "size": _scale_feature(log1p("amount"), typical=12, step=1),
                "rate_level": _scale_feature(col("funds_rate"), typical=3, step=2),
                "labor_slack": _scale_feature(col("unemployment"), typical=6, step=2),
                "recession_odds": _scale_feature(
                    col("recession_probability"), typical=0, step=50
                ),
                "charged_off": when(status == feeds.CHARGED_OFF, 1).when(
                    status == feeds.PAID, 0
                ),
            }
        )
        .select(
            "row_id",
            "fiscal_year",
            "status",
            "charged_off",
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        )
    )


@dataclass(frozen=True)
class RiskModel:
    """A regression pipeline, plus per-lender log-odds offsets if lenders are fitted separately."""

    regression: PipelineModel
    lender_weights: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.regression.write().overwrite().save(path)
        if self.lender_weights is not None:
            Warehouse(spark, path).write(LENDER_WEIGHTS, self.lender_weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        regression = PipelineModel.load(path)
        hasher = regression.stages[0]
        if not isinstance(hasher, FeatureHasher) or "lender" in hasher.getInputCols():
            return cls(regression)
        return cls(regression, Warehouse(spark, path).read_complete(LENDER_WEIGHTS))


def _strip_training_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Return a serializable copy. Saving drops the training summary, which holds the session."""
    path = scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def _log_odds() -> Column:
    return vector_to_array("rawPrediction")[1]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_lender_weights(
    regression: PipelineModel, resolved_loans: DataFrame
) -> DataFrame:
    """Compute the MAP estimate of each lender's log-odds offset, using the regression's prior."""
    scored = regression.transform(resolved_loans.filter(isnotnull("lender")))
    loans = scored.select("lender", "charged_off", _log_odds().alias("log_odds"))
    band_stats = struct(
        avg("log_odds").alias("log_odds"),
        count("*").alias("n"),
        F.sum("charged_off").alias("lost"),
    )
    bands = loans.groupBy("lender", floor(col("log_odds") * _BANDS_PER_UNIT))
    lenders = bands.agg(band_stats.alias("band")).groupBy("lender")
    lenders = lenders.agg(sort_array(collect_list("band")).alias("bands"))

    def newton_step(weight: Column, _: Column) -> Column:
        def add_band(acc: Column, band: Column) -> Column:
            risk = _sigmoid(band.log_odds + weight)
            expected = band.n * risk
            return array(acc[0] + band.lost - expected, acc[1] + expected * (1 - risk))

        prior = array(-PRIOR_STRENGTH * weight, lit(PRIOR_STRENGTH))
        step = aggregate(
            "bands",
            prior,
            add_band,
            lambda derivatives: derivatives[0] / derivatives[1],
        )
        # Damp the step to avoid overshooting when far from the optimum.
        return weight + tanh(step)

    weight = aggregate(sequence(lit(1), lit(_NEWTON_STEPS)), lit(0.0), newton_step)
    return lenders.select("lender", weight.alias("lender_weight"))


def fit_risk_model(features: DataFrame, n_slots: int | None = None) -> RiskModel:
    """Fit a logistic regression on resolved loans, or a constant 0.5 model if a class is absent."""
    resolved_loans = features.filter(col("charged_off").isNotNull())
    cardinality = sum(approx_count_distinct(name) for name in CATEGORICAL_FEATURES)
    n_loans, n_charged_off, n_categories, n_lenders = resolved_loans.agg(
        count("*"), total("charged_off"), cardinality, approx_count_distinct("lender")
    ).first()
    if n_charged_off in (0, n_loans):
        constant_model = SQLTransformer(
            statement="SELECT *, 0.5D AS risk FROM __THIS__"
        )
        return RiskModel(PipelineModel([constant_model]))
    separate_lenders = not n_slots and SLOTS_PER_CATEGORY * n_categories > MAX_SLOTS
    hashed_cols = [
        name
        for name in CATEGORICAL_FEATURES
        if name != "lender" or not separate_lenders
    ]
    n_hashed = n_categories - n_lenders if separate_lenders else n_categories
    n_slots = n_slots or min(SLOTS_PER_CATEGORY * n_hashed, MAX_SLOTS)
    hasher = FeatureHasher(
        inputCols=hashed_cols, outputCol="hashed", numFeatures=n_slots
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"
    )
    regression = LogisticRegression(
        labelCol="charged_off",
        regParam=PRIOR_STRENGTH / n_loans,
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    pipeline = Pipeline(stages=[hasher, assembler, regression])
    model = _strip_training_summary(features.sparkSession, pipeline.fit(resolved_loans))
    return RiskModel(
        model, _fit_lender_weights(model, resolved_loans) if separate_lenders else None
    )


def score_loans(model: RiskModel, features: DataFrame) -> DataFrame:
    """Return each loan's estimated charge-off probability as ``risk``."""
    features = features.drop("charged_off")
    has_lender_weights = model.lender_weights is not None
    if has_lender_weights:
        features = features.join(model.lender_weights, "lender", "left")
    scored = model.regression.transform(features)
    if has_lender_weights:
        scored = scored.withColumn(
            "risk", _sigmoid(_log_odds() + null_to_zero("lender_weight"))
        )
    elif "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    return scored.select("program", "row_id", "status", "risk")


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the resolved loan count, the charge-off count and the ROC AUC.

    The AUC is exact, and ties count half. The only unpartitioned window runs on one row per band.
    """
    counts = scores.groupBy(floor(col("risk") * RISK_BANDS).alias("band"), "risk").agg(
        count_if(col("status") == feeds.CHARGED_OFF).alias("lost"),
        count_if(col("status") == feeds.PAID).alias("paid"),
    )
    charged_off, paid = col("lost"), col("paid")
    bands = counts.groupBy("band").agg(F.sum(paid).alias("paid"))
    offsets = bands.select(
        "band", (F.sum(paid).over(Window.orderBy("band")) - paid).alias("below")
    )
    running_paid = F.sum(paid).over(Window.partitionBy("band").orderBy("risk"))
    ranked = counts.join(offsets, "band").withColumn(
        "outranked", col("below") + running_paid - paid / 2
    )
    return ranked.agg(
        total(charged_off + paid).alias("resolved"),
        total(charged_off).alias("charged_off"),
        safe_divide(
            safe_divide(F.sum(charged_off * col("outranked")), F.sum(charged_off)),
            F.sum(paid),
        ).alias("auc"),
    )
