"""Predict a loan's sector from the words in the borrower name using naive Bayes.

The model is a DataFrame with one row per word, so it scales without a cap on vocabulary size.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    regexp_extract_all,
    struct,
)

from lendmark.functions.numbers import safe_divide
from lendmark.scaling import join_summary, checkpoint_to_parquet

# Minimum document frequency: a word seen in only one loan does not generalize.
MIN_NAMES_PER_WORD = 2
SMOOTHING = 0.1


class SectorModel(NamedTuple):
    """Per-word ``counts`` by sector, plus loan and word totals for each of at most 100 sectors."""

    words: DataFrame
    n_words: int
    loans_by_sector: dict[str, int]
    words_by_sector: dict[str, int]


def _words() -> Column:
    return array_distinct(regexp_extract_all("borrower", lit(r"\p{L}+"), 0))


def fit_sector_model(loans: DataFrame) -> SectorModel:
    """Fit the model by counting borrower name words across all loans with a known sector."""
    labeled = loans.filter(col("sector").isNotNull())
    grouped = labeled.select("sector", explode(_words()).alias("word")).groupBy(
        "word", "sector"
    )
    words = (
        grouped.count()
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("sector", "count"))).alias("counts"),
            F.sum("count").alias("n_names"),
        )
    )
    words = checkpoint_to_parquet(
        words.filter(col("n_names") >= MIN_NAMES_PER_WORD).drop("n_names")
    )
    word_totals = words.select(explode("counts")).groupBy("key").sum("value")
    loan_counts = labeled.groupBy("sector").count()
    return SectorModel(
        words, words.count(), dict(loan_counts.collect()), dict(word_totals.collect())
    )


def _predict_from_names(model: SectorModel, names: DataFrame) -> DataFrame:
    sectors = sorted(model.loans_by_sector)

    def build_score_sql(sector: str) -> str:
        denominator = model.words_by_sector.get(sector, 0) + SMOOTHING * max(
            model.n_words, 1
        )
        likelihood = f"(coalesce(try_element_at(counts, '{sector}'), 0) + {SMOOTHING}D) / {denominator}D"
        # Sum as fixed-point integers so that order-dependent rounding cannot break ties.
        log_likelihood = (
            f"sum(if(counts IS NULL, 0, CAST(ln({likelihood}) * 1e9 AS BIGINT))) / 1e9"
        )
        return f"{log_likelihood} + {math.log(model.loans_by_sector[sector])}D"

    tokens = names.select("borrower", explode_outer(_words()).alias("word"))
    scored = join_summary(tokens, model.words, ["word"]).groupBy("borrower")
    scored = scored.agg(
        expr(f"array({', '.join(map(build_score_sql, sectors))})").alias("scores")
    )
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    prediction = element_at(
        lit(sectors), array_position("scores", max_score).cast("int")
    )
    return scored.select(
        "borrower",
        prediction.alias("predicted_sector"),
        (1 / normalizer).alias("confidence"),
    )


def predict_sectors(model: SectorModel, loans: DataFrame) -> DataFrame:
    """Return each loan's actual sector, predicted sector and prediction probability."""
    if model.loans_by_sector:
        filled_loans = loans.fillna({"borrower": ""})
        predictions = _predict_from_names(
            model, filled_loans.select("borrower").distinct()
        )
        scored = join_summary(filled_loans, predictions, ["borrower"])
    else:
        null_cols = {"predicted_sector": "string", "confidence": "double"}
        scored = loans.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in null_cols.items()}
        )
    return scored.select(
        "program", "row_id", "sector", "predicted_sector", "confidence"
    )


def evaluate_sector_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the labeled loan count, accuracy and number of imputed sectors."""
    n_correct = count_if(col("predicted_sector") == col("sector"))
    return predictions.agg(
        count("sector").alias("held_out"),
        safe_divide(n_correct, count("sector")).alias("accuracy"),
        count_if(isnull("sector") & isnotnull("predicted_sector")).alias("filled"),
    )
