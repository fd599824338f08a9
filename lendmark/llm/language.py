"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The
classifier for two related languages is trained on only those two, so its weights focus on the
features that distinguish them. Each classifier is fitted in a separate task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    struct,
    when,
    xxhash64,
)

from lendmark.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from lendmark.llm.steps import broadcast_with_code, materialize
from lendmark.scaling import join_summary, ensure_parallelism
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
EXAMPLES_PER_CLASS = 1000
MAX_CLASSIFIERS = 4096

# ISO 639-1 codes by language family. Any other label is treated as its own family.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_FEATURE_BITS = 12
_N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_BYTES = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**18

_SVM_COST = 10.0
_EPOCHS = 12

# Steepness of the sigmoid that maps margin to confidence: a margin of 1 gives 0.98.
_STEEPNESS = 4.0

# Lowercase ASCII letters, map other ASCII to a space, and leave non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(code).lower()) if chr(code).isalpha() else 32 for code in range(128)]
    + list(range(128, 256)),
    np.uint32,
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed 2- to 4-byte n-gram frequencies."""
    content, offsets = unpack_binary(texts.fill_null(""), np.uint8)
    padding = _MAX_NGRAM_BYTES - 1
    codes = np.insert(_CASE_FOLD_TABLE[content], np.repeat(offsets, padding), 32)
    row_starts = np.repeat(
        np.arange(len(texts)) * _N_FEATURES, np.diff(offsets) + padding
    )
    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    ngrams = codes[padding:]
    for lag in range(1, _MAX_NGRAM_BYTES):
        ngrams = ngrams << 8 | codes[padding - lag : -lag]
        flat_idx = row_starts + (ngrams * _GOLDEN_RATIO >> 32 - _FEATURE_BITS)
        counts += np.bincount(flat_idx, minlength=len(counts))
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_svm(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the weights of a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes have the same total weight regardless of size.
    """
    weights = np.zeros(vectors.shape[1], np.float32)
    duals = np.zeros(len(labels))
    upper_bounds = _SVM_COST * len(labels) / (len(labels) + labels * labels.sum())
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(labels)):
            residual = 1 - labels[row] * (vectors[row] @ weights)
            step = min(max(residual, -duals[row]), upper_bounds[row] - duals[row])
            if step:
                duals[row] += step
                weights += np.float32(step * labels[row]) * vectors[row]
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and one SVM weight vector per pair of classes, in ``combinations`` order."""

    classes: list[str]
    machines: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted class and its confidence; ties go to the highest minimum margin."""
        votes = np.zeros((len(self.classes), len(vectors)))
        min_margins = np.full(votes.shape, np.inf)
        margins = self.machines.astype(float) @ vectors.T
        for (i, j), margin in zip(combinations(range(len(self.classes)), 2), margins):
            for class_idx, class_margin in ((i, margin), (j, -margin)):
                votes[class_idx] += class_margin > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margin
                )
        confidences = 1 / (1 + np.exp(-_STEEPNESS * min_margins))
        best_idx = np.argmax(votes + confidences, axis=0)
        return (
            np.array(self.classes, object)[best_idx],
            confidences[best_idx, range(len(vectors))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A top-level family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's family, its language and the product of the two confidences."""
        vectors = extract_features(texts)
        families, scores = self.families.decide(vectors)
        languages = families.copy()
        for family in set(families):
            mask = families == family
            languages[mask], confidences = self.languages[family].decide(vectors[mask])
            scores[mask] *= confidences
        return families, languages, scores.round(9)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(
        batches, "text", _SLICE_BYTES, row_bytes=_N_FEATURES // 4
    ):
        vectors = pack_binary(
            extract_features(batch["text"]),
            lengths_to_offsets([_N_FEATURES] * len(batch)),
        )
        yield batch.drop_columns("text").append_column("vector", vectors)


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    vectors = unpack_binary(examples["vector"], np.float32)[0].reshape(-1, _N_FEATURES)
    weights = fit_svm(vectors, examples["sign"].to_numpy())
    return pa.table(
        {"machine": examples["machine"][:1], "weights": pack_binary(weights)}
    )


def _fit_pairwise_classifiers(
    examples: DataFrame, class_pairs: list[tuple[list, list]], limit: int
) -> np.ndarray:
    """Fit one SVM per pair of language lists, splitting ``limit`` across each list's languages."""
    assignments = [
        (classifier_id, language, sign, -(-limit // len(languages)))
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    if not assignments:
        return np.empty((0, _N_FEATURES), np.float32)
    table = pa.table(
        list(zip(*assignments)), names=["machine", "lang", "sign", "quota"]
    )
    assignments_df = broadcast(examples.sparkSession.createDataFrame(table))
    fitted = (
        examples.join(assignments_df, "lang")
        .filter("number <= quota")
        .groupBy("machine")
        .applyInArrow(_fit_binary_classifier, "machine long, weights binary")
    )
    weights, _ = unpack_binary(
        fitted.toArrow().sort_by("machine")["weights"], np.float32
    )
    return weights.reshape(-1, _N_FEATURES)


def _select_smallest_hashes(hashes: DataFrame, limit: int) -> DataFrame:
    """Select the ``limit`` smallest hashes per language, ranked from 1.

    Hashes are uniform, so a language's count gives a cutoff that keeps about twice that many. Only
    those are ranked, which avoids a skewed task when one language dominates the corpus.
    """
    hashes = materialize(hashes.distinct())
    cutoff = (2 * limit + 64) / count("*") * 2.0**64 - 2.0**63
    with_cutoff = join_summary(
        hashes, hashes.groupBy("lang").agg(cutoff.alias("cutoff")), ["lang"]
    )
    rank = dense_rank().over(Window.partitionBy(struct("lang")).orderBy("draw"))
    ranked = with_cutoff.filter("draw <= cutoff").select(
        "lang", "draw", rank.alias("number")
    )
    return ranked.filter(col("number") <= limit)


def fit_language_model(
    labeled: DataFrame,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> LanguageModel:
    """Train on ``(text, lang)`` rows, skipping those with a null label or no letters.

    For each language, samples the ``examples_per_class`` distinct texts with the smallest hashes,
    without truncating them. With no examples, the model predicts undetermined for every text.
    """
    eligible = labeled.select("text", "lang", xxhash64("text").alias("draw"))
    eligible = eligible.filter(col("lang").isNotNull() & _has_letter())
    sampled_hashes = _select_smallest_hashes(
        eligible.select("lang", "draw"), examples_per_class
    )
    sample = sampled_hashes.limit(MAX_CLASSIFIERS * examples_per_class).toArrow()

    by_family: dict[str, list[str]] = {}
    for language in sorted(sample["lang"].unique().to_pylist()) or [UNDETERMINED]:
        by_family.setdefault(families.get(language, language), []).append(language)
    levels = [
        by_family,
        *({name: [name] for name in names} for names in by_family.values()),
    ]
    n_classifiers = [len(level) * (len(level) - 1) // 2 for level in levels]
    if sum(n_classifiers) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} machines are needed; group the labels into families"
        )

    sampled_docs = eligible.join(
        broadcast(labeled.sparkSession.createDataFrame(sample)), ["lang", "draw"]
    )
    examples = sampled_docs.distinct().mapInArrow(
        _vectorize, "lang string, draw long, number int, vector binary"
    )
    class_pairs = [pair for level in levels for pair in combinations(level.values(), 2)]
    level_weights = np.split(
        _fit_pairwise_classifiers(examples, class_pairs, examples_per_class),
        np.cumsum(n_classifiers),
    )
    family_clf, *language_clfs = [
        OneVsOneClassifier(list(level), weights)
        for level, weights in zip(levels, level_weights)
    ]
    return LanguageModel(family_clf, dict(zip(by_family, language_clfs)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``.

    Existing columns with those names are replaced. Text that is null or has no letters is labeled
    ``und`` with a score of 0. Ties go to the first label in alphabetical order. Rows are classified
    independently, so duplicate rows get the same prediction.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES, _N_FEATURES // 4
        )
        predictions = zip(
            *(broadcast_model.value.predict(batch["text"]) for batch in batches)
        )
        columns = [np.concatenate(column) for column in predictions]
        return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])

    predict_udf = arrow_udf(predict, "family string, lang_pred string, score double")
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    scored = ensure_parallelism(docs).withColumn(
        "lang_pred", predict_udf.asNondeterministic()("text")
    )
    prediction = col("lang_pred")
    is_identified = _has_letter() & (prediction["lang_pred"] != UNDETERMINED)
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "family": UNDETERMINED}
    return scored.withColumns(
        {
            name: when(is_identified, prediction[name]).otherwise(default)
            for name, default in defaults.items()
        }
    )
