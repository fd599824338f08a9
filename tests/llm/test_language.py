"""Test language identification accuracy on held-out texts, including closely related languages."""

import random

import pyarrow as pa
import pytest

from lendmark.llm import language, queries
from tests.llm.corpora import make_df, read_sample_table
from tests.support import collect_rows

LABELED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "north-a": "ka ti sum bor lek ny",
    "north-b": "ka ti sum bor lek ø",
    "north-c": "ka ti sum bor lek zh",
    "south-a": "el ma ri co sa ñ",
    "south-b": "el ma ri co sa ão",
    "isolate": "да не ко ми",
}
FAMILIES = {name: name.split("-")[0] for name in SYLLABLES if "-" in name}


def generate_language_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = ["north-a"] * 5 + list(SYLLABLES)
    rows = [
        (n, generate_language_text(lang, n), lang) for n, lang in enumerate(langs * 60)
    ]
    rows += [rows[0]] * 50 + [
        (None, "abc", None),
        (None, None, "no-text"),
        (0, "123", "no-letter"),
    ]
    labeled_df = make_df(
        spark, rows, LABELED_SCHEMA, clashing=["draw", "number", "vector"]
    )
    return language.fit_language_model(labeled_df, FAMILIES, examples_per_class=100)


def test_trains_one_classifier_per_family_pair_and_related_language_pair(model):
    assert (model.families.classes, len(model.families.machines)) == (
        ["isolate", "north", "south"],
        3,
    )
    classifier_counts = {
        family: len(classifier.machines)
        for family, classifier in model.languages.items()
    }
    assert classifier_counts == {"isolate": 0, "north": 3, "south": 1}


def test_distinguishes_closely_related_languages(spark, model):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50, 10_000)
    ]
    docs_df = make_df(
        spark, rows, LABELED_SCHEMA, clashing=["score", "lang_pred", "family"]
    )
    predictions = collect_rows(language.identify_languages(docs_df, model))
    assert all(row["family"] == row["lang"].split("-")[0] for row in predictions)
    assert sum(row["lang_pred"] == row["lang"] for row in predictions) >= 0.98 * len(
        rows
    )
    assert all(0 < row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = f"{generate_language_text('north-a', 1, 5_000)} {generate_language_text('south-b', 2, 100_000)}"
    texts = [None, "", " 12 ?\n", "\U0001f600", long_text, long_text]
    result_df = language.identify_languages(
        make_df(spark, enumerate(texts), LABELED_SCHEMA), model
    )
    predictions = [
        (row.lang_pred, row.score > 0) for row in result_df.orderBy("doc_id").collect()
    ]
    assert predictions == [("und", False)] * 4 + [("south-b", True)] * 2


def test_features_do_not_depend_on_other_texts_in_batch():
    single_features = language.extract_features(pa.array(["Some text"]))
    batch_features = language.extract_features(
        pa.array(["before", None, "Some text", "", "after"])
    )
    assert (single_features[0] == batch_features[2]).all()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_df(spark, [], LABELED_SCHEMA)
    model = language.fit_language_model(empty_df)
    assert language.identify_languages(empty_df, model).count() == 0
    [row] = language.identify_languages(
        make_df(spark, [(1, "word")], LABELED_SCHEMA), model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
