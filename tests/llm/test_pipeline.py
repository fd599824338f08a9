"""Test each corpus pipeline stage on the output of the previous stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline as pipeline
from lendmark import session
from lendmark.llm.steps import materialize
from tests.llm.corpora import make_df, read_sample_table, words
from tests.support import group_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return each stage's output rows for sample documents and synthetic ones derived from them."""
    sample = read_sample_table(sample_dir, "documents")[:300]
    rows = [
        (n, row["text"], row["lang"], f"s{min(n % 6, 3)}", 0)
        for n, row in enumerate(sample)
    ]
    english_words = [
        word for row in sample if row["lang"] == "en" for word in words(row["text"])
    ]
    original = english_words[::97][:300]
    unlabeled = english_words[::89][:300]
    rows += [
        (1000, " ".join(original), "en", "s0", 0),
        (1001, " ".join(original), "en", "s0", 0),
        (
            1002,
            " ".join(original[:150]) + "\n" + " ".join(original[150:]),
            "en",
            "s0",
            0,
        ),
        *[(1003, " ".join(unlabeled), None, None, None)] * 2,
        (1004, " ".join(reversed(english_words)), "en", "s3", 0),
        (1005, None, "en", "s0", 0),
        (1006, "", "en", "s0", 0),
        (1007, "123 456", "en", "s0", 0),
        (None, " ".join(english_words[::83][:300]), "en", "s0", 0),
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    rows_by_stage = {}
    for name, stage in pipeline.STAGES:
        conflicting_cols_df = docs_df.selectExpr(
            "*", "1 score", "1 n_removed", "1 component_id", "1 n_tokens"
        )
        docs_df = materialize(stage(spark, conflicting_cols_df, sample_dir))
        assert name == "packing" or tuple(docs_df.columns) == pipeline.COLUMNS
        rows_by_stage[name] = collect_rows(docs_df)
    return rows_by_stage


def get_synthetic_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows if (row["doc_id"] or 0) >= 1000)


def test_language_id_drops_texts_with_undetermined_language(stages):
    rows = stages["language_id"]
    assert (
        get_synthetic_doc_ids(rows) == [1000, 1001, 1002, 1003, 1003, 1004]
        and len(rows) >= 300
    )
    assert {row["lang"] for row in rows if row["doc_id"] == 1003} == {"en"}


def test_line_dedup_drops_document_with_only_duplicate_lines(stages):
    rows = stages["line_dedup"]
    assert get_synthetic_doc_ids(rows) == [1000, 1002, 1003, 1003, 1004]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_near_dedup_drops_duplicate_with_different_line_breaks(stages):
    assert get_synthetic_doc_ids(stages["near_duplicates"]) == [1000, 1003, 1004]


def test_mixing_downsamples_largest_source_most(stages):
    counts_before, counts_after = (
        {
            source: sum(len(words(row["text"])) for row in source_rows)
            for (source,), source_rows in group_rows(stages[name], "source").items()
        }
        for name in ("near_duplicates", "source_mixing")
    )
    assert (
        min(
            counts_before,
            key=lambda source: counts_after[source] / counts_before[source],
        )
        == "s3"
    )
    assert len(group_rows(stages["source_mixing"], "doc_id")) == len(
        stages["source_mixing"]
    )


def test_packing_includes_all_remaining_documents(stages):
    assert {row["doc_id"] for row in stages["packing"]} == {
        row["doc_id"] for row in stages["source_mixing"]
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_retains_only_intermediate_data_needed_by_next_stage(
    spark, tmp_path, monkeypatch
):
    scratch_dir, row_counts = tmp_path / "scratch", []
    monkeypatch.setattr(session, "shared_folder", lambda _: str(scratch_dir))

    def count_scratch_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet")
        )

    def run_stub_stage(_spark, docs_df, _data_dir):
        row_counts.append(count_scratch_rows())
        return docs_df

    monkeypatch.setattr(
        pipeline, "STAGES", [(name, run_stub_stage) for name, _ in pipeline.STAGES]
    )
    docs_df = make_df(spark, [(1, "a text", "en", "s0", 6)], DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(pipeline.run(spark, str(tmp_path))) == collect_rows(docs_df)
    assert [*row_counts, count_scratch_rows()] == [0, 1, 1, 1, 1, 1]
