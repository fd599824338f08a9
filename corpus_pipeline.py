"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last return ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and drop any
other columns. Every stage accepts an empty DataFrame.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, struct

from lendmark.llm.jaccard import find_similarity_components
from lendmark.llm.language import fit_language_model, identify_languages
from lendmark.llm.lines import dedup_lines
from lendmark.llm.mixing import count_words, mix_sources
from lendmark.llm.queries import packing_manifest, read_table
from lendmark.llm.steps import WORD_PATTERN, materialize, temporary_tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SCORE = 0.35
BUDGET_SHARE = 0.9


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the existing labels and set ``lang`` to its prediction.

    Drops documents whose text is null, has no letters or matches no language. Missing labels are
    allowed.
    """
    docs = docs.select(*COLUMNS)
    predictions = identify_languages(docs, fit_language_model(docs))
    identified = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return identified.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose all their words as a result."""
    deduped = dedup_lines(docs.select(*COLUMNS))
    retained = deduped.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
    return retained.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null ids are dropped."""
    representatives = find_similarity_components(docs).filter("doc_id = component_id")
    retained = docs.select(*COLUMNS).join(representatives, "doc_id", "left_semi")
    deduped = retained.groupBy("doc_id").agg(F.max(struct(*COLUMNS[1:])).alias("rest"))
    return deduped.select("doc_id", "rest.*")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources as evenly as possible, without replacement, for a budget of 90% of the words.

    Rows with the same id, including null, are kept or dropped together.
    """
    sampled = mix_sources(
        count_words(docs), BUDGET_SHARE, target_entropy=1.0, max_epochs=1.0
    )
    sampled_ids = sampled.select(col("doc_id").alias("drawn_id"))
    return docs.select(*COLUMNS).join(
        sampled_ids, expr("doc_id <=> drawn_id"), "left_semi"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into context windows that each preserve the input's source mixture."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each intermediate result is materialized to storage and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                write_temp_table = stack.enter_context(temporary_tables(spark))
                docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
