"""Queries that run the corpus operators with production settings on a Parquet data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from lendmark.llm.interpolation import score_documents
from lendmark.llm.jaccard import find_similarity_components
from lendmark.llm.language import fit_language_model, identify_languages
from lendmark.llm.lines import dedup_lines
from lendmark.llm.mixing import count_words, mix_sources
from lendmark.llm.neighbors import find_nearest_neighbors
from lendmark.llm.packing import pack_documents
from lendmark.llm.quality import score_document_quality, compute_log_ratios
from lendmark.llm.sharding import assign_shards
from lendmark.llm.steps import text_or_empty
from lendmark.llm.tokenizing import Vocabulary, tokenize

# Broadcast the trusted ids up to this count; larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_test_fold(n_folds: int) -> Column:
    """Return a predicate for a fixed test fold, based on the id so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with its sources rebalanced."""
    return mix_sources(count_words(read_table(spark, data_dir, "documents")))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), _in_test_fold(7))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_test_fold(4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with identical texts in the same shard."""
    text = text_or_empty()
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        entries, col("text_hash"), col("size"), n_shards=n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per chunk, with a checksum in place of its token ids.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary(
        f"{vocabulary_dir}/word_bpe_49k.json", end_id=1, by_word=True, by_stem=True
    )
    return pack_documents(tokenize(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in sequences that match the corpus source mix."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labeled as high quality and not labeled as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    return score_document_quality(
        docs, compute_log_ratios(docs.join(trusted_ids, "doc_id", "left_semi"), docs)
    )
