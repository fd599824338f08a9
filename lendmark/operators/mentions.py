"""Find mentions of lender names in documents.

Both the names and the documents grow with the data, so neither is broadcast. Document tokens are
joined to the first token of each name. Candidate phrases are built only at the matching positions
and then joined to the full names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    inline,
    posexplode,
    size,
    split,
    struct,
    unix_date,
)

from lendmark.functions.numbers import null_to_zero
from lendmark.operators.text import terms
from lendmark.operators.volume import roll_up_volumes, aggregate_volume
from lendmark.scaling import (
    join_summary,
    ensure_parallelism,
    union_all,
    checkpoint_to_parquet,
)


def find_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the match count and first position of each space-separated ``phrase`` per document.

    Matches may overlap or be nested within matches of a longer phrase.
    """
    tokenized = checkpoint_to_parquet(
        ensure_parallelism(documents, "doc_id").select(
            "doc_id", terms("text").alias("terms")
        )
    )
    phrase_tokens = split("phrase", " ")
    first_tokens = phrases.select(
        phrase_tokens[0].alias("term"), size(phrase_tokens).alias("length")
    ).distinct()
    token_positions = tokenized.select(
        "doc_id", posexplode("terms").alias("position", "term")
    )
    spans = join_summary(token_positions, first_tokens, ["term"], "inner").groupBy(
        "doc_id"
    )
    spans = spans.agg(collect_list(struct("position", "length")).alias("starts"))
    candidates = (
        tokenized.join(spans, "doc_id")
        .select("doc_id", "terms", inline("starts"))
        .filter("position + length <= size(terms)")
        .groupBy(
            "doc_id",
            expr("array_join(slice(terms, position + 1, length), ' ') AS phrase"),
        )
        .agg(count("*").alias("mentions"), F.min("position").alias("first_position"))
    )
    return join_summary(candidates, phrases, ["phrase"], "left_semi")


def lender_mentions(documents: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each document's mentioned lenders, with their volume in the 365 days before publication.

    The window runs over a lender's daily totals, so its size is bounded by the number of days.
    """
    phrase_volume = aggregate_volume(loans, "lender", "approval_date").withColumns(
        {"phrase": array_join(terms("lender"), " "), "published": col("approval_date")}
    )
    daily_volume = checkpoint_to_parquet(
        phrase_volume.filter("phrase <> ''").drop("lender", "approval_date")
    )
    mentions = find_phrases(
        documents.select("doc_id", "text"), daily_volume.select("phrase").distinct()
    )
    mentions = checkpoint_to_parquet(
        mentions.join(documents.select("doc_id", "published"), "doc_id")
    )

    join_key = ["phrase", "published"]
    trailing_window = (
        Window.partitionBy("phrase")
        .orderBy(unix_date("published"))
        .rangeBetween(-365, -1)
    )
    trailing_volume = roll_up_volumes(
        union_all([daily_volume, mentions.select(*join_key).dropna()]), *join_key
    ).select(
        *join_key,
        null_to_zero(F.sum("loans").over(trailing_window)).alias("loans"),
        null_to_zero(F.sum("amount").over(trailing_window))
        .cast("decimal(28,2)")
        .alias("amount"),
    )
    return join_summary(mentions, trailing_volume, join_key).selectExpr(
        "doc_id",
        "phrase AS lender_key",
        "mentions",
        "first_position",
        "loans",
        "amount",
    )
