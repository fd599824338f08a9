"""Entity resolution: group loans by business and name variants by lender.

To avoid pairwise comparisons, records are linked through shared values, and the groups are the
connected components of the resulting graph.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from lendmark.functions.numbers import sum_dollars, total
from lendmark.operators.components import MAX_EDGES_PER_TASK, connected_components
from lendmark.scaling import (
    checkpoint,
    repartition_for_compute,
    join_summary,
    with_columns_once,
    checkpoint_to_parquet,
)

# For shorter names, matching at edit distance 1 produces too many false positives.
MIN_FUZZY_LENGTH = 10

# Names are split into blocks of this many characters; strings at least this long are hashed.
_BLOCK_CHARS = 64


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    linked = join_summary(nodes, components, ["node"])
    return linked.withColumn("component", coalesce("component", "node"))


def _zip_scoped_node(node_type: str, value_col: str) -> Column:
    """Build a node id for a name or street in a ZIP code. The length prefix avoids collisions."""
    return concat(lit(node_type), length("zip"), lit(":"), "zip", value_col)


def with_business_id(
    loans: DataFrame,
    extra_cols: Sequence[str],
    edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the loans with ``extra_cols`` and a ``business`` id shared by all linked loans.

    Loans are linked by the same name or street within a ZIP code. Each loan is an edge between its
    name node and its street node, so a million loans at one address add one edge. The final lookup
    contains only names that were merged with another, and most businesses have none.
    """
    loan_cols = ["program", "row_id", "borrower", *extra_cols]
    singleton_node = concat_ws(":", lit("loan"), "program", "row_id")
    name_node = coalesce(
        _zip_scoped_node("name", "borrower"), _zip_scoped_node("no name", "street")
    )
    records = checkpoint(loans.select(*loan_cols, "zip", "street"))
    edges = records.select(
        "zip", name_node.alias("a"), _zip_scoped_node("street", "street").alias("b")
    )
    components = connected_components(edges, "zip", edges_per_task)
    merged_names = checkpoint_to_parquet(
        components.filter(~col("node").startswith("street"))
    )
    linked = _with_component(
        records.withColumn("node", coalesce(name_node, singleton_node)), merged_names
    )
    return linked.select(*loan_cols, col("component").alias("business"))


def borrower_groups(
    loans: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each loan with the earliest loan and the totals of its business."""
    members = with_business_id(loans, ["approval_date", "amount"], edges_per_task)
    first_loan = F.min(struct("approval_date", "program", "row_id"))
    groups = members.groupBy("business").agg(
        first_loan["program"].alias("first_program"),
        first_loan["row_id"].alias("first_row_id"),
        count("*").alias("group_loans"),
        sum_dollars().alias("group_amount"),
        count_distinct("borrower").alias("group_names"),
    )
    ids = members.select("program", "row_id", "business")
    return join_summary(ids, groups, ["business"]).drop("business")


def _hash_if_long(text: Column) -> Column:
    return when(length(text) < _BLOCK_CHARS, text).otherwise(sha2(text, 256))


def _wildcard_patterns(words: DataFrame) -> DataFrame:
    """Substitute (``gap`` 0) or insert (``gap`` 1) a wildcard at every position of each ``word``.

    Only the block containing the wildcard is expanded. The surrounding text, if long, is hashed
    once per block, which keeps names of thousands of characters cheap to process.
    """
    word, gap, start, block, offset = map(col, ["word", "gap", "start", "block", "at"])
    block_starts = sequence(lit(0), length(word) + gap - 1, lit(_BLOCK_CHARS))
    with_edit_type = words.withColumn("gap", explode(lit([0, 1])))
    blocks = with_edit_type.withColumn("start", explode(block_starts))
    context = concat(
        left(word, start), lit("?"), substr(word, start + _BLOCK_CHARS - gap + 1)
    )
    parts = {
        "around": _hash_if_long(context),
        "block": substr(word, start + 1, _BLOCK_CHARS - gap),
    }
    offsets = explode(sequence(lit(0), length(block) + gap - 1))
    pattern = concat_ws(
        "?", left(block, offset), substr(block, offset + 2 - gap), "around"
    )
    return (
        with_columns_once(blocks, parts)
        .withColumn("at", offsets)
        .withColumn("pattern", pattern)
    )


def one_edit_links(words: DataFrame) -> DataFrame:
    """Build edges connecting the ``node`` of each distinct ``word`` to those at edit distance 1.

    Two words share a wildcard pattern if and only if they differ by one substitution, insertion or
    deletion. Linking all nodes of a pattern to its minimum node gives the same connected components
    as linking every pair.
    """
    patterns = _wildcard_patterns(words).select("pattern", col("node").alias("a"))
    by_pattern = patterns.groupBy("pattern").agg(
        F.min("a").alias("b"), count("*").alias("n")
    )
    return patterns.join(by_pattern.filter(col("n") > 1), "pattern").select("a", "b")


def lender_name_groups(volumes: DataFrame) -> DataFrame:
    """Group lender names that differ only in punctuation or by chains of single-character edits.

    ``volumes`` holds ``loans`` counts at lender grain or finer. A group's most frequent spelling is
    its canonical name.
    """
    normalized_name = regexp_replace("lender", "[^A-Z0-9]", "")
    word = col("word")
    singleton_node = concat(lit("="), "lender")
    names = checkpoint(
        volumes.filter(col("lender").isNotNull())
        .groupBy("lender")
        .agg(total("loans").alias("loans"))
        .withColumn("word", normalized_name)
        .withColumn(
            "node", when(word != "", _hash_if_long(word)).otherwise(singleton_node)
        )
    )
    fuzzy_candidates = names.select("node", "word").filter(
        length(word) >= MIN_FUZZY_LENGTH
    )
    edges = one_edit_links(repartition_for_compute(fuzzy_candidates, "word").distinct())
    linked = _with_component(names, connected_components(edges))
    groups = linked.groupBy("component").agg(
        F.min(struct(-col("loans"), "lender"))["lender"].alias("canonical"),
        count("*").alias("group_names"),
        total("loans").alias("group_loans"),
    )
    return join_summary(linked, groups, ["component"]).select(
        "lender", "loans", "canonical", "group_names", "group_loans"
    )
