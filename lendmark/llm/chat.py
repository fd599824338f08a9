"""Convert reply trees into formatted training conversations using only the DataFrame API."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    desc,
    format_string,
    lit,
    max_by,
    nullif,
    octet_length,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from lendmark.llm.steps import let, materialize, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

# Escaped in this order and unescaped in reverse. Roles also escape newlines to stay on one line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    return _escape(
        text, tuple((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )


def thread_turns(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into a linear reply chain per conversation.

    All rows are kept. Ties on turn number are broken by role and text, and null turns sort last.
    """
    sort_keys = asc_nulls_last("turn"), text_or_empty("role"), text_or_empty()
    message_id = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    messages = turns.select("conv_id", "role", "text", message_id.alias("message_id"))
    parent_id = nullif(col("message_id") - 1, lit(0))
    return messages.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with itself and every ancestor ``node``, along with their ``distance``.

    Uses pointer jumping: each self-join doubles the jump length, so depth ``d`` takes ``log2(d)``
    joins. Each jump is one row and paths are expanded only from leaves, so the cost per join is
    linear in a thread's length.
    """
    ids = nodes.select("conv_id", col("message_id").alias("node"))
    jumps = nodes.selectExpr(
        "conv_id", "message_id AS origin", "parent_id AS node"
    ).dropna()
    leaves = ids.join(
        jumps.select("conv_id", "node").distinct(), ["conv_id", "node"], "left_anti"
    )
    paths = materialize(
        leaves.selectExpr("conv_id", "node AS origin", "node", "0L AS distance")
    )

    max_tree_size = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    stride = 1
    while stride < max_tree_size and not jumps.isEmpty():
        pointers = paths.unionByName(jumps, allowMissingColumns=True)
        advanced = pointers.join(
            jumps.toDF("conv_id", "node", "above"), ["conv_id", "node"]
        )
        advanced = materialize(
            advanced.selectExpr(
                "conv_id", "origin", "above AS node", f"distance + {stride} distance"
            )
        )
        paths = paths.union(advanced.filter("distance IS NOT NULL"))
        jumps = advanced.filter("distance IS NULL").drop("distance")
        stride *= 2
    return paths.withColumnRenamed("origin", "leaf")


def select_best_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``n_branches`` root-to-leaf paths.

    Reads ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A path's
    ``branch_score`` is its mean message score and ``branch`` is its 1-based rank. Ties are broken
    by lowest leaf id, and unscored paths rank last. ``distance`` is measured from the leaf. If
    ``n_branches`` is None, all paths are returned.

    A message with a null or missing parent is a root. Messages with a null ``conv_id`` or
    ``message_id`` are dropped, as are paths that reach a cycle. Rows with duplicate ids are
    deduplicated by keeping the highest score.
    """
    keys = ["conv_id", "message_id"]
    content = struct(
        col("score").cast("double").alias("score"), "parent_id", "role", "text"
    )
    deduped = (
        messages.dropna(subset=keys).groupBy(*keys).agg(F.max(content).alias("content"))
    )
    nodes = materialize(deduped.select(*keys, "content.*"))
    paths = _build_ancestor_paths(nodes).withColumnRenamed("node", "message_id")

    # Decimal sums are order-independent, so equally scored branches tie exactly.
    score = col("score").try_cast("decimal(28,10)")
    branches = (
        paths.join(nodes, keys)
        .groupBy("conv_id", "leaf")
        .agg(
            avg(score).cast("double").alias("branch_score"),
            max_by("parent_id", "distance").alias("message_id"),
        )
    )
    rooted_branches = branches.join(nodes, keys, "left_anti").drop("message_id")
    rank_window = Window.partitionBy("conv_id").orderBy(desc("branch_score"), "leaf")
    ranked = rooted_branches.withColumn("branch", row_number().over(rank_window))
    top_branches = (
        ranked if n_branches is None else ranked.filter(col("branch") <= n_branches)
    )
    return paths.join(top_branches, ["conv_id", "leaf"]).join(nodes, keys)


def format_conversations(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Render each path from :func:`select_best_branches` as a ChatML string.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``leaf``, ``formatted`` and ``loss_spans``.
    Each span holds the 0-based ``start`` and the ``length`` of an assistant text in UTF-8 bytes.
    Roles and texts are escaped to prevent special token injection, and nulls become empty strings.
    """
    keys = ["conv_id", "leaf", "branch", "branch_score"]
    role = _escape(text_or_empty("role"), _ROLE_ESCAPES)
    turns = select_best_branches(messages, n_branches).select(
        *keys,
        (-col("distance")).alias("place"),
        col("role").eqNullSafe(LOSS_ROLE).alias("has_loss"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        _escape(text_or_empty(), _TEXT_ESCAPES).alias("body"),
    )
    rendered = concat("header", "body", lit(TURN_END))
    length = octet_length("body")
    end = F.sum(octet_length(rendered)).over(Window.partitionBy(*keys).orderBy("place"))
    span = struct((end - len(TURN_END) - length).alias("start"), length.alias("length"))
    turn = struct(
        "place", rendered.alias("text"), when(col("has_loss"), span).alias("span")
    )
    turns_by_branch = (
        turns.select(*keys, turn.alias("turn"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    return turns_by_branch.select(
        "conv_id",
        "branch",
        "branch_score",
        "leaf",
        array_join("turns.text", "").alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        n_chars = F.length(turn) - F.length(role) - 1 - len(TURN_END)
        text = substring(turn, F.length(role) + 2, n_chars)
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    segments = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""

    def extract_spans(content: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(content, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return _unescape(array_join(let(formatted.cast("binary"), extract_spans), ""))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums of formatted conversations to reconcile with the source.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline.
    ``loss_sha256`` hashes the text covered by the loss spans.
    """
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        loss_text(formatted, col("loss_spans")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
