"""Small synthetic corpora and helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for tokenization and letter classification.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é",
    "a b\x1cc \U0001f600",
    "12 34 !",
]


def make_df(spark, rows, schema, clashing=()):
    """Create a multi-partition DataFrame with a dummy column for each name in ``clashing``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {name: lit("extra") for name in clashing}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_sample_table(data_dir, name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(text):
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    """Split the text into words, lowercasing ASCII letters only."""
    return words((text or "").encode().lower().decode())


def generate_text(seed, n_words, vocab_size=5000):
    """Generate a list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def is_jvm_only_plan(df):
    """Return whether the physical plan runs entirely in the JVM, with no Python operators."""
    return not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().sparkPlan().toString()
    )
