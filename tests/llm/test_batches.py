"""Tests that Arrow batch sizes stay bounded regardless of text length."""

import pyarrow as pa

from lendmark.llm.batches import slice_batches
from lendmark.llm.steps import materialize


def test_long_texts_use_bounded_batches_without_row_loss(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    sizes = materialize(
        texts_df.mapInArrow(measure_batches, "n_rows long, n_bytes long")
    ).collect()
    assert sum(size.n_rows for size in sizes) == 300
    assert max(size.n_bytes for size in sizes) < 5 * 2**20


def test_slice_batches_keeps_rows_intact_and_uses_system_memory_pool():
    batch = pa.record_batch({"text": ["x" * 100, None, "", "y" * 30, "z"]})
    slices = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch], "text", 20, row_bytes=1)
    ]
    assert slices == [["x" * 100], [None, "", "y" * 30], ["z"]]
    assert pa.default_memory_pool().backend_name == "system"
