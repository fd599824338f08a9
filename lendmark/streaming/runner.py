"""Run checkpointed streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendmark.sources.warehouse import Warehouse

SMALL_STATE_PARTITIONS = 4


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with few shuffle partitions, for streams with small state.

    Every batch commits a state file per shuffle partition, and a cluster has thousands of those.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    return session


def run_stream(
    stream: DataFrame,
    house: Warehouse,
    name: str,
    sink: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``sink``, which must be idempotent as a restart may replay one."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink)
    writer = writer.option("checkpointLocation", house.path(f"progress/{name}"))
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
