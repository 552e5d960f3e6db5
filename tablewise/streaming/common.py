"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewise.sources.sinks import complete_folders


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; if one fails, stop the others and
    raise its failure.  A stopped query resumes from its checkpoint next time."""
    try:
        for query in queries:
            query.awaitTermination()
            error = query.exception()
            if error is not None:
                raise RuntimeError(f"streaming query {query.name} failed: {error}")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def append_files(
    stream: DataFrame, path: str, checkpoint: str, name: str
) -> StreamingQuery:
    """Append a stream to a Parquet folder through Spark's file sink.

    The sink commits each micro-batch's files in a log inside ``path``; readers of
    the folder see only committed files, so a batch replayed after a failure is
    never visible twice.
    """
    return (
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )


# State store providers that a stateful stream can be started with.
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "memory": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def publish_totals(
    totals: DataFrame, path: str, checkpoint: str, name: str, state_store: str | None = None
) -> StreamingQuery:
    """Keep running aggregates in the checkpointed state store and write all of them, after
    every micro-batch, to a new folder ``<path>/batch-<id>-<attempt>``.

    A batch repeated after a failure writes the same totals to another folder; a failed
    attempt's folder is never complete, so readers ignore it.
    """
    spark = totals.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(folder)

    writer = (
        totals.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    if state_store is None:
        return writer.start()
    before = spark.conf.get(_PROVIDER_CONF)
    spark.conf.set(_PROVIDER_CONF, STATE_STORES[state_store])
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER_CONF, before)


def current_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The totals after the latest complete batch; no rows before the first one."""
    batches = complete_folders(spark, f"{path}/batch-*")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{batches[-1]}")
