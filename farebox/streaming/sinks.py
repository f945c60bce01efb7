"""Running streaming queries to completion and reading their results.

Aggregating streams run in update mode: each micro-batch emits only the keys
whose totals changed, with their new totals, and appends them tagged with the
batch id.  The current value of a key is the one from its latest batch.  A
replayed batch after a failure appends the very same rows again, which cannot
change "the value from the latest batch", so the table is exactly-once for
readers without any file ever being rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


AVAILABLE_NOW = {"availableNow": True}


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table with Spark's exactly-once
    file sink.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default
    processes everything available now and stops, and
    ``{"processingTime": "1 minute"}`` keeps the query running.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(path)


def append_updates(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each batch's
    changed rows with a ``batch_id`` column to the table at ``path``.

    ``after_batch`` runs after the append, with the batch's tagged rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if after_batch is not None:
            tagged.persist()  # computed for the append, and read again afterwards
        writer = tagged.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if after_batch is not None:
            after_batch(tagged, batch_id)
            tagged.unpersist()

    return (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def latest_values(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the highest ``batch_id``."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table a stream wrote; a stream that saw no rows wrote nothing,
    which reads as an empty table of ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: StructType
) -> DataFrame:
    """Read an update table and resolve each key to its current value."""
    return latest_values(read_table(spark, path, schema), keys, values)
