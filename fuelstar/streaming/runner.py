"""Running a file stream to the end of what is available, restartably.

Streams use ``trigger(availableNow=True)``: every file present when the run
starts is processed, in as many micro-batches as the source options ask for,
and the query stops. Progress lives in the checkpoint folder, so the next run
starts after the last committed batch; a batch that was interrupted is replayed
with the same id, which the idempotent sinks absorb.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a file pattern) with a fixed schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(
    stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Process everything available through ``sink`` (called per micro-batch) and wait for the end."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
