"""Start checkpointed streaming queries and run them over the available input."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, path: str | None = None, format: str = "parquet",
          output_mode: str = "append", foreach_batch: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, partition_by: list[str] | None = None, processing_time: str | None = None,
          **options) -> StreamingQuery:
    """Start ``stream`` into a file sink at ``path`` (exactly once) or a ``foreach_batch`` function.

    Progress lives in ``checkpoint``; a restarted query resumes after the
    last committed micro-batch.  With ``available_now`` the query processes
    what is available, in as many micro-batches as the source limits allow,
    and stops; otherwise it runs until stopped, every ``processing_time``
    when given.
    """
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).options(**options)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(format).start(path)


def run(stream: DataFrame, checkpoint: str, path: str | None = None, **kwargs) -> StreamingQuery:
    """Run a stream over the available input and wait for it; errors are raised here."""
    q = start(stream, checkpoint, path, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def overwrite_each_batch(path: str, format: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A micro-batch function that replaces ``path`` with the batch (for complete-mode results)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(format).mode("overwrite").save(path)
    return write


def batch_partition(checkpoint: str) -> str:
    """Beginning of the partition names that the stream with this checkpoint writes."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-"


def append_each_batch(path: str, checkpoint: str, column: str, format: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A micro-batch function that adds the batch to a partitioned table as a partition of its own.

    A batch that runs again after a stop replaces its partition, so it adds nothing twice.  Other partitions, also those
    that batch jobs wrote, stay readable; Spark's file sink would hide them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(column, F.lit(f"{batch_partition(checkpoint)}{batch_id}")).write.format(format).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).save(path))
    return write
