"""Starting and finishing streaming queries.

Every query has its own checkpoint folder, so a restart resumes from the last
committed micro-batch.  Sinks are either exactly-once file sinks or
``foreachBatch`` writers keyed by batch id (see :mod:`clickmart.sources.sinks`),
so a replayed batch leaves the outputs unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: str | None = AVAILABLE_NOW, output_mode: str = "append",
                        name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on each micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.foreachBatch(handler), trigger).start()


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = AVAILABLE_NOW,
                    partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files; the sink's log makes each batch land once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(path)


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``available_now`` and surface any failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
