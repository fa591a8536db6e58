"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.scratch import scratch_scope


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, resuming from ``checkpoint_location``.

    With an ``interval`` such as '5 minutes', the query runs until stopped; otherwise it processes the
    available data and terminates. Offsets are committed only after a batch succeeds, so a failed
    batch is replayed with the same rows and batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_location
    )
    return (
        writer.trigger(**trigger).foreachBatch(scratch_scope()(process_batch)).start()
    )


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its exception."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def format_batch_label(batch_id: int) -> str:
    """Return the partition label for a micro-batch, zero-padded so that labels sort in batch order."""
    return f"{batch_id:08d}"
