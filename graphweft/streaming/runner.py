"""Start, stop and await the queries of a streaming job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from graphweft.plans.scratch import temporary_tables

DEFAULT_TRIGGER_SECONDS = 10
_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries, with callables that read the current snapshot of its output tables."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]
    side_output: Callable[[], DataFrame] | None = None

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If any query fails, stop them all."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries. A restarted job resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def start_query(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: str,
    interval: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every `interval` seconds and passes each micro-batch to `batch_handler`.

    With `interval=None`, the query processes all available data and then terminates (`availableNow`).
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval} seconds")
    return writer.foreachBatch(process_batch_with_cleanup).start()


def batch_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency token for a micro-batch, stable across replays and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"
