"""Start streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doseline.scratch import passing_scratch
from doseline.session import limit_listing_parallelism

DEFAULT_POLL_SECONDS = 2.0


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    poll_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a batch may be replayed after a failure.

    The source is polled in the background until the returned query is stopped. If ``poll_seconds`` is None, the query
    processes all available data and the call blocks until it terminates. In both modes, restarting with the same
    ``checkpoint_dir`` resumes from the previous run. Scratch tables are removed at the end of each batch.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.foreachBatch(
        passing_scratch()(lambda batch_df, _: process_batch(batch_df))
    )
    if poll_seconds is not None:
        return writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    with limit_listing_parallelism(stream_df.sparkSession):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query
