"""Start streaming queries with checkpointing so they can resume after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsieve.session import STATE_DEFAULTS, apply_defaults
from flowsieve.sources.storage import temporary_tables

# Default processing-time trigger interval.
DEFAULT_INTERVAL = "15 seconds"

# Pass as the interval to process all available input and then stop (`availableNow` trigger).
UNTIL_CAUGHT_UP = None


def run_checkpointed(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `sink`, checkpointing offsets and state in `<output_dir>/progress`.

    On restart, only the uncommitted batch is replayed, with the same ID and rows. A sink that
    writes each batch ID only once therefore gets exactly-once semantics.
    Intermediate tables materialized by the sink are deleted after each batch. State is stored in
    RocksDB unless the session configures another state store.
    """
    apply_defaults(stream_df.sparkSession, STATE_DEFAULTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            sink(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
