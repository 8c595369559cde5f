"""Run streaming queries that write to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from popatlas.runtime import stage, temporary_scratch
from popatlas.sources.store import Store


def run_available_now(
    stream_df: DataFrame,
    store: Store,
    name: str,
    output_mode: str,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Process all available input, passing each micro-batch and its batch ID to ``handler``.

    The checkpoint is stored in the output directory, alongside the tables it belongs to. After a failure, Spark
    replays the last micro-batch with the same ID, so ``handler`` must be idempotent. Each micro-batch is
    materialized first, because reading it twice would run the query's stateful operators twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            handler(stage(batch_df, store.spark), batch_id)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
