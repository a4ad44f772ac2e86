"""Exactly-once table updates from at-least-once streams.

Every ``interval`` argument is a trigger interval such as ``"1 minute"``. If it is omitted, the job processes
all available data and stops, and the next run resumes from the checkpoint.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docforge.session import (
    ROCKSDB_STATE_SETTINGS,
    session_settings,
    filter_unset_settings,
)
from docforge.sinks.snapshots import Target
from docforge.storage import ControlFileStore, is_local

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def deduplicate_changes(changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``change_id`` within the ``scope`` columns. State never expires, so late data is not dropped."""
    return deduplicate_within_chunks(changes, [*scope, "change_id"]).dropDuplicates(
        [*scope, "change_id", "changed_at"]
    )


def deduplicate_within_chunks(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch (thousands of rows), without a shuffle or any state.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a heavily duplicated change would overload one task.
    """

    # Nested so that it is pickled by value and does not require this package on the executors.
    def deduplicate_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key).append_column("_row", np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``root``.

    State is stored in RocksDB unless the session configures a state store, and its partition count is permanently
    fixed at the number of shuffle partitions. If a local session has not set that number, it defaults to one per
    core, since Spark's default of 200 is never coalesced for stateful operators.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    local_settings = (
        {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    with session_settings(
        spark, filter_unset_settings(spark, ROCKSDB_STATE_SETTINGS | local_settings)
    ):
        return (
            writer.option("checkpointLocation", f"{root}/progress")
            .trigger(**trigger)
            .start()
        )


def apply_batches(
    stream: DataFrame,
    target: Target,
    batch_fn: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, run_id)`` for each micro-batch.

    When Spark replays the last batch after a restart, it gets the same run id, so a target that has already
    committed it skips it. Batch ids reset with a new checkpoint, so the run id also includes the query id.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = target.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_fn(batch_df, f"{query_id}-batch-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream.sparkSession, writer, target.root, interval)


def is_batch_run(target: Target, run_id: str) -> bool:
    """Return whether ``run_id`` identifies a micro-batch of the query checkpointed in the target."""
    store = ControlFileStore(target.spark)
    metadata_path = f"{target.root}/progress/metadata"
    return store.exists(metadata_path) and run_id.startswith(
        f"{json.loads(store.read_text(metadata_path))['id']}-batch-"
    )


def upsert_batches(
    aggregated_df: DataFrame,
    target: Target,
    key: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the target in sync with a running aggregate by upserting only the rows changed in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        if target.has_written(run_id):
            # Spark commits aggregation state only if the batch is evaluated, so run it even though it is already written.
            batch_df.write.format("noop").mode("append").save()
        target.upsert(batch_df, key, run_id)

    return apply_batches(aggregated_df, target, upsert_batch, interval)
