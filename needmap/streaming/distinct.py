"""Streaming deduplication into an archive table, backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from needmap.errors import MissingInputError
from needmap.session import (
    core_count,
    get_file_system,
    hadoop_path,
    settings_unless_set,
)
from needmap.sources.upserts import UpsertTable
from needmap.streaming import landing

# RocksDB keeps state on executor disks with bounded memory. Each batch checkpoints only its changelog to the workspace.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_deduplicated_append(
    stream: DataFrame, table: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates ``stream`` over its entire history and appends the new rows to ``table``.

    State is hash-partitioned on the whole row. The partition count is fixed on the first run to the session's shuffle
    partitions, or to its core count if that is unset. Each micro-batch is shuffled to the state partitions and looked
    up by key, so the history is never shuffled or scanned. If an executor is lost, its state partitions are restored
    from the checkpoint in the workspace.
    """
    workspace = table.workspace
    name = f"distinct/{table.name}"
    spark = workspace.spark
    checkpoint = landing.progress_folder(workspace, name)
    if table.log.n_appends and not get_file_system(spark, checkpoint).exists(
        hadoop_path(spark, checkpoint)
    ):
        raise MissingInputError(
            f"{table.name} has rows, but the state that remembers them is not in {checkpoint}"
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has_applied(tag):
            # A replayed batch must still be fully consumed, or the state store will not commit.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, tag)

    with settings_unless_set(
        spark, STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(core_count(spark))}
    ):
        return landing.start(
            workspace, name, stream.dropDuplicates(), write_batch, interval
        )
