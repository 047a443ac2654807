"""Keep a history dimension current from a streaming change feed.

The dimension itself is the state. Each micro-batch is applied to the latest complete snapshot
and written as a new snapshot (see ``snapshots``); the streaming checkpoint records which
micro-batches are done, so a restarted query resumes after the last completed one. A micro-batch
replayed after a failure, or after the checkpoint was replaced, is applied again: changes that the
dimension already holds are ignored, so only new ones have an effect. No watermark is
used: a late change still belongs in history, and the apply functions place it by its date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.streaming.snapshots import SnapshotStore

INITIAL_BATCH = -1

Apply = Callable[[DataFrame, DataFrame], DataFrame]


def change_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet change files arriving in ``folder`` as a stream with a declared schema.

    ``file_glob`` names the feed's files in ``folder``; a feed stored as a folder of part files
    matches as well.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def start(
    changes: DataFrame,
    store: SnapshotStore,
    initial: DataFrame,
    apply: Apply,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining ``store`` from the ``changes`` stream.

    ``initial`` is the dimension before any change; it is stored once as batch -1. ``apply``
    maps (dimension, changes of one micro-batch) to the new dimension.
    """
    if store.latest() is None:
        store.commit(INITIAL_BATCH, initial)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.latest()
        base = store.read(last) if last is not None else initial
        number = batch_id if last is None else max(batch_id, last.batch_id + 1)
        store.commit(number, apply(base, batch))

    writer = changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
