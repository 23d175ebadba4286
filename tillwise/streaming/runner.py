"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.sources import files
from tillwise.sources.store import PendingSnapshot, TableStore, create_empty_dataframe

log = logging.getLogger(__name__)

BatchStep = Callable[[DataFrame, PendingSnapshot], object]
BatchListener = Callable[[int], None]


def drain(
    stream: DataFrame,
    store: TableStore,
    flow_name: str,
    process_batch: BatchStep,
    on_published: BatchListener | None = None,
    mode: str = "append",
) -> None:
    """Apply ``process_batch`` to every available micro-batch that the flow has not processed, then stop.

    The batch ID is committed atomically with the table changes. If a run fails after the commit but
    before Spark checkpoints the batch, the restart detects the replayed batch and skips it.
    ``on_published`` is called with each batch ID once the batch is visible to readers.
    """
    checkpoint_path = f"{store.root}/progress/{flow_name}"
    last_batch_key = f"last_batch.{flow_name}"
    last_committed_id = store.snapshot().notes.get(last_batch_key, -1)
    if last_committed_id >= 0 and not files.exists(store.spark, checkpoint_path):
        raise RuntimeError(
            f"the progress of flow {flow_name} is gone from {checkpoint_path}; start a new flow"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_committed_id:
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            log.info(
                "flow %s: batch %d was published before the restart",
                flow_name,
                batch_id,
            )
            return
        with store.update() as draft:
            process_batch(batch, draft)
            draft.notes[last_batch_key] = batch_id
        log.info("flow %s: published batch %d", flow_name, batch_id)
        if on_published:
            on_published(batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.snapshot().tables:
        # Spark runs no batch before the first load, so create empty tables for readers to query.
        with store.update() as draft:
            process_batch(create_empty_dataframe(store.spark, stream.schema), draft)
