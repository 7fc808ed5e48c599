"""Exactly-once streaming sink that commits micro-batches to a ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmill.sources.ledger import Commit, Ledger
from cellmill.workspace import with_default_setting

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_ledger_sink(
    stream: DataFrame,
    ledger: Ledger,
    write_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of new or updated rows as one commit.

    The query triggers every ``interval``, such as '1 minute'. Without one, it processes all available data and
    stops. The checkpoint is stored alongside the commits, so restarting on the same ledger resumes the query.
    There is no watermark, so state is never evicted; it uses RocksDB unless the session configures another store.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if ledger.find(label) is None:
            ledger.commit(label, lambda commit: write_batch(commit, batch))
        else:
            # A committed batch that is replayed after a restart must still run, or its state would not advance.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{ledger.path}/_stream"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with with_default_setting(
        stream.sparkSession, STATE_STORE_SETTING, ROCKSDB_STATE_STORE
    ):
        return writer.trigger(**trigger).foreachBatch(commit_batch).start()
