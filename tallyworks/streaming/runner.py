"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyworks.session import defaults
from tallyworks.sources.store import Change, Store, Table, append
from tallyworks.workspace import cached

# State grows with key cardinality, so store it off-heap and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    store: Store,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    trigger_interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Commit the result of ``build_changes`` for each micro-batch of new or updated rows.

    Returns once all available input is processed, or keeps polling if given a ``trigger_interval``
    such as ``'5 minutes'``. Runs resume from Spark's checkpoint inside the store, and each commit
    records its batch id, so a batch replayed after a restart is not applied twice.

    If ``prepare`` is given, it transforms each batch first, and the result is cached for changes
    that read it more than once.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            # Stateful operators save their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        elif prepare is None:
            store.commit(*build_changes(batch), batch=batch_id)
        else:
            with cached(prepare(batch)) as prepared:
                store.commit(*build_changes(prepared), batch=batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.path}/_stream")
        .trigger(**trigger)
    )
    with defaults(store.spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.names():
        empty_df = store.spark.createDataFrame([], stream.schema).limit(0)
        store.commit(*build_changes(prepare(empty_df) if prepare else empty_df))


def upsert_stream(
    aggregates: DataFrame,
    output: str,
    table: Table,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a keyed table, and return the table."""
    store = Store(aggregates.sparkSession, output)
    run_stream(
        aggregates, store, lambda batch: [append(table, batch)], trigger_interval
    )
    return store.read(table)
