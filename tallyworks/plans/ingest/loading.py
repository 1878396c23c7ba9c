"""Incremental, exactly-once loading of feed files into typed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.archive import parse_events
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import (
    TextFeed,
    get_malformed_lines,
    open_feed,
    require_well_formed,
    get_well_formed_rows,
    drop_well_formed_text,
)
from tallyworks.sources.store import QUARANTINE, Change, Store, Table, append, replace
from tallyworks.workspace import cached

PURCHASES = Table("purchases", partition="txn_date")
PRODUCTS = Table("products")
EVENTS = Table("events", partition="event_day", derived_from="date(created_at)")
LOADED_FILES = Table("loaded_files")
NEXT_LINE_ID = Table("next_line_id")

FILES_PER_COMMIT = 1000


def load_new_files(
    store: Store,
    feed_path: str,
    parse: Callable[[DataFrame], DataFrame],
    build_change: Callable[[DataFrame], Change],
    strict: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> None:
    """Apply ``build_change`` to the well-formed rows of files not yet loaded into ``store``.

    The change, quarantined lines, file paths and next line id are committed atomically, so an
    interrupted run never leaves a file partially loaded. Line ids increase across the commits of a
    run, so ``files_per_commit`` does not affect the result. With ``strict``, a malformed line
    raises ``MalformedLineError`` before its batch is committed.
    """
    feed = open_feed(store.spark, feed_path)
    for paths in _batch_new_files(store, feed.files(), files_per_commit):
        loaded_files = store.spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )
        first_id = get_next_line_id(store)
        with cached(
            drop_well_formed_text(parse(feed.lines_in_order(paths, first_id)))
        ) as parsed:
            if strict:
                require_well_formed(parsed)
            store.commit(
                build_change(get_well_formed_rows(parsed)),
                append(QUARANTINE, get_malformed_lines(parsed)),
                append(LOADED_FILES, loaded_files.coalesce(1)),
                *(
                    [advance_next_line_id(parsed, first_id)]
                    if isinstance(feed, TextFeed)
                    else []
                ),
            )


def get_next_line_id(store: Store) -> int:
    """Return the next unused id in ``store`` for lines read from text files."""
    return store.read(NEXT_LINE_ID).first()[0] if store.has(NEXT_LINE_ID) else 1


def advance_next_line_id(lines: DataFrame, first_id: int) -> Change:
    """Return a change that advances the id counter past ``lines``, numbered from ``first_id``."""
    return replace(NEXT_LINE_ID, lines.agg((F.count("*") + first_id).alias("line_id")))


def _batch_new_files(
    store: Store, files: DataFrame, batch_size: int
) -> Iterator[list[str]]:
    """Yield batches of unprocessed file paths in load order.

    Files with overlapping line id ranges stay in the same batch. A new store gets one batch even
    if there are no files, so that its tables are created.
    """
    is_initialized = store.has(LOADED_FILES)
    if is_initialized:
        files = files.join(store.read(LOADED_FILES), "file_path", "left_anti")
    batch, batch_end = [], None
    for file in files.orderBy("turn").toLocalIterator():
        if len(batch) >= batch_size and file.turn > batch_end:
            yield batch
            batch = []
        batch_end = max(batch_end, file.last_turn) if batch else file.last_turn
        batch.append(file.file_path)
    if batch or not is_initialized:
        yield batch


def ingest_purchases(
    spark: SparkSession, feed_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load new purchase files into the ``purchases`` table, partitioned by day, and return it."""
    return _ingest(
        Store(spark, output), feed_path, PURCHASE_LINES.parse, PURCHASES, strict
    )


def ingest_products(
    spark: SparkSession, feed_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load new catalog files into the ``products`` table and return it."""
    return _ingest(
        Store(spark, output), feed_path, PRODUCT_LINES.parse, PRODUCTS, strict
    )


def ingest_events(
    spark: SparkSession, feed_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load new hourly files into the nested ``events`` table, partitioned by day, and return it."""
    return _ingest(Store(spark, output), feed_path, parse_events, EVENTS, strict)


def _ingest(
    store: Store, feed_path: str, parse: Callable, table: Table, strict: bool
) -> DataFrame:
    load_new_files(store, feed_path, parse, lambda df: append(table, df), strict)
    return store.read(table)
