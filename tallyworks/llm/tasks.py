"""Helpers that limit Python worker memory usage in text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "6m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets it. Results are unaffected.

    Spark's default allows 64 MB batches, and the executor and its Python worker each hold multiple
    copies. The setting must remain in place because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
