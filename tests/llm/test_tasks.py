"""Tests for the size of the Arrow batches passed to text operators."""

import pyarrow as pa

from tallyworks.llm.tasks import BATCH_SETTING, map_batches
from tests.support import settings


def batch_sizes(spark) -> list[int]:
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    return [
        row.rows for row in map_batches(texts, count_batch_rows, "rows long").collect()
    ]


def test_long_texts_are_processed_in_small_batches(spark):
    sizes = batch_sizes(spark)
    assert sum(sizes) == 200 and max(sizes) < 70


def test_respects_session_batch_size_setting(spark):
    with settings(spark, {BATCH_SETTING: "32m"}):
        assert batch_sizes(spark) == [200]
