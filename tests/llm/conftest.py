import pytest

from tallyworks.llm.corpus import SCHEMAS
from tallyworks.sources.tables import table_path


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty-corpus"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            table_path(folder, name)
        )
    return folder
