import pytest

from docforge.session import session_settings
from tests.support import run_sql


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    return [
        tuple(row.values())
        for row in run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pylist()
    ]
