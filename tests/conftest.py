import os
from pathlib import Path

import pytest

from docforge.session import build_session, session_settings
from docforge.sources.schemas import TAG_COLUMN
from tests.awkward import write_edge_case_tables, write_empty_tables, write_table

# Non-default values for the settings that results must not depend on.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    """Yield a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "docforge tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(tables_dir) -> str:
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(tables_dir) -> str:
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), like=tiny_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), like=tiny_dir)


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Yield each dataset directory, applying non-default session settings for the edge-case dataset."""
    with session_settings(
        spark, NON_DEFAULT_SESSION_SETTINGS if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def root(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def many_courses_dir(tmp_path_factory, tiny_dir) -> str:
    """Write 3,000 courses with four tags each, none of them frequent tags. All other tables are empty."""
    output_dir = tmp_path_factory.mktemp("many-courses")
    courses = [{"training_object_id": f"c{i}"} for i in range(3000)]
    tags = [
        {**course, TAG_COLUMN: f"Skill > {i}"} for course in courses for i in range(4)
    ]
    write_empty_tables(output_dir, like=tiny_dir)
    write_table(output_dir, "courses", courses, tiny_dir)
    write_table(output_dir, "course_tags", tags, tiny_dir)
    return str(output_dir)
