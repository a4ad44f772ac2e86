"""Helpers for building test DataFrames and comparing results."""

import datetime
import gzip
import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def comparable(value):
    """Convert containers to hashable nested tuples and normalize NaNs so that they compare equal."""
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows, keeping duplicates and ignoring order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {str(unexpected)[:1500]}\nmissing {str(missing)[:1500]}"


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema string contains ``column``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "Exchange"
            and column in node.schema().catalogString().lower()
        ):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return row_count


def with_read_counter(df: DataFrame, row_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds its row count to ``row_counter``."""

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def with_failing_column(df: DataFrame, column: str, when: str = "true") -> DataFrame:
    """Make ``column`` raise an error during task execution for rows matching ``when``."""
    return df.withColumn(
        column, F.expr(f"if({when}, raise_error('made to fail'), {column})")
    )


def read_stored_files(directory: str) -> dict[Path, bytes]:
    """Recursively read all files under ``directory``, skipping checksums and success markers."""
    paths = sorted(Path(directory).rglob("*"))
    return {
        path: path.read_bytes()
        for path in paths
        if path.is_file() and path.name[0] not in "._"
    }


def read_stored_documents(directory: str) -> list[list[dict]]:
    """Return the parsed JSON lines of each non-empty part file under ``directory``."""
    files = {
        path: content
        for path, content in read_stored_files(directory).items()
        if path.name.startswith("part-")
    }
    contents = [
        gzip.decompress(content) if path.suffix == ".gz" else content
        for path, content in files.items()
    ]
    return [
        [json.loads(line) for line in content.splitlines()]
        for content in contents
        if content
    ]
