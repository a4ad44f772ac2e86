"""Streaming sources backed by folders of Parquet files."""

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from docforge.errors import SourceError
from docforge.operators.batching import BatchLimits
from docforge.sinks.documents import Writer
from docforge.sources.connection import Connection
from docforge.sources.schemas import SCHEMAS
from docforge.sources.views import naming_failures
from docforge.storage import ControlFileStore

MAX_FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving files from ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, work_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream, splitting the rows added since the last call into about ``num_batches`` batches.

    Each call ingests all of the table's files that have not been ingested yet::

        <work_dir>/replay/<table>/taken/000001/   their rows, split into part files, and a manifest of the source files

    Ingested files must not change. After a table is rewritten, old rows cannot be distinguished from new
    ones, so the call fails to avoid losing or duplicating data.
    """
    store = ControlFileStore(spark)
    root = f"{work_dir}/replay/{table}"
    path = Connection(location=data_dir).address(table)
    manifests = [
        json.loads(store.read_text(f"{root}/taken/{name}/_files"))
        for name in store.names(f"{root}/taken/*")
    ]
    ingested_files = {
        name: version
        for manifest in manifests
        for name, version in manifest["files"].items()
    }
    with naming_failures(table):
        current_files = _file_versions(spark, path)
    if changed_files := sorted(
        name
        for name, version in ingested_files.items()
        if current_files.get(name) != version
    ):
        raise SourceError(
            table,
            f"{path}{changed_files[0]} was replaced or removed after it was streamed; use a new target",
        )

    new_files = {
        name: version
        for name, version in current_files.items()
        if name not in ingested_files
    }
    if new_files or not manifests:
        staging_dir = f"{root}/unfinished/{uuid.uuid4().hex}"
        with naming_failures(table):
            new_rows_df = spark.read.schema(SCHEMAS[table]).parquet(
                *(path + name for name in new_files)
            )
            file_limits = BatchLimits(
                documents=math.ceil(new_rows_df.count() / num_batches) or None
            )
            Writer("parquet", limits=file_limits).compressed().save(
                new_rows_df, staging_dir
            )
        manifests.append(
            {"files": new_files, "pieces": len(store.names(f"{staging_dir}/part-*"))}
        )
        store.create_text(f"{staging_dir}/_files", json.dumps(manifests[-1]))
        store.rename(staging_dir, f"{root}/taken/{len(manifests):06d}")
    files_per_batch = min(
        math.ceil(manifests[-1]["pieces"] / num_batches) or 1, MAX_FILES_PER_BATCH
    )
    return read_file_stream(spark, f"{root}/taken/*", table, files_per_batch)


def replay_tables(
    spark: SparkSession, data_dir: str, work_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Replay several tables as streams, keyed by table name."""
    return {table: replay_table(spark, data_dir, table, work_dir) for table in tables}


def _file_versions(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return each data file's size and modification time, keyed by path relative to the table. No file is opened."""
    file_system, hadoop_path = ControlFileStore(spark).locate(path)
    prefix = file_system.makeQualified(hadoop_path).toString()
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    versions = files_df.selectExpr(
        "path", "array(length, unix_millis(modificationTime))"
    ).collect()
    return {name.removeprefix(prefix): version for name, version in versions}
