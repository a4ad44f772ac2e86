"""A Spark data source that records writes, for testing connector configuration without a search service.

::

    <folder>/<index>/<id>.parquet   the documents written by one task
    <folder>/<index>/<id>.json      the manifest (options and files) of one committed write

The ``folder`` option can be any local path or URI that pyarrow can write to. All other options are stored
verbatim, so do not pass credentials to this connector.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from docforge.shipping import ship_library
from docforge.storage import ControlFileStore

FORMAT = "search_recorder"


@dataclass
class _WrittenFile(WriterCommitMessage):
    name: str | None


@dataclass
class _RecordingWriter(DataSourceArrowWriter):
    options: dict[str, str]

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WrittenFile:
        if (first_batch := next(batches, None)) is None:
            return _WrittenFile(None)
        filename = f"{uuid.uuid4().hex}.parquet"
        with self._create(filename) as stream, pq.ParquetWriter(
            stream, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        return _WrittenFile(filename)

    def commit(self, messages: list[_WrittenFile]) -> None:
        """Write the manifest. It lists only files from successful attempts, so task retries add no duplicates."""
        manifest = {
            "options": self.options,
            "files": [message.name for message in messages if message.name],
        }
        with self._create(f"{uuid.uuid4().hex}.json") as stream:
            stream.write(json.dumps(manifest).encode())

    def _create(self, filename: str) -> pa.NativeFile:
        file_system, folder = FileSystem.from_uri(
            f"{self.options['folder']}/{self.options['path']}"
        )
        file_system.create_dir(folder)
        return file_system.open_output_stream(f"{folder}/{filename}")


class RecordingDataSource(DataSource):
    """Data source for the ``search_recorder`` format."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> _RecordingWriter:
        if overwrite:
            raise ValueError("the recorder only appends")
        return _RecordingWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register the data source with the Spark session."""
    ship_library(spark)
    spark.dataSource.register(RecordingDataSource)


def read_recorded_writes(
    spark: SparkSession, folder: str, index: str
) -> Iterator[tuple[dict[str, str], DataFrame]]:
    """Yield the options (with lowercase keys) and documents of each non-empty write to ``index``."""
    file_store = ControlFileStore(spark)
    root = f"{folder}/{index}"
    for filename in file_store.names(f"{root}/*.json"):
        manifest = json.loads(file_store.read_text(f"{root}/{filename}"))
        if manifest["files"]:
            yield manifest["options"], spark.read.parquet(
                *(f"{root}/{file}" for file in manifest["files"])
            )
