"""An incremental feed of changed documents, with a watermark marking where the next export starts."""

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docforge.errors import PublishError
from docforge.sinks.documents import Writer, read_documents
from docforge.storage import ControlFileStore


class DeltaFeed:
    """A log of numbered commit records under ``root``, each holding a watermark and the folder of its delta.

    Consumers follow the log. A record is committed only after its delta is fully written, so a failed export
    is never visible and the next export picks up its changes.
    """

    def __init__(self, spark: SparkSession, root: str, writer: Writer = Writer()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = writer
        self._files = ControlFileStore(spark)

    def start_at(self, watermark: str) -> None:
        """Set the initial watermark. Does nothing if the feed already has one."""
        if not self._records():
            self._add_record({"watermark": watermark})

    def watermark(self) -> str:
        """The stored watermark, as UTC text like ``2024-07-01T12:00:00Z``."""
        if not (records := self._records()):
            raise PublishError(f"the feed in {self.root} has no watermark yet")
        return json.loads(
            self._files.read_text(f"{self.root}/watermarks/{records[-1]}")
        )["watermark"]

    def export(self, documents: DataFrame, time_field: str) -> DataFrame:
        """Write a delta, advance the watermark to its maximum ``time_field``, and return the written documents."""
        folder = f"deltas/{uuid.uuid4().hex}"
        observation = Observation()
        self.writer.save(
            documents.observe(observation, F.max(time_field).alias("newest")),
            f"{self.root}/{folder}",
        )
        if max_timestamp := observation.get["newest"]:
            self._add_record(
                {"watermark": max(max_timestamp, self.watermark()), "delta": folder}
            )
        return read_documents(
            self.spark, [f"{self.root}/{folder}"], documents.schema, self.writer.format
        )

    def _records(self) -> list[str]:
        return self._files.names(f"{self.root}/watermarks/*.json")

    def _add_record(self, record: dict) -> None:
        self._files.create_text(
            f"{self.root}/watermarks/{len(self._records()):010d}.json",
            json.dumps(record),
        )
