"""The end-to-end export pipeline: read, build documents, convert types, validate, and publish unless empty."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docforge.functions.numbers import OverflowPolicy
from docforge.operators.fields import conform_to_schema
from docforge.operators.frames import Frames
from docforge.operators.normalize import normalize_types
from docforge.plans.shapes import Shape
from docforge.sinks.documents import Writer
from docforge.sinks.mapping import mapping_schema
from docforge.sinks.snapshots import Target
from docforge.sources.connection import Connection
from docforge.sources.views import (
    Source,
    SqlStep,
    empty_views,
    open_views,
    run_sql_steps,
)
from docforge.storage import new_folder_path

log = logging.getLogger(__name__)

# File formats that round-trip nested documents and their nulls losslessly.
SNAPSHOT_FORMATS = ("json", "parquet", "orc")


@dataclass(frozen=True)
class ExportOutcome:
    """The result of a run. A skipped run is not an error: readers continue to see the existing documents."""

    status: Literal["published", "staged", "ready", "skipped"]
    run_id: str | None = None
    documents: int = 0
    rows_without_id: int = 0
    empty_views: Sequence[str] = ()


@dataclass(frozen=True)
class Export:
    """The environment-independent definition of one set of documents.

    Attributes:
        name: The name of the target.
        sources: The views to read.
        steps: SQL steps that derive further views from the sources.
        shape: How documents are built from the views.
        index: The index definition, whose mapping the documents must match.
        required_views: Views that must be non-empty for a run to publish.
        on_overflow: Whether an integer that overflows ``integer_bits`` fails the run or becomes null.
        write_nulls: Whether a search connector writes null fields. Stored documents always include them.
        spark_settings: Session settings applied for the duration of a deployed run.
    """

    name: str
    sources: Sequence[Source]
    shape: Shape
    index: Mapping[str, Any]
    writer: Writer = Writer()
    steps: Sequence[SqlStep] = ()
    required_views: Sequence[str] = ()
    on_overflow: OverflowPolicy = OverflowPolicy.ERROR
    integer_bits: int = 64
    write_nulls: bool = True
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.writer.format not in SNAPSHOT_FORMATS:
            raise ValueError(
                f"a target is stored as one of {SNAPSHOT_FORMATS}, not as {self.writer.format!r}"
            )
        defined_views = {definition.view for definition in (*self.sources, *self.steps)}
        if (
            undefined_views := {*self.shape.views(), *self.required_views}
            - defined_views
        ):
            raise ValueError(
                f"no source or step defines the views {sorted(undefined_views)}"
            )

    @property
    def schema(self) -> StructType:
        return mapping_schema(self.index)

    def target(self, spark: SparkSession, root: str | None = None) -> Target:
        """Return the export's target under ``root``, or a new one in the cluster's shared folder."""
        key_columns = [self.shape.id_field] if self.shape.id_field else []
        return Target(
            spark,
            root or new_folder_path(spark, self.name),
            self.writer,
            self.schema,
            key_columns,
        )

    @contextmanager
    def open(
        self, spark: SparkSession, connection: Connection
    ) -> Iterator[dict[str, DataFrame]]:
        """Yield the DataFrames of all sources and SQL steps, keyed by view name."""
        with open_views(spark, connection, self.sources) as frames:
            yield frames | run_sql_steps(spark, self.steps)

    def convert(self, df: DataFrame) -> DataFrame:
        """Convert columns to document types using this export's overflow policy."""
        return normalize_types(df, self.on_overflow, self.integer_bits)

    def documents(self, frames: Frames) -> DataFrame:
        """Build the final documents and validate them against the mapping."""
        return self.finish(self.shape.build(frames))

    def finish(self, df: DataFrame) -> DataFrame:
        """Convert the shape's output to document types and validate it against the mapping."""
        return conform_to_schema(self.convert(df), self.schema)

    def guard(self, frames: Frames) -> ExportOutcome:
        """Check whether ``frames`` are ``ready`` to publish or the run should be ``skipped``. Nothing is written."""
        if empty_view_names := empty_views(
            {view: frames[view] for view in self.required_views}
        ):
            log.warning(
                "%s is not published: no rows in %s",
                self.name,
                ", ".join(empty_view_names),
            )
            return ExportOutcome("skipped", empty_views=tuple(empty_view_names))
        has_documents, rows_without_id = self.shape.forecast(frames)
        if rows_without_id:
            log.warning(
                "%s drops %d rows that have no %s",
                self.name,
                rows_without_id,
                self.shape.id_field,
            )
        if not has_documents:
            log.warning("%s is not published: there are no documents", self.name)
            return ExportOutcome("skipped", rows_without_id=rows_without_id)
        return ExportOutcome("ready", rows_without_id=rows_without_id)

    def stage(
        self, frames: Frames, target: Target, run_id: str | None = None
    ) -> ExportOutcome:
        """Write the documents without making them visible to readers. A skipped run writes nothing."""
        documents = self.documents(frames)
        outcome = self.guard(frames)
        if outcome.status == "skipped":
            return outcome
        return replace(outcome, status="staged", run_id=target.stage(documents, run_id))

    def publish(
        self, frames: Frames, target: Target, run_id: str | None = None
    ) -> ExportOutcome:
        """Replace the target's documents with those built from ``frames``."""
        outcome = self.stage(frames, target, run_id)
        if outcome.status == "skipped":
            return outcome
        document_count = target.promote(outcome.run_id).documents.layers[0].rows
        log.info(
            "%s published %d documents to %s", self.name, document_count, target.root
        )
        return replace(outcome, status="published", documents=document_count)

    def load_if_new(
        self, frames: Frames, target: Target, run_id: str | None = None
    ) -> None:
        """Run a new target's initial load, even if empty, as the baseline for updates. Existing targets are unchanged."""
        if target.is_new():
            target.publish(self.documents(frames), run_id, allow_empty=True)

    def run(
        self, connection: Connection, target: Target, run_id: str | None = None
    ) -> ExportOutcome:
        """Read the sources and publish."""
        with self.open(target.spark, connection) as frames:
            return self.publish(frames, target, run_id)
