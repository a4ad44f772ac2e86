"""Execution of a configured export in one of its environments."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docforge.errors import ConfigError, PublishError
from docforge.operators.batching import BatchLimits
from docforge.operators.fields import conform_to_schema
from docforge.plans.config import Config, Environment
from docforge.plans.export import Export, ExportOutcome
from docforge.session import session_settings
from docforge.sinks.bulk import (
    REQUEST_LIMITS,
    build_index_entries,
    pack_requests,
    summarize_requests,
)
from docforge.sinks.layers import Layer
from docforge.sinks.loads import store_full_load
from docforge.sinks.mapping import with_nested_objects_limit
from docforge.sinks.search import (
    IndexSwitch,
    build_index,
    new_index_name,
    send_requests,
    serve_version,
)
from docforge.sinks.snapshots import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """An export bound to an environment and its target in that environment."""

    export: Export
    environment: Environment
    target: Target

    @classmethod
    def from_config(
        cls,
        spark: SparkSession,
        job: str,
        location: str,
        env_name: str,
        variables: Mapping[str, str] | None = None,
    ) -> "Deployment":
        """Load and validate the configuration for a run without writing anything."""
        config = Config(location, spark)
        export = config.export(job)
        environment = config.environment(env_name, variables)
        writer = replace(
            export.writer,
            options={**export.writer.options, **environment.writer_options},
        )
        export = replace(export, writer=writer)
        return cls(
            export,
            environment,
            export.target(spark, f"{environment.target_location}/{export.name}"),
        )

    def publish(self, run_id: str | None = None) -> ExportOutcome:
        """Read the sources and publish to the target."""
        with session_settings(self.target.spark, self.export.spark_settings):
            return self.export.run(self.environment.source, self.target, run_id)

    def run(self, run_id: str | None = None) -> ExportOutcome:
        """Publish to the target, then load the documents into the search service if one is configured."""
        outcome = self.publish(run_id)
        if outcome.status == "published":
            self.load_search_service()
        return outcome

    def resume(self) -> None:
        """Complete a run that was interrupted between staging and promotion."""
        if self.target.resume():
            self.load_search_service()

    def rollback(self) -> None:
        """Roll back the target, and then the search service, to the previous snapshot."""
        self.target.rollback()
        self.load_search_service()

    def append_through_connector(self) -> ExportOutcome:
        """Append the documents directly to the index using the environment's search connector."""
        if self.environment.search_connector is None:
            raise ConfigError(
                f"environment {self.environment.name!r} names no search_connector"
            )
        spark, export = self.target.spark, self.export
        with session_settings(spark, export.spark_settings), export.open(
            spark, self.environment.source
        ) as frames:
            documents = export.documents(frames)
            outcome = export.guard(frames)
            observation = Observation()
            if outcome.status == "skipped":
                return outcome
            self._append(
                documents.observe(observation, F.count("*").alias("documents")),
                export.name,
            )
        return replace(
            outcome, status="published", documents=observation.get["documents"]
        )

    def load_search_service(
        self, on_sent: Callable[[DataFrame], object] = lambda _: None
    ) -> IndexSwitch | None:
        """Serve the target's current documents from the search service, if one is configured.

        ``on_sent`` is called with the bulk request receipts, if any requests were needed.
        """
        if (service := self.environment.search) is None:
            return None
        layer, documents = self._current_documents()

        def populate_index(index: str) -> None:
            if self.environment.search_connector:
                self._append(documents, index)
            else:
                on_sent(send_requests(self._requests(documents), service, index))

        def create_index(index: str) -> None:
            build_index(
                service,
                with_nested_objects_limit(documents, self.export.index),
                populate_index,
                layer.rows,
                index,
            )

        switch = serve_version(service, self.export.name, layer.folder, create_index)
        log.info(
            "%s is served from %s; no longer needed: %s",
            self.export.name,
            switch.live,
            switch.retired,
        )
        return switch

    def store_search_load(self, folder: str) -> DataFrame:
        """Store a full load of the target's current documents for ``send_full_load``, and return its receipts."""
        layer, documents = self._current_documents()
        alias = self.export.name
        definition = with_nested_objects_limit(documents, self.export.index)
        index = new_index_name(alias, layer.folder)
        return summarize_requests(
            store_full_load(
                folder, alias, index, definition, self._requests(documents), layer.rows
            )
        )

    def _current_documents(self) -> tuple[Layer, DataFrame]:
        """Compact the target and return its single layer and documents.

        A single layer is read without a shuffle, so a retried task assigns the same document ids.
        """
        if (snapshot := self.target.compact()) is None:
            raise PublishError(f"nothing is published in {self.target.root}")
        (layer,) = snapshot.documents.layers
        return layer, conform_to_schema(snapshot.documents.read(), self.export.schema)

    def _requests(self, documents: DataFrame) -> DataFrame:
        """Batch documents into bulk requests using the target's limits, falling back to ``REQUEST_LIMITS``."""
        configured = self.export.writer.limits
        limits = BatchLimits(
            configured.documents or REQUEST_LIMITS.documents,
            configured.bytes or REQUEST_LIMITS.bytes,
        )
        return pack_requests(
            build_index_entries(documents, self.export.shape.id_field), limits
        )

    def _append(self, documents: DataFrame, index: str) -> None:
        export = self.export
        connector = self.environment.search_connector
        connector.append(
            documents,
            index,
            export.shape.id_field,
            export.writer.limits,
            export.write_nulls,
        )
