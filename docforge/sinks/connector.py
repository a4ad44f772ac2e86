"""Write documents through a search service's native Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from docforge.operators.batching import BatchLimits


@dataclass(frozen=True)
class SearchConnector:
    """Connector configuration shared by all jobs in an environment, plus the option names for per-job settings.

    Option names default to those of the OpenSearch connector.

    Attributes:
        format: The connector's data source format.
        options: Options shared by all jobs, such as the service address. Must not include per-job settings.
        id_option: Name of the option that sets the document id field.
        max_documents_option: Name of the option that limits documents per batch.
        max_bytes_option: Name of the option that limits bytes per batch.
        nulls_option: Name of the option that controls whether null fields are written.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_option: str = "opensearch.mapping.id"
    max_documents_option: str = "opensearch.batch.size.entries"
    max_bytes_option: str = "opensearch.batch.size.bytes"
    nulls_option: str = "opensearch.spark.dataframe.write.null"

    def __post_init__(self):
        per_job_keys = (
            self.id_option,
            self.max_documents_option,
            self.max_bytes_option,
            self.nulls_option,
            "path",
        )
        if conflicts := {name.lower() for name in self.options} & {
            name.lower() for name in per_job_keys
        }:
            raise ValueError(
                f"the options {sorted(conflicts)} belong to a job, not to the connector"
            )

    def append(
        self,
        documents: DataFrame,
        index: str,
        id_field: str | None,
        limits: BatchLimits,
        write_nulls: bool,
    ) -> None:
        """Append documents to ``index``. An id field or limit set to ``None`` is omitted from the options."""
        settings = {
            self.id_option: id_field,
            self.max_documents_option: limits.documents,
            self.max_bytes_option: limits.bytes,
            self.nulls_option: write_nulls,
        }
        job_options = {
            name: value for name, value in settings.items() if value is not None
        }
        documents.write.format(self.format).options(**self.options, **job_options).mode(
            "append"
        ).save(index)
