"""Jobs that run the catalog and role exports from configuration, as a scheduler would."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.functions.serialize import null_fields
from docforge.operators.frames import empty_frame, union_with_label, union_all
from docforge.plans.config import BUNDLED_EXPORTS
from docforge.plans.runner import Deployment
from docforge.sinks import recorder
from docforge.sinks.connector import SearchConnector
from docforge.storage import new_folder_path

INDEXES = ("catalog", "roles")

LOAD_REPORT = "alias STRING, writer INT, batch BIGINT, documents BIGINT, bytes BIGINT, status STRING"
CONNECTOR_REPORT = """
    target STRING, source_id STRING, title STRING, tag_count BIGINT, document_id STRING,
    max_batch_documents INT, max_batch_bytes BIGINT, fields INT"""
# Per-index select expressions for the connector report, in the same order as INDEXES.
SUMMARIES = (
    (
        "trainingObjectId AS source_id",
        "trainingTitle AS title",
        "coalesce(array_size(trainingTaxonomies), 0) AS tag_count",
    ),
    ("string(jobRolePathId) AS source_id", "jobRolePathName AS title"),
)


def run_exports_from_config(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    config: str = BUNDLED_EXPORTS,
    environment: str = "QA",
) -> DataFrame:
    """Run the configured catalog and role exports in one environment, and return a summary row per target."""
    reports = {}
    for deployment in _load_deployments(
        spark, data_dir, target_dir, config, environment
    ):
        status = deployment.run().status
        documents_df = deployment.target.read()
        reports[deployment.export.name] = documents_df.agg(
            F.lit(deployment.environment.name).alias("environment"),
            F.lit(status).alias("status"),
            F.count("*").alias("documents"),
            F.lit(len(documents_df.columns)).alias("fields"),
        )
    return union_with_label("target", reports)


def load_search_service(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    config: str = BUNDLED_EXPORTS,
    environment: str = "dev",
) -> DataFrame:
    """Publish both indexes and bulk load them into the environment's search service.

    Returns one row per bulk request. Its ``status`` is ``loaded``, or ``stored`` if no service is configured, as
    in the bundled environments. In that case the full load, from index creation to the alias swap, is written to
    a new directory under ``<target>/loads`` and can be sent later with ``send_full_load``.
    """
    reports = [empty_frame(spark, StructType.fromDDL(LOAD_REPORT))]
    for deployment in _load_deployments(
        spark, data_dir, target_dir, config, environment
    ):
        if deployment.publish().status == "skipped":
            continue
        batch_reports, status = [], "loaded"
        if not deployment.load_search_service(batch_reports.append):
            load_dir = f"{deployment.target.root}/loads/{uuid.uuid4().hex}"
            batch_reports, status = [deployment.store_search_load(load_dir)], "stored"
        label_cols = {"alias": F.lit(deployment.export.name), "status": F.lit(status)}
        reports += [df.withColumns(label_cols) for df in batch_reports]
    return union_all(reports)


def export_through_connectors(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    config: str = BUNDLED_EXPORTS,
    environment: str = "connectors",
) -> DataFrame:
    """Run both exports from the environment's source connector into its search connector.

    The bundled environment uses the recorder instead of a real search connector. Returns one row per recorded
    document, with its document ID and batch limits. Documents written through any other connector are not read
    back, so the result is empty.
    """
    reports = [empty_frame(spark, StructType.fromDDL(CONNECTOR_REPORT))]
    deployments = _load_deployments(spark, data_dir, target_dir, config, environment)
    recorder.register(spark)
    for deployment, summary_exprs in zip(deployments, SUMMARIES):
        deployment.append_through_connector()
        connector = deployment.environment.search_connector
        if connector.format == recorder.FORMAT:
            writes = recorder.read_recorded_writes(
                spark, connector.options["folder"], deployment.export.name
            )
            reports += [
                _summarize_received_documents(connector, options, df, summary_exprs)
                for options, df in writes
            ]
    return union_all(reports)


def _summarize_received_documents(
    connector: SearchConnector,
    options: Mapping[str, str],
    documents_df: DataFrame,
    summary_exprs: Sequence[str],
) -> DataFrame:
    """Summarize recorded documents as a search service would receive them, given their write ``options``."""
    id_field = options.get(connector.id_option.lower())
    keep_nulls = options[connector.nulls_option.lower()] == "true"
    omitted_field_count = (
        F.lit(0) if keep_nulls else F.size(null_fields(documents_df.columns))
    )
    return documents_df.select(
        F.lit(options["path"]).alias("target"),
        *map(F.expr, summary_exprs),
        (F.col(id_field) if id_field else F.lit(None))
        .cast("string")
        .alias("document_id"),
        F.lit(options.get(connector.max_documents_option.lower()))
        .cast("int")
        .alias("max_batch_documents"),
        F.lit(options.get(connector.max_bytes_option.lower()))
        .cast("long")
        .alias("max_batch_bytes"),
        (len(documents_df.columns) - omitted_field_count).alias("fields"),
    )


def _load_deployments(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    config: str,
    environment: str,
) -> list[Deployment]:
    variables = {
        "SOURCE_DIR": data_dir,
        "TARGET_DIR": target_dir or new_folder_path(spark, "exports"),
    }
    return [
        Deployment.from_config(spark, job, config, environment, variables)
        for job in INDEXES
    ]
