"""Write documents to a folder or through a Spark connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.functions.serialize import EXPLICIT_NULLS, json_document
from docforge.operators.batching import BatchLimits, assign_batches

# Overwrite mode is unsupported because it deletes existing documents before the new ones are validated.
WRITE_MODES = ("append", "errorifexists")


@dataclass(frozen=True)
class Writer:
    """A document writer and its output settings.

    Attributes:
        format: A file format or connector name. JSON is written with explicit nulls.
        mode: One of ``WRITE_MODES``. To replace documents, publish a snapshot.
        options: Options passed to the ``DataFrameWriter``.
        limits: Maximum documents and bytes per file. A byte limit is supported only for JSON.
        partition_by: Partition columns. Cannot be combined with a byte limit.
    """

    format: str = "json"
    mode: str = "append"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    limits: BatchLimits = BatchLimits()
    partition_by: Sequence[str] = ()

    def __post_init__(self):
        if self.mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {self.mode!r}")
        if self.limits.bytes and self.format != "json":
            raise ValueError(f"a byte limit needs the json format, not {self.format!r}")
        if self.limits.bytes and self.partition_by:
            raise ValueError("a byte limit cannot be combined with partition_by")

    def compressed(self) -> "Writer":
        """Return a writer with a default compression codec, unless the options already set one.

        Gzip is not splittable, so JSON is compressed only when file size is limited.
        """
        codecs = {
            "parquet": "zstd",
            "json": "gzip" if self.limits != BatchLimits() else None,
        }
        if not codecs.get(self.format) or any(
            name.lower().endswith("compression") for name in self.options
        ):
            return self
        return replace(
            self, options={**self.options, "compression": codecs[self.format]}
        )

    def write(self, documents: DataFrame, folder: str) -> int:
        """Write one document per row and return the row count observed during the write."""
        observation = Observation()
        self.save(
            documents.observe(observation, F.expr("count(*) AS documents")), folder
        )
        return observation.get["documents"]

    def save(self, documents: DataFrame, target: str) -> None:
        """Write to a path or a connector-specific target, such as an index name."""
        if self.limits.bytes:
            lines_df = documents.select(json_document(documents.columns).alias("line"))
            batched_df = assign_batches(
                lines_df.withColumn("bytes", F.octet_length("line") + 1),
                "bytes",
                self.limits,
            )
            # Each task writes its own file to each batch partition, so every file holds exactly one batch.
            writer = (
                batched_df.select("line", "batch")
                .write.format("text")
                .partitionBy("batch")
            )
        else:
            writer = documents.write.format(self.format)
            if self.partition_by:
                writer = writer.partitionBy(*self.partition_by)
            if self.format == "json":
                writer = writer.options(**EXPLICIT_NULLS)
            if self.limits.documents:
                writer = writer.option("maxRecordsPerFile", self.limits.documents)
        writer.options(**self.options).mode(self.mode).save(target)


def read_documents(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    format: str = "json",
) -> DataFrame:
    """Read documents from ``folders``. A malformed record fails the read instead of being parsed as nulls."""
    reader = spark.read.options(
        recursiveFileLookup=True, mode="FAILFAST", maxStringLen=2**31 - 1
    )
    return reader.load(list(folders), format, schema)
