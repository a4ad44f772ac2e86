"""Serialize documents as bulk request bodies: an action header with the id, then a JSON line except for deletes.

Requests are stored as a Parquet table with one file per writer and one row per request. Each row holds entry
metadata alongside its ``body``, so documents can be traced to their requests without reading the bodies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from docforge.functions.serialize import json_document
from docforge.operators.batching import BatchLimits, make_batch_assigner

# Default limits per bulk request: 1,000 documents and 5 MB.
REQUEST_LIMITS = BatchLimits(documents=1000, bytes=5 * 1024 * 1024)

# Matches one bulk entry: two lines for an index action, or one line for a delete.
ENTRY_PATTERN = r'\{"index"[^\n]*\n[^\n]*\n|[^\n]*\n'

# By default Parquet buffers at least 100 rows before checking the page size, and these rows are megabytes each.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def build_index_entries(
    documents: DataFrame, id_field: str | None = None, listed: Sequence[str] = ()
) -> DataFrame:
    """Return a bulk index ``entry`` for each document, along with its ``listed`` columns.

    Without ``id_field``, ids are derived from row position. For file sources this is deterministic across task
    attempts, so a retry overwrites the documents sent by the failed attempt instead of duplicating them.
    """
    header = _action_header(
        "index", _require_id(id_field) if id_field else F.monotonically_increasing_id()
    )
    return documents.select(
        F.concat(header, json_document(documents.columns), F.lit("\n")).alias("entry"),
        *listed,
    )


def build_delete_entries(documents: DataFrame, id_field: str) -> DataFrame:
    """Return a bulk delete ``entry`` for each document."""
    return documents.select(
        _action_header("delete", _require_id(id_field)).alias("entry")
    )


def pack_requests(
    entries: DataFrame, limits: BatchLimits = REQUEST_LIMITS
) -> DataFrame:
    """Batch entries into one row per request (``batch``, ``body``, ``entries``, ``writer``) without a shuffle.

    Each element of ``entries`` holds the other input columns, its size in ``bytes`` and its ``position`` within
    the writer's partition.
    """
    assign_batch_ids = make_batch_assigner("bytes", limits)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assemble_requests(record_batches):
        from itertools import groupby

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def iter_batch_slices():
            for chunk in assign_batch_ids(record_batches):
                for batch, start, count in zip(
                    *np.unique(chunk["batch"], return_index=True, return_counts=True)
                ):
                    yield batch, chunk.slice(start, count)

        for batch, slices in groupby(iter_batch_slices(), lambda pair: pair[0]):
            rows = pa.concat_batches([chunk for _, chunk in slices])
            offsets = [0, len(rows)]
            meta = rows.drop_columns(["entry", "batch"]).to_struct_array()
            body = pc.binary_join(
                pa.ListArray.from_arrays(offsets, rows["entry"]),
                pa.scalar("", rows["entry"].type),
            )
            yield pa.record_batch(
                {
                    "batch": [batch],
                    "body": body,
                    "entries": pa.ListArray.from_arrays(offsets, meta),
                }
            )

    sized_df = entries.withColumn("bytes", F.octet_length("entry").cast("long"))
    entry_schema = StructType([*sized_df.drop("entry").schema]).add("position", "long")
    schema = (
        StructType()
        .add("batch", "long")
        .add("body", "string")
        .add("entries", ArrayType(entry_schema))
    )
    return sized_df.mapInArrow(assemble_requests, schema).withColumn(
        "writer", F.spark_partition_id()
    )


def store_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Write packed requests to a new ``folder`` and return a DataFrame that reads them back."""
    requests.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        folder, compression="zstd"
    )
    return requests.sparkSession.read.schema(requests.schema).parquet(folder)


def list_entries(requests: DataFrame) -> DataFrame:
    """Return one row per entry with its metadata columns, ``writer``, ``position``, ``batch`` and ``bytes``."""
    df = requests.selectExpr("writer", "batch", "inline(entries)")
    batch_cols = ["writer", "position", "batch", "bytes"]
    return df.select(*df.drop(*batch_cols).columns, *batch_cols)


def summarize_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``writer``, ``batch``, and total ``documents`` and ``bytes``."""
    total_bytes_expr = (
        "aggregate(entries.bytes, 0L, (total, bytes) -> total + bytes) AS bytes"
    )
    return requests.selectExpr(
        "writer", "batch", "bigint(size(entries)) AS documents", total_bytes_expr
    )


def parse_requests(requests: DataFrame, schema: StructType, id_field: str) -> DataFrame:
    """Parse request bodies into one row per ``action`` with its document fields. Deletes populate only the id."""
    entries = F.regexp_extract_all("body", F.lit(ENTRY_PATTERN), 0)
    lines_df = requests.select(F.explode(entries).alias("entry")).select(
        F.split("entry", "\n").alias("lines")
    )
    parsed_df = lines_df.select(
        F.explode(
            F.from_json(F.col("lines")[0], "map<string, struct<_id: string>>")
        ).alias("action", "header"),
        F.from_json(
            F.expr("nullif(lines[1], '')"), schema, {"maxStringLen": str(2**31 - 1)}
        ).alias("document"),
    )
    document_id = F.col("header._id").cast(schema[id_field].dataType)
    return (
        parsed_df.select("action", "header", "document.*")
        .withColumn(id_field, document_id)
        .drop("header")
    )


def _require_id(id_field: str) -> Column:
    return F.coalesce(id_field, F.raise_error(f"a document has no {id_field}"))


def _action_header(action: str, document_id: Column) -> Column:
    return F.concat(
        F.to_json(
            F.struct(F.struct(document_id.cast("string").alias("_id")).alias(action))
        ),
        F.lit("\n"),
    )
