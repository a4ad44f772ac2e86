"""Assign entries to batches limited by document count and byte size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BatchLimits:
    """Maximum number of documents and bytes per batch. ``None`` means no limit."""

    documents: int | None = None
    bytes: int | None = None

    def __post_init__(self):
        if any(
            limit is not None and limit < 1 for limit in (self.documents, self.bytes)
        ):
            raise ValueError(f"batch limits must be positive: {self}")


def assign_batches(
    entries: DataFrame, size_column: str, limits: BatchLimits
) -> DataFrame:
    """Add ``writer``, ``position`` and ``batch`` columns, using the entry sizes in ``size_column``.

    ``writer`` is the partition ID. Entries and batches are numbered from 1 within each partition. A batch
    is closed only when the next entry would exceed a limit, so an oversized entry gets its own batch.

    Each batch boundary depends on the previous one, which a window function cannot express. Entries are
    streamed through ``mapInArrow`` instead, with no shuffle and one binary search per batch.
    """
    schema = StructType([*entries.schema]).add("position", "long").add("batch", "long")
    return entries.mapInArrow(
        make_batch_assigner(size_column, limits), schema
    ).withColumn("writer", F.spark_partition_id())


def make_batch_assigner(
    size_column: str, limits: BatchLimits
) -> Callable[[Iterator], Iterator]:
    """Return a function that adds ``position`` and ``batch`` to one partition's Arrow record batches."""
    unlimited = 2**62
    max_documents = limits.documents or unlimited
    max_bytes = limits.bytes or unlimited

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_partition_batches(chunks):
        import numpy as np

        rows_seen = 0
        batch_id = 1
        batch_documents = 0
        batch_bytes = 0
        for chunk in chunks:
            offsets = np.concatenate(
                [[0], np.cumsum(chunk[size_column].to_numpy(), dtype=np.int64)]
            )
            batch_ids = np.empty(chunk.num_rows, dtype=np.int64)
            start = 0
            while start < chunk.num_rows:
                byte_limit_end = (
                    np.searchsorted(
                        offsets, offsets[start] + max_bytes - batch_bytes, "right"
                    )
                    - 1
                )
                end = min(byte_limit_end, start + max_documents - batch_documents)
                if end <= start and batch_documents:
                    batch_id = batch_id + 1
                    batch_documents = 0
                    batch_bytes = 0
                    continue
                end = max(end, start + 1)
                batch_ids[start:end] = batch_id
                batch_documents += end - start
                batch_bytes += offsets[end] - offsets[start]
                start = end
            positions = rows_seen + np.arange(1, chunk.num_rows + 1, dtype=np.int64)
            rows_seen += chunk.num_rows
            yield chunk.append_column("position", positions).append_column(
                "batch", batch_ids
            )

    return assign_partition_batches
