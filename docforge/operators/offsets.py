"""Running totals within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(
    df: DataFrame, group_key: str, stripe: Column, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``size`` per group, ordered by ``stripe`` and then ``order_by``.

    Each stripe (a sub-partition of a group) is sorted by one task, and only stripe totals are combined per group.
    A stripe's starting offset is prepended as an extra row, so the data needs no join and is shuffled once.
    """
    striped = df.withColumns(
        {"_stripe": stripe, "_size": size.cast("long"), "_is_row": F.lit(True)}
    )
    totals = striped.groupBy(group_key, "_stripe").agg(F.sum("_size").alias("_size"))
    stripe_offsets = totals.select(
        group_key,
        "_stripe",
        _exclusive_running_sum([group_key], ["_stripe"]).alias("_size"),
    ).filter("_size != 0")
    combined = striped.unionByName(
        stripe_offsets.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    with_offset = combined.withColumn(
        "offset", _exclusive_running_sum([group_key, "_stripe"], ["_is_row", *order_by])
    )
    return with_offset.filter("_is_row").select(*df.columns, "offset")


def _exclusive_running_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_size").over(window) - F.col("_size")
