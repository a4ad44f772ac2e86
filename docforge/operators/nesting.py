"""Nest child rows in their parent as an array of structs, and compute last-update timestamps.

Children are run-length encoded to reduce shuffle size: duplicates are counted map-side and shuffled as
one run per distinct child. Runs are decoded only in the final projection, so a parent with the same few
tags repeated millions of times adds only a few rows to each shuffle. This pre-aggregation needs a shuffle
of its own, which ``with_hot_key_preaggregation`` restricts to the children of hot keys.

Each output document is still a single row, which Spark limits to 2 GB. ``nest_in_pages`` avoids this limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.names import quoted
from docforge.functions.serialize import to_struct
from docforge.operators.joins import lookup_join, semi_join, drop_null_keys
from docforge.operators.offsets import with_offsets
from docforge.storage import materialize

# A key with at most this fraction of all child rows cannot skew a shuffle, even without pre-aggregation.
HOT_KEY_FRACTION = 0.001


@dataclass(frozen=True)
class Children:
    """Child rows and the options for nesting them.

    Attributes:
        rows: The child DataFrame.
        key: Foreign key column that references the parent.
        fields: Columns of each struct. The array is sorted by them (ascending, nulls first), so none may be a map.
        name: Name of the output array column.
        updated: Optional column with each row's last-update timestamp.
        repeats: Whether duplicate children are common. If false, the pre-aggregation shuffle is skipped.
            Affects only performance.
        counted: SQL predicate that selects the rows to pre-aggregate. Must never evaluate to null.
            Affects only performance.
    """

    rows: DataFrame
    key: str
    fields: Sequence[str]
    name: str
    updated: str | None = None
    repeats: bool = True
    counted: str | None = None


@dataclass(frozen=True)
class LastUpdate:
    """Defines output column ``name`` as the latest of the parent's ``updated`` timestamp and its children's."""

    updated: str
    name: str


def with_hot_key_preaggregation(children: Children) -> Children:
    """Return ``children`` configured to pre-aggregate only the rows of hot keys.

    Eagerly scans the key column. The frequent-items sketch includes the hash of every key with more than
    ``HOT_KEY_FRACTION`` of the rows, and holds at most ``1 / HOT_KEY_FRACTION`` hashes regardless of table size.
    The scan is skipped if ``counted`` is already set or ``repeats`` is false.
    """
    if not children.repeats or children.counted is not None:
        return children
    hash_expr = f"xxhash64({quoted(children.key)})"
    hot_hashes = (
        children.rows.selectExpr(f"{hash_expr} AS digest")
        .freqItems(["digest"], HOT_KEY_FRACTION)
        .first()[0]
    )
    in_list = ", ".join(f"{value}L" for value in sorted(hot_hashes))
    return (
        replace(children, counted=f"{hash_expr} IN ({in_list})")
        if hot_hashes
        else replace(children, repeats=False)
    )


def nest_children(children: Children) -> DataFrame:
    """Return one row per key, including null, with its child array and latest ``updated`` timestamp if configured."""
    nested = _aggregate_runs(_runs(children), children.key).withColumn(
        children.name, _decode_runs()
    )
    timestamp_columns = (
        [F.col("_newest").alias(children.updated)] if children.updated else []
    )
    return nested.select(children.key, children.name, *timestamp_columns)


def attach_children(
    parents: DataFrame,
    key: str,
    children: Children,
    last_update: LastUpdate | None = None,
    unique: bool = False,
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a child array, and optionally a last-update timestamp, to every parent row.

    Parents are neither dropped nor deduplicated, and orphaned children are excluded. A parent without
    children gets null, not an empty array. Parent rows with the same key get the same last-update
    timestamp; this includes the null key, although it matches no children.

    That timestamp is computed in the child aggregation because a window over the parents would send all
    rows of a key to one task. Set ``unique`` to skip this work when parent keys are guaranteed to be unique.

    If ``filter_keys`` is given, only parents matching a non-null value in its ``key`` column are returned.
    The filter reuses the aggregation and join that attach the children.
    """
    runs = drop_null_keys(_runs(children), children.key).withColumnRenamed(
        children.key, key
    )
    if last_update and not unique:
        parent_timestamps = parents.selectExpr(
            quoted(key), f"{quoted(last_update.updated)} AS _newest"
        )
        runs = runs.unionByName(parent_timestamps, allowMissingColumns=True)
    if filter_keys is None:
        aggregated = _aggregate_runs(runs, key)
        how = "left"
    else:
        selected = drop_null_keys(filter_keys, key).selectExpr(
            quoted(key), "true AS _chosen"
        )
        aggregated = _aggregate_runs(
            runs.unionByName(selected, allowMissingColumns=True),
            key,
            _chosen=F.max("_chosen"),
        )
        aggregated = aggregated.filter("_chosen").drop("_chosen")
        how = "inner"
    # Never broadcast: this table grows with the number of parents, and Spark cannot estimate its array sizes.
    aggregated = aggregated.hint("merge")
    if unique:
        joined = parents.join(aggregated, key, how).selectExpr(
            *map(quoted, parents.columns), "_runs", "_newest"
        )
    else:
        joined = lookup_join(parents, aggregated, key, how, match_nulls=True)
    new_columns = {children.name: _decode_runs()}
    if last_update:
        new_columns[last_update.name] = F.greatest(last_update.updated, "_newest")
    return joined.withColumns(new_columns).drop("_runs", "_newest")


def nest_in_pages(
    parents: DataFrame, key: str, children: Children, page_size: int
) -> DataFrame:
    """Paginate each parent key's children into rows of at most ``page_size`` structs, with a 1-based ``page`` number.

    Concatenating a key's pages in order gives the array from ``attach_children``, but the full array is never
    built. Children are range-partitioned so that offsets for a very large parent are computed across multiple
    tasks. Range boundaries are sampled, so the partitions are materialized to keep both reads consistent.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive, not {page_size}")
    runs = semi_join(_runs(children).withColumnRenamed(children.key, key), parents, key)
    partitioned = (
        runs.select(key, "_run")
        .repartitionByRange(key, "_run")
        .withColumn("_range", F.spark_partition_id())
    )
    run_offsets = with_offsets(
        materialize(partitioned), key, F.col("_range"), ["_run"], F.col("_run.copies")
    )
    run_offsets = run_offsets.selectExpr(
        "*", "offset + _run.copies AS _end", "NULL AS _newest"
    )
    page_expr = f"explode(sequence((_end - _run.copies) DIV {page_size} + 1, (_end - 1) DIV {page_size} + 1)) AS page"
    copies = f"least(_end, page * {page_size}) - greatest(_end - _run.copies, (page - 1) * {page_size})"
    page_runs = run_offsets.selectExpr("*", page_expr).withColumn(
        "_run", F.col("_run").withField("copies", F.expr(copies))
    )
    return _aggregate_runs(page_runs, key, "page").select(
        key, "page", _decode_runs().alias(children.name)
    )


def _runs(children: Children) -> DataFrame:
    """Encode children as rows of parent key, ``_run`` (child and repeat count) and ``_newest`` timestamp."""
    updated_expr = quoted(children.updated) if children.updated else "NULL"
    run = F.struct(
        to_struct(children.fields).alias("child"), F.expr("_copies AS copies")
    )
    columns = [children.key, run.alias("_run"), "_newest"]

    def preaggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*dict.fromkeys([children.key, *children.fields]))
        return grouped.agg(
            F.expr("count(*) AS _copies"), F.expr(f"max({updated_expr}) AS _newest")
        ).select(*columns)

    def to_singleton_runs(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "1L AS _copies", f"{updated_expr} AS _newest").select(
            *columns
        )

    if not children.repeats:
        return to_singleton_runs(children.rows)
    if children.counted is None:
        return preaggregate(children.rows)
    predicate = F.expr(children.counted)
    return preaggregate(children.rows.filter(predicate)).unionByName(
        to_singleton_runs(children.rows.filter(~predicate))
    )


def _aggregate_runs(
    runs: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    aggregates = {
        "_runs": F.expr("sort_array(collect_list(_run))"),
        "_newest": F.max("_newest"),
        **extra_aggregates,
    }
    return runs.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _decode_runs() -> Column:
    """Expand ``_runs`` into the child array. A count above the maximum array length fails instead of overflowing."""
    return F.expr("""
        CASE WHEN size(_runs) > 0 THEN
            flatten(transform(_runs, run -> array_repeat(run.child, int(least(run.copies, 2147483647)))))
        END""")
