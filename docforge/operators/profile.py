"""Table profiling statistics whose output size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from docforge.functions.names import quoted
from docforge.functions.numbers import bits_needed
from docforge.functions.text import text_columns
from docforge.operators.joins import lookup_join

# Sketches are pre-aggregated into this many groups, so that no single task has to merge them all.
SKETCH_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, blank count, maximum byte length and integer width, in one scan."""
    stats = _unpivot_column_stats(
        df.agg(*[F.expr(_column_stats_sql(field)) for field in df.schema]), df.columns
    )
    max_bits = F.greatest(bits_needed(F.col("lowest")), bits_needed(F.col("highest")))
    return stats.withColumn("bits_needed", max_bits).drop("lowest", "highest")


def _column_stats_sql(field: StructField) -> str:
    column = quoted(field.name)
    data_type = field.dataType
    is_string = isinstance(data_type, StringType)
    is_integral = isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )
    blank_count, max_bytes = (
        (f"count_if(trim({column}) = '')", f"max(octet_length({column}))")
        if is_string
        else ("NULL",) * 2
    )
    min_value, max_value = (
        (f"min({column})", f"max({column})") if is_integral else ("NULL",) * 2
    )
    return f"""struct(
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        bigint({blank_count}) AS empty_count, bigint({max_bytes}) AS max_bytes,
        CAST({min_value} AS DECIMAL(38, 0)) AS lowest, CAST({max_value} AS DECIMAL(38, 0)) AS highest)"""


def _unpivot_column_stats(stats: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot a single row with one struct per column into one row per column."""
    exploded = stats.selectExpr("posexplode(array(*)) AS (position, measures)")
    return exploded.select(
        F.lit(list(column_names))[F.col("position")].alias("column_name"), "measures.*"
    )


def estimate_cardinalities(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return one row per string column with its exact non-null count (``filled``) and a ``distinct_estimate``.

    Uses HyperLogLog sketches of ``2 ** precision`` buckets; 14 gives a standard error of 0.8%. Values
    are hashed first because the sketch would skip empty strings.
    """
    column_names = text_columns(df.schema)
    partial_aggs, final_aggs = [], []
    for i, column in enumerate(map(quoted, column_names)):
        sketch = f"hll_sketch_agg(xxhash64({column}), {precision}) FILTER (WHERE {column} IS NOT NULL)"
        partial_aggs.append(
            F.expr(f"struct(count({column}) AS filled, {sketch} AS sketch) AS c{i}")
        )
        estimate = f"hll_sketch_estimate(hll_union_agg(c{i}.sketch, true))"
        final_aggs.append(
            F.expr(
                f"struct(coalesce(sum(c{i}.filled), 0) AS filled, {estimate} AS distinct_estimate)"
            )
        )
    grouped = df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )
    return _unpivot_column_stats(
        grouped.agg(*partial_aggs).agg(*final_aggs), column_names
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each string ``field`` and ``value``, including null, with a relative frequency of at least ``min_support``.

    The first scan builds a frequent-items summary, which has no false negatives and holds at most
    ``2 / min_support`` candidates. The second counts those exactly. Neither shuffles the other values.
    """
    frequent_items = (
        df.stat.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "field", "values")
    )
    candidates = frequent_items.selectExpr(
        "field", "explode(values) AS value", "true AS kept"
    )
    values = lookup_join(
        df.unpivot([], list(columns), "field", "value"),
        candidates,
        ["field", "value"],
        match_nulls=True,
    )
    counts = values.groupBy(
        "field", "kept", F.expr("if(kept, value, NULL) AS value")
    ).agg(F.count("*").alias("rows"))
    frequencies = counts.withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("field"))
    )
    return frequencies.filter(F.col("kept") & (F.col("share") >= min_support)).select(
        "field", "value", "rows"
    )


def size_percentiles(
    df: DataFrame, group_key: str, size_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group's row count (``rows``) and nearest-rank size for each group and ``percentile``.

    Sizes are whole numbers, and sizes that sum to N have fewer than ``sqrt(2 N) + 1`` distinct values. Their
    histogram is therefore small even for a huge group, and unlike a sketch it gives exact ranks.
    """
    histogram = df.groupBy(group_key, size_column).agg(F.count("*").alias("_count"))
    window = Window.partitionBy(group_key)
    ranked = histogram.withColumns(
        {
            "rows": F.sum("_count").over(window),
            "_rank": F.sum("_count").over(window.orderBy(size_column)),
        }
    )
    exploded = ranked.withColumn("percentile", F.explode(F.lit(list(percentiles))))
    rank_condition = "greatest((rows * percentile + 99) DIV 100, 1) BETWEEN _rank - _count + 1 AND _rank"
    return exploded.filter(rank_condition).select(
        group_key, "percentile", "rows", size_column
    )
