"""Validity periods defined by ``from_date`` and ``to_date``. Both bounds are inclusive, and null means unbounded.

The checks avoid pairwise comparisons. They aggregate to one row per key and start date, then scan those
rows in order, so the work per key is bounded by the number of distinct dates regardless of its row count.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docforge.operators.joins import lookup_join, drop_null_keys

FIRST_DAY = "coalesce(from_date, DATE '0001-01-01')"
LAST_DAY = "coalesce(to_date, DATE '9999-12-31')"
IS_REVERSED = f"{FIRST_DAY} > {LAST_DAY}"


def filter_valid_on(df: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Return the rows whose period includes ``as_of_date``. The filter is written to allow predicate pushdown."""
    date_sql = f"DATE '{as_of_date.isoformat()}'"
    return df.filter(
        f"(from_date IS NULL OR from_date <= {date_sql}) AND (to_date IS NULL OR to_date >= {date_sql})"
    )


def find_reversed_periods(periods: DataFrame) -> DataFrame:
    """Return the periods that end before they start. The other checks exclude them."""
    return periods.filter(IS_REVERSED)


def find_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Return the periods that overlap another period with the same key."""
    bounded = _with_closed_bounds(periods, key)
    window = Window.partitionBy(key).orderBy("_start")
    max_previous_end = F.max("_reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = bounded.groupBy(key, "_start").agg(
        F.count("*").alias("_periods"), F.max("_end").alias("_reach")
    )
    neighbor_bounds = starts.withColumns(
        {"_reach": max_previous_end, "_next_start": F.lead("_start").over(window)}
    )
    joined = lookup_join(bounded, neighbor_bounds, [key, "_start"], "inner")
    return joined.filter(
        "_periods > 1 OR _reach >= _start OR _next_start <= _end"
    ).select(*periods.columns)


def find_uncovered_periods(
    periods: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return the periods whose key exists in ``parents`` but that no single parent period fully contains."""
    bounded = _with_closed_bounds(periods, key)
    parent_bounds = drop_null_keys(parents, key).selectExpr(
        key, f"{FIRST_DAY} AS _start", f"{LAST_DAY} AS _reach"
    )
    combined = parent_bounds.unionByName(
        bounded.select(key, "_start"), allowMissingColumns=True
    )
    starts = combined.groupBy(key, "_start").agg(F.max("_reach").alias("_reach"))
    window = Window.partitionBy(key)
    coverage = starts.withColumns(
        {
            "_parents": F.count("_reach").over(window),
            "_reach": F.max("_reach").over(window.orderBy("_start")),
        }
    )
    joined = lookup_join(
        bounded, coverage.filter("_parents > 0"), [key, "_start"], "inner"
    )
    return joined.filter("_reach IS NULL OR _reach < _end").select(*periods.columns)


def _with_closed_bounds(periods: DataFrame, key: str) -> DataFrame:
    valid_periods = drop_null_keys(periods, key).filter(f"NOT {IS_REVERSED}")
    return valid_periods.selectExpr(
        "*", f"{FIRST_DAY} AS _start", f"{LAST_DAY} AS _end"
    )
