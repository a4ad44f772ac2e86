"""Ancestry of hierarchy members over time, derived from the validity periods of every level.

Periods are never exploded into days. A member's rows are deduplicated by period and then split only at period
boundaries, so the work per member depends on its number of distinct periods rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.serialize import to_struct
from docforge.operators.joins import lookup_join, drop_null_keys
from docforge.operators.periods import FIRST_DAY, IS_REVERSED, LAST_DAY


def build_timeline(
    df: DataFrame, key: str, parents: DataFrame | None = None, needs_parent: bool = True
) -> DataFrame:
    """Return ancestor ids, ``from_date`` and ``to_date`` per ``key`` and maximal period with unchanged ancestors.

    ``parents`` is the timeline of the level above, whose key is also a column of ``df``. On each day a member is
    assigned the greatest parent id that one of its valid rows references and that is active in ``parents``. Days
    without such a parent are omitted, unless ``needs_parent`` is false, in which case the ancestors are null.
    """
    periods = drop_null_keys(df, key).filter(f"NOT {IS_REVERSED}")
    periods = periods.withColumns(
        {"from_date": F.expr(FIRST_DAY), "to_date": F.expr(LAST_DAY)}
    )
    if parents is None:
        return _merge_periods(periods, [key])

    ancestor_keys = parents.drop("from_date", "to_date").columns
    child_periods = _merge_periods(periods, [key, ancestor_keys[0]])
    parent_periods = parents.withColumnsRenamed(
        {"from_date": "_parent_from", "to_date": "_parent_to"}
    )
    intersections = lookup_join(
        child_periods, parent_periods, ancestor_keys[0], "inner"
    ).selectExpr(
        key,
        *ancestor_keys,
        "greatest(from_date, _parent_from) AS from_date",
        "least(to_date, _parent_to) AS to_date",
    )
    candidates = intersections.filter("from_date <= to_date")
    if not needs_parent:
        candidates = candidates.unionByName(
            child_periods.drop(ancestor_keys[0]), allowMissingColumns=True
        )
    return _resolve_overlaps(candidates, key, ancestor_keys)


def _merge_periods(periods: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods that share the same ``group_keys`` (gaps and islands)."""
    starts = periods.groupBy(*group_keys, "from_date").agg(
        F.max("to_date").alias("to_date")
    )
    window = Window.partitionBy(*group_keys).orderBy("from_date")
    max_previous_end = F.max("to_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = starts.withColumn("_opens", F.datediff("from_date", max_previous_end) > 1)
    islands = flagged.withColumn("_run", F.count_if("_opens").over(window)).groupBy(
        *group_keys, "_run"
    )
    return islands.agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    ).drop("_run")


def _resolve_overlaps(
    candidates: DataFrame, key: str, ancestor_keys: Sequence[str]
) -> DataFrame:
    """Split each key's periods at their boundaries and keep the candidate with the greatest ancestor ids per interval."""
    boundary_expr = (
        "explode(array(unix_date(from_date), unix_date(to_date) + 1)) AS _day"
    )
    deduplicated = candidates.groupBy(key, "from_date", "to_date").agg(
        F.max(to_struct(ancestor_keys)).alias("_claim")
    )
    boundaries = deduplicated.selectExpr("*", boundary_expr)
    ranked = boundaries.withColumn(
        "_stretch", F.dense_rank().over(Window.partitionBy(key).orderBy("_day"))
    )
    end_rank = F.max("_stretch").over(Window.partitionBy(key, "from_date", "to_date"))
    # Explode a candidate's start boundary into every interval it covers. Each boundary also gives its interval's start date.
    exploded = ranked.withColumn("_end", end_rank).selectExpr(
        "*", "explode(sequence(_stretch, greatest(_stretch, _end - 1))) AS _covered"
    )
    intervals = exploded.groupBy(key, "_covered").agg(
        F.expr("max(if(_covered < _end, _claim, NULL)) AS _claim"),
        F.max("_day").alias("_day"),
    )
    next_boundary = F.lead("_day").over(Window.partitionBy(key).orderBy("_covered"))
    periods = intervals.withColumns(
        {
            "from_date": F.date_from_unix_date("_day"),
            "to_date": F.date_from_unix_date(next_boundary - 1),
        }
    )
    return _merge_periods(
        periods.filter("_claim IS NOT NULL").select("*", "_claim.*"),
        [key, *ancestor_keys],
    )
