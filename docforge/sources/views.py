"""Register sources as temporary views, run SQL steps over them and report their row counts."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.errors import SourceError
from docforge.operators.frames import Frames, union_with_label
from docforge.sources.connection import Connection


@dataclass(frozen=True)
class Source:
    """A source table or query to register as a view.

    Attributes:
        view: The view name that downstream SQL references.
        query: SQL to run at the source. If omitted, a full table is read.
        table: The table to read. Defaults to the view name.
        cache: Whether to cache the source so that it is read only once.
        options: Source-specific reader options, such as the bounds of a partitioned JDBC read.
    """

    view: str
    query: str | None = None
    table: str | None = None
    cache: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.query and self.table:
            raise ValueError(f"view {self.view!r} has both a query and a table")

    def read(self, spark: SparkSession, connection: Connection) -> DataFrame:
        connection = connection.with_options(self.options)
        with naming_failures(self.view):
            if self.query:
                return connection.read_query(spark, self.query)
            return connection.read_table(spark, self.table or self.view)


@dataclass(frozen=True)
class SqlStep:
    """A Spark SQL query over earlier views. Its result is registered as ``view``, which may replace an input view."""

    view: str
    sql: str


@contextmanager
def naming_failures(view: str) -> Iterator[None]:
    """Re-raise any Spark error in the block as a ``SourceError`` for ``view``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(view, error) from error


@contextmanager
def open_views(
    spark: SparkSession, connection: Connection, sources: Iterable[Source]
) -> Iterator[dict[str, DataFrame]]:
    """Register each source as a temporary view and yield the DataFrames keyed by view name.

    Loading stops at the first source that fails. Cached sources are unpersisted when the block exits; their
    views remain usable and read from the source again.

    Because evaluation is lazy, a source may fail only when a larger plan is executed. If Spark raises an error in
    the block, each source is therefore read on its own, and the first one that also fails is reported as the cause.
    """
    with ExitStack() as cleanup_stack:
        frames = {}
        for source in sources:
            df = frames[source.view] = source.read(spark, connection)
            df.createOrReplaceTempView(source.view)
            if source.cache:
                cleanup_stack.callback(df.persist().unpersist)
        try:
            yield frames
        except (PySparkException, Py4JJavaError):
            for view, df in frames.items():
                with naming_failures(view):
                    df.write.format("noop").mode("append").save()
            raise


def run_sql_steps(
    spark: SparkSession, steps: Iterable[SqlStep]
) -> dict[str, DataFrame]:
    """Register the steps as views in order and return the last result for each view name. No rows are read yet."""
    frames = {}
    for step in steps:
        with naming_failures(step.view):
            frames[step.view] = spark.sql(step.sql)
            frames[step.view].createOrReplaceTempView(step.view)
    return frames


def empty_views(frames: Frames) -> list[str]:
    """Return the names of the empty DataFrames, reading each only as far as its first row."""
    empty_view_names = []
    for view, df in frames.items():
        with naming_failures(view):
            if df.isEmpty():
                empty_view_names.append(view)
    return empty_view_names


def summarize_views(frames: Frames) -> DataFrame:
    """Return one row per view with its ``column_names``, ``row_count`` and ``has_rows`` flag."""
    summaries = {
        view: df.agg(
            F.lit(df.columns).alias("column_names"), F.count("*").alias("row_count")
        )
        for view, df in frames.items()
    }
    return union_with_label("view_name", summaries).withColumn(
        "has_rows", F.col("row_count") > 0
    )
