"""Connections to source tables in a folder of files, a JDBC database or any other Spark connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from docforge.errors import ConfigError

FILE_FORMATS = frozenset({"parquet", "orc", "json", "csv", "avro"})

# Reader options that are set to false to disable pushdown, leaving all filtering to Spark.
NO_PUSHDOWN_OPTIONS = {
    "jdbc": (
        "pushDownPredicate",
        "pushDownAggregate",
        "pushDownLimit",
        "pushDownOffset",
        "pushDownTableSample",
    ),
    "parquet": (
        "parquet.filter.stats.enabled",
        "parquet.filter.dictionary.enabled",
        "parquet.filter.columnindex.enabled",
        "parquet.filter.bloom.enabled",
    ),
}

# Match a {table} placeholder, or a span of SQL whose braces must be ignored: a literal, quoted identifier or comment.
# Spark escapes quotes with a backslash, whereas standard SQL only doubles them.
_PLACEHOLDER = r"\{(\w+)\}|--[^\n]*|/\*.*?\*/|`[^`]*`"
STANDARD_SQL_PATTERN = re.compile(_PLACEHOLDER + r"""|"[^"]*"|'[^']*'""", re.DOTALL)
SPARK_SQL_PATTERN = re.compile(
    _PLACEHOLDER
    + r"""|\b[rR](?:"[^"]*"|'[^']*')|"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""",
    re.DOTALL,
)


@dataclass(frozen=True)
class Connection:
    """A data source to read tables from.

    Attributes:
        format: A file format, ``jdbc``, or a connector that takes ``dbtable`` and ``query`` options.
        location: For files, the folder that contains ``<table>.<format>``. Otherwise the database schema.
        options: Options passed to the reader.
        pushdown: Whether parts of a query may be pushed down to the source.
        no_pushdown_options: The reader options that disable pushdown for this connector. JDBC and Parquet have
            built-in defaults. Required for any other format when ``pushdown`` is false.
    """

    format: str = "parquet"
    location: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    pushdown: bool = True
    no_pushdown_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.pushdown and not self._pushdown_switches():
            raise ConfigError(
                f"cannot switch pushdown off for {self.format!r}: name its no_pushdown_options"
            )
        normalized_options = {
            name.lower(): str(value).lower() for name, value in self.options.items()
        }
        for name, value in self._pushdown_switches().items():
            if normalized_options.get(name.lower()) not in (None, str(value).lower()):
                raise ConfigError(f"the option {name} switches pushdown on again")

    def with_options(self, options: Mapping[str, str]) -> "Connection":
        return replace(self, options={**self.options, **options})

    def address(self, table: str) -> str:
        """Return the path or qualified name of a table."""
        if self.format in FILE_FORMATS:
            return f"{self.location.rstrip('/')}/{table}.{self.format}"
        return f"{self.location}.{table}" if self.location else table

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table, preserving the source data types."""
        if self.format in FILE_FORMATS:
            return self._reader(spark).load(self.address(table))
        return self._reader(spark).option("dbtable", self.address(table)).load()

    def read_query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Read the result of a SQL query with table placeholders, such as ``SELECT id FROM {courses}``.

        Database sources run the query themselves. For files, Spark runs it and reads only the required columns.
        Braces inside literals, quoted identifiers and comments are left unchanged.
        """
        if self.format in FILE_FORMATS:
            return self._query_files(spark, sql)
        sql = STANDARD_SQL_PATTERN.sub(
            lambda match: self.address(match[1]) if match[1] else match[0], sql
        )
        if any(option.lower() == "partitioncolumn" for option in self.options):
            # Partitioned JDBC reads require the dbtable option, so pass the SQL as a subquery.
            return self._reader(spark).option("dbtable", f"({sql}) source_query").load()
        return self._reader(spark).option("query", sql).load()

    def _query_files(self, spark: SparkSession, sql: str) -> DataFrame:
        def to_template(match: re.Match) -> str:
            return (
                f"{{table_{match[1]}}}"
                if match[1]
                else match[0].replace("{", "{{").replace("}", "}}")
            )

        tables = {
            f"table_{name}": self.read_table(spark, name)
            for name in set(SPARK_SQL_PATTERN.findall(sql))
            if name
        }
        return (
            spark.sql(SPARK_SQL_PATTERN.sub(to_template, sql), **tables)
            if tables
            else spark.sql(sql)
        )

    def _pushdown_switches(self) -> Mapping[str, str]:
        default_options = dict.fromkeys(
            NO_PUSHDOWN_OPTIONS.get(self.format, ()), "false"
        )
        return {} if self.pushdown else self.no_pushdown_options or default_options

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).options(
            **{**self.options, **self._pushdown_switches()}
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return Connection(location=data_dir).read_table(spark, table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read several Parquet tables from ``data_dir``, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}
