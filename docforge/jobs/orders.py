"""Jobs that export order data. The first two differ from the catalog and role exports only in configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.operators.nesting import Children, nest_children
from docforge.operators.normalize import normalize_types
from docforge.plans.config import BUNDLED_EXPORTS, Config
from docforge.sources.connection import Connection, read_table


def export_orders_with_lines(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one document per order, with its line items and last-update time, and return the current snapshot."""
    return _publish(spark, "orders_with_lines", data_dir, target_dir)


def export_order_hierarchy(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one document per order, with its customer and nation, and return the current snapshot."""
    return _publish(spark, "order_hierarchy", data_dir, target_dir)


def _publish(
    spark: SparkSession, job: str, data_dir: str, target_dir: str | None
) -> DataFrame:
    export = Config(BUNDLED_EXPORTS).export(job)
    target = export.target(spark, target_dir)
    export.run(Connection(location=data_dir), target)
    return target.read()


def customer_order_line_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per customer with nested orders, their line items, and the latest order or ship date."""
    customers_df = read_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS customerId", "c_name AS customerName"
    )
    orders_df = read_table(spark, data_dir, "orders").selectExpr(
        "o_custkey AS customerId", "o_orderkey AS orderId", "o_orderdate AS orderDate"
    )
    lines_df = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS orderId",
        "l_linenumber AS lineNumber",
        "l_partkey AS partId",
        "l_shipdate AS shipDate",
    )
    line_fields = ["lineNumber", "partId"]
    order_fields = ["orderId", "orderDate", "lines"]
    nested_lines_df = nest_children(
        Children(lines_df, "orderId", line_fields, "lines", "shipDate", repeats=False)
    )
    joined_df = orders_df.join(nested_lines_df, "orderId", "left").withColumn(
        "newest", F.greatest("orderDate", "shipDate")
    )
    nested_orders_df = nest_children(
        Children(
            joined_df, "customerId", order_fields, "orders", "newest", repeats=False
        )
    )
    documents_df = customers_df.join(
        nested_orders_df, "customerId", "left"
    ).withColumnRenamed("newest", "lastUpdateDate")
    return normalize_types(documents_df)
