"""DuckDB reference queries for the ``orders`` jobs."""

from docforge.jobs.common_sql import iso

_ORDERS_AND_LINES = """
    orders LEFT JOIN (
        SELECT l_orderkey, max(l_shipdate) AS newest_line,
               list(struct_pack(lineNumber := l_linenumber, partId := l_partkey)
                    ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS lines
        FROM lineitem GROUP BY l_orderkey) ON o_orderkey = l_orderkey"""

ORDERS_WITH_LINES = f"""
    SELECT o_orderkey AS orderId, o_custkey AS customerId, o_totalprice AS totalPrice,
           {iso("o_orderdate")} AS updateDate, lines, {iso("greatest(o_orderdate, newest_line)")} AS lastUpdateDate
    FROM {_ORDERS_AND_LINES} WHERE EXISTS (SELECT 1 FROM lineitem)"""

ORDER_HIERARCHY = f"""
    SELECT n_nationkey AS nationId, n_name AS nationName, c_custkey AS customerId, c_name AS customerName,
           c_mktsegment AS segment, o_orderkey AS orderId, o_orderstatus AS orderStatus,
           o_totalprice AS totalPrice, {iso("o_orderdate")} AS orderDate
    FROM orders JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey"""

CUSTOMER_DOCUMENTS = f"""
    SELECT c_custkey AS customerId, c_name AS customerName, nested AS orders, {iso("newest")} AS lastUpdateDate
    FROM customer LEFT JOIN (
        SELECT o_custkey, max(greatest(o_orderdate, newest_line)) AS newest,
               list(struct_pack(orderId := o_orderkey, orderDate := {iso("o_orderdate")}, lines := lines)
                    ORDER BY o_orderkey) AS nested
        FROM {_ORDERS_AND_LINES} GROUP BY o_custkey) ON c_custkey = o_custkey"""
