import uuid

from strata.sources.jdbc import jdbc_partitioned_scan, jdbc_scan, jdbc_write, rows_after
from tests.oracle import explain_text


def test_partitioned_incremental_read(spark, sf001):
    # An in-process Derby database (embedded driver, no server) holds the orders.
    url = f"jdbc:derby:memory:strata{uuid.uuid4().hex[:8]};create=true"
    orders = spark.read.parquet(f"{sf001}/retail_orders.parquet").selectExpr(
        "orderid AS ORDERID", "CAST(ordertime AS TIMESTAMP) AS ORDERTIME", "branch AS BRANCH")
    jdbc_write(orders, url, "RETAIL_ORDERS", mode="overwrite")
    whole = jdbc_partitioned_scan(spark, url, "RETAIL_ORDERS", "ORDERID", 4)
    assert whole.rdd.getNumPartitions() == 4
    assert whole.count() == orders.count()
    mark = "2025-06-01 00:00:00"
    newer = rows_after(jdbc_scan(spark, url, table="RETAIL_ORDERS"), "ORDERTIME", mark)
    assert "PushedFilters: [*IsNotNull(ORDERTIME), *GreaterThan(ORDERTIME" in explain_text(newer, "simple")
    assert newer.count() == orders.where(f"ORDERTIME > TIMESTAMP'{mark}'").count()
