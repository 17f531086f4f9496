"""Relational databases over JDBC: partitioned extract reads and batched table loads.

The extract is read in parallel ranges of ``customer_id``: Spark's JDBC source
turns a numeric partition column with bounds into one query per range, and
its first range also takes the rows whose id is null, so every row is read
exactly once.  Tables are written with Spark's JDBC writer in batches, replacing the
table; integer, decimal and text columns keep their widths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_QUERY = (
    "SELECT s.customer_id, s.date, p.quantity, p.price "
    "FROM sales s JOIN products p ON s.product_id = p.product_id"
)


def read_extract(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    lower: int,
    upper: int,
    partitions: int,
    query: str = EXTRACT_QUERY,
) -> DataFrame:
    """The purchase-history extract, read in ``partitions`` ranges of customer id.

    ``lower`` and ``upper`` only shape the ranges; ids outside them fall into
    the first and last range, and null ids into the first.
    """
    return spark.read.jdbc(
        url,
        f"({query}) extract",
        column="customer_id",
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> int:
    """Replace ``table`` in the database with ``df``, written in batches; return rows stored."""
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
    return df.sparkSession.read.jdbc(url, table, properties=properties).count()
