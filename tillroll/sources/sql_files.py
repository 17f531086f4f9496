"""Running a stored SQL query against a named catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query_text(spark: SparkSession, path: str) -> str:
    """The text of a query file, read through Spark so any file system works."""
    rows = spark.read.text(path, wholetext=True).select(F.col("value")).collect()
    if not rows:
        raise FileNotFoundError(path)
    return rows[0][0]


def run_sql_file(spark: SparkSession, path: str, database: str) -> DataFrame:
    """Run the single statement stored at ``path`` with ``database`` as current.

    The statement is analysed while ``database`` is current, so its table
    names bind there; the session's current database is restored afterwards,
    also when the statement fails.
    """
    text = read_query_text(spark, path).strip().rstrip(";")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous)
