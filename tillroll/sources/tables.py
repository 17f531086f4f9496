"""Reading the purchase tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Column pruning and filters reach the Parquet scan, so jobs only read the
columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the raw purchase lines, as delivered.
PURCHASE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASE_LINE_SCHEMA.fields]
DATA_COLUMNS = PURCHASE_COLUMNS[1:]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw purchase lines (``original_data``)."""
    return read_table(spark, data_dir, "original_data")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the delivered CSV files (``landing_csv_lines``)."""
    return read_table(spark, data_dir, "landing_csv_lines")


def task_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and export entries of the job manifest (``task_manifest``)."""
    return read_table(spark, data_dir, "task_manifest")


def label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted label lists for the label assignment jobs (``label_weights``)."""
    return read_table(spark, data_dir, "label_weights")
