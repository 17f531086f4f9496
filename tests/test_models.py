"""Spend and purchase models: shapes, ranges and skill on a planted signal.

The planted data is made up for the test: 2,000 customers whose next-window
spend is a step function of how often they bought before.  Smaller boosting
settings keep the test quick; the defaults are exercised by the jobs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillroll.operators import customers
from tillroll.operators import features as feat


def planted_lines(spark, n=2000):
    base = spark.range(n).select(
        (F.col("id") + 1).alias("customer_id"), (F.col("id") % 20 + 1).alias("frequency")
    )
    history = base.select(
        "customer_id",
        F.explode(F.sequence(F.lit(1), F.col("frequency"))).alias("k"),
    ).select(
        "customer_id",
        F.date_format(F.date_add(F.lit("2021-01-01").cast("date"), (F.col("k") * 7 + F.col("customer_id") % 5).cast("int")), "yyyyMMdd").alias("date"),
        F.lit(20).cast("decimal(18,2)").alias("price"),
    )
    future = base.where(F.col("frequency") >= 10).select(
        "customer_id", F.lit("20211215").alias("date"), F.lit(100).cast("decimal(18,2)").alias("price")
    )
    lines = history.unionByName(future)
    return lines.select(
        F.monotonically_increasing_id().alias("_c0"),
        "customer_id",
        "date",
        F.lit(1).cast("bigint").alias("quantity"),
        "price",
        F.lit(1).cast("bigint").alias("product_id"),
        F.lit("x").alias("product_category"),
        F.concat(F.lit("C"), (F.col("customer_id") % 3).cast("string")).alias("country"),
    )


@pytest.fixture(scope="module")
def planted_training(spark):
    usable = feat.usable_lines(planted_lines(spark))
    return feat.training_table(usable, feat.resolve_horizon(usable)).cache()


def test_first_country_order_columns(spark):
    rows = [(1, "20210101", "f.csv", 3, "B"), (1, "20210101", "f.csv", 2, "C"), (1, "20210102", "a.csv", 1, "A")]
    df = feat.usable_lines(spark.createDataFrame(rows, "customer_id long, date string, file_name string, line_no long, country string"))
    assert customers.first_country(df, ("file_name", "line_no")).first()["country"] == "C"
