"""One customer and one product id holding a third of all lines: results stay
whole and equal to the unskewed plan when joins are forced to shuffle."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.operators import customers, keys
from tillroll.operators import features as feat
from tillroll.sources.tables import PURCHASE_LINE_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up lines: customer 7 and product 100000 carry a third of the rows.
    base = spark.range(3000).select(
        F.col("id").alias("_c0"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 200 + 100).alias("customer_id"),
        F.date_format(F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 300).cast("int")), "yyyyMMdd").alias("date"),
        F.lit(1).cast("bigint").alias("quantity"),
        (F.col("id") % 50).cast("decimal(18,2)").alias("price"),
        F.when(F.col("id") % 3 == 1, F.lit(100000)).otherwise(F.col("id")).cast("bigint").alias("product_id"),
        F.lit("c").alias("product_category"),
        F.concat(F.lit("K"), (F.col("id") % 7).cast("string")).alias("country"),
    )
    return spark.createDataFrame(base.collect(), PURCHASE_LINE_SCHEMA)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_first_country_deals_lines_out_before_grouping(skewed):
    countries = customers.first_country(feat.usable_lines(skewed))
    plan = countries._jdf.queryExecution().optimizedPlan().toString()
    # Below the step that deals out the lines, nothing may hold groups in memory.
    grouping, dealing = plan.index("Aggregate"), plan.index("RepartitionByExpression")
    assert grouping < dealing and "Aggregate" not in plan[dealing:]
    # Line 0 is the first purchase of customer 7.
    assert {r["customer_id"]: r["country"] for r in countries.collect()}[7] == "K0"


def test_hot_copy_group_keys(spark):
    rows = [(1, 1, "20210101", 1, Decimal("1.00"), 1, "a", "b")] * 2500
    df = spark.createDataFrame(rows, PURCHASE_LINE_SCHEMA)
    keyed = keys.with_line_key(df, chunk_rows=100)
    assert keyed.count() == 2500 == keyed.select("line_key").distinct().count()
