"""Training-table features: hand-worked cases, laws, and the result SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tillroll.operators import features as feat
from tillroll.plans import features as jobs
from tillroll.sources.tables import PURCHASE_LINE_SCHEMA

# A small purchase file: five customers, one with a missing price and category.
BASE_ROWS = [
    (0, 1, "19970101", 1, "10.00", 101, "fruit", "France"),
    (1, 1, "19970301", 2, "30.00", 102, "dairy", "France"),
    (2, 1, "19970615", 1, "25.00", 103, "snacks", "France"),
    (3, 2, "19970210", 3, "12.50", 104, "meat", "Japan"),
    (4, 2, "19970210", 1, "7.50", 105, "fruit", "Japan"),
    (5, 3, "19970420", 1, "40.00", 106, "pets", "Peru"),
    (6, 3, "19970502", 2, "5.00", 107, "dairy", "Peru"),
    (7, 3, "19970630", 1, "15.00", 108, "fruit", "Peru"),
    (8, 4, "19970601", 5, "99.00", 109, "frozen", "Kenya"),
    (9, 5, "19970401", 1, None, 110, None, "Chile"),
]


def lines_of(spark, rows):
    typed = [
        (r[0], r[1], r[2], r[3], Decimal(r[4]) if r[4] is not None else None, r[5], r[6], r[7])
        for r in rows
    ]
    return spark.createDataFrame(typed, PURCHASE_LINE_SCHEMA)


def table_of(lines):
    usable = feat.usable_lines(lines)
    return feat.training_table(usable, feat.resolve_horizon(usable))


def test_base_case(spark):
    got = table_of(lines_of(spark, BASE_ROWS))
    assert_same_rows(
        got,
        [
            (1, -50, 2, 40.0, 20.0, 25.0, 1),
            (2, -69, 2, 20.0, 10.0, 0.0, 0),
            (3, 0, 1, 40.0, 40.0, 20.0, 1),
            (5, -19, 1, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_horizon_dates_of_base_case(spark):
    usable = feat.usable_lines(lines_of(spark, BASE_ROWS))
    h = feat.resolve_horizon(usable)
    assert (h.max_date, h.cutoff, h.anchor) == (
        dt.date(1997, 6, 30),
        dt.date(1997, 5, 1),
        dt.date(1997, 4, 20),
    )


def test_cutoff_day_is_history(spark):
    rows = BASE_ROWS + [(10, 2, "19970501", 1, "4.00", 111, "baking", "Japan")]
    got = table_of(lines_of(spark, rows))
    assert_same_rows(
        got,
        [
            (1, -61, 2, 40.0, 20.0, 25.0, 1),
            (2, 0, 3, 24.0, 8.0, 0.0, 0),
            (3, -11, 1, 40.0, 40.0, 20.0, 1),
            (5, -30, 1, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_free_future_purchase_sets_the_flag(spark):
    rows = [
        (0, 7, "20200101", 1, "5.00", 1, "x", "A"),
        (1, 7, "20200401", 1, "0.00", 2, "x", "A"),
        (2, 8, "20200102", 1, "3.00", 3, "x", "B"),
    ]
    got = {r["customer_id"]: r for r in table_of(lines_of(spark, rows)).collect()}
    assert got[7]["spend_60_day"] == 0.0 and got[7]["spend_60_flag"] == 1


def test_date_forms(spark):
    rows = [
        (0, 1, "19970101", 1, "1.00", 1, "x", "A"),
        (1, 1, "1997-01-02", 1, "1.00", 1, "x", "A"),
        (2, 1, "0", 1, "1.00", 1, "x", "A"),
        (3, 1, "19970230", 1, "1.00", 1, "x", "A"),
        (4, 1, " 19970101", 1, "1.00", 1, "x", "A"),
        (5, 1, "1997/01/03", 1, "1.00", 1, "x", "A"),
        (6, 1, None, 1, "1.00", 1, "x", "A"),
        (7, 1, "199701011", 1, "1.00", 1, "x", "A"),
    ]
    got = feat.with_purchase_date(lines_of(spark, rows)).orderBy("_c0").select("purchase_date").collect()
    assert [r[0] for r in got] == [dt.date(1997, 1, 1), dt.date(1997, 1, 2)] + [None] * 6


def test_explicit_cutoff_equals_default_when_it_matches(spark, small_dir):
    usable = feat.usable_lines(spark.read.parquet(f"{small_dir}/original_data.parquet"))
    h = feat.resolve_horizon(usable)
    at = feat.training_table(usable, feat.resolve_horizon(usable, 60, h.cutoff))
    assert_same_rows(at, [tuple(r) for r in feat.training_table(usable, h).collect()])


def test_history_and_future_partition_usable_rows(spark, odd_dir):
    hist = jobs.history_rows(spark, odd_dir)
    fut = jobs.future_rows(spark, odd_dir)
    usable = feat.usable_lines(spark.read.parquet(f"{odd_dir}/original_data.parquet"))
    assert hist.count() + fut.count() == usable.count()
    assert hist.join(fut, on="_c0", how="inner").where(hist["purchase_date"] == fut["purchase_date"]).count() == 0


def test_largest_recency_is_zero(spark, mid_dir):
    assert jobs.recency(spark, mid_dir).agg(F.max("recency")).first()[0] == 0


def test_result_survives_repartitioning(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/original_data.parquet")
    a = table_of(lines)
    b = table_of(lines.repartition(7, "country"))
    assert_same_rows(a, [tuple(r) for r in b.collect()])


@pytest.mark.parametrize(
    "name",
    ["clv_training_table", "cutoff_dates", "recency", "frequency", "monetary", "rfm_features",
     "future_targets", "history_rows", "future_rows", "parse_dates", "bad_date_rows",
     "clv_training_table_at_cutoff"],
)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_result_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck_rows(sql, data_dir))


def test_top_customers_rank_order(spark, mid_dir):
    top = jobs.top_customers(spark, mid_dir, "spend_60_day", 10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    values = [(-r["spend_60_day"], r["customer_id"]) for r in top]
    assert values == sorted(values)


def test_horizon_from_purchase_days_parses_each_text_once(spark):
    rows = [(1, "20210101"), (1, "2021-03-05"), (2, "20210101"), (2, "NA"), (2, None), (None, "20220101")]
    lines = spark.createDataFrame(rows, "customer_id long, date string")
    days = feat.purchase_days(lines)
    assert feat.resolve_horizon(days) == feat.resolve_horizon(feat.usable_lines(lines))
    # Grouping is by text, and no pattern is looked for in the lines below it.
    grouping, below = days._jdf.queryExecution().optimizedPlan().toString().split("\n", 1)
    assert grouping.startswith("Aggregate [date#") and "RLIKE" not in below
