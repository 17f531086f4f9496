"""Cleaned lines, sales reports and the backtest, against SQL and rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import assert_same_rows, duck_rows
from tillroll.plans import features, monitoring, reports
from tillroll.sources.tables import PURCHASE_LINE_SCHEMA


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.clean_purchases, reports.CLEAN_PURCHASES_SQL),
        (reports.monthly_sales_report, reports.MONTHLY_SALES_REPORT_SQL),
        (reports.cohort_retention, reports.COHORT_RETENTION_SQL),
        (reports.category_affinity, reports.CATEGORY_AFFINITY_SQL),
        (monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
        (features.extract_features_weighted, features.EXTRACT_FEATURES_WEIGHTED_SQL),
    ],
)
def test_matches_result_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir))


def line(index, customer, date, price, country, category="Toys"):
    return (index, customer, date, 1, None if price is None else Decimal(price), 5, category, country)


def test_clean_lines_unify_spellings_and_set_lines_aside(spark):
    rows = [
        line(0, 1, "20210105", "2.00", " côte  D IVOIRE "),
        line(0, 1, "20210105", "2.00", " côte  D IVOIRE "),
        line(1, 1, "2021-01-06", None, None, "tOYS"),
        line(2, 1, "20210230", "1.00", "Peru"),
        line(3, None, "20210105", "1.00", "Peru"),
        line(4, 2, "20210201", "3.00", "Atlantis "),
    ]
    labels = [("country", "Côte d Ivoire"), ("country", "Cote d ivoire"), ("product_category", "Toys"), ("country", "Toys")]
    clean, unusable = reports.clean_lines(
        spark.createDataFrame(rows, PURCHASE_LINE_SCHEMA), spark.createDataFrame(labels, "domain string, label string")
    )
    got = {r["_c0"]: (r["purchase_date"], r["country"], r["product_category"]) for r in clean.collect()}
    assert clean.count() == 3
    assert got[0] == (dt.date(2021, 1, 5), "Cote d ivoire", "Toys")
    assert got[1] == (dt.date(2021, 1, 6), None, "Toys") and got[4][1] == "Atlantis "
    assert sorted(r["_c0"] for r in unusable.collect()) == [2, 3]

    report = {(r["level"], r["month"], r["country"]): tuple(r)[3:] for r in reports.monthly_sales(clean).collect()}
    january = dt.date(2021, 1, 1)
    assert report["country", january, None] == (1, 1, 0.0)
    assert report["month", january, None] == (1, 2, 2.0)
    assert report["total", None, None] == (2, 3, 5.0)


def test_drift_of_known_distributions(spark, tmp_path):
    def table(values):
        return spark.createDataFrame([(v,) for v in values], "v double")

    def drift(before, now, name):
        return tuple(monitoring.distribution_drift(table(before), table(now), ["v"], str(tmp_path / name)).first())[1:]

    spread = [float(n % 1000) for n in range(3000)]
    assert drift(spread, spread, "equal") == (499.5, 499.5, 0.0)
    assert drift([1.0, 2.0], [2.0, 3.0, 3.0, 3.0], "moved") == (1.5, 2.75, 0.75)
    assert drift([], [1.0], "empty") == (None, 1.0, None)
    assert drift([], [], "none") == (None, None, None)


def test_affinity_counts_each_basket_once(spark, tmp_path):
    day = dt.date(2021, 1, 5)
    rows = [(1, day, "a"), (1, day, "b"), (1, day, "b"), (2, day, "a"), (2, day, "b"), (3, day, "a"), (3, day, None), (4, day, None)]
    clean = spark.createDataFrame(rows, "customer_id long, purchase_date date, product_category string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.affinity(clean, str(tmp_path / "some")).collect()}
    assert got == {("a", "b"): (2, 2 / 3, 2 / 3, 1.0), ("b", "a"): (2, 2 / 3, 1.0, 1.0)}
    assert reports.affinity(clean.limit(0), str(tmp_path / "none")).count() == 0
