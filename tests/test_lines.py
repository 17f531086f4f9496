"""Line keys, label draws, splits, customer summaries and sketches."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tillroll.operators import customers, keys
from tillroll.operators import features as feat
from tillroll.plans import lines as jobs
from tillroll.sources.tables import PURCHASE_LINE_SCHEMA


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize(
    "name",
    ["fill_missing", "drop_index_column", "conform_narrow_types", "normalized_weights",
     "product_id_fanout_check", "sales_split", "products_split", "distinct_customers",
     "first_purchase", "enrich_lines", "country_counts", "category_counts", "scored_population",
     "attach_products"],
)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_result_sql(spark, name, folder):
    sql = getattr(jobs, name.upper() + "_SQL")
    ordered = name in ("country_counts", "category_counts")
    assert_same_rows(getattr(jobs, name)(spark, data(folder)), duck_rows(sql, data(folder)), ordered=ordered)


def test_purchase_history_rows_and_order(spark):
    got = jobs.purchase_history(spark, data("odd"))
    expected = duck_rows(jobs.PURCHASE_HISTORY_SQL, data("odd"))
    assert_same_rows(got, expected)
    assert_same_rows(got.select("customer_id", "date"), [r[:2] for r in expected], ordered=True)


def test_fanout_law(spark):
    lines = spark.read.parquet(f"{data('odd')}/original_data.parquet")
    fan = jobs.product_id_fanout_check(spark, data("odd")).agg(
        F.sum(F.col("joined_rows") - F.col("lines"))
    ).first()[0] or 0
    with_id = lines.where(F.col("product_id").isNotNull()).count()
    assert jobs.purchase_history(spark, data("odd")).count() == with_id + fan


# Made-up rows: exact repeats, nulls in different places, and text that
# differs only by case, spaces, a no-break space or an accent.
ODD_ROWS = [
    (1, 10, "20210101", 1, Decimal("1.00"), 5, "a", "France"),
    (1, 10, "20210101", 1, Decimal("1.00"), 5, "a", "France"),
    (1, 10, "20210101", 1, Decimal("1.00"), 5, "a", "France"),
    (2, None, "a", None, None, None, None, "x"),
    (2, None, None, None, None, None, "a", "x"),
    (3, 0, "20210101", 0, Decimal("0.00"), 0, "Côte d'Ivoire", "France "),
    (3, 0, "20210101", 0, Decimal("0.00"), 0, "Cote d'Ivoire", "France "),
]


def test_line_keys_are_unique_and_repeatable(spark):
    df = spark.createDataFrame(ODD_ROWS, PURCHASE_LINE_SCHEMA)
    a = keys.with_line_key(df)
    assert a.count() == len(ODD_ROWS)
    assert a.select("line_key").distinct().count() == len(ODD_ROWS)
    assert a.where(F.col("line_key").isNull()).count() == 0
    b = keys.with_line_key(spark.createDataFrame(list(reversed(ODD_ROWS)), PURCHASE_LINE_SCHEMA).repartition(3))
    assert sorted(r[0] for r in a.select("line_key").collect()) == sorted(r[0] for r in b.select("line_key").collect())


def test_hot_copy_groups_are_split_without_changing_keys(spark):
    df = spark.createDataFrame(ODD_ROWS * 4, PURCHASE_LINE_SCHEMA)
    whole = sorted(r[0] for r in keys.with_line_key(df).select("line_key").collect())
    chunked = sorted(r[0] for r in keys.with_line_key(df, chunk_rows=2).select("line_key").collect())
    assert whole == chunked and len(set(whole)) == len(whole) == len(ODD_ROWS) * 4


def test_line_keys_unique_on_table(spark):
    got = jobs.surrogate_key(spark, data("sf0.01"))
    assert got.count() == got.select("line_key").distinct().count() == 45000


def _share_within_law(counts, weights):
    n = sum(counts.values())
    total = sum(weights.values())
    for label, w in weights.items():
        p = w / total
        share = counts.get(label, 0) / n
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n, label
        if w == 0:
            assert counts.get(label, 0) == 0


def test_country_draw_follows_weights_and_is_repeatable(spark):
    got = jobs.assign_country(spark, data("sf0.01"))
    weights = {r["label"]: r["weight"] for r in spark.read.parquet(f"{data('sf0.01')}/label_weights.parquet")
               .where("domain = 'country'").collect()}
    counts = {r[0]: r[1] for r in got.groupBy("assigned_country").count().collect()}
    _share_within_law(counts, weights)
    again = jobs.assign_country(spark, data("sf0.01")).where("customer_id % 7 = 0")
    joined = again.join(got, "customer_id").where(again["assigned_country"] != got["assigned_country"])
    assert joined.count() == 0


def test_category_draw_follows_weights(spark):
    got = jobs.assign_category(spark, data("sf0.01"))
    weights = {r["label"]: r["weight"] for r in spark.read.parquet(f"{data('sf0.01')}/label_weights.parquet")
               .where("domain = 'product_category'").collect()}
    counts = {r[0]: r[1] for r in got.groupBy("assigned_category").count().collect()}
    _share_within_law(counts, weights)
    assert got.count() == 45000


def test_first_purchase_ties_take_smallest_value(spark):
    rows = [
        (5, 1, "20210102", 3, None, None, "b", None),
        (5, 1, "20210102", 2, None, None, "a", "Peru"),
        (4, 1, "20210103", 1, Decimal("9.00"), 7, "c", "Chile"),
    ]
    usable = feat.usable_lines(spark.createDataFrame(rows, PURCHASE_LINE_SCHEMA))
    r = customers.first_purchase(usable).first()
    assert (r["quantity"], r["product_category"], r["country"], r["price"], r["product_id"]) == (
        2, "a", "Peru", Decimal("9.00"), 7
    )


def test_enrich_keeps_every_line(spark):
    assert jobs.enrich_lines(spark, data("odd")).count() == spark.read.parquet(
        f"{data('odd')}/original_data.parquet"
    ).count()


def test_approximate_distinct_customers_within_bounds(spark):
    got = {r[0]: r[1] for r in jobs.approx_customers_per_country(spark, data("sf0.1")).collect()}
    exact = duck_rows(
        "SELECT country, count(DISTINCT customer_id) FROM original_data GROUP BY country", data("sf0.1")
    )
    assert len(got) == len(exact)
    for country, n in exact:
        est = got[country]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (country, est, n)


def test_spend_quantiles_within_rank_error(spark):
    got = jobs.customer_spend_quantiles(spark, data("sf0.01")).orderBy("q").collect()
    values = sorted(r[0] for r in duck_rows(
        "SELECT price_sum FROM (" + jobs.CLV_TRAINING_TABLE_SQL + ")", data("sf0.01")))
    n = len(values)
    assert [r["q"] for r in got] == customers.SPEND_QUANTILES
    previous = -math.inf
    for r in got:
        at_or_below = sum(1 for v in values if v <= r["price_sum"]) / n
        below = sum(1 for v in values if v < r["price_sum"]) / n
        assert at_or_below >= r["q"] - 0.01 and below <= r["q"] + 0.01
        assert r["price_sum"] >= previous
        previous = r["price_sum"]


def test_rfm_scores_match_exact_quintiles(spark):
    got = {r["customer_id"]: r for r in jobs.rfm_scores(spark, data("sf0.01")).collect()}
    rows = duck_rows(
        "SELECT customer_id, recency, frequency, price_sum FROM (" + jobs.CLV_TRAINING_TABLE_SQL + ")",
        data("sf0.01"),
    )
    n = len(rows)
    assert len(got) == n

    def edges(values):
        ordered = sorted(values)
        return [ordered[max(0, math.ceil(q * n) - 1)] for q in (0.2, 0.4, 0.6, 0.8)]

    bounds = [edges([r[i] for r in rows]) for i in (1, 2, 3)]
    for cid, rec, freq, spend in rows:
        expected = [1 + sum(v > b for b in bs) for v, bs in zip((rec, freq, spend), bounds)]
        r = got[cid]
        assert [r["r_score"], r["f_score"], r["m_score"]] == expected
        assert r["rfm_cell"] == "".join(map(str, expected))
