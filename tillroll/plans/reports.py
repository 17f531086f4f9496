"""Sales reports: cleaned purchase lines, monthly sales and customer retention."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import with_known_labels
from tillroll.operators import features as feat
from tillroll.plans.features import USABLE_LINES_SQL
from tillroll.session import run_folder
from tillroll.sources.tables import label_weights, purchase_lines
from tillroll.sources.writers import write_parquet_table

LOG = logging.getLogger(__name__)

CLEAN_PURCHASES_SQL = (
    USABLE_LINES_SQL
    + r""", lines AS (SELECT DISTINCT * FROM usable),
labels AS (
  SELECT domain, trim(regexp_replace(strip_accents(lower(label)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS spelling,
         min(label) AS label
  FROM label_weights GROUP BY ALL)
SELECT l._c0, l.customer_id, l.purchase_date, l.quantity, l.price, l.product_id,
       coalesce(p.label, l.product_category) AS product_category, coalesce(c.label, l.country) AS country
FROM lines l
LEFT JOIN labels p ON p.domain = 'product_category'
  AND p.spelling = trim(regexp_replace(strip_accents(lower(l.product_category)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))
LEFT JOIN labels c ON c.domain = 'country'
  AND c.spelling = trim(regexp_replace(strip_accents(lower(l.country)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))
"""
)

MONTHLY_SALES_REPORT_SQL = f"""
SELECT CASE grouping_id(month, country) WHEN 0 THEN 'country' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, country, count(DISTINCT customer_id) AS customers, count(*) AS lines,
       coalesce(CAST(sum(price) AS DOUBLE), 0) AS revenue
FROM (SELECT *, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM ({CLEAN_PURCHASES_SQL}))
GROUP BY ROLLUP (month, country)
"""

COHORT_RETENTION_SQL = (
    USABLE_LINES_SQL
    + """, firsts AS (
  SELECT customer_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort FROM usable GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, purchase_date) AS INT) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention,
       coalesce(CAST(sum(price) AS DOUBLE), 0) AS spend
FROM usable JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
"""
)

CATEGORY_AFFINITY_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT customer_id, purchase_date, product_category AS category
  FROM ({CLEAN_PURCHASES_SQL}) WHERE product_category IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, purchase_date FROM baskets)),
sizes AS (SELECT category, count(*) AS n FROM baskets GROUP BY category),
pairs AS (
  SELECT a.category, b.category AS other_category, count(*) AS baskets
  FROM baskets a JOIN baskets b USING (customer_id, purchase_date) WHERE a.category <> b.category GROUP BY ALL)
SELECT p.category, other_category, baskets, baskets / total.n AS support, baskets / a.n AS confidence,
       (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs p JOIN sizes a ON a.category = p.category JOIN sizes b ON b.category = other_category, total
"""


def clean_lines(lines: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned purchase lines, and the lines set aside for want of a customer or a real date.

    Rows equal in every column are one line that was delivered twice.
    ``labels`` (``domain, label``) lists the known countries and categories.
    """
    once = feat.with_purchase_date(lines.distinct())
    usable = F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    clean = once.where(usable)
    for domain in ("country", "product_category"):
        clean = with_known_labels(clean, domain, labels.where(F.col("domain") == domain))
    columns = ["purchase_date" if c == "date" else c for c in lines.columns]
    return clean.select(*columns), once.where(~usable).drop("purchase_date")


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real purchase line; unusable lines go to a quarantine table of the run."""
    lines = purchase_lines(spark, data_dir)
    clean, unusable = clean_lines(lines, label_weights(spark, data_dir))
    quarantine = f"{run_folder(spark, 'clean_purchases')}/quarantine"
    write_parquet_table(unusable, quarantine)
    LOG.info("unusable purchase lines are in %s", quarantine)
    return clean


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Buyers, lines and revenue per month and country, per month, and in total.

    Distinct customers are counted by a shuffle on group and customer, so the
    grand total is not gathered in one task.
    """
    level = F.when(F.grouping_id() == 0, "country").when(F.grouping_id() == 1, "month").otherwise("total")
    report = clean.withColumn("month", F.trunc("purchase_date", "month")).rollup("month", "country")
    return report.agg(
        level.alias("level"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("price").cast("double"), F.lit(0.0)).alias("revenue"),
    ).select("level", "month", "country", "customers", "lines", "revenue")


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the cleaned purchase lines."""
    return monthly_sales(clean_lines(purchase_lines(spark, data_dir), label_weights(spark, data_dir))[0])


def retention(usable: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought again, and their spend.

    Lines are first summed per customer and month, so each customer holds at
    most one row per calendar month from there on.
    """
    months = usable.groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(F.sum("price").alias("spend"))
    since = F.months_between("month", "cohort").cast("int")
    return (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("spend"))
        # Everyone is active in the month of their first purchase.
        .withColumn("cohort_customers", F.max("active_customers").over(Window.partitionBy("cohort")))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))
        .select("cohort", "months_since", "cohort_customers", "active_customers", "retention", "spend")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer retention by month of first purchase."""
    return retention(feat.usable_lines(purchase_lines(spark, data_dir)))


def affinity(clean: DataFrame, staging: str) -> DataFrame:
    """Per ordered pair of categories bought together: shared baskets, support, confidence and lift.

    A basket is the set of categories that a customer bought on one day.  Equal baskets
    are counted first, and pairs are formed once per different basket, so
    their number depends on the variety of baskets, not on the number of purchases.
    """
    bought = clean.where(F.col("product_category").isNotNull())
    baskets = bought.groupBy("customer_id", "purchase_date").agg(F.array_sort(F.collect_set("product_category")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    baskets = write_parquet_table(baskets, f"{staging}/baskets")
    total = F.lit(baskets.agg(F.sum("n")).first()[0])
    each = baskets.select("n", "basket", F.explode("basket").alias("category"))
    holding = each.groupBy("category").agg(F.sum("n").alias("holding"))
    pairs = (
        each.select("n", "category", F.explode("basket").alias("other_category"))
        .where("category != other_category")
        .groupBy("category", "other_category")
        .agg(F.sum("n").alias("baskets"))
    )
    others = holding.select(F.col("category").alias("other_category"), F.col("holding").alias("holding_other"))
    confidence = F.col("baskets") / F.col("holding")
    return (
        pairs.join(holding, "category")
        .join(others, "other_category")
        .select(
            "category",
            "other_category",
            "baskets",
            (F.col("baskets") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("holding_other") / total)).alias("lift"),
        )
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product categories customers buy together, over the cleaned purchase lines."""
    clean = clean_lines(purchase_lines(spark, data_dir), label_weights(spark, data_dir))[0]
    return affinity(clean, run_folder(spark, "category_affinity"))
