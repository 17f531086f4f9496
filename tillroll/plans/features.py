"""Feature jobs: dates, history/future split, RFM features and the training table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants state the same results in plain filter / group / join form over the
raw tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators import features as feat
from tillroll.operators import splits
from tillroll.operators.cleaning import fill_missing
from tillroll.session import run_folder
from tillroll.sources.tables import PURCHASE_COLUMNS, purchase_lines
from tillroll.sources.writers import write_parquet_table

# Usable purchase lines: a customer id and a date in yyyyMMdd or yyyy-MM-dd form.
USABLE_LINES_SQL = """
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         END AS purchase_date
  FROM original_data),
usable AS (SELECT * FROM parsed WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL),
bounds AS (SELECT max(purchase_date) AS max_date, max(purchase_date) - INTERVAL 60 DAY AS cutoff FROM usable),
horizon AS (
  SELECT b.max_date, CAST(b.cutoff AS DATE) AS cutoff,
         (SELECT max(purchase_date) FROM usable WHERE purchase_date <= b.cutoff) AS anchor
  FROM bounds b),
history AS (SELECT u.* FROM usable u, horizon h WHERE u.purchase_date <= h.cutoff),
future AS (SELECT u.* FROM usable u, horizon h WHERE u.purchase_date > h.cutoff)
"""

PARSE_DATES_SQL = """
SELECT _c0, date,
       CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
       END AS purchase_date
FROM original_data
"""

BAD_DATE_ROWS_SQL = (
    USABLE_LINES_SQL
    + """
SELECT _c0, customer_id, date, quantity, price, product_id, product_category, country,
       CASE WHEN date IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM parsed WHERE purchase_date IS NULL
"""
)

CUTOFF_DATES_SQL = USABLE_LINES_SQL + "SELECT max_date, cutoff, anchor FROM horizon\n"

HISTORY_ROWS_SQL = (
    USABLE_LINES_SQL
    + "SELECT _c0, customer_id, date, quantity, price, product_id, product_category, country, purchase_date FROM history\n"
)

FUTURE_ROWS_SQL = (
    USABLE_LINES_SQL
    + "SELECT _c0, customer_id, date, quantity, price, product_id, product_category, country, purchase_date FROM future\n"
)

RECENCY_SQL = (
    USABLE_LINES_SQL
    + """
SELECT customer_id, CAST(max(purchase_date) - (SELECT anchor FROM horizon) AS BIGINT) AS recency
FROM history GROUP BY customer_id
"""
)

FREQUENCY_SQL = (
    USABLE_LINES_SQL
    + "SELECT customer_id, count(*) AS frequency FROM history GROUP BY customer_id\n"
)

MONETARY_SQL = (
    USABLE_LINES_SQL
    + """
SELECT customer_id,
       CAST(sum(coalesce(price, 0)) AS DOUBLE) AS price_sum,
       CAST(sum(coalesce(price, 0)) AS DOUBLE) / count(*) AS price_mean
FROM history GROUP BY customer_id
"""
)

RFM_FEATURES_SQL = (
    USABLE_LINES_SQL
    + """
, r AS (SELECT customer_id, CAST(max(purchase_date) - (SELECT anchor FROM horizon) AS BIGINT) AS recency
        FROM history GROUP BY customer_id),
f AS (SELECT customer_id, count(*) AS frequency FROM history GROUP BY customer_id),
m AS (SELECT customer_id, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS price_sum,
             CAST(sum(coalesce(price, 0)) AS DOUBLE) / count(*) AS price_mean
      FROM history GROUP BY customer_id)
SELECT r.customer_id, r.recency, f.frequency, m.price_sum, m.price_mean
FROM r JOIN f USING (customer_id) JOIN m USING (customer_id)
"""
)

FUTURE_TARGETS_SQL = (
    USABLE_LINES_SQL
    + """
SELECT customer_id, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS spend_60_day, 1 AS spend_60_flag
FROM future GROUP BY customer_id
"""
)

# The training table in the shape of its definition: features from history,
# labels from the future window, left-joined and zero-filled.
CLV_TRAINING_TABLE_SQL = (
    USABLE_LINES_SQL
    + """
, r AS (SELECT customer_id, CAST(max(purchase_date) - (SELECT anchor FROM horizon) AS BIGINT) AS recency,
               count(*) AS frequency,
               CAST(sum(coalesce(price, 0)) AS DOUBLE) AS price_sum,
               CAST(sum(coalesce(price, 0)) AS DOUBLE) / count(*) AS price_mean
        FROM history GROUP BY customer_id),
t AS (SELECT customer_id, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS spend_60_day FROM future GROUP BY customer_id)
SELECT r.customer_id, r.recency, r.frequency, r.price_sum, r.price_mean,
       coalesce(t.spend_60_day, 0.0) AS spend_60_day,
       CAST(CASE WHEN t.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS spend_60_flag
FROM r LEFT JOIN t USING (customer_id)
"""
)

# The same table over the pairs of lines that share a product id, after zero-filling.
EXTRACT_FEATURES_WEIGHTED_SQL = (
    """
WITH filled AS (
  SELECT coalesce(customer_id, 0) AS customer_id, date, coalesce(product_id, 0) AS product_id,
         coalesce(price, 0) AS price
  FROM original_data),
pairs AS (SELECT s.customer_id, s.date, p.price FROM filled s JOIN filled p USING (product_id))
SELECT * FROM ("""
    + CLV_TRAINING_TABLE_SQL.replace("FROM original_data", "FROM pairs")
    + ")\n"
)

# Backtest at a fixed cutoff (2022-03-31) with a 60-day window.
CLV_TRAINING_TABLE_AT_CUTOFF_SQL = """
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         END AS purchase_date
  FROM original_data),
usable AS (SELECT * FROM parsed WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL),
history AS (SELECT * FROM usable WHERE purchase_date <= DATE '2022-03-31'),
future AS (SELECT * FROM usable WHERE purchase_date > DATE '2022-03-31'
                                  AND purchase_date <= DATE '2022-03-31' + INTERVAL 60 DAY),
anchor AS (SELECT max(purchase_date) AS anchor FROM history),
r AS (SELECT customer_id, CAST(max(purchase_date) - (SELECT anchor FROM anchor) AS BIGINT) AS recency,
             count(*) AS frequency,
             CAST(sum(coalesce(price, 0)) AS DOUBLE) AS price_sum,
             CAST(sum(coalesce(price, 0)) AS DOUBLE) / count(*) AS price_mean
      FROM history GROUP BY customer_id),
t AS (SELECT customer_id, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS spend_60_day FROM future GROUP BY customer_id)
SELECT r.customer_id, r.recency, r.frequency, r.price_sum, r.price_mean,
       coalesce(t.spend_60_day, 0.0) AS spend_60_day,
       CAST(CASE WHEN t.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS spend_60_flag
FROM r LEFT JOIN t USING (customer_id)
"""

PREVIEW_CUSTOMERS_SQL = (
    "SELECT * FROM (" + CLV_TRAINING_TABLE_SQL + ") ORDER BY customer_id LIMIT 5\n"
)

# Top 100 customers by historical spend, ties to the smaller id.
TOP_CUSTOMERS_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY price_sum DESC, customer_id) AS INTEGER) AS rank FROM ("
    + CLV_TRAINING_TABLE_SQL
    + ") ORDER BY price_sum DESC, customer_id LIMIT 100\n"
)

BACKTEST_CUTOFF = dt.date(2022, 3, 31)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.usable_lines(purchase_lines(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line's row index, date text and parsed purchase date."""
    lines = purchase_lines(spark, data_dir)
    return feat.with_purchase_date(lines).select("_c0", "date", "purchase_date")


def bad_date_lines(lines: DataFrame) -> DataFrame:
    """Lines whose date is missing or unparseable, with the reason."""
    return (
        feat.with_purchase_date(lines)
        .where(F.col("purchase_date").isNull())
        .select(
            *PURCHASE_COLUMNS,
            F.when(F.col("date").isNull(), "missing").otherwise("unparseable").alias("reason"),
        )
    )


def bad_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines without a usable date into their own table and return it."""
    quarantined = bad_date_lines(purchase_lines(spark, data_dir))
    path = f"{run_folder(spark, 'bad_date_rows')}/quarantine"
    return write_parquet_table(quarantined, path)


def cutoff_dates(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Latest usable date, the cutoff ``horizon_days`` before it, and the anchor."""
    return feat.horizon_dates_frame(_usable(spark, data_dir), horizon_days)


def history_rows(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Usable lines on or before the cutoff, all columns plus ``purchase_date``."""
    usable = _usable(spark, data_dir)
    h = feat.resolve_horizon(usable, horizon_days)
    return feat.history_rows(usable, h)


def future_rows(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Usable lines after the cutoff, all columns plus ``purchase_date``."""
    usable = _usable(spark, data_dir)
    h = feat.resolve_horizon(usable, horizon_days)
    return feat.future_rows(usable, h)


def clv_training_table(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Per customer: recency, frequency, monetary features and 60-day labels.

    The lines are read once; their stored totals per customer and day give both
    the horizon dates and the features.
    """
    totals = feat.daily_totals(_usable(spark, data_dir))
    days = write_parquet_table(totals, f"{run_folder(spark, 'training_table')}/daily_totals")
    return feat.training_table(days, feat.resolve_horizon(days, horizon_days), "lines", "amount")


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the anchor to each customer's last history purchase (<= 0)."""
    return clv_training_table(spark, data_dir).select("customer_id", "recency")


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of history lines per customer."""
    return clv_training_table(spark, data_dir).select("customer_id", "frequency")


def monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean history line amount per customer."""
    return clv_training_table(spark, data_dir).select("customer_id", "price_sum", "price_mean")


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary features together, without labels."""
    usable = _usable(spark, data_dir)
    return feat.rfm_features(usable, feat.resolve_horizon(usable))


def future_targets(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    """Spend and purchase flag of every customer who bought after the cutoff."""
    usable = _usable(spark, data_dir)
    return feat.future_targets(usable, feat.resolve_horizon(usable, horizon_days))


def clv_training_table_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BACKTEST_CUTOFF,
    horizon_days: int = 60,
) -> DataFrame:
    """Training table for a chosen cutoff and window length, for backtesting."""
    usable = _usable(spark, data_dir)
    return feat.training_table(usable, feat.resolve_horizon(usable, horizon_days, cutoff))


def extract_features_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table of the purchase-history extract, without forming its pairs.

    Missing ids and prices are zero-filled first, as the daily refresh does.
    """
    lines = fill_missing(purchase_lines(spark, data_dir), ["customer_id", "product_id", "price"])
    usable = feat.usable_lines(splits.extract_line_weights(lines, lines))
    return feat.training_table(usable, feat.resolve_horizon(usable), "pair_lines", "pair_amount")


def preview_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` customers of the training table, in customer order."""
    return clv_training_table(spark, data_dir).orderBy("customer_id").limit(n)


def top_customers(
    spark: SparkSession, data_dir: str, value_column: str = "price_sum", k: int = 100
) -> DataFrame:
    """The ``k`` customers with the largest ``value_column``, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so only ``k`` rows are ever ranked together.
    """
    order = [F.col(value_column).desc(), F.col("customer_id").asc()]
    top = clv_training_table(spark, data_dir).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
