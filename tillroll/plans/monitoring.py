"""Watching whether customers still behave as they did when the forecast models were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import features as feat
from tillroll.plans.features import CLV_TRAINING_TABLE_SQL, HISTORY_ROWS_SQL
from tillroll.session import run_folder
from tillroll.sources.tables import purchase_lines
from tillroll.sources.writers import write_parquet_table

WATCHED_COLUMNS = [c for c in feat.TRAINING_COLUMNS if c != "customer_id"]

FEATURE_DRIFT_SQL = f"""
WITH known AS (SELECT * EXCLUDE (purchase_date) FROM ({HISTORY_ROWS_SQL})),
tables AS (
  SELECT 0 AS before, 1 AS now, * FROM ({CLV_TRAINING_TABLE_SQL})
  UNION ALL
  SELECT 1 AS before, 0 AS now, * FROM ({CLV_TRAINING_TABLE_SQL.replace("FROM original_data", "FROM known")})),
names AS (SELECT unnest({WATCHED_COLUMNS}) AS column_name),
numbers AS (
  SELECT column_name, before, now,
         CASE column_name {" ".join(f"WHEN '{c}' THEN CAST({c} AS DOUBLE)" for c in WATCHED_COLUMNS)} END AS value
  FROM tables, names),
shares AS (
  SELECT column_name,
         sum(before) OVER upto / nullif(sum(before) OVER whole, 0) AS share_before,
         sum(now) OVER upto / nullif(sum(now) OVER whole, 0) AS share_now
  FROM numbers
  WINDOW upto AS (PARTITION BY column_name ORDER BY value), whole AS (PARTITION BY column_name)),
means AS (
  SELECT column_name, avg(value) FILTER (before = 1) AS mean_before, avg(value) FILTER (now = 1) AS mean_now
  FROM numbers GROUP BY column_name)
SELECT column_name, any_value(mean_before), any_value(mean_now), max(abs(share_before - share_now)) AS drift
FROM names LEFT JOIN means USING (column_name) LEFT JOIN shares USING (column_name)
GROUP BY column_name
"""


def distribution_drift(before: DataFrame, now: DataFrame, columns: list[str], staging: str) -> DataFrame:
    """Per column, its mean in both tables and the largest gap between its cumulative shares.

    Shares need running totals over all values in order.  The values, each with its
    number of rows, are stored in ranges; totals of the ranges, one small row each,
    then tell every range where its running totals begin.  So no task holds a whole column.
    Of an empty table the means are null, and so is the drift.
    """

    def values(table: DataFrame, n_before: int, n_now: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
        return table.select(F.inline(F.array(*cells)), F.lit(n_before).alias("before"), F.lit(n_now).alias("now"))

    sides = ["before", "now"]
    counts = (
        values(before, 1, 0)
        .unionByName(values(now, 0, 1))
        .groupBy("column_name", "value")
        .agg(*[F.sum(side).alias(side) for side in sides])
        .repartitionByRange("column_name", "value")
        .withColumn("range", F.spark_partition_id())
    )
    counts = write_parquet_table(counts, f"{staging}/value_counts")

    whole = Window.partitionBy("column_name")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("column_name", "range").agg(*[F.sum(side).alias(f"{side}_rows") for side in sides])
    ranges = ranges.select(
        "column_name",
        "range",
        *[F.coalesce(F.sum(f"{side}_rows").over(earlier), F.lit(0)).alias(f"{side}_earlier") for side in sides],
        *[F.sum(f"{side}_rows").over(whole).alias(f"{side}_all") for side in sides],
    )
    upto = Window.partitionBy("column_name", "range").orderBy("value")
    shares = {
        f"{side}_share": F.try_divide(F.col(f"{side}_earlier") + F.sum(side).over(upto), F.col(f"{side}_all"))
        for side in sides
    }
    means = [F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"mean_{s}") for s in sides]
    drift = F.max(F.abs(F.col("before_share") - F.col("now_share"))).alias("drift")
    found = counts.join(ranges, ["column_name", "range"]).withColumns(shares).groupBy("column_name").agg(*means, drift)
    names = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left")


def feature_drift(spark: SparkSession, data_dir: str, horizon_days: int = feat.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Compare the training table with the one that was current a horizon ago.

    The lines are read once; totals per customer and day give both tables.
    """
    folder = run_folder(spark, "feature_drift")
    days = write_parquet_table(feat.daily_totals(feat.usable_lines(purchase_lines(spark, data_dir))), f"{folder}/daily_totals")
    now = feat.resolve_horizon(days, horizon_days)
    known = feat.history_rows(days, now)
    before = feat.resolve_horizon(known, horizon_days)
    tables = [feat.training_table(d, h, "lines", "amount") for d, h in ((known, before), (days, now))]
    return distribution_drift(*tables, WATCHED_COLUMNS, folder)
