"""A purchase store that each delivery adds to, instead of loading everything again.

A run takes the delivered files as they are then.  Files that are in the store
with the same content are not parsed again.  A file that comes again with other
content replaces its earlier rows, quarantined ones too.  Every run writes below
``store`` into folders of its own name:

* ``rows``, ``quarantine``  the accepted rows and rejected lines of its files
* ``daily_totals``          accepted rows as totals per file, customer and day
* ``training_table``        the customer training table over all current files
* ``files``                 the files it took; written last, it makes the run count

A run that fails before that leaves nothing that later runs or readers see, and can
be repeated.  Replaced rows stay on disk and are passed over.  One run
works on a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import features as feat
from tillroll.sources import landing
from tillroll.sources.writers import write_parquet_table

FIRST_LOAD = "first load"


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of each file: ``file_name, run, checksum, line_count``."""
    version = F.max_by(F.struct("run", "checksum", "line_count"), "run_no").alias("v")
    return spark.read.parquet(f"{store}/files").groupBy("file_name").agg(version).select("file_name", "v.*")


def _current(spark: SparkSession, store: str, table: str) -> DataFrame:
    versions = current_files(spark, store).select("file_name", "run")
    return spark.read.parquet(f"{store}/{table}").join(versions, ["file_name", "run"], "left_semi").drop("run")


def stored_purchases(spark: SparkSession, store: str) -> DataFrame:
    """Accepted rows of all current files."""
    return _current(spark, store, "rows")


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of all current files, with the reason."""
    return _current(spark, store, "quarantine")


def current_training_table(spark: SparkSession, store: str) -> DataFrame:
    """The training table that the last run published."""
    run = spark.read.parquet(f"{store}/files").agg(F.max_by("run", "run_no")).first()[0]
    return spark.read.parquet(f"{store}/training_table/run={run}")


def _publish(files: DataFrame, accepted: DataFrame, store: str, run: str, run_no: int, horizon_days: int) -> None:
    """Store a run's accepted rows with what follows from them, then let the run count."""
    spark = files.sparkSession
    rows = write_parquet_table(accepted, f"{store}/rows/run={run}")
    totals = feat.daily_totals(feat.usable_lines(rows), "file_name")
    days = write_parquet_table(totals, f"{store}/daily_totals/run={run}")
    if run_no:
        kept = current_files(spark, store).join(files, "file_name", "left_anti").select("file_name", "run")
        earlier = spark.read.parquet(f"{store}/daily_totals").join(kept, ["file_name", "run"], "left_semi")
        days = days.unionByName(earlier.drop("run"))
    table = feat.training_table(days, feat.resolve_horizon(days, horizon_days), "lines", "amount")
    write_parquet_table(table, f"{store}/training_table/run={run}")
    write_parquet_table(files.withColumn("run_no", F.lit(run_no)).coalesce(1), f"{store}/files/run={run}")


def open_store(lines: DataFrame, store: str, horizon_days: int = feat.DEFAULT_HORIZON_DAYS) -> None:
    """Start a store at a new place with typed purchase lines whose missing values are filled."""
    spark = lines.sparkSession
    rows = lines.select(
        F.lit(FIRST_LOAD).alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), *landing.LANDING_COLUMNS
    )
    files = spark.createDataFrame([(FIRST_LOAD, None, None)], "file_name string, checksum long, line_count long")
    _publish(files, rows, store, f"r-{uuid.uuid4().hex[:12]}", 0, horizon_days)


def take_deliveries(lines: DataFrame, store: str, horizon_days: int = feat.DEFAULT_HORIZON_DAYS) -> int:
    """Bring the store up to date with delivered files (``file_name, line_no, line``).

    Returns how many files were new or had changed; without any, nothing is written
    but the list of them.
    """
    spark, run = lines.sparkSession, f"r-{uuid.uuid4().hex[:12]}"
    offered = lines.groupBy("file_name").agg(
        F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum"), F.count(F.lit(1)).alias("line_count")
    )
    known = current_files(spark, store).drop("run")
    changed = offered.join(known, ["file_name", "checksum", "line_count"], "left_anti")
    files = write_parquet_table(changed, f"{store}/changed_files/run={run}")
    count = files.count()
    if count:
        run_no = spark.read.parquet(f"{store}/files").agg(F.max("run_no")).first()[0] + 1
        parsed = landing.parse_lines(lines.join(files, "file_name", "left_semi")).persist()
        write_parquet_table(landing.rejected_lines(parsed), f"{store}/quarantine/run={run}")
        _publish(files, landing.accepted_rows(parsed), store, run, run_no, horizon_days)
        parsed.unpersist()
    return count
