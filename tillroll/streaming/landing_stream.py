"""Continuous ingest of delivered purchase CSV files.

Files dropped below the inbound folder are picked up by Spark's file stream
source, which records every file it has taken in the query's checkpoint; a
restarted query resumes after the last committed batch and never reads a file
twice.  Files are read line by line in splits, so a large file is spread over many
tasks.  Each micro-batch numbers, parses and validates its lines exactly as the batch
raw import does, then writes its accepted rows and its quarantined lines into
folders named after the batch id.  A batch that is replayed after a failure
overwrites its own folders, so every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import landing
from tillroll.streaming.batches import BYTES_PER_BATCH, stream_folder, write_batch_once


def _relative_name(path_col, root: str):
    root_path = root.split("://", 1)[-1].rstrip("/")
    return F.regexp_extract(path_col, "^(?:[a-z]+:)?/*" + _regex_path(root_path) + "/(.*)$", 1)


def _regex_path(path: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in path.lstrip("/"))


def _write_batch(folder: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out_folder = stream_folder(batch.sparkSession, folder, checkpoint)
        # A lost task reads its splits again in the same order, so its lines keep their positions.
        placed = batch.withColumn("_pos", F.monotonically_increasing_id())
        parsed = landing.parse_lines(landing.number_lines(placed)).persist()
        counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
        accepted = landing.accepted_rows(parsed)
        rejected = landing.rejected_lines(parsed)
        write_batch_once(accepted, f"{out_folder}/raw/batch_id={batch_id}")
        write_batch_once(rejected, f"{out_folder}/quarantine/batch_id={batch_id}")
        files = batch.select("file_name").distinct().join(counts, "file_name", "left")
        write_batch_once(files, f"{out_folder}/files/batch_id={batch_id}")
        parsed.unpersist()

    return write


def start_landing_ingest(
    spark: SparkSession,
    landing_root: str,
    out_folder: str,
    checkpoint: str,
    pattern: str = "inbound/*/*.csv",
    bytes_per_batch: int = BYTES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting files matching ``landing_root/pattern``.

    File names are kept relative to ``landing_root`` (``inbound/<date>/<file>``).
    With ``available_now`` the query takes every file present and stops;
    otherwise it keeps watching the folder.
    """
    files = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(f"{landing_root.rstrip('/')}/{pattern}")
    )
    lines = landing.placed_lines(files, _relative_name(F.col("_metadata.file_path"), landing_root))
    writer = lines.writeStream.foreachBatch(_write_batch(out_folder, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out_folder: str, checkpoint: str) -> DataFrame:
    """Every accepted row written by the ingest so far."""
    return spark.read.parquet(f"{stream_folder(spark, out_folder, checkpoint)}/raw").drop("batch_id")


def quarantined_lines(spark: SparkSession, out_folder: str, checkpoint: str) -> DataFrame:
    """Every rejected line written by the ingest so far, with its reason."""
    return spark.read.parquet(f"{stream_folder(spark, out_folder, checkpoint)}/quarantine").drop("batch_id")


def ingested_row_counts(spark: SparkSession, out_folder: str, checkpoint: str) -> DataFrame:
    """Per file taken in so far: data lines read, and rows stored as loaded and as rejected.

    Spark's readers skip files of no bytes at all, so these are left out.
    """
    files = spark.read.parquet(f"{stream_folder(spark, out_folder, checkpoint)}/files")
    for name, rows in (("loaded", ingested_rows), ("rejected", quarantined_lines)):
        stored = rows(spark, out_folder, checkpoint).groupBy("file_name").agg(F.count(F.lit(1)).alias(name))
        files = files.join(stored, "file_name", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "loaded", "rejected")]
    return files.select("file_name", *counts)
