"""Keeping the customer training table current while purchase lines stream in.

The cutoff is the latest date seen minus the horizon.  When it moves, only
purchase days between the old and the new cutoff turn from future into history.
Each micro-batch therefore stores, below the stream's folder and named by batch id:

* ``days``     its lines as totals per customer and purchase day
* ``changes``  what it adds to or takes from the aggregates of the customers concerned:
  those it has lines of, and those with days that the cutoff has passed
* ``horizon``  the latest date so far and the cutoff; written last, it publishes the batch

The training table is the sum of all published changes, formed when it is read.  No
batch reads or writes the customers whose aggregates stay as they are.  Late
lines add to their day like any others; nothing is dropped.

Every ``compact_every`` batches the changes are merged into ``aggregates``, one row per
customer, and the days still after the cutoff into ``pending``, so neither a
batch nor a reader goes through every batch ever written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import features as feat
from tillroll.streaming.batches import BYTES_PER_BATCH, stream_folder, write_batch_once


def added_up(aggregates: DataFrame) -> DataFrame:
    """Changes of the customers' aggregates, merged into one row per customer."""
    sums = ["frequency", "history_sum", "future_sum", "future_lines"]
    latest = F.max("last_history").alias("last_history")
    return aggregates.groupBy("customer_id").agg(latest, *[F.sum(c).alias(c) for c in sums])


def changes(new_days: DataFrame, earlier_days: DataFrame, earlier_cutoff: dt.date | None, now: feat.Horizon) -> DataFrame:
    """What new days and a moved cutoff change in the customers' aggregates."""
    passed = feat.history_rows(earlier_days, now)
    if earlier_cutoff is not None:
        passed = passed.where(F.col("purchase_date") > F.lit(earlier_cutoff))
    gained = feat.customer_aggregates(new_days.unionByName(passed), now, "lines", "amount")
    no_longer_future = passed.select(
        "customer_id", (-F.col("amount")).alias("future_sum"), (-F.col("lines")).alias("future_lines")
    )
    return added_up(gained.unionByName(no_longer_future, allowMissingColumns=True))


def moved_horizon(earlier: feat.Horizon, latest: dt.date | None, horizon_days: int) -> feat.Horizon:
    """The horizon once a batch whose latest date is ``latest`` has come in."""
    max_date = max((d for d in (earlier.max_date, latest) if d is not None), default=None)
    cutoff = None if max_date is None else max_date - dt.timedelta(days=horizon_days)
    if earlier.cutoff is not None and cutoff < earlier.cutoff:
        raise ValueError(f"the cutoff {earlier.cutoff} can't move back; a longer horizon needs a new checkpoint")
    return feat.Horizon(max_date, cutoff, None, horizon_days)


def _up_to(spark: SparkSession, folder: str, batches: str, merged: str, batch_id: int) -> DataFrame:
    """The latest merged rows up to a batch, and those of every batch after them."""
    rows = spark.read.parquet(f"{folder}/{batches}").where(F.col("batch_id") <= batch_id)
    merged_ids = [b for b in _batch_ids(spark, f"{folder}/{merged}") if b <= batch_id]
    if not merged_ids:
        return rows.drop("batch_id")
    last = max(merged_ids)
    newer = rows.where(F.col("batch_id") > last).drop("batch_id")
    return spark.read.parquet(f"{folder}/{merged}/batch_id={last}").unionByName(newer)


def _published_horizon(spark: SparkSession, folder: str, batch_id: int, horizon_days: int) -> feat.Horizon:
    if batch_id < 0:
        return feat.Horizon(None, None, None, horizon_days)
    row = spark.read.parquet(f"{folder}/horizon/batch_id={batch_id}").first()
    return feat.Horizon(row["max_date"], row["cutoff"], None, horizon_days)


def _batch_ids(spark, path: str) -> list[int]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    ids = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def _publish_batch(target: str, checkpoint: str, horizon_days: int, compact_every: int):
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = stream_folder(spark, target, checkpoint)
        write_batch_once(feat.daily_totals(feat.usable_lines(batch)), f"{folder}/days/batch_id={batch_id}")
        new_days = spark.read.parquet(f"{folder}/days/batch_id={batch_id}")
        earlier = _published_horizon(spark, folder, batch_id - 1, horizon_days)
        now = moved_horizon(earlier, new_days.agg(F.max("purchase_date")).first()[0], horizon_days)
        earlier_days = _up_to(spark, folder, "days", "pending", batch_id - 1)
        changed = changes(new_days, earlier_days, earlier.cutoff, now)
        write_batch_once(changed, f"{folder}/changes/batch_id={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            pending = feat.future_rows(_up_to(spark, folder, "days", "pending", batch_id), now)
            write_batch_once(pending, f"{folder}/pending/batch_id={batch_id}")
            aggregates = added_up(_up_to(spark, folder, "changes", "aggregates", batch_id))
            write_batch_once(aggregates, f"{folder}/aggregates/batch_id={batch_id}")
        dates = spark.createDataFrame([(now.max_date, now.cutoff)], "max_date date, cutoff date")
        write_batch_once(dates, f"{folder}/horizon/batch_id={batch_id}")

    return publish


def start_training_stream(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType,
    folder: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    horizon_days: int = feat.DEFAULT_HORIZON_DAYS,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Stream Parquet files of purchase lines from ``source_folder`` and keep the
    training table published below ``folder``."""
    lines = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_folder)
    )
    writer = lines.writeStream.foreachBatch(_publish_batch(folder, checkpoint, horizon_days, compact_every)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_training_table(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The training table over everything up to the last published batch."""
    folder = stream_folder(spark, folder, checkpoint)
    last = max(_batch_ids(spark, f"{folder}/horizon"))
    aggregates = added_up(_up_to(spark, folder, "changes", "aggregates", last))
    anchor = aggregates.agg(F.max("last_history")).first()[0]
    return feat.training_rows(aggregates, feat.Horizon(None, None, anchor, 0), [])
