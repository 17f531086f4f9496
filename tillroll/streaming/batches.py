"""Exactly-once output of micro-batches.

A micro-batch that fails after writing part of its output is run again with
the same batch id and the same input.  Each batch therefore writes into its
own folder: a folder that holds a completed write (Spark's success marker) is
left as it is, and only a folder this batch started without finishing is
written again.

Batch ids start over with a new checkpoint, which also takes in all files
anew.  Each checkpoint's output therefore lies in a folder of its own, named by
the query id that the checkpoint stores.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# A batch costs some seconds however little it holds, so its size is set by bytes, not by files.
BYTES_PER_BATCH = 1 << 30


def _exists(df: DataFrame, path: str) -> bool:
    sc = df.sparkSession.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def stream_folder(spark: SparkSession, folder: str, checkpoint: str) -> str:
    """The part of ``folder`` that the stream with this checkpoint writes to."""
    stored = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return f"{folder}/stream-{json.loads(stored)['id']}"


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one batch's output to ``path`` unless an earlier attempt completed it."""
    if _exists(df, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)
