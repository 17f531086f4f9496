"""Writing helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import may_replace, write_mode


def write_parquet_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back the written files cuts the lineage: later steps start from
    stored data rather than recomputing the job, and a lost executor costs
    only the files it was writing.  An existing path is replaced only inside
    this run's own folders.
    """
    df.write.mode(write_mode(path)).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str, str], None]) -> str | None:
    """Put new content at ``path``; return where its earlier content is kept, if there was any.

    ``write`` takes a location and a save mode.  Inside this run's own folders it
    overwrites.  Anywhere else it writes beside the target, and the finished
    folder then takes the target's name, so readers never see half a result and
    a failed write leaves the target as it was.  The earlier content, a folder or
    a single file, moves to ``_before-<name>-<id>`` beside it, a name that
    Spark's readers skip.  It is never deleted.
    """
    if may_replace(path):
        write(path, "overwrite")
        return None
    parent, name = path.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    fresh, kept = f"{parent}/_new-{name}-{run}", f"{parent}/_before-{name}-{run}"
    write(fresh, "errorifexists")
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not files.rename(jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)):
            raise OSError(f"could not move {source} to {target}")

    replaced = files.exists(jvm.org.apache.hadoop.fs.Path(path))
    if replaced:
        move(path, kept)
    try:
        move(fresh, path)
    except Exception:
        if replaced:
            move(kept, path)
        raise
    return kept if replaced else None
