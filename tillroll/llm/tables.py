"""Small helpers that the text operators share."""

from __future__ import annotations

import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder


# Thai, Lao, Burmese, Khmer, Japanese and Chinese, which don't put spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# A word, or a character of those scripts.
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")

# Where this run wrote the tables that are still in use.
_PLACES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Whether Spark removes a query's shuffle files when the query ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    The written table cuts the lineage, so a lost executor costs no recomputed
    text pass, and later steps may read it several times.  The shuffle files
    behind it aren't needed any more, so a job of many steps only has those of
    one step on its disks.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/rows"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _PLACES[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_PLACES.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def text_hash() -> Column:
    """Tells different texts under the same id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which a null key equals a null key."""
    other = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    condition = None
    for k in keys:
        same = left[k].eqNullSafe(other[f"__{k}"])
        condition = same if condition is None else condition & same
    joined = left.join(other, condition, how)
    return joined.drop(*[f"__{k}" for k in keys])


def drawn(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows by the order of a hash of their ids.

    Only rows below a hash limit are sorted, about twice as many as wanted in
    all, so what the sort gathers doesn't grow with the number of partitions.
    """
    draw = F.pmod(F.xxhash64(id_col), F.lit(2**31))
    limit = int(2**31 * min(1.0, (2 * most + 100) / max(1, rows.count())))
    return rows.filter(draw < limit).orderBy(draw, id_col).limit(most)
