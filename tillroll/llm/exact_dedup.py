"""Exact deduplication with frequent texts settled on the map side.

A text's digest ignores ASCII white space.  Misra-Gries summaries find the
digests that hold a noticeable share of all rows; there are at most
``capacity + 1`` of them, so their winners are broadcast and their rows never
shuffled.  All other digests are small enough for an ordinary shuffle.

Defined cases: a null text counts as empty, and empty texts are equal; among
equal texts the one with most characters stays, then the smallest id (null
last); rows that repeat an id and a text are one document; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def frequent_digests(digests: DataFrame, n_rows: int, capacity: int) -> DataFrame:
    """Digests that may hold over ``n_rows / (capacity + 1)`` rows, at most ``capacity + 1``.

    Each task keeps at most ``capacity`` counters; when a batch brings more,
    the largest counter that falls out is subtracted from all.  Counters
    undercount by ``n_rows / (capacity + 1)`` at most, over all tasks
    together, so every digest with twice that many rows is found.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: Counter = Counter()
        for batch in batches:
            counters.update(batch["digest"].map(bytes))
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = Counter({k: n - cut for k, n in counters.items() if n > cut})
        yield pd.DataFrame({"digest": list(counters), "n": list(counters.values())})

    return (
        digests.select("digest")
        .mapInPandas(summarise, "digest binary, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > max(1, n_rows // (capacity + 1)))
        .select("digest")
    )


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text without white space."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, digest`` (SHA-256 of the text without white space)."""
    chars = F.length(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest"), chars.alias("chars")),
        "exact-dedup",
    )
    frequent = stored(frequent_digests(rows, rows.count(), capacity), "exact-dedup-frequent")
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    winners = (
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    )
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep_id", F.first("doc_id").over(group.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))))
        .withColumn("group_size", F.count("*").over(group))
    )
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, all columns kept.

    Where several rows of a group have the id that stays, or none of them has
    an id, one row with the most characters stays.
    """
    kept = exact_groups(docs).filter("kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__kept")).distinct()
    rows = docs.withColumn("__digest", text_digest("text"))
    wanted = (F.col("__digest") == F.col("__kept")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    longest = Window.partitionBy("__digest").orderBy(F.desc(F.length("text")))
    first = rows.join(kept, wanted, "left_semi").withColumn("__copy", F.row_number().over(longest))
    return first.filter("__copy = 1").drop("__copy", "__digest")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    groups = exact_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS kept,
       text_sha256
FROM d
"""
