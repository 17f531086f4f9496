"""Line keys and weighted label assignment.

A purchase export can hold exact repeated rows, so a line key cannot be a hash
of the values alone.  Identical rows are counted with one grouped aggregate and
numbered 1..n; the key hashes the values together with that number.  The key
therefore depends only on the row and its rank among its copies: reruns, other
partitionings and other row orders give the same keys.

A group of copies can be huge (a re-delivered chunk of the file).  Groups above
``chunk_rows`` are cut into ranges that are spread over tasks before the rows
are regenerated, so no single task materialises a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.hashing import value_hash, weighted_choice

DEFAULT_CHUNK_ROWS = 1_000_000


def rank_copies(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every row plus ``copy_rank``: its number 1..n among rows identical to it."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    one = F.lit(1).cast("bigint")
    small = counted.where(copies <= chunk_rows).select(
        *cols, F.explode(F.sequence(one, copies)).alias("copy_rank")
    )
    size = F.lit(chunk_rows).cast("bigint")
    big = (
        counted.where(copies > chunk_rows)
        .select(
            *cols,
            "_copies",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / size))).alias(
                "_chunk"
            ),
        )
        .repartition("_chunk")
        .select(
            *cols,
            F.explode(
                F.sequence(F.col("_chunk") * size + 1, F.least(copies, (F.col("_chunk") + 1) * size))
            ).alias("copy_rank"),
        )
    )
    return small.unionByName(big)


def with_line_key(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All columns plus ``line_key``, a repeatable 64-bit key per line."""
    cols = df.columns
    ranked = rank_copies(df, chunk_rows)
    return ranked.select(*cols, value_hash(cols, F.col("copy_rank")).alias("line_key"))


def load_labels(weights: DataFrame, domain: str) -> list[tuple[str, int]]:
    """The (label, weight) list of one domain, in label order.

    The list is configuration and becomes a literal CASE expression.
    """
    rows = (
        weights.where(F.col("domain") == domain)
        .select("label", "weight")
        .distinct()
        .orderBy("label")
        .collect()
    )
    return [(r["label"], int(r["weight"])) for r in rows]


def assign_labels(
    keyed: DataFrame, key: str, labels: Sequence[tuple[str, int]], seed: int, out: str
) -> DataFrame:
    """``key`` plus one label per row drawn by weight from ``seed`` and the key."""
    return keyed.select(key, weighted_choice(F.col(key), seed, labels).alias(out))


def normalized_weights(weights: DataFrame) -> DataFrame:
    """Each label's share of its domain's total weight."""
    total = F.sum("weight").over(Window.partitionBy("domain"))
    return weights.select(
        "domain", "label", "weight", (F.col("weight") / total).cast("double").alias("share")
    )
