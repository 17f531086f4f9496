"""Repeatable hashing: line keys and weighted label draws.

Both are built on Spark's ``xxhash64``, which gives the same value for the same
input on every executor and every cluster, unlike ``rand`` or
``monotonically_increasing_id``, which depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_hash(columns: Sequence[str], *extra: Column) -> Column:
    """64-bit hash of column values in which a null differs from every value.

    ``xxhash64`` skips nulls, so each value is preceded by its null flag; that
    keeps ``(null, 'a')`` apart from ``('a', null)``.
    """
    parts: list[Column] = []
    for name in columns:
        c = F.col(name)
        parts.extend([c.isNull(), c])
    return F.xxhash64(*parts, *extra)


def weighted_choice(key: Column, seed: int, labels: Sequence[tuple[str, int]]) -> Column:
    """Label drawn with probability ``weight / total``, repeatable from seed and key.

    The key's hash picks a point in ``[0, total)``; labels own consecutive
    ranges as wide as their integer weights, so zero weights are never drawn
    and bucket edges are exact.
    """
    total = sum(w for _, w in labels)
    if total <= 0:
        raise ValueError("label weights must have a positive total")
    point = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key), F.lit(total).cast("bigint"))
    expr = None
    upper = 0
    for label, weight in labels:
        if weight <= 0:
            continue
        upper += weight
        cond = point < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
