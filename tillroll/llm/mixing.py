"""Mixing sources to target weights over the course of training.

Targets: sources share a word budget by weight; none may exceed a multiple of
its own size, and what it cannot take is shared again among the others.
Order: each source's weight changes linearly over training.  Its integral is
the source's cumulative demand for words; inverting it turns a document's place
in its source's word stream into a training position, and documents are sorted
by position.

Sums along a source run in two levels (hash buckets, then rows of a bucket), so
a source with most of the rows spreads over many tasks.

Defined cases: a null or blank text has size 0; a null source is a source of
its own, last in order; ties in the hash order fall back to id and size; rows
that repeat an id each count; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import join_keys, stored, text_hash
from tillroll.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
# Weight at the start of training over the mean weight, less one; the end mirrors it.
TILTS = (0.5, 0.0, -0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words each source gives, from ``source, source_size``: ``weight * level``, at most ``most`` times its size.

    With sources in ascending order of the level at which they fill up, the
    level that the budget reaches if all earlier ones are full rises until the
    first source that does not fill, and falls after it.  The true level is
    therefore the maximum.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = sizes.withColumn("place", order).withColumn("weight", cycle(weights, F.col("place")))
    cap = F.lit(most) * F.col("source_size")
    by_filling = Window.orderBy(cap / F.col("weight"), "place")
    rest = F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    full = F.coalesce(F.sum(cap).over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy(F.lit(1))
    budget = F.lit(share) * F.sum("source_size").over(everything)
    return (
        listed.withColumn("level", (budget - full) / rest)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
        .drop("level", "weight")
    )


def cycle(values: Sequence[float], place: Column) -> Column:
    """``values[place]``, starting over at the end."""
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def position(demand: Column, tilt: Column) -> Column:
    """Training time at which a source has given the share ``demand`` of its words.

    The weight ``1 + tilt * (1 - 2t)`` has the integral ``(1 + tilt) * t - tilt * t**2``.
    """
    root = F.sqrt(F.greatest(F.pow(1 + tilt, F.lit(2.0)) - 4 * tilt * demand, F.lit(0.0)))
    return F.when(tilt == 0, demand).otherwise((1 + tilt - root) / (2 * tilt))


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``doc_id, source, text_hash, size, source_size, target, taken, positions``.

    ``positions`` has a training time from 0 to 1 for each time the document is
    read; a document is taken whole, so a source misses its target by half a
    document at most.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = stored(docs.select("doc_id", "source", text_hash().alias("text_hash"), words.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = stored(source_targets(totals, weights, share, most), "mix-targets")

    draw = F.xxhash64(F.lit(seed), "doc_id")
    slots = F.ceil(F.sqrt("source_rows"))
    dealt = (
        join_keys(sized, targets, ["source"])
        .withColumn("draw", draw)
        .withColumn("slot", F.pmod(F.shiftright("draw", 20), slots))
    )
    slot_sizes = dealt.groupBy("place", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("place").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_sizes.select("place", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("from"))
    inside = Window.partitionBy("place", "slot").orderBy("draw", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.join(starts, ["place", "slot"]).withColumn("start", F.col("from") + before)

    reads = F.array(*[F.col("start") + n * F.col("source_size") for n in range(math.ceil(most))])
    taken = F.filter(reads, lambda at: at + F.col("size") / 2 < F.col("target"))
    return placed.withColumn("reads", taken).select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        (F.size("reads") * F.col("size")).alias("taken"),
        F.transform("reads", lambda at: position(at / F.col("target"), cycle(tilts, F.col("place")))).alias("positions"),
    )


def in_training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents, all columns, as often as the mix takes them, range-sorted by training position.

    Readings belong to an id, a source and a text together, so documents without
    an id, or that share one, each get their own.
    """
    # As one column, which is never null itself, the key serves both steps: the texts are shuffled by it once.
    places = mixed.select(F.struct("doc_id", "source", "text_hash").alias("__key"), F.explode("positions").alias("__position"))
    # Rows that agree in all three stand for each other; the mix lists the readings of every one.
    key = F.struct("doc_id", "source", text_hash().alias("text_hash")).cast(places.schema["__key"].dataType)
    rows = docs.withColumn("__key", key).dropDuplicates(["__key"])
    ordered = rows.join(places, "__key").repartitionByRange("__position", "doc_id")
    return ordered.sortWithinPartitions("__position", "doc_id").select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, in the order of its first reading."""
    mixed = mixture(read_table(spark, data_dir, "documents"))
    first = F.get("positions", F.lit(0))
    return mixed.orderBy(F.asc_nulls_last(first), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
