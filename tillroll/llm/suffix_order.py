"""Order of the suffixes of many strings of numbers, by a distributed difference cover.

Of every three places in a string, two are sampled.  Their triples are sorted
and named by rank.  The names form strings a third as long, whose triples are
sorted and named in the same way; this orders the sampled suffixes by nine
numbers.  Each remaining suffix is one or two numbers followed by a sampled one,
so sorting by both merges it with the others, and equal prefixes lie side by side.

All sorting is by ranges with the place as last key, so equal suffixes spread
over tasks however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import discard, stored

# Stands for the numbers after a string's end.
END = -(2**63)
PLACE = ["copy", "place"]


def named(rows: DataFrame) -> DataFrame:
    """``copy, place, name``, where ``name`` orders the triples ``x, y, z`` of ``rows``."""
    triples = rows.select(*"xyz").distinct().repartitionByRange(*"xyz").sortWithinPartitions(*"xyz")
    names = stored(triples.withColumn("name", F.monotonically_increasing_id()), "suffixes-names")
    found = stored(rows.join(names, [*"xyz"]).select(*PLACE, "name"), "suffixes-named")
    discard(names)
    return found


def following(value: str, along: Window, step: int, ahead: int) -> Column:
    """``value`` of the place ``ahead * step`` further on, or ``END`` where the string ends before."""
    there = F.lead("place", ahead).over(along) == F.col("place") + ahead * step
    return F.when(there, F.lead(value, ahead).over(along)).otherwise(END)


def sampled_suffixes(letters: DataFrame) -> DataFrame:
    """``copy, place, rank`` of two of every three suffixes."""
    names = named(letters.filter("place % 3 > 0").select(*PLACE, *"xyz"))
    along = Window.partitionBy("copy", F.col("place") % 3).orderBy("place")
    shorter = names.select(*PLACE, F.col("name").alias("x"), *[following("name", along, 3, k).alias(c) for k, c in ((1, "y"), (2, "z"))])
    ranked = named(shorter)
    discard(names)
    return ranked.withColumnRenamed("name", "rank")


def merged_suffixes(letters: DataFrame) -> DataFrame:
    """``list, a, b, c`` by which suffixes sort, with ``whole`` and their place.

    Sampled suffixes sort by rank.  Each other one meets those that begin one
    place and two places before a sampled suffix in a list each.
    """
    ranked = letters.select(*PLACE, "x", "y", "whole").join(sampled_suffixes(letters), PLACE, "left")
    along = Window.partitionBy("copy").orderBy("place")
    ranked = ranked.withColumns({f"after{k}": following("rank", along, 1, k) for k in (1, 2)})
    none, kind = F.lit(END), F.col("place") % 3

    def key(number: int, *parts: Column) -> Column:
        return F.struct(F.lit(number).alias("list"), *[p.alias(c) for p, c in zip(parts, "abc")])

    own, one, two = key(0, F.col("rank"), none, none), key(1, F.col("x"), F.col("after1"), none), key(2, F.col("x"), F.col("y"), F.col("after2"))
    keys = F.when(kind == 0, F.array(one, two)).when(kind == 1, F.array(own, one)).otherwise(F.array(own, two))
    return ranked.select(*PLACE, "whole", F.inline(keys))


def equal_neighbours(letters: DataFrame) -> DataFrame:
    """``copy, place, settled, example``: whether ``whole`` equals a neighbour's in the order of suffixes.

    ``letters`` has ``copy, place``, the numbers ``x, y, z`` from there on, and
    ``whole``, a digest of the prefix to compare.  Of equal neighbours, at least
    one is an ``example``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, before = None, False
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            whole = rows["whole"].to_numpy()
            same = np.append(before, whole[1:] == whole[:-1])
            held, before = rows.iloc[-1:], same[-1]
            yield rows.iloc[:-1][PLACE].assign(settled=same[:-1] | same[1:], example=~same[:-1])
        if held is not None:
            yield held[PLACE].assign(settled=before, example=not before)

    order = ["list", "a", "b", "c", *PLACE]
    merged = merged_suffixes(letters).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = merged.select(*PLACE, "whole").mapInPandas(compare, "copy long, place int, settled boolean, example boolean")
    return compared.groupBy(*PLACE).agg(F.bool_or("settled").alias("settled"), F.bool_or("example").alias("example"))
