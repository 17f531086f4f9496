"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Vectors are turned into whole numbers and scored by their exact inner product
with an anchor.  Every block of candidates keeps one sorted list per dimension.
An anchor reads the lists from the end that its sign in that dimension favours,
and scores each vector it meets.  What it has not met yet can't score higher
than the threshold, the sum of the lists' current values times the anchor's.
Reading stops once the threshold is strictly below the last wanted score of
every window, so equal scores are all met and ties are settled by id.

An anchor's positives are its best rows of the same label.  Each positive opens
a window of scores just below its own, and the best rows of other labels inside
it are the hard negatives: close enough to teach something, but not so close
that they are likely to be unlabelled positives.

Candidates and anchors are dealt to tasks in blocks of bounded size, so a label
or a region with most of the rows spreads over many tasks.

Defined cases: rows without an id, a label or a vector take no part, nor do
vectors of another length than most, those with null or non-finite components,
and those whose scores would not fit 64 bits; of rows that repeat an id, the
smallest by label and vector counts; an anchor without positives, and a window
without rows, give no result; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

SCALE = 256
# Candidates, and anchors, that meet in one task.
BLOCK_ROWS = 8_192
FIRST_DEPTH = 8


def best_in_windows(
    ids: np.ndarray, points: np.ndarray, lists: np.ndarray, allowed: np.ndarray,
    anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the places and scores of the ``k`` best allowed points inside it.

    ``lists`` holds, per dimension, the points' places in ascending order of value.
    """
    rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
    met = np.zeros(len(points), bool)
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, FIRST_DEPTH
    while True:
        end = min(depth + step, len(points))
        reached = np.zeros(len(points), bool)
        reached[lists[depth:end, rising]] = True
        reached[lists[len(points) - end : len(points) - depth, falling]] = True
        if end == len(points):
            reached[:] = True
        new = np.flatnonzero(reached & ~met)
        met[new] = True
        new = new[allowed[new]]
        places, scores = np.append(places, new), np.append(scores, points[new] @ anchor)
        edge = points[lists[end - 1, rising], rising] @ anchor[rising]
        edge += points[lists[len(points) - end, falling], falling] @ anchor[falling]
        best, open_windows = [], False
        for low, high in zip(lows, highs):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((ids[places[inside]], -scores[inside]))[:k]]
            best.append((places[inside], scores[inside]))
            open_windows |= edge >= (scores[inside[-1]] if len(inside) == k else low)
        if end == len(points) or not open_windows:
            return best
        depth, step = end, 2 * step


def whole_vectors(rows: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``vec_id, label, vector, is_anchor`` of the rows that take part, ``vector`` in whole numbers."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    given = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
    given = given.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fine)
    length = given.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length["size"] if length else 1
    most = float(int((2**62 / size) ** 0.5))
    scaled = F.transform("embedding", lambda x: F.floor(F.when(F.abs(x) * scale < most, x * scale)))
    once = given.filter(F.size("embedding") == size).select("vec_id", F.struct("label", scaled.alias("vector"), "is_anchor").alias("row"))
    once = once.filter(F.forall("row.vector", lambda x: x.isNotNull()))
    return once.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def search(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool, block_rows: int) -> DataFrame:
    """The ``k`` best rows in each anchor's windows: ``anchor_id, window, rank, vec_id, score``.

    ``anchors`` has ``vec_id, label, vector`` and ``windows``, an array of
    ``window, low, high``.  With ``same_label`` only rows of the anchor's label
    count, otherwise only those of other labels.
    """
    part = F.col("label").cast("string") if same_label else F.lit("")
    draw = F.xxhash64("vec_id")
    sides = {"block": candidates.withColumn("part", part), "group": anchors.withColumn("part", part)}
    counts = {n: side.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias(f"{n}s")) for n, side in sides.items()}
    grid = stored(counts["block"].join(counts["group"], "part"), "negatives-grid")
    dealt = {}
    for own, other in (("block", "group"), ("group", "block")):
        each = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        placed = sides[own].join(grid, "part").withColumn(own, F.pmod(draw, f"{own}s"))
        placed = placed.select("*", each)
        # New names for the columns, since both sides may come from the same rows.
        dealt[own] = placed.select(*[F.col(c).alias(c) for c in placed.columns if c not in ("blocks", "groups")])

    def compare(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {name: [] for name in ("anchor_id", "window", "vec_id", "score")}
        if len(found) and len(asking):
            ids, points = found["vec_id"].to_numpy(), np.stack(found["vector"])
            labels, lists = found["label"].to_numpy(), np.argsort(points, axis=0, kind="stable")
            for vec_id, label, vector, windows in zip(*(asking[c] for c in ("vec_id", "label", "vector", "windows"))):
                allowed = (ids != vec_id) & ((labels == label) == same_label)
                lows, highs = (np.array([w[end] for w in windows], np.int64) for end in ("low", "high"))
                best = best_in_windows(ids, points, lists, allowed, vector, lows, highs, k)
                for window, (places, scores) in zip(windows, best):
                    out["anchor_id"] += [vec_id] * len(places)
                    out["window"] += [window["window"]] * len(places)
                    out["vec_id"] += ids[places].tolist()
                    out["score"] += scores.tolist()
        return pd.DataFrame(out)

    keys = ["part", "block", "group"]
    pairs = dealt["block"].groupBy(*keys).cogroup(dealt["group"].groupBy(*keys))
    best = pairs.applyInPandas(compare, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: int = SCALE, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives of each row where ``is_anchor`` holds, from ``vec_id, embedding, label``.

    A negative scores from ``least_percent`` to ``most_percent`` of the positive's score.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    whole = stored(whole_vectors(rows, is_anchor, scale), "negatives-vectors")
    anchors = whole.filter("is_anchor").drop("is_anchor")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    near = search(whole, anchors.withColumn("windows", everything), positives, True, block_rows)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")

    # Whole scores s with least * positive <= 100 * s <= most * positive; no such s if the positive is below 0.
    def share(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(20,0)") * percent / 100

    windows = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(
            F.struct(
                F.col("positive_id").alias("window"),
                F.ceil(share(least_percent)).cast("long").alias("low"),
                F.floor(share(most_percent)).cast("long").alias("high"),
            )
        ).alias("windows")
    )
    found = search(whole, anchors.join(windows, "vec_id"), negatives, False, block_rows)
    found = found.withColumnsRenamed({"window": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
