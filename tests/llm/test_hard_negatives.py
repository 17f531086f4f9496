"""Hard negatives on small made-up vectors, against a full search."""

from __future__ import annotations

import random
from math import floor

from pyspark.sql import functions as F

from tillroll.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, part string, score string"


def full_search(rows, is_anchor, scale=256):
    whole = [(i, [floor(scale * x) for x in v], label) for i, v, label, *_ in rows]
    out = set()
    for a, v, label in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(inside, 1)}
    return out


def test_hard_negatives_equal_a_full_search(spark):
    draw = random.Random(4)
    # Made-up vectors on a coarse grid, so that many scores tie, with one label on half of them.
    rows = [(i, [draw.randint(-3, 6) / 8 for _ in range(6)], max(0, draw.randint(-3, 3)), "x", "y") for i in range(400)]
    rows += [(400 + i, rows[0][1], rows[0][2], "x", "y") for i in range(20)]
    expected = full_search(rows, lambda i: i % 9 == 0)
    assert len(expected) > 300
    for block_rows in (50, 8192):
        found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 9 == 0, block_rows=block_rows)
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_odd_vectors_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (2, [0.9, 0.0], 3)]
    bad = [(3, None, 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1), (6, [float("inf"), 1.0], 2), (7, [1.0], 1),
           (8, [], 1), (9, [0.8, 0.0], None), (None, [0.8, 0.0], 2), (10, [1e30, 0.0], 2)]
    schema = "vec_id long, embedding array<double>, label int"
    found = hard_negatives(spark.createDataFrame(good + bad, schema), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 256 * 179)]
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
