"""Repeated stretches of small made-up texts, against a plain search, and the order of suffixes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm.repeats import without_repeats
from tillroll.llm.suffix_order import END, equal_neighbours

DOCS = "doc_id long, text string, digest string, start int, kept_in string"


def plain(texts: list[str | None], least: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + least] for t in raw for i in range(len(t) - least + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - least + 1):
            if counts[t[i : i + least]] > 1:
                gone[i : i + least] = [True] * least
        edges = [i for i in range(len(t) + 1) if (i and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)

    def noise(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))

    passage, line = noise(400), noise(70)
    texts: list[str | None] = [noise(draw.randint(0, 300)) for _ in range(30)]
    for _ in range(40):  # parts of one passage, with different text on both sides
        a = draw.randint(0, 330)
        texts.append(noise(draw.randint(0, 90)) + passage[a : a + draw.randint(20, 200)] + noise(draw.randint(0, 90)))
    texts += [noise(50) + line + noise(50) for _ in range(40)]
    texts += [line[:35] + "X" + line[36:], line[:50] + passage[:50] + line[20:], passage * 2, "a" * 500, "ab" * 100, "a" * 39, "b" * 40, "b" * 40]
    return texts + [texts[5]] * 3 + [None, "", " "]


@pytest.mark.parametrize("least", [40, 64])
def test_removed_bytes_equal_a_plain_search(spark, least):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n if n % 9 else None, t, "x", n, "y") for n, t in enumerate(texts)], DOCS)
    found = {r["start"]: (bytes(r["kept"]), [tuple(c) for c in r["removed"]]) for r in without_repeats(docs, least).collect()}
    for n, expected in enumerate(plain(texts, least)):
        assert found[n] == expected, (n, texts[n])
    assert without_repeats(docs.limit(0)).count() == 0


def test_suffixes_with_equal_beginnings_are_neighbours(spark):
    draw = random.Random(6)
    strings = {n * 7: [draw.randint(0, 2) for _ in range(draw.randint(1, 40))] for n in range(60)}
    rows = [
        (n, k, *(s + [END] * 2)[k : k + 3], hash(tuple(s[k : k + 9])), n % 2 == 0)
        for n, s in strings.items() for k in range(len(s))
    ]
    letters = spark.createDataFrame(rows, "copy long, place int, x long, y long, z long, whole long, example boolean").drop("example")
    counts = Counter(r[5] for r in rows)
    found = {(r["copy"], r["place"]): r for r in equal_neighbours(letters).collect()}
    assert len(found) == len(rows)
    # Only a neighbour across two tasks can be missed.
    missed = [r for r in rows if found[r[:2]]["settled"] != (counts[r[5]] > 1)]
    assert len(missed) < 16 and all(counts[r[5]] > 1 for r in missed)
    assert {r[5] for r in rows if found[r[:2]]["example"]} == set(counts)
