"""Phrases of small made-up texts, against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tillroll.llm.phrases import TILE, collocations, pair_counts

DOCS = "doc_id long, text string, lang string, word string, n string"


def plain(docs, least, longest, top):
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, *_ in docs:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"][size].update(zip(*(words[k:] for k in range(size))))
    out = []
    for lang, by_size in counts.items():
        f = {p: n for c in by_size.values() for p, n in c.items()}
        total, rows = sum(by_size[1].values()), []
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {(p[i:j], f[p]) for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        for p in frequent:
            if (p, f[p]) not in inside:
                cuts = [(1000 * f[p] * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, total, -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(8)
    words = ["a", "B", "b", "cc", "É", "é", "d d", "e", "f\x1cg"]
    # Made-up texts of few words, so that phrases of every length repeat.
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\r\n"]) for _ in range(60)) for _ in range(60)]
    texts += ["one and the same line."] * 12 + [None, "", " ", "x", "x " * 3000, "a" * 5000 + " b"] + ["a" * 300 + " end"] * 9
    docs = [(n, t, (None, "en", "de")[n % 3], "w", "n") for n, t in enumerate(texts)]
    rows = spark.createDataFrame(docs, DOCS)
    expected = plain(docs, 4, 5, 150)
    assert len(expected) > 200
    for most_named in (1_000_000, 3):
        assert sorted(map(tuple, collocations(rows, 4, 5, 150, most_named).collect())) == sorted(expected)
    assert collocations(rows.limit(0)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    random = np.random.default_rng(1)
    left = np.append(random.integers(0, 40, 400_000), random.integers(0, 3 * TILE, 5_000))
    right = np.append(random.integers(TILE, TILE + 50, 400_000), random.integers(0, 1 << 62, 5_000))
    found = list(zip(*(c.tolist() for c in pair_counts(left, right))))
    assert len(found) == len(set(found)) and {(a, b): n for a, b, n in found} == Counter(zip(left.tolist(), right.tolist()))
    assert [len(c) for c in pair_counts(left[:0], right[:0])] == [0, 0, 0]
