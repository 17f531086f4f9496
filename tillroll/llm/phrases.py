"""Phrases whose words occur together far more often than by chance.

Words get numbers by frequency.  Neighbouring numbers form pairs, and the table
of all pairs is cut into square tiles.  Tiles of frequent words are dense and
are counted by direct address; in the others, the pairs that occur are sorted
and counted as coordinates.  Frequent pairs are numbered by frequency again, and
two overlapping phrases of n words are a pair that stands for one of n + 1
words, so each further length repeats the same step.

A task holds the numbers of at most ``most_named`` words or phrases.  Any others
are numbered by a 62-bit hash instead, so they are counted as well.

Every count belongs to one language.  A phrase's score compares its frequency
with what its two parts would give if they met by chance, at the cut where that
is least surprising.  A phrase that only ever occurs inside one longer phrase is
left out.

Defined cases: a null text is empty; a null language is ``und``; equal scores go
by frequency, then by the phrase's bytes; rows that repeat an id all count; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.sources.tables import read_table

LEAST_COUNT = 100
LONGEST = 5
TOP = 2_000
# Words or phrases whose numbers every task holds, and the longest such word in bytes.
MOST_NAMED = 1_000_000
LONGEST_NAMED = 100
TILE = 1_024
# Pairs, and different words, that a task gathers before it passes their counts on.
BUFFER_PAIRS = 1_000_000
BUFFER_WORDS = 300_000
NO_PHRASE = -1
HASHED = 1 << 62

# Lower case for A-Z, one mark for the ends of pieces, and one for white space.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TABLE = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def tokens(text: bytes) -> list[bytes]:
    """Words in order, with a line feed where a piece ends."""
    return [w for w in text.translate(TABLE).replace(b"\n", b" \n ").split(b" ") if w]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts.setdefault(lang, Counter()).update(tokens(text))
                if sum(map(len, counts.values())) > BUFFER_WORDS:
                    yield from listed(counts)
                    counts = {}
        yield from listed(counts)

    def listed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(b"\n", None)
            columns = [pa.array([lang] * len(words)), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())]
            yield pa.record_batch(columns, ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each pair, marked as one."""
    code = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64)
    for shift, factor in ((31, 0xBF58476D1CE4E5B9), (29, 0x94D049BB133111EB), (32, 1)):
        code = (code ^ code >> np.uint64(shift)) * np.uint64(factor)
    return (code & np.uint64(HASHED - 1)).astype(np.int64) | HASHED


class Numbers:
    """Numbers of frequent pairs, by rank; pairs outside it have a hashed number, or none if it is complete."""

    def __init__(self, left: np.ndarray, right: np.ndarray, complete: bool):
        codes = mixed(left, right)
        self.order = np.argsort(codes)
        self.codes, self.left, self.right, self.complete = codes[self.order], left, right, complete

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = mixed(left, right)
        rest = np.full(len(codes), NO_PHRASE) if self.complete else codes
        if not len(self.codes):
            return rest
        rank = self.order[np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)]
        return np.where((self.left[rank] == left) & (self.right[rank] == right), rank, rest)


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair once, with its count.

    A tile with at least a quarter as many pairs as cells is counted by direct address.
    """
    found = []
    small = (left < TILE * TILE) & (right < TILE * TILE)
    tile = np.where(small, left // TILE * TILE + right // TILE, -1)
    tiles, sizes = np.unique(tile[small], return_counts=True)
    for dense in tiles[sizes >= TILE * TILE // 4]:
        inside = tile == dense
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        at = np.flatnonzero(cells)
        found.append((dense // TILE * TILE + at // TILE, dense % TILE * TILE + at % TILE, cells[at]))
        left, right, tile = left[~inside], right[~inside], tile[~inside]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
    found.append((left[first], right[first], np.diff(np.append(first, len(left)))))
    return tuple(np.concatenate(c) for c in zip(*found))


def flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def overlapping(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Slices that hold each pair of neighbours once, since a batch can be much larger than what a task should sort."""
    for start in range(0, len(numbers) - 1, BUFFER_PAIRS):
        yield numbers[start : start + BUFFER_PAIRS + 1]


def frequent_pairs(numbered: DataFrame, least: int) -> DataFrame:
    """``left, right, n`` of neighbouring numbers that occur together ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # Each row ends with NO_PHRASE, so that no pair crosses rows.
            for numbers in overlapping(flat(batch["numbers"])):
                both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
                held.append((numbers[both], numbers[both + 1]))
                size += len(both)
                if size >= BUFFER_PAIRS:
                    yield record(held)
                    held, size = [], 0
        if held:
            yield record(held)

    def record(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right = (np.concatenate(side) for side in zip(*held))
        return pa.record_batch([pa.array(c, pa.int64()) for c in pair_counts(left, right)], ["left", "right", "n"])

    counts = numbered.mapInArrow(count, "left long, right long, n long")
    return counts.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class WordNumbers:
    """Numbers of frequent words, by rank; other words have a hashed number, or none if it is complete."""

    def __init__(self, langs: pd.Series, words: pd.Series, complete: bool):
        self.known: dict[str, dict[bytes, int]] = {}
        self.complete = complete
        for number, (lang, word) in enumerate(zip(langs, words)):
            self.known.setdefault(lang, {})[bytes(word)] = number

    def of(self, lang: str, words: list[bytes]) -> list[int]:
        known = self.known.get(lang, {})
        if self.complete:
            return [known.get(w, NO_PHRASE) for w in words]
        return [known[w] if w in known else NO_PHRASE if w == b"\n" else self.hashed(lang, w) for w in words]

    @staticmethod
    def hashed(lang: str, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(lang.encode() + b"\n" + word) & (HASHED - 1) | HASHED


def numbered_words(docs: DataFrame, names: WordNumbers) -> DataFrame:
    """Per document, ``numbers`` of its words; words without a number and ends of pieces are ``NO_PHRASE``."""
    shared = docs.sparkSession.sparkContext.broadcast(names)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
            rows = [np.array([*shared.value.of(lang, tokens(text)), NO_PHRASE], np.int64) for lang, text in texts]
            yield lists(np.cumsum([0, *map(len, rows)]), np.concatenate([np.empty(0, np.int64), *rows]))

    return docs.mapInArrow(number, "numbers array<long>")


def lists(ends: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))], ["numbers"])


def numbered_phrases(numbered: DataFrame, names: Numbers) -> DataFrame:
    """``numbers`` of the phrases that begin at each place and are one word longer than those given."""
    shared = numbered.sparkSession.sparkContext.broadcast(names)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = flat(batch["numbers"])
            longer, start = np.full(len(numbers), NO_PHRASE), 0
            for part in overlapping(numbers):
                both = np.flatnonzero((part[:-1] >= 0) & (part[1:] >= 0))
                longer[start + both] = shared.value.of(part[both], part[both + 1])
                start += len(part) - 1
            yield lists(np.cumsum([0, *batch["numbers"].value_lengths().to_pylist()]), longer)

    return numbered.mapInArrow(number, "numbers array<long>")


def frequent_words(words: DataFrame, least: int, most_named: int) -> tuple[DataFrame, WordNumbers]:
    """``number, lang, phrase, heads, tails`` of words that occur ``least`` times, and their numbers."""
    frequent = words.filter(F.col("n") >= least)
    short = frequent.filter(F.length("word") <= LONGEST_NAMED)
    names = short.orderBy(F.desc("n"), "lang", "word").limit(most_named).select("lang", "word").toPandas()
    numbers = WordNumbers(names["lang"], names["word"], len(names) == frequent.count())
    shared = words.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(number=[shared.value.of(lang, [bytes(w)])[0] for lang, w in zip(batch["lang"], batch["word"])])

    listed = frequent.mapInPandas(number, "lang string, word binary, n long, number long")
    return listed.select("number", "lang", F.col("word").cast("string").alias("phrase"), *[F.array("n").alias(c) for c in ("heads", "tails")]), numbers


def longer_phrases(pairs: DataFrame, shorter: DataFrame, most_named: int) -> tuple[DataFrame, Numbers]:
    """The phrases that ``pairs`` of overlapping ``shorter`` phrases stand for, and their numbers.

    ``heads`` and ``tails`` count the phrase's first and last 1, 2, ... words.
    """
    names = pairs.orderBy(F.desc("n"), "left", "right").limit(most_named).select("left", "right").toPandas()
    numbers = Numbers(names["left"].to_numpy(np.int64), names["right"].to_numpy(np.int64), len(names) == pairs.count())
    shared = pairs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(number=shared.value.of(batch["left"].to_numpy(np.int64), batch["right"].to_numpy(np.int64)))

    listed = pairs.mapInPandas(number, "left long, right long, n long, number long")
    first = shorter.select(F.col("number").alias("left"), "lang", F.col("phrase").alias("begin"), "heads")
    last = shorter.select(F.col("number").alias("right"), F.substring_index("phrase", " ", -1).alias("end"), "tails")
    return listed.join(first, "left").join(last, "right").select(
        "number", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"),
        *[F.array_append(c, F.col("n")).alias(c) for c in ("heads", "tails")], "left", "right",
    ), numbers


def without_parts(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases but those that occur nowhere outside one of the ``longer`` phrases."""
    holder = longer.select(F.explode(F.array("left", "right")).alias("number"), F.element_at("heads", -1).alias("a"))
    return phrases.withColumn("a", F.element_at("heads", -1)).join(holder, ["number", "a"], "left_anti")


def least_surprising_cut(n: Column) -> Column:
    """``score, k, l, r`` of the cut with the lowest score, in decimals that hold every product."""
    exact = "decimal(18,0)"
    a, heads, tails = F.element_at("heads", -1), F.col("heads"), F.col("tails")

    def cut(k: Column) -> Column:
        left, right = F.element_at(heads, k), F.element_at(tails, F.size(tails) - k)
        chance = left.cast(exact) * right.cast(exact)
        score = F.call_function("div", (a * 1000).cast(exact) * n.cast(exact), chance)
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size(heads) - 1), cut))


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, most_named: int = MOST_NAMED
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts, and ``n``
    is the number of words.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = stored(word_counts(docs), "phrases-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    shorter, names = frequent_words(words, least, most_named)
    numbered = stored(numbered_words(docs, names), "phrases-numbers")
    found, shorter = [], stored(shorter, "phrases-frequent")
    for length in range(2, longest + 1):
        pairs = stored(frequent_pairs(numbered, least), "phrases-pairs")
        phrases, names = longer_phrases(pairs, shorter, most_named)
        phrases = stored(phrases, "phrases-frequent")
        if length > 2:
            found[-1] = without_parts(found[-1], phrases)
        found.append(phrases)
        if length < longest:
            numbered = stored(numbered_phrases(numbered, names), "phrases-numbers")
        shorter = phrases
    columns = ["lang", "phrase", "heads", "tails"]
    candidates = found[0].select(*columns)
    for phrases in found[1:]:
        candidates = candidates.unionByName(phrases.select(*columns))
    scored = candidates.join(totals, "lang").select("lang", "phrase", F.element_at("heads", -1).alias("a"), "n", least_surprising_cut(F.col("n")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
