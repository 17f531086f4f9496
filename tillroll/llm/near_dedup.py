"""Near-duplicate documents by Order MinHash and banded alignment.

A text is its sequence of five-word shingles.  Repeated shingles are told
apart by their occurrence number.  Each sketch of a text takes the
``SHINGLES_PER_SKETCH`` shingles with the smallest hashes and keeps them in
text order, so texts share a sketch only if they share shingles in the same
order.  At a similarity of 0.8 two texts share one sketch with probability
0.41, and at least one of ``SKETCHES`` with probability over 0.99999.

Texts that share a sketch form a bucket, and each is first compared with the
bucket's smallest id, which settles groups of near copies in linear time.
Where a text differs from that leader, as when a common passage brings unlike
texts together, all texts of the bucket that are not linked yet are compared
too; counts of shingles rule most of these pairs out without loss.  Linked
texts form a class.  The comparison aligns the shingle sequences within a band
around the diagonal: shingles aligned in order, over all shingles of both, is
the similarity.

Defined cases: texts with equal words are one text from the start, so large
groups of copies cost nothing more; null and empty texts are copies of each
other; each character of a script without spaces is a word, and symbols are
words where a text has nothing else; a text of fewer
than five words is one shingle; texts are compared
whole, whatever their length; the smallest id (null last) names the class;
different texts under one id, or without an id, are documents of their own,
and rows that repeat an id and a text are one document; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected
from tillroll.llm.tables import WORD, stored, text_hash
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SHINGLES_PER_SKETCH = 4
MIX = np.uint64(0x9E3779B97F4A7C15)
MEMO_WORDS = 1_000_000
BATCH_WORDS = 2_000_000
# Texts and bytes of words that a large bucket's blocks hold; blocks are compared two by two.
BLOCK_TEXTS = 2000
BLOCK_BYTES = 16_000_000
BINS = 256


class WordHashes(dict):
    """32-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word.encode("utf-8", "replace"))
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed random-looking reordering of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every five-word shingle in text order, with equal shingles numbered apart."""
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return np.empty(0, np.uint64)
    n = len(words) - width + 1
    hashes = np.full(n, width, np.uint64)
    for i in range(width):
        hashes = scramble(hashes + words[i : i + n].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if not first.all():
        at = np.arange(n)
        hashes[order] = ranked + scramble((at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64))
    return hashes


def sketches(hashes: np.ndarray) -> list[int]:
    """The text's sketches: for each, the smallest shingles of one random order, read in text order."""
    found = []
    if len(hashes):
        least = min(SHINGLES_PER_SKETCH, len(hashes))
        for n in range(SKETCHES):
            drawn = (hashes ^ scramble(np.full(1, n + 1, np.uint64))) * MIX
            drawn ^= drawn >> np.uint64(32)
            at = np.argpartition(drawn, least - 1)[:least] if least < len(drawn) else np.arange(least)
            key = np.full(1, n, np.uint64)
            for shingle in hashes[np.sort(at)]:
                key = scramble(key + shingle)
            found.append(int(key.astype(np.int64)[0]))
    return found


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of two texts given by their words; 0 where ``least`` is out of reach."""
    return aligned(shingles(a), shingles(b), least)


def aligned(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The similarity of two texts given by their shingles.

    Texts this similar differ by at most ``(1 - least) * size`` shingles before
    any aligned one, which is the half-width of the band.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return float(len(a) == len(b))
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(in_a - in_b) <= (1 - least) * max(len(a), len(b)) + 1
    in_a, in_b = in_a[band], in_b[band]
    if len(in_a) < least * (len(a) + len(b) - len(in_a)):
        return 0.0
    # Shingles are unique within a text, so the longest alignment is the longest rising sequence of places.
    ends = []
    for place in in_b[np.argsort(in_a)].tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            low, high = 0, len(ends) - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (middle + 1, high) if ends[middle] < place else (low, middle)
            ends[low] = place
    return len(ends) / (len(a) + len(b) - len(ends))


def joining_pairs(texts: list[np.ndarray], group: np.ndarray, block: np.ndarray) -> Iterator[tuple[int, int]]:
    """Similar pairs that join the groups of texts given by their shingles, until no similar texts are apart.

    Texts of two blocks are compared across the blocks only.  Two texts share
    no more shingles than their counts by hash allow, so pairs whose counts
    differ too much need no alignment.
    """
    group, across = group.copy(), block.min() != block.max()
    sizes = np.array([len(t) for t in texts])
    counts = np.array([np.bincount((t % np.uint64(BINS)).astype(np.int64), minlength=BINS) for t in texts], np.int32)
    for i in range(len(texts) - 1):
        rest = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & ((block[i + 1 :] != block[i]) | (not across)))
        shared = np.minimum(counts[i], counts[rest]).sum(axis=1)
        for j in rest[shared >= SIMILARITY * (sizes[i] + sizes[rest] - shared)].tolist():
            if group[i] != group[j] and aligned(texts[i], texts[j]) >= SIMILARITY:
                group[group == group[j]] = group[i]
                yield i, j


def text_units(text: str) -> list[str]:
    """The text's words in lower case; its characters without white space where it has no words."""
    return WORD.findall(text.lower()) or list("".join(text.split()))


def document() -> Column:
    """A row's id, text and number, in the order by which the first document of a class is found."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row")


def is_first() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, text_hash, words`` (their 32-bit hashes as bytes), their ``digest``, and ``sketches``."""
    rows = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", "text_hash", "words", "digest", "sketches"]
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, hashes, out, size = batch["doc_id"], batch["text_hash"], [[], [], []], 0
            start = 0
            for n, text in enumerate(batch["text"]):
                found = text_units(text.as_py())
                words = np.fromiter(map(known.__getitem__, found), np.uint32, len(found))
                data = words.tobytes()
                for column, value in zip(out, (data, xxhash.xxh3_128_digest("\n".join(found).encode("utf-8", "replace")), sketches(shingles(words)))):
                    column.append(value)
                size += len(words)
                if size >= BATCH_WORDS:
                    yield pa.record_batch([ids[start : n + 1], hashes[start : n + 1], *map(pa.array, out, kinds)], names)
                    out, size, start = [[], [], []], 0, n + 1
            yield pa.record_batch([ids[start:], hashes[start:], *map(pa.array, out, kinds)], names)

    return rows.mapInArrow(
        read,
        T.StructType(
            [
                *rows.schema.fields[:2],
                T.StructField("words", T.BinaryType()),
                T.StructField("digest", T.BinaryType()),
                T.StructField("sketches", T.ArrayType(T.LongType())),
            ]
        ),
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of row numbers whose texts are similar, by alignment."""
    words = texts.select("row", "words")
    left = words.withColumnsRenamed({"row": "a", "words": "a_words"})
    right = words.withColumnsRenamed({"row": "b", "words": "b_words"})
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_words", "b_words")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["a_words"], batch["b_words"])
            near = [similarity(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair)) >= SIMILARITY for pair in texts]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(align, pairs.select("a", "b").schema)


def links_beside_leaders(buckets: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs ``a, b`` that ``links`` to the buckets' leaders don't connect.

    ``buckets`` has a row ``bucket, a, b, size`` for each text ``a`` of a bucket led by ``b``.
    """
    led = F.coalesce("led", F.col("a") == F.col("b"))
    members = buckets.join(links.withColumn("led", F.lit(True)), ["a", "b"], "left").withColumn("led", led)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).cast("int")
    mixed = (
        members.groupBy("bucket")
        .agg(blocks.alias("blocks"), F.count("*").alias("n"), F.min("led").alias("settled"))
        .filter("n > 2 and not settled")
    )
    rows = (
        members.join(mixed, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "a", "led")
        .join(texts.select(F.col("row").alias("a"), "words"), "a")
    )

    def compare(table: pa.Table) -> pa.Table:
        found = [shingles(np.frombuffer(words.as_buffer(), np.uint32)) for words in table["words"]]
        group = np.where(table["led"].to_numpy(), -1, np.arange(len(found)))
        pairs = np.array([*joining_pairs(found, group, table["block"].to_numpy())], np.int64).reshape(-1, 2)
        return pa.table({name: table["a"].take(pa.array(side)) for name, side in zip("ab", pairs.T)})

    return rows.groupBy("bucket", "low", "high").applyInArrow(compare, links.select("a", "b").schema)


def near_classes(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, text_hash`` and ``first``, the document that names its class, with the same two fields.

    Ids may be missing or repeat, so texts are told apart by row numbers, which
    stay as they are once written.
    """
    prints = stored(fingerprints(docs).withColumn("row", F.monotonically_increasing_id()), "near-dedup")
    copies = prints.groupBy("digest").agg(F.min(document()).alias("first"))
    members = stored(prints.select("doc_id", "text_hash", "digest").join(copies, "digest"), "near-dedup-copies")

    distinct = prints.join(copies.select("first.row"), "row", "left_semi")
    size = F.length("words").alias("size")
    entries = distinct.select("row", size, F.explode(F.array_distinct("sketches")).alias("bucket"))
    firsts = entries.groupBy("bucket").agg(F.min("row").alias("b"), F.max("row").alias("last")).filter("b < last")
    buckets = stored(entries.withColumnRenamed("row", "a").join(firsts.drop("last"), "bucket"), "near-dedup-buckets")
    pairs = stored(buckets.filter("a > b").select("a", "b").distinct(), "near-dedup-pairs")
    links = stored(similar_pairs(pairs, prints), "near-dedup-links")
    others = stored(links_beside_leaders(buckets, links, prints), "near-dedup-links")
    linked = connected(links.unionByName(others))

    nodes = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    texts = prints.select(F.col("row").alias("node"), document().alias("text"))
    names = nodes.join(texts, "node").groupBy("component").agg(F.min("text").alias("name"))
    named = nodes.join(names, "component").select("node", "name")
    return members.join(named, F.col("first.row") == F.col("node"), "left").select(
        "doc_id", "text_hash", F.coalesce("name", "first").alias("first")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, class_id, kept``; the document that names its class is kept."""
    return near_classes(docs).select("doc_id", F.col("first.doc_id").alias("class_id"), is_first().alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, all columns kept; repeats of an id with its text go too."""
    kept = near_classes(docs).filter(is_first()).select("doc_id", "text_hash")
    rows = docs.withColumn("__hash", text_hash())
    wanted = kept.withColumnsRenamed({"doc_id": "__id", "text_hash": "__wanted"})
    same_row = (F.col("__hash") == F.col("__wanted")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    same = Window.partitionBy("doc_id", "__hash").orderBy("doc_id")
    return (
        rows.join(wanted, same_row, "left_semi")
        .withColumn("__copy", F.row_number().over(same))
        .filter("__copy = 1")
        .drop("__copy", "__hash")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
