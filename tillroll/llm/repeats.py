"""Removing every stretch of bytes that stands at more than one place.

A stretch of ``least`` bytes that also starts anywhere else, in the same text or
another, is removed wherever it stands.

1. Texts are cut into pieces at places that only depend on the bytes nearby, so
   the same passage is cut alike wherever it stands (about every 65 bytes).  A
   piece holds the starts of stretches that share some bytes, its surroundings.
2. Pieces whose surroundings stand nowhere else hold no repeated stretch.  The
   others are the letters of the strings to order.
3. All suffixes of these strings are ordered by the difference-cover method,
   which puts equal prefixes side by side.  Where a prefix that spans all of a
   piece's stretches equals its neighbour's, all of them repeat.
4. At the ends of a passage only some stretches of a piece repeat.  An exact
   check of these pieces finds which, first by blocks of starts, then one by one.

Defined cases: a null text is empty; texts of fewer than ``least`` bytes are
kept; equal texts are removed whole; rows without an id, or that repeat one,
count like others; an empty table gives an empty result; other columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.suffix_order import END, equal_neighbours
from tillroll.llm.tables import discard, stored
from tillroll.sources.tables import read_table

LEAST = 200
GRAM = 8
# Places of a long text that are cut at once.
CHUNK = 1 << 20
# Starts of stretches that are checked together at the ends of a passage.
BLOCK = 8
BATCH_ROWS = 50_000
# The table of repeated surroundings has this many bits, in parts, however large the input.
PARTS, PART_BITS = 64, 1 << 20


def window(least: int) -> int:
    return least * 16 // 25


def digest(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def anchors(text: bytes, places: int, width: int) -> np.ndarray:
    """For each of the first ``places`` places, where the 8 bytes with the smallest hash begin among the next ``width``."""
    size = places + width - 1
    grams = np.empty(size, np.uint64)
    for r in range(GRAM):
        grams[r::GRAM] = np.frombuffer(text, "<u8", (size - r + GRAM - 1) // GRAM, r)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def pieces(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor and digest of the surroundings of each piece; a stretch may start at any place of a piece."""
    places, width = len(text) - least + 1, window(least)
    found = [np.empty(0, np.int64)]
    for start in range(0, places, CHUNK):
        size = min(CHUNK, places - start)
        found.append(start + anchors(text[start : start + size + width + GRAM], size, width))
    anchor = np.concatenate(found)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
    anchor, span = anchor[starts], least - width + 1
    around = np.array([digest(text[a : a + span]) for a in anchor.tolist()], np.int64)
    return starts, np.append(starts[1:], places)[: len(starts)], anchor, around


def records(parts: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size from parts of columns, whose first column has one value for the part."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        first = [value for value, *columns in held for _ in range(len(columns[0]))]
        rest = [np.concatenate(c) if isinstance(c[0], np.ndarray) else sum(c, []) for c in list(zip(*held))[1:]]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip([first, *rest], schema.types)], schema)

    for part in parts:
        held.append(part)
        size += len(part[1])
        if size >= BATCH_ROWS:
            yield batch()
            held, size = [], 0
    if size:
        yield batch()


def repeated_surroundings(texts: DataFrame, least: int) -> np.ndarray:
    """A bit table of the surroundings that stand at two places or more.

    Its size is fixed.  Others may share a bit; they only cost later steps some work.
    """

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64), *[pieces(text, least)[3] for text in batch["text"].to_pylist()]]
            yield pa.record_batch([pa.array(np.concatenate(found))], ["around"])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, rows in batch.groupby("part"):
                bits.setdefault(part, np.zeros(PART_BITS, bool))[rows["bit"]] = True
        yield pd.DataFrame({"part": list(bits), "bits": [np.packbits(b).tobytes() for b in bits.values()]})

    common = texts.mapInArrow(surroundings, "around long").groupBy("around").count().filter("count > 1")
    places = common.select(F.pmod("around", F.lit(PARTS)).alias("part"), F.pmod(F.shiftright("around", 8), F.lit(PART_BITS)).alias("bit"))
    table = np.zeros((PARTS, PART_BITS // 8), np.uint8)
    for row in places.repartition("part").mapInPandas(fill, "part long, bits binary").toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def repeated_pieces(texts: DataFrame, least: int) -> DataFrame:
    """Pieces whose surroundings may stand elsewhere.

    ``copy`` tells apart texts that are equal.  ``x, y, z`` are digests of the
    piece and the next two, and ``whole`` is that of all stretches in it.
    """
    names = ["digest", "copy", "place", "start", "end", "anchor", "around", "x", "y", "z", "whole"]
    kinds = [pa.binary(), pa.int64(), *[pa.int32()] * 4, *[pa.int64()] * 5]
    table = texts.sparkSession.sparkContext.broadcast(repeated_surroundings(texts, least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records(parts(batches), pa.schema(list(zip(names, kinds))))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for own, copy, text in zip(*(batch[c].to_pylist() for c in ("digest", "copy", "text"))):
                start, end, anchor, around = pieces(text, least)
                bit = (around >> 8) % PART_BITS
                place = np.flatnonzero(table.value[around % PARTS, bit >> 3] >> (7 - (bit & 7)) & 1)
                start, end, anchor, around = (c[place] for c in (start, end, anchor, around))
                items = np.full(len(place) and place[-1] + 3, END)
                items[place] = [digest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                whole = np.array([digest(text[a : b + least - 1]) for a, b in zip(start.tolist(), end.tolist())], np.int64)
                yield own, np.full(len(place), copy), place, start, end, anchor, around, *[items[place + k] for k in range(3)], whole

    schema = "digest binary, copy long, place int, start int, end int, anchor int, around long, x long, y long, z long, whole long"
    return texts.withColumn("copy", F.monotonically_increasing_id()).mapInArrow(cut, schema)


def partly_repeated(texts: DataFrame, found: DataFrame, least: int) -> DataFrame:
    """``digest, start, end`` of the repeated stretches' starts in pieces where only some repeat.

    The stretches that start in one block share its core, and its whole spans
    them all.  If the core stands once, none repeats; if the whole repeats, all
    do.  The stretches of other blocks are compared one by one.
    """
    unclear = found.filter("NOT settled").select("around").distinct()
    compared = found.filter("example OR NOT settled").join(unclear, "around", "left_semi")
    lists = compared.groupBy("digest").agg(F.collect_set(F.struct("start", "end", "anchor", "around")).alias("ranges"))
    ranges = texts.join(lists, "digest").select("digest", "text", F.explode("ranges").alias("r"))
    # A block may reach over its piece's ends by less than its own size.
    begin = F.greatest(F.col("r.start") - BLOCK, F.lit(0))
    near = F.col("text").substr(begin + 1, F.col("r.end") - begin + least + BLOCK)
    ends = ranges.select("digest", "r.*", begin.alias("begin"), near.alias("near"), F.monotonically_increasing_id().alias("piece"))
    ends = stored(ends, "repeats-ends")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, start, end, anchor, around, begin, near, piece in batch.itertuples(index=False):
                for last in range(anchor - (anchor - end + 1) // BLOCK * BLOCK, start - 1, -BLOCK):
                    first = last - BLOCK + 1
                    a, b = first - begin, last - begin
                    # A block that reaches over the text's ends has a whole of its own.
                    whole = near[a : b + least] if a >= 0 and b + least <= len(near) else b"%d %d" % (piece, last)
                    rows.append((own, piece, around, max(first, start), min(last + 1, end), digest(near[b : a + least]), digest(whole)))
            yield pd.DataFrame(rows, columns=["digest", "piece", "around", "start", "end", "core", "whole"])

    schema = "digest binary, piece long, around long, start int, end int, core long, whole long"
    cut = stored(ends.mapInPandas(blocks, schema), "repeats-blocks")
    kinds = cut.groupBy("around", "core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("piece", "start", "end")).alias("one"))
    kinds = stored(kinds, "repeats-kinds")
    whole = cut.join(kinds.filter("n > 1").select("around", "core", "whole"), ["around", "core", "whole"], "left_semi")
    whole = stored(whole.select("digest", "start", "end"), "repeats-whole")
    discard(cut)
    several = kinds.groupBy("around", "core").agg(F.count("*").alias("kinds"), F.min("n").alias("n")).filter("kinds > 1 AND n = 1")
    singly = kinds.join(several.select("around", "core"), ["around", "core"], "left_semi").select("one.*")
    singly = singly.groupBy("piece").agg(F.collect_list(F.struct("start", "end")).alias("open"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, around, begin, near, blocks in batch.itertuples(index=False):
                for block in blocks:
                    for place in range(block["start"], block["end"]):
                        rows.append((own, around, place, digest(near[place - begin : place - begin + least])))
            yield pd.DataFrame(rows, columns=["digest", "around", "start", "stretch"])

    single = ends.join(singly, "piece").select("digest", "around", "begin", "near", "open")
    single = stored(single.mapInPandas(stretches, "digest binary, around long, start int, stretch long"), "repeats-single")
    discard(ends, kinds)
    again = single.groupBy("around", "stretch").count().filter("count > 1").drop("count")
    starts = single.join(again, ["around", "stretch"], "left_semi").select("digest", "start", (F.col("start") + 1).alias("end"))
    starts = stored(starts, "repeats-starts")
    discard(single)
    return whole.unionByName(starts)


def repeated_stretches(texts: DataFrame, least: int) -> DataFrame:
    """``digest, start, end`` of places where repeated stretches start, from ``digest, text``."""
    letters = stored(repeated_pieces(texts, least), "repeats-pieces")
    places = letters.select("copy", "place", "digest", "start", "end", "anchor", "around")
    found = stored(places.join(equal_neighbours(letters), ["copy", "place"]).drop("copy", "place"), "repeats-settled")
    discard(letters)
    return found.filter("settled").select("digest", "start", "end").unionByName(partly_repeated(texts, found, least))


def without_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The documents with ``kept``, the bytes of ``text`` that no repeated stretch covers, and ``removed``.

    ``removed`` has the ``start`` and ``end`` of each run of removed bytes in the UTF-8 text.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    cuts = repeated_stretches(texts.filter(F.length("text") >= least), least)
    lists = cuts.groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))

    @F.pandas_udf("kept binary, removed array<struct<start int, end int>>")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, starts in zip(texts, cuts):
            runs: list[dict] = []
            for start, end in sorted((c["start"], c["end"] + least - 1) for c in (starts if starts is not None else [])):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            edges = [0, *[e for r in runs for e in (r["start"], r["end"])], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(runs)
        return pd.DataFrame({"kept": kept, "removed": removed})

    own = docs.withColumn("__digest", F.unhex(F.md5(text)))
    joined = own.join(lists.withColumnsRenamed({"digest": "__other", "cuts": "__cuts"}), F.col("__digest") == F.col("__other"), "left")
    return joined.withColumn("__done", cut(text, F.col("__cuts"))).select(*docs.columns, "__done.kept", "__done.removed")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands nowhere else, and its digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
