"""Removing passages that stand earlier in the same or another document.

Every line is cut into clauses; a clause's digest ignores case, white space and
the punctuation that ends it.  Digests are grouped over all documents, the first
occurrence in the smallest document id stays, and all others are removable.  A
run of removable clauses is removed once it is long enough, so common phrases
and short licence lines stay.  Runs are reported with offsets into the original
text.

Whole lines would miss passages that were pasted into the middle of a line or
of a sentence, which is why units are clauses.  Where a passage begins or ends
within a clause, that clause stays.

Defined cases: null and empty texts have no passages; a clause of fewer than
``LEAST_UNIT`` words doesn't count towards a run's length, but one that stands
nowhere else ends the run; each character of a script without spaces is a word;
different texts that share an id, or have none, are documents of their own, and
rows that repeat both are one document; a null id ranks last; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import WORD, discard, join_keys, stored, text_hash
from tillroll.sources.tables import read_table

CLAUSE = re.compile("[^.!?,;:\n。！？，；：、]+[.!?,;:\\s。！？，；：、]*")
LEAST_UNIT = 4
LEAST_RUN = 25
BATCH_UNITS = 100_000
MOST_COMMON = 1_000
ROW = ["doc_id", "text_hash"]


def units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of each clause; those without a word are left out."""
    for clause in CLAUSE.finditer(text):
        words = WORD.findall(clause.group().lower())
        if words:
            yield clause.start(), clause.end(), words


def clauses(docs: DataFrame) -> DataFrame:
    """Per clause: ``doc_id, text_hash, place, start, end, words`` and a 128-bit digest in ``high, low``.

    ``start`` and ``end`` are offsets in characters, white space after the
    clause included.  ``words`` is 0 for a short clause.
    """
    rows = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    names = [*ROW, "place", "start", "end", "words", "high", "low"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, out = batch["doc_id"].type, [[] for _ in names]
            for doc_id, text_id, text in zip(*(batch[c].to_pylist() for c in (*ROW, "text"))):
                for place, (start, end, words) in enumerate(units(text)):
                    digest = xxhash.xxh3_128_intdigest(" ".join(words).encode("utf-8", "replace"))
                    counted = len(words) if len(words) >= LEAST_UNIT or len(words[0]) == len(words[-1]) == 1 else 0
                    row = (doc_id, text_id, place, start, end, counted,
                           (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63))
                    for column, value in zip(out, row):
                        column.append(value)
                    if len(out[0]) >= BATCH_UNITS:
                        yield record(out, kind)
                        out = [[] for _ in names]
            yield record(out, kind)

    def record(columns: list[list], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    ints = [T.StructField(n, T.IntegerType()) for n in names[2:6]]
    longs = [T.StructField(n, T.LongType()) for n in names[6:]]
    return rows.mapInArrow(cut, T.StructType([*rows.schema.fields[:2], *ints, *longs]))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_RUN) -> DataFrame:
    """Removable passages: ``doc_id, text_hash, start, end, words, kept_in``.

    ``kept_in`` is the document in which most of the passage's clauses stay.
    """
    units = stored(clauses(docs), "passages")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), *ROW, "place")
    repeated = units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = stored(repeated, "passages-repeated")
    # Fewer than MOST_COMMON clauses can be this frequent, so they are broadcast and their rows stay where they are.
    least = units.count() / MOST_COMMON
    common = F.broadcast(repeated.filter(F.col("n") > least))
    rest = units.join(common, ["high", "low"], "left_anti").join(repeated.filter(F.col("n") <= least), ["high", "low"])
    removable = stored(
        units.join(common, ["high", "low"])
        .unionByName(rest)
        .filter(place > F.col("first"))
        .select(*ROW, "place", "start", "end", "words", F.col("first.doc_id").alias("kept_in")),
        "passages-removable",
    )
    discard(units, repeated)
    run = F.col("place") - F.row_number().over(Window.partitionBy(*ROW).orderBy("place"))
    return (
        removable.dropDuplicates([*ROW, "place"])
        .withColumn("run", run)
        .groupBy(*ROW, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.mode("kept_in", deterministic=True).alias("kept_in"),
        )
        .filter(F.col("words") >= least_words)
        .drop("run")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents, all columns, with the given passages cut out of ``text``."""
    cuts = passages.groupBy("doc_id", F.col("text_hash").alias("__text")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__cuts"))
    joined = join_keys(docs.withColumn("__text", text_hash()), cuts, ["doc_id", "__text"], "left")
    starts = F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda c: c["end"]))
    ends = F.concat(F.transform("__cuts", lambda c: c["start"]), F.array(F.length("text")))
    kept = F.zip_with(starts, ends, lambda a, b: F.col("text").substr(a + 1, b - a))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.withColumn("text", text).select(*docs.columns)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents that already stand earlier in the same or another document."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("text_hash")
