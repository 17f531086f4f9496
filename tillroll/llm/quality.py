"""Text quality from a byte-level convolutional network.

Learned filters respond to windows of a few bytes all over the text.  The text
is covered by overlapping chunks; each filter's strongest response in a chunk
describes the chunk, and a hidden layer reads that description.  The chunks'
mean and maximum together give one probability.  Only a text's bytes are
read, and training is plain numpy on a bounded sample of labelled texts.

Defined cases: null and empty texts get the score of an empty text; texts of
any length are scored whole; rows that repeat an id are scored alike; without
labels of both kinds every score is the share of good labels (0.5 without
any); an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import drawn
from tillroll.sources.tables import read_table

# Bounds of the training sample: texts of each label, and characters of a text that may be in it.
SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 30_000

WIDTH, STRIDE = 8, 3  # bytes of a window, and between windows
FILTERS, HIDDEN = 24, 16
HALF_CHUNK = 96  # windows in half a chunk; neighbouring chunks share a half
BATCH_WINDOWS = 400_000


class ByteNetwork:
    """Filters over byte windows, max-pooled by chunk and combined into one probability."""

    def __init__(self, base: float = 0.0, seed: int = 3):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.reading = random.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)).astype(np.float32)
        self.reading_bias = np.zeros(HIDDEN, np.float32)
        self.combining = np.zeros(2 * HIDDEN, np.float32)
        self.combining_bias = np.full(1, base, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.reading, self.reading_bias, self.combining, self.combining_bias]

    def halves(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each half chunk: the strongest response of each filter and its window; and the text's bytes."""
        data = np.frombuffer(text, np.uint8)
        missing = max(WIDTH - len(data), -(len(data) - WIDTH) % STRIDE)
        data = np.concatenate([data, np.zeros(missing, np.uint8)]) if missing else data
        windows = (len(data) - WIDTH) // STRIDE + 1
        best, at = [], []
        for start in range(0, windows, BATCH_WINDOWS // HALF_CHUNK * HALF_CHUNK):
            n = min(windows - start, BATCH_WINDOWS // HALF_CHUNK * HALF_CHUNK)
            response = self.filters[0][data[start * STRIDE :: STRIDE][:n]]
            for i in range(1, WIDTH):
                response += self.filters[i][data[start * STRIDE + i :: STRIDE][:n]]
            edges = np.arange(0, n, HALF_CHUNK)
            best.append(np.maximum.reduceat(response, edges, axis=0))
            if self.learning:
                at += [start + e + response[e : e + HALF_CHUNK].argmax(axis=0) for e in edges]
        return np.concatenate(best), np.array(at), data

    learning = False

    def forward(self, text: bytes) -> tuple:
        best, at, data = self.halves(text)
        if len(best) > 1:  # a chunk is two neighbouring halves
            later = best[1:] > best[:-1]
            pooled = np.where(later, best[1:], best[:-1])
            at = np.where(later, at[1:], at[:-1]) if self.learning else at
        else:
            pooled = best
        # How full each chunk is, since few windows give weak maxima.
        windows = (len(data) - WIDTH) // STRIDE + 1
        left = windows - HALF_CHUNK * np.arange(len(pooled), dtype=np.float32)
        fill = np.minimum(left / (2 * HALF_CHUNK), 1)[:, None]
        pooled = np.concatenate([np.maximum(pooled, 0), fill], axis=1, dtype=np.float32)
        hidden = np.tanh(pooled @ self.reading + self.reading_bias)
        features = np.concatenate([hidden.mean(axis=0), hidden.max(axis=0)])
        score = 1 / (1 + np.exp(-np.clip(features @ self.combining + self.combining_bias[0], -30, 30)))
        return float(score), features, hidden, pooled, at, data

    def slopes(self, text: bytes, label: int) -> list[np.ndarray]:
        """Slopes of the text's log loss by each weight."""
        score, features, hidden, pooled, at, data = self.forward(text)
        error = np.float32(score - label)
        by_features = error * self.combining
        by_hidden = np.broadcast_to(by_features[:HIDDEN] / len(hidden), hidden.shape).copy()
        by_hidden[hidden.argmax(axis=0), np.arange(HIDDEN)] += by_features[HIDDEN:]
        by_hidden *= 1 - hidden**2
        by_pooled = ((by_hidden @ self.reading.T) * (pooled > 0))[:, :FILTERS]
        by_filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            np.add.at(by_filters[i], (data[at * STRIDE + i], np.arange(FILTERS)), by_pooled)
        return [by_filters, pooled.T @ by_hidden, by_hidden.sum(0), error * features, np.full(1, error)]

    def learn(self, texts: list[bytes], labels: list[int], steps: int = 900, batch: int = 16, rate: float = 0.01) -> None:
        """Adam on batches with a quarter of bad texts, so that good ones are rarely rejected."""
        random = np.random.default_rng(11)

        def shown(text: bytes, label: int) -> bytes:
            """Now and then a short piece of a good text, since short texts are rare but as good."""
            if not label or random.random() > 0.25:
                return text
            start = random.integers(0, max(1, len(text) - 20))
            return text[start : start + random.integers(10, 300)]

        by_label = [np.flatnonzero(np.array(labels) == label) for label in (0, 1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights()]
        self.learning = True
        for step in range(1, steps + 1):
            drawn = np.concatenate([random.choice(rows, n) for rows, n in zip(by_label, (batch // 4, batch - batch // 4))])
            total = [sum(s) / batch for s in zip(*(self.slopes(shown(texts[n], labels[n]), labels[n]) for n in drawn))]
            speed = rate * min(1.0, 2 * (1 - step / steps) + 0.02)
            for weight, (mean, square), slope in zip(self.weights(), moments, total):
                mean += 0.1 * (slope - mean)
                square += 0.005 * (slope**2 - square)
                weight -= speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.995**step)) + 1e-7)
        self.learning = False


def fitted(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork:
    """A network fitted on at most ``sample_texts`` documents of each label, drawn by a hash of the id.

    Only ids are sorted, and the texts of the drawn ids are then read by a
    map-side join.  Texts over ``SAMPLE_CHARS`` characters are left out of the
    sample, which bounds its size.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    bad, good = (
        drawn(known.filter(F.col("label") == label).distinct(), "doc_id", sample_texts) for label in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    sample = texts.join(F.broadcast(bad.union(good)), "doc_id").toPandas().sort_values(["doc_id", "text"])
    data = [text.encode("utf-8", "replace") for text in sample["text"]]
    if sample["label"].nunique() == 2:
        network = ByteNetwork()
        network.learn(data, sample["label"].tolist())
        return network
    return ByteNetwork(0.0 if not data else 30.0 if sample["label"].iloc[0] else -30.0)


def probability(spark: SparkSession, network: ByteNetwork) -> Callable[[str], Column]:
    """A function of a text column's name that gives the probability that the text is good."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.forward((text or "").encode("utf-8", "replace"))[0])

    return score


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, all columns, whose text scores at least ``least``."""
    score = probability(docs.sparkSession, fitted(docs, labels))
    return docs.filter(score("text") >= least)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    score = probability(spark, fitted(docs, labels))
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
