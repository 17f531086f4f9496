"""Nearest vectors by cosine, through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the
neighbour graph is cut into balanced parts with few links between them.  A
small classifier learns each vector's part.  It then places every vector in
one partition and sends a query to its most probable ones, where all vectors
are compared exactly.  How many it takes is measured on a second sample: as
many as find ``RECALL`` of the true neighbours there.  Clustered vectors need
few partitions, and vectors without structure need most of them.

Partitions are compared in blocks of bounded size, so a partition with a third
of all vectors spreads over many tasks.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part; equal scores go to the
smaller id; rows that repeat an id are separate candidates, but none is its
own neighbour; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import drawn, stored
from tillroll.sources.tables import read_table

# Bounds of the samples that partitions are learned from and recall is measured on.
SAMPLE_ROWS = 8_000
TEST_ROWS = 4_000
# Vectors, and queries, that are compared at once.
BLOCK_ROWS = 4_096
RECALL = 0.95
LINKS = 10
HIDDEN = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(points: np.ndarray, links: int = LINKS) -> np.ndarray:
    """For each unit vector, the places of its nearest others."""
    links = min(links, len(points) - 1)
    found = np.empty((len(points), links), np.int64)
    for start in range(0, len(points), 1000):
        scores = points[start : start + 1000] @ points.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found[start : start + 1000] = np.argpartition(-scores, links - 1, axis=1)[:, :links]
    return found


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.3) -> np.ndarray:
    """Cut the graph into parts of at most ``slack`` times the mean size, with few links between them.

    Parts begin as the points around drawn centres.  In every round, each point
    wants the part of most of its neighbours, and parts take the most eager first.
    """
    random = np.random.default_rng(5)
    wish = points @ points[random.choice(len(points), parts, replace=False)].T
    most = int(np.ceil(slack * len(points) / parts))
    part = np.full(len(points), -1)
    for _ in range(rounds):
        room = np.full(parts, most)
        part[:] = -1
        while (left := np.flatnonzero(part < 0)).size:
            wanted = np.argmax(np.where(room > 0, wish[left], -np.inf), axis=1)
            eager = np.argsort(-wish[left, wanted], kind="stable")
            for p in range(parts):
                taken = left[eager[wanted[eager] == p][: room[p]]]
                part[taken] = p
                room[p] -= len(taken)
        centres = np.stack([points[part == p].sum(axis=0) if (part == p).any() else points[p] for p in range(parts)])
        wish = (points @ centres.T) / (np.linalg.norm(centres, axis=1) + 1e-12)
        np.add.at(wish, (np.arange(len(points))[:, None], part[graph]), 1.0)
    return part


class Router:
    """A network with one hidden layer that gives each partition's probability for a unit vector."""

    def __init__(self, points: np.ndarray, part: np.ndarray, parts: int, epochs: int = 60):
        random = np.random.default_rng(7)
        shapes = [(points.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, parts), (parts,)]
        self.weights = [random.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(points))
            for start in range(0, len(points), 256):
                step += 1
                at = order[start : start + 256]
                hidden, chance = self._layers(points[at])
                chance[np.arange(len(at)), part[at]] -= 1
                back = (chance @ self.weights[2].T) * (hidden > 0)
                slopes = [points[at].T @ back, back.sum(0), hidden.T @ chance, chance.sum(0)]
                for weight, (mean, square), slope in zip(self.weights, moments, slopes):
                    slope /= len(at)
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(points @ self.weights[0] + self.weights[1], 0)
        raw = hidden @ self.weights[2] + self.weights[3]
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return hidden, raw / raw.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions from most to least probable, for each vector."""
        return np.argsort(-self._layers(unit(vectors))[1], axis=1, kind="stable")


def usable(vector: Column, size: int) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (F.size(vector) == size) & fine & F.exists(vector, lambda x: x != 0)


def learned_router(vectors: DataFrame, sample_rows: int, k: int) -> tuple[Router | None, int]:
    """A router fitted on at most ``sample_rows`` vectors, and the number of partitions that a query needs.

    The samples are drawn by a hash of the id.  A partition is learned from
    about 100 vectors; with fewer than 200 there is one partition and no router.
    """
    sample = drawn(vectors.select("vec_id", "vector"), "vec_id", sample_rows + TEST_ROWS).toPandas()
    learned = len(sample) * sample_rows // (sample_rows + TEST_ROWS)
    parts = learned // 100
    if parts < 2:
        return None, 1
    points = unit(np.stack(sample["vector"]).astype(np.float64))
    points, test = points[:learned], points[learned:]
    router = Router(points, balanced_parts(points, neighbour_graph(points), parts), parts)
    ranked = router.ranked(test)
    near = ranked[neighbour_graph(test, k), 0]
    turn = np.argmax(ranked[:, None, :] == near[:, :, None], axis=2)
    return router, int(np.quantile(turn, RECALL, method="higher")) + 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (``vec_id, embedding``) found for each row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().filter("size > 0")
    size = sizes.orderBy(F.desc("count"), "size").first()
    vector = F.col("embedding").cast("array<double>")
    rows = stored(
        vectors.filter(usable(vector, size["size"] if size else 0)).select(
            "vec_id", vector.alias("vector"), is_query.alias("is_query")
        ),
        "neighbours",
    )
    fitted, probes = learned_router(rows, sample_rows, k)
    router = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ranked = np.zeros((len(batch), 1), np.int32)
                if router.value:
                    ranked = router.value.ranked(np.stack(batch["vector"])).astype(np.int32)
                yield batch.assign(parts=[r if q else r[:1] for r, q in zip(ranked, batch["is_query"])])

    schema = "vec_id long, vector array<double>, is_query boolean, parts array<int>"
    placed = stored(rows.mapInPandas(place, schema).withColumn("part", F.get("parts", F.lit(0))), "neighbours-placed")
    blocks = placed.groupBy("part").agg(F.count("*").alias("rows"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    reach = Window.partitionBy("vec_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    # More partitions than ``probes`` only while those before hold too few vectors.
    asked = (
        placed.filter("is_query")
        .select("vec_id", F.posexplode("parts").alias("turn", "part"))
        .join(blocks, "part")
        .withColumn("met", F.coalesce(F.sum("rows").over(reach), F.lit(0)))
        .filter((F.col("turn") < probes) | (F.col("met") <= k))
        .select("vec_id", "part")
    )
    asked = stored(asked, "neighbours-asked")
    groups = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("groups"))
    grid = stored(blocks.join(groups, "part").select("part", "blocks", "groups"), "neighbours-grid")

    draw = F.xxhash64("vec_id")
    each = {n: F.explode(F.sequence(F.lit(0), F.col(f"{n}s") - 1)).alias(n) for n in ("block", "group")}
    asking = placed.filter("is_query").select("vec_id", F.col("vector").alias("query"))
    queries = asked.join(asking, "vec_id").join(grid, "part")
    queries = queries.select(
        "part", F.pmod(draw, "groups").alias("group"), each["block"], F.col("vec_id").alias("query_id"), "query"
    )
    found = placed.join(grid, "part")
    found = found.select("part", each["group"], F.pmod(draw, "blocks").alias("block"), "vec_id", "vector")

    def compare(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        best = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asking) and len(others):
            ids, points = others["vec_id"].to_numpy(), np.stack(others["vector"])
            lengths = np.sqrt((points * points).sum(axis=1))
            scaled = points / lengths[:, None]
            for query_id, query in zip(asking["query_id"], asking["query"]):
                length = np.sqrt((query * query).sum())
                rough = scaled @ (query / length)
                rough[ids == query_id] = -np.inf
                least = np.partition(rough, -min(k, len(rough)))[-min(k, len(rough))]
                near = np.flatnonzero((rough >= least - 1e-9) & (rough > -np.inf))
                # Exact scores don't depend on a row's place in its block, so copies tie.
                scores = (points[near] * query).sum(axis=1) / (lengths[near] * length)
                order = np.lexsort((ids[near], -scores))[:k]
                best.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": scores[order]}))
        return pd.concat(best)

    keys = ["part", "group", "block"]
    pairs = queries.groupBy(*keys).cogroup(found.groupBy(*keys))
    candidates = pairs.applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
