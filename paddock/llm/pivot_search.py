"""Exact search for the highest inner products with a pivot-distance index.

One more coordinate gives all vectors the same length, so that the highest
inner product with a query is the shortest distance to it. Every vector is keyed
by its nearest pivot and its distance to it. Sorted by that key and cut into
blocks, each block is a ring around a pivot.

The triangle inequality bounds a query's distance to a whole ring from below.
Queries look at their nearest rings first and widen the search in waves, each of
them larger than the one before. Rings that can't hold a better match than those
found are never read. The search ends when no ring is left, so its result is
exact whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.vectors import finite, whole_numbers

PIVOTS = 32
# Vectors that the pivots are chosen from.
SAMPLE = 1024
BLOCK = 4096
# Queries that are compared with a ring at once.
SLICE = 512
# How many times more rings a wave has than the one before.
GROWTH = 4
LOWEST = np.iinfo(np.int64).min
FOUND_DDL = "query_id long, vec_id long, score long"


def spread_out(points: np.ndarray, most: int) -> np.ndarray:
    """Points that are far from each other: each is the farthest from those before it."""
    chosen = points[:1]
    away = np.full(len(points), np.inf)
    while len(chosen) < most and len(points):
        away = np.minimum(away, np.linalg.norm(points - chosen[-1], axis=1))
        if not away.max() > 0:
            break
        chosen = np.concatenate([chosen, points[[away.argmax()]]])
    return chosen


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(points - p, axis=1) for p in pivots], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits count as the last number within."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(a) @ exact(b).T, LOWEST + 1, -(LOWEST + 1)).astype(np.int64)


def highest(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's ``k`` highest scores, of equal ones the first; uses up ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        there = scores[rows, best] > LOWEST
        yield rows[there], best[there]
        scores[rows, best] = LOWEST


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each of ``queries``.

    Both have vec_id and embedding; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down, so scores are whole numbers. Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id. A query never matches rows with its own vec_id. If there are fewer than
    ``k`` other rows, all are returned. Rows that have no vec_id, or whose vector is
    null or holds a null or a number that isn't finite, take no part; shorter
    vectors count as if they ended in zeros. Rows of ``vectors`` may repeat and are
    returned as often; of queries with one vec_id, the smallest vector is searched.
    """
    points, asked = (t.where(F.col("vec_id").isNotNull() & finite("embedding")).select("vec_id", "embedding") for t in (vectors, queries))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    kind = dict(points.dtypes)["embedding"]
    width = points.select("embedding").unionByName(asked.select("embedding")).agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = (whole_numbers(batch.column(0), scale, width) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([squares.max(initial=0)])], names=["square"])

    longest = points.select("embedding").mapInArrow(lengths, "square double").agg(F.coalesce(F.max("square"), F.lit(0.0))).first()[0]

    def lifted(lists: pa.Array, as_query: bool = False) -> np.ndarray:
        """Vectors with the coordinate that gives all of them one length; a query has none there."""
        own = whole_numbers(lists, scale, width)
        rest = np.zeros(len(own)) if as_query else np.sqrt(np.maximum(0, longest - (own**2).sum(axis=1)))
        return np.column_stack([own, rest])

    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    pivots = spread_out(lifted(sample["embedding"].combine_chunks()), PIVOTS)

    def keyed(as_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = distances(lifted(batch.column(1), as_query), pivots)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                    names=["vec_id", "embedding", "pivot", "distance"])
        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            blocks = []
            for pivot in batch.column(2).to_pylist():
                if pivot != last or filled == BLOCK:
                    block, filled, last = block + 1, 0, pivot
                filled += 1
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], names=[*batch.schema.names, "block"])

    if len(pivots) == 0:
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = f"vec_id long, embedding {kind}, pivot long, distance double"
    # Equal vectors have one key; their ids tell them apart, so that any number of them is cut up too.
    key = ["pivot", "distance", "vec_id"]
    # A ring is sent to every block of queries that needs it, so queries fill few blocks, not one in each partition.
    few = asked.count() // (16 * BLOCK) + 1
    index = points.mapInArrow(keyed(False), place).repartitionByRange(*key)
    asked = asked.select("vec_id", "embedding").mapInArrow(keyed(True), place).repartitionByRange(few, *key)
    index, asked = (t.sortWithinPartitions(*key).mapInArrow(cut, f"{place}, block long").checkpoint() for t in (index, asked))
    rings = index.groupBy("block", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lifted(batch.column(0), True), pivots)
            blocks = batch.column(1).to_numpy()
            for block in np.unique(blocks):
                own = away[blocks == block]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pivots), block)), pa.array(np.arange(len(pivots))), pa.array(own.min(axis=0)), pa.array(own.max(axis=0))],
                    names=["asking", "pivot", "near", "far"])

    near = asked.select("embedding", "block").mapInArrow(reaches, "asking long, pivot long, near double, far double")
    near = near.groupBy("asking", "pivot").agg(F.min("near").alias("near"), F.max("far").alias("far"))
    order = Window.partitionBy("asking").orderBy("bound", "block")
    pairs = near.join(rings, "pivot").select(
        "asking", "block", F.greatest(F.lit(0.0), F.col("near") - F.col("high"), F.col("low") - F.col("far")).alias("bound"))
    pairs = pairs.withColumn("wave", F.floor(F.log(float(GROWTH), F.row_number().over(order)))).checkpoint()

    def reach(own: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far from each query a vector with a score of ``least`` can be; a little more, as distances are rounded."""
        both = (own**2).sum(axis=1) + longest
        return np.sqrt(np.maximum(0, both - 2 * least) + 1e-12 * both)

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
            far = np.where(np.isnan(least), np.inf, reach(lifted(batch.column(0), True), np.nan_to_num(least)))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(far)], names=["asking", "reach"])

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id").combine_chunks()
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        left = left.combine_chunks()
        lists = left["embedding"].combine_chunks()
        own, ids = lifted(lists, True), left["vec_id"].to_numpy()
        least = left["least"].to_numpy().astype(float)
        # A single query may be done with a ring that others of its block still need.
        away = np.linalg.norm(own - pivots[right["pivot"][0].as_py()], axis=1)
        ring = right["distance"].to_numpy()
        bound = np.maximum(away - ring.max(), ring.min() - away)
        open_ = np.flatnonzero(np.isnan(least) | (bound <= reach(own, np.nan_to_num(least))))
        others, other_ids = whole_numbers(right["embedding"].combine_chunks(), scale, width), right["vec_id"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(open_), SLICE):
            rows = open_[at:at + SLICE]
            scores = products(own[rows, :-1], others)
            scores[ids[rows, None] == other_ids] = LOWEST
            kept = scores.copy()
            for a, b in highest(scores, k):
                found.append(np.stack([ids[rows[a]], other_ids[b], kept[a, b]]))
        query_id, vec_id, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    best = points.sparkSession.createDataFrame([], FOUND_DDL)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for wave in range((pairs.agg(F.max("wave")).first()[0] or 0) + 1):
        full = best.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
        state = asked.select("vec_id", "embedding", F.col("block").alias("asking")).join(full.where(F.col("n") >= k).drop("n"), "vec_id", "left")
        far = state.select("embedding", "asking", "least").mapInArrow(limits, "asking long, reach double").groupBy("asking").agg(F.max("reach").alias("reach"))
        todo = pairs.where(F.col("wave") == wave).join(far, "asking").where("bound <= reach").select("asking", "block").checkpoint()
        # Later waves are farther away still.
        if todo.isEmpty():
            break
        # toDF makes new columns, as both sides come from the same tables.
        names = ["asking", "block", "vec_id", "embedding"]
        left = state.join(todo, "asking").select(*names, "least").toDF(*names, "least")
        right = index.join(todo, "block").select(*names, "pivot", "distance").toDF(*names, "pivot", "distance")
        found = left.groupBy("asking", "block").cogroup(right.groupBy("asking", "block")).applyInArrow(compare, FOUND_DDL)
        best = best.unionByName(found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank").checkpoint()
    return best.select("query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score")
