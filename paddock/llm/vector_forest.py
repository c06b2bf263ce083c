"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors at the middle of a random projection, again and
again, until its leaves are small. Vectors close to a split go to both sides.
Vectors that share a leaf are compared by exact cosines. The links of all trees
together give the components.

A vector's links are then counted inside its component, however large it is.
Small components are compared whole. Large ones are cut into balls: all members
of two balls that are surely close count as linked, balls that are surely apart
are passed over, and only the members of the others are compared. No link is
stored, so a dense group costs no more rows than it has vectors and ball pairs.

The upper levels of a tree are fitted on a bounded sample and send every vector
to its cell. As the sample follows the data's density, the cells hold about the
same number of vectors. Each cell is then split further by its own vectors in
one task. Equal vectors stand for each other, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components, spanning_links
from paddock.llm.shares import hash_limit, hash_place

TREES = 10
LEAF = 1024
# Vectors that one task splits; about how many the upper levels are fitted on.
CELL = 8192
SAMPLE = 20_000
# The share of vectors on either side of a split's middle that go to both sides.
SPILL = 0.05
# Balls whose angles are this near the limit, in radians, are compared member by member.
MARGIN = 1e-6


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of unit length; shorter ones end in zeros."""
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], sizes)] = \
        lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    # Scaling first keeps the squares of very large and very small numbers in range.
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Split:
    """A split of some vectors, or a leaf (``sides`` is empty)."""

    def __init__(self, vectors: np.ndarray, most: float, rng: np.random.Generator, leaves: list[int]):
        self.sides: list[Split] = []
        self.leaf = 0
        if len(vectors) > most and len(vectors) > 2:
            self.line = rng.normal(size=vectors.shape[1])
            at = vectors @ self.line
            self.low, self.high = np.quantile(at, [0.5 - SPILL, 0.5 + SPILL])
            below, above = at <= self.high, at >= self.low
            # Vectors with one projection can't be split.
            if min(below.sum(), above.sum()) < len(vectors) and self.low < self.high:
                self.sides = [Split(vectors[below], most, rng, leaves), Split(vectors[above], most, rng, leaves)]
        if not self.sides:
            self.leaf = len(leaves)
            leaves.append(self.leaf)

    def leaves_of(self, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that any of the vectors reach, with their rows."""
        if not self.sides:
            yield self.leaf, rows
            return
        at = vectors[rows] @ self.line
        for side, own in zip(self.sides, (at <= self.high, at >= self.low)):
            if own.any():
                yield from side.leaves_of(vectors, rows[own])


def close_links(vectors: np.ndarray, ids: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """Links that connect the ids which share a leaf of one tree and have a cosine of at least ``least``."""
    found = [np.zeros((0, 2), np.int64)]
    tree = Split(vectors, LEAF, rng, [])
    for _, rows in tree.leaves_of(vectors, np.arange(len(vectors))):
        own = vectors[rows]
        for at in range(0, len(rows), LEAF):
            a, b = np.nonzero(own[at:at + LEAF] @ own.T >= least)
            found.append(np.stack(spanning_links(ids[rows[a + at]], ids[rows[b]]), axis=1))
    return np.stack(spanning_links(*np.concatenate(found).T), axis=1)


def near_sums(
    a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, least: float, same: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of ``a`` the sum of ``n_b`` over those of ``b`` with a cosine of at least ``least``, and the reverse.

    With ``same``, both are the same vectors, and each is near itself.
    """
    of_a, of_b = np.zeros(len(a)), np.zeros(len(b))
    for at in range(0, len(a), LEAF):
        near = a[at:at + LEAF] @ b.T >= least
        if same:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = True
        near = near.astype(float)
        of_a[at:at + LEAF] = near @ n_b
        of_b += n_a[at:at + LEAF] @ near
    return of_a.astype(np.int64), of_b.astype(np.int64)


def near_counts(members: DataFrame, least: float, width: int, top: Split, buckets: int) -> DataFrame:
    """``id`` and ``near``, the vectors of its component within the threshold, itself and its equals included.

    ``members`` has id, embedding, n (how many vectors are equal to it) and
    component. ``top`` says which vectors of a large component make a ball.
    """
    kind = dict(members.dtypes)["embedding"]
    limit = float(np.arccos(np.clip(least, -1, 1)))

    def points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return matrix(table["embedding"].combine_chunks(), width), table["n"].to_numpy().astype(float)

    def inside(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
        own, n = points(table)
        starts = np.unique(table["component"].to_numpy(), return_index=True)[1]
        sums = [near_sums(own[x:y], n[x:y], own[x:y], n[x:y], least, True)[0] for x, y in zip(starts, [*starts[1:], len(n)])]
        return pa.table({"id": table["id"], "near": np.concatenate(sums)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(1), width)
            ball = np.zeros(len(own), np.int64)
            # A vector that reaches several leaves belongs to the last one.
            for leaf, rows in top.leaves_of(own, np.arange(len(own))):
                ball[rows] = leaf
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball)], names=[*batch.schema.names, "ball"])

    def extent(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, n = points(table)
        centre = own.mean(axis=0)
        centre = centre / np.linalg.norm(centre) if centre.any() else own[0]
        radius = np.arccos(np.clip(own @ centre, -1, 1)).max()
        return pa.table({"component": [key[0].as_py()], "ball": [key[1].as_py()], "centre": [centre.tolist()],
                         "radius": [float(radius)], "weight": [int(n.sum())]})

    def between(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        same = key[1].as_py() == key[2].as_py()
        a, n_a = points(left)
        b, n_b = (a, n_a) if same else points(right)
        of_a, of_b = near_sums(a, n_a, b, n_b, least, same)
        if same:
            return pa.table({"id": left["id"], "near": of_a})
        return pa.table({"id": np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()]), "near": np.concatenate([of_a, of_b])})

    # One row for every CELL vectors at most.
    large = F.broadcast(members.groupBy("component").count().where(F.col("count") > CELL).select("component"))
    bucket = F.pmod(F.xxhash64("component"), F.lit(buckets))
    columns = ["id", "embedding", "n", "component"]
    # toDF makes new columns, as each side of these joins comes from the same table.
    small = members.join(large, "component", "left_anti").select(*columns).toDF(*columns).groupBy(bucket).applyInArrow(inside, "id long, near long")

    placed = members.join(large, "component", "left_semi").select(*columns).mapInArrow(
        place, f"id long, embedding {kind}, n long, component long, ball long").checkpoint()
    balls = placed.groupBy("component", "ball").applyInArrow(
        extent, "component long, ball long, centre array<double>, radius double, weight long").checkpoint()
    a, b = (balls.select("component", *[F.col(c).alias(f"{c}_{side}") for c in balls.columns[1:]]) for side in "ab")
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    reach = F.col("radius_a") + F.col("radius_b")
    duos = a.join(b, "component").where("ball_a <= ball_b").withColumn(
        "angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))).where(
        F.col("angle") - reach <= limit + MARGIN).select(
        "component", "ball_a", "ball_b", "weight_a", "weight_b", (F.col("angle") + reach <= limit - MARGIN).alias("sure")).checkpoint()

    sure = duos.where("sure")
    whole = sure.select("component", F.col("ball_a").alias("ball"), F.col("weight_b").alias("near")).unionByName(
        sure.where("ball_a < ball_b").select("component", F.col("ball_b").alias("ball"), F.col("weight_a").alias("near")))
    whole = placed.join(whole.groupBy("component", "ball").agg(F.sum("near").alias("near")), ["component", "ball"])
    keys = ["component", "ball_a", "ball_b"]
    open_ = duos.where("not sure").select(*keys)
    left = placed.withColumnRenamed("ball", "ball_a").join(open_, ["component", "ball_a"])
    right = placed.withColumnRenamed("ball", "ball_b").join(open_.where("ball_a < ball_b"), ["component", "ball_b"])
    columns = [*keys, "id", "embedding", "n"]
    left, right = (side.select(*columns).toDF(*columns).groupBy(*keys) for side in (left, right))
    compared = left.cogroup(right).applyInArrow(between, "id long, near long")
    return small.unionByName(whole.select("id", "near")).unionByName(compared).groupBy("id").agg(F.sum("near").alias("near"))


def linked_vectors(vectors: DataFrame, least: float = 0.9, trees: int = TREES, seed: int = 42) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding; other columns are ignored) by cosine similarity.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable) and ``kept``, whether that
    is the vector itself. Vectors that are null or zero, or hold a null or a
    number that isn't finite, link with nothing. Of vectors of different
    lengths, the shorter ones are read as if they ended in zeros. An empty
    table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    classes = sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()
    total, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    sample = classes.where(hash_place("id") <= hash_limit(SAMPLE / max(1, total))).orderBy("id").select("embedding").toArrow()
    sample = matrix(sample["embedding"].combine_chunks(), width)
    most = max(2.0, CELL * len(sample) / max(1, total))
    tops = [Split(sample, most, np.random.default_rng([seed, t]), []) for t in range(trees)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), width)
            for t, top in enumerate(tops):
                for cell, rows in top.leaves_of(points, np.arange(len(points))):
                    own = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), t)), pa.array(np.full(len(rows), cell)),
                         batch.column(0).take(own), batch.column(1).take(own)], names=["tree", "cell", "id", "embedding"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids = table["id"].to_numpy()
        rng = np.random.default_rng([seed, *(k.as_py() for k in key), 1])
        links = close_links(matrix(table["embedding"].combine_chunks(), width), ids, least, rng)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    kind = dict(classes.dtypes)["embedding"]
    sent = classes.select("id", "embedding").mapInArrow(send, f"tree long, cell long, id long, embedding {kind}")
    links = sent.groupBy("tree", "cell").applyInArrow(compare, "a long, b long")
    groups = components(links).withColumnRenamed("node", "id")
    members = classes.join(groups, "id").checkpoint()
    near = near_counts(members, least, width, tops[0], total // LEAF + 1)
    known = classes.join(near, "id", "left").join(members.select("id", "component"), "id", "left").select(
        "embedding", (F.coalesce("near", "n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = vectors.select("vec_id", "embedding").join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
