"""Whitening of embeddings: uncorrelated components of equal spread.

The covariance of all vectors is summed up across the cluster. It has one row
and column for each dimension, so it fits on Spark's driver, however many
vectors there are. There it is taken apart by spectral divide and conquer: the
polar factor of the shifted covariance is plus one on the directions that spread
more than the shift and minus one on the others. That gives a projector onto
each kind, and each half is split again until single directions are left
(Nakatsukasa and Higham 2013, with the QR-based dynamically weighted Halley
iteration for the polar factor). The directions are then sent to all tasks,
which apply them to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.vectors import finite, whole_numbers

# Spreads below this share of the largest one are rounding errors.
ROUNDING = 1e-14


def polar_sign(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the sign of each of its eigenvalues.

    Each step is the weighted Halley iteration that is best for singular
    values between ``low`` and 1, computed from a QR decomposition alone.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = np.finfo(float).eps
    while low < 1 - 1e-15:
        root = np.sqrt(1 + np.cbrt(4 * (1 - low**2) / low**4))
        a = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def divide(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the directions above ``shift``, and how many these are.

    None if the shift is too close to an eigenvalue or separates nothing.
    """
    sign = polar_sign(matrix - shift * np.eye(len(matrix)))
    above = (sign + np.eye(len(matrix))) / 2
    rank = round(np.trace(above))
    if not 0 < rank < len(matrix) or np.linalg.norm(sign @ sign - np.eye(len(matrix))) > 1e-10:
        return None
    basis = np.linalg.qr(above @ np.random.default_rng(0).normal(size=(len(matrix), rank)))[0]
    # A second pass removes what rounding left outside the projector's range.
    return np.linalg.qr(above @ basis, mode="complete")[0], rank


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(matrix)

    def parts(own: np.ndarray, basis: np.ndarray, most: int) -> list[tuple[float, np.ndarray]]:
        middle = np.diag(own)
        if np.linalg.norm(own - np.diag(middle)) <= 1e-15 * scale:
            return sorted(zip(middle.tolist(), basis.T), key=lambda p: -p[0])[:most]
        # The mean lies strictly between the smallest and the largest eigenvalue; the median splits more evenly.
        for shift in (np.median(middle), middle.mean(), *np.quantile(middle, [0.4, 0.6, 0.3, 0.7]),
                      *(middle.mean() + np.linalg.norm(own) * np.array([1e-3, -1e-3, 1e-6, -1e-6, 1e-9, -1e-9]))):
            halves = divide(own, shift)
            if halves:
                turn, rank = halves
                turned = turn.T @ own @ turn
                turned = (turned + turned.T) / 2
                upper = parts(turned[:rank, :rank], basis @ turn[:, :rank], most)
                return upper + (parts(turned[rank:, rank:], basis @ turn[:, rank:], most - rank) if most > rank else [])
        # All eigenvalues are equal but for rounding, so any directions will do.
        return list(zip(middle.tolist(), basis.T))[:most]

    found = sorted(parts(matrix, np.eye(len(matrix)), most), key=lambda p: -p[0])
    return np.array([p[0] for p in found]), np.array([p[1] for p in found]).reshape(len(found), len(matrix)).T


def covariance(rows: DataFrame, centred: Callable[[pa.Array], np.ndarray], n: int, width: int) -> np.ndarray:
    """The covariance of ``n`` lists of numbers, which ``centred`` turns into rows around their mean, or nearly so.

    Every task sums up its own rows. The sums are added up dimension by dimension.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            own = centred(batch.column(0))
            total[:width] += own.T @ own
            total[width] += own.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(list(total))], names=["row", "sums"])

    added = rows.mapInArrow(sums, "row long, sums array<double>").groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
    total = np.array([r["sums"] for r in sorted(added)]) / n
    return total[:width] - np.outer(total[width], total[width])


@dataclass
class Whitening:
    """How vectors are whitened: the sums over the ``n`` vectors it was fitted on, and the components' directions."""

    n: int
    sums: list[int]
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray
    scale: float
    offset: int

    def parts(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors less the whole part of the mean, which is exact, and the mean's remainder (times n, and as it is)."""
        whole = np.array([s // self.n - self.offset for s in self.sums], float)
        left = np.array([s % self.n for s in self.sums], float)
        return whole_numbers(lists, self.scale, len(self.sums)) - whole, left, left / self.n

    def centred(self, lists: pa.Array) -> np.ndarray:
        own, _, rest = self.parts(lists)
        return own - rest

    def deviations(self, lists: pa.Array) -> list[int | None]:
        """The squared distance of n times each vector to the sums, exact; None beyond 64 bits."""
        own, left, _ = self.parts(lists)
        if (self.n * (np.abs(own).max(initial=0) + 1)) ** 2 * max(1, own.shape[1]) < 2.0**62:
            return ((self.n * own.astype(np.int64) - left.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * int(x) - int(r)) ** 2 for x, r in zip(row, left)) for row in own]
        return [x if x < 2**63 else None for x in exact]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """vec_id, deviation and ``whitened``, the list of components, of every vector."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                white = self.centred(batch.column(1)) @ self.directions / np.sqrt(self.spreads)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(self.deviations(batch.column(1)), pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"])

        return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def fit(vectors: DataFrame, most: int, scale: float, offset: int) -> Whitening | None:
    """Learn a whitening from all of these vectors, which hold finite numbers only; None if they hold none."""
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n or not width:
        return None

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = whole_numbers(batch.column(0), scale, width).sum(axis=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["dimension", "total"])

    lists = vectors.select("embedding")
    totals = lists.mapInArrow(sums, "dimension long, total long").groupBy("dimension").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    known = Whitening(n, [int(t) + n * offset for _, t in sorted(totals)], np.zeros((width, 0)), np.zeros(0), np.zeros(0), scale, offset)
    spread = covariance(lists, known.centred, n, width)
    if np.trace(spread) > 0:
        values, known.directions = components(spread, min(most, width))
        there = values > ROUNDING * width * values.max()
        known.directions, known.spreads = known.directions[:, there], values[there]
        known.explained = known.spreads / np.trace(spread)
    return known


def whitened(vectors: DataFrame, most: int = 32, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """The first ``most`` whitened components of every vector (vec_id, embedding; other columns are ignored).

    Components are first multiplied by ``scale``, rounded down and moved by
    ``offset``. Returns one row for each vector and component: vec_id, component
    (from 1, by falling spread), n (vectors fitted on), deviation (the squared
    distance of n times the vector to the sum of all; null beyond 64 bits), whitened,
    explained (the component's share of the whole variance) and identity_error,
    measured on the result: how far its covariance is from the identity.

    Vectors that are null, or hold a null or a number that isn't finite, are left
    out. Shorter vectors count as if they ended in zeros. Directions in which the
    vectors don't differ give no component, so equal vectors, a single one or an
    empty table give no rows. Repeated rows count as often as they come.
    """
    sound = vectors.where(finite("embedding")).select("vec_id", "embedding")
    known = fit(sound, most, scale, offset)
    if known is None or not len(known.spreads):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = known.apply(sound).checkpoint()
    size = len(known.spreads)

    def as_rows(lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(-1, size)

    error = float(np.abs(covariance(rows.select("whitened"), as_rows, known.n, size) - np.eye(size)).max())
    shares = F.array(*[F.lit(float(x)) for x in known.explained])
    out = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(known.n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
