"""Exact deduplication by composable polynomial fingerprints.

A text is a polynomial whose coefficients are its bytes, evaluated at one point
modulo each of four primes. The hash of two joined strings follows from their
hashes: ``H(ab) = H(a) * r^len(b) + H(b)``. A document is therefore hashed in
fixed chunks, all chunks of a batch in one matrix product, and the chunk hashes
are combined by length-shifted arithmetic. A huge document passes slab by slab
in bounded memory.

Equal fingerprints only propose copies. The texts of each proposed group are
then compared chunk by chunk: all members agree where the smallest and the
largest chunk at a position are the same. Both are partial aggregates, so a
group of any size costs each task one pair of chunks per position. A group
that turns out to hold different texts is split by the texts themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primes below 2^31. A byte times a residue is below 2^39, so sums of up to
# 2^14 such products are exact in double precision.
MODULI = (2147483647, 2147483629, 2147483587, 2147483579)
POINTS = (1103515245, 1220703125, 1566083941, 1812433253)
CHUNK = 1024
SLAB = 4 << 20
COMPARED_CHARS = 1 << 15

# Runs of white space other than one space.
_UNEVEN_SPACE = re.compile(rb"[\t-\r][\t-\r ]*| [\t-\r ]+")


def powers(base: np.ndarray, n: int, moduli: np.ndarray) -> np.ndarray:
    """Row k holds ``base^k`` modulo each prime, for k below n."""
    out = np.ones((1, len(moduli)), np.uint64)
    step = base.copy()
    while len(out) < n:
        out = np.concatenate([out, out * step % moduli])
        step = step * step % moduli
    return out[:n]


class Fingerprints:
    """Hashes strings; ``moduli`` may be smaller primes to provoke collisions."""

    def __init__(self, moduli: tuple[int, ...] = MODULI):
        self.moduli = np.array(moduli, np.uint64)
        self.points = np.array(POINTS[: len(moduli)], np.uint64) % self.moduli
        falling = powers(self.points, CHUNK + 1, self.moduli)
        self.weights = falling[:CHUNK][::-1].astype(np.float64)
        self.chunk_shift = falling[CHUNK]

    def shift(self, n: int) -> np.ndarray:
        """``r^n`` modulo each prime."""
        return np.array([pow(int(r), n, int(p)) for r, p in zip(self.points, self.moduli)], np.uint64)

    def combine(self, left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
        """The hash of two joined strings from their hashes."""
        return (left * self.shift(right_bytes) + right) % self.moduli

    def short(self, texts: list[bytes]) -> np.ndarray:
        """One row of hashes per text; the texts together fit in memory eight times."""
        chunks = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
        ends = np.cumsum(chunks)
        flat = np.zeros(int(ends[-1]) * CHUNK, np.uint8)
        for t, end in zip(texts, ends.tolist()):
            # Leading zeros leave a polynomial as it is.
            flat[end * CHUNK - len(t): end * CHUNK] = np.frombuffer(t, np.uint8)
        sums = flat.reshape(-1, CHUNK).astype(np.float64) @ self.weights
        hashes = sums.astype(np.uint64) % self.moduli
        after = np.repeat(ends, chunks) - 1 - np.arange(int(ends[-1]))
        shifted = hashes * powers(self.chunk_shift, int(chunks.max()), self.moduli)[after] % self.moduli
        return np.add.reduceat(shifted, ends - chunks, axis=0) % self.moduli

    def of(self, texts: list[bytes]) -> np.ndarray:
        """One row of hashes per text, of any length."""
        out = np.zeros((len(texts), len(self.moduli)), np.uint64)
        held: list[int] = []
        size = 0
        for i, t in enumerate(texts):
            if len(t) > SLAB:
                whole = np.zeros(len(self.moduli), np.uint64)
                for at in range(0, len(t), SLAB):
                    part = t[at: at + SLAB]
                    whole = self.combine(whole, self.short([part])[0], len(part))
                out[i] = whole
                continue
            held.append(i)
            size += len(t) + CHUNK
            if size > SLAB:
                out[held] = self.short([texts[j] for j in held])
                held, size = [], 0
        if held:
            out[held] = self.short([texts[j] for j in held])
        return out


def normalised(text: Column) -> Column:
    """The compared form of a text: null as empty, each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def fingerprints(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint, the text's length in bytes and its SHA-256 digest."""
    hasher = Fingerprints(moduli)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_UNEVEN_SPACE.sub(b" ", t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            marks = [h.tobytes() for h in hasher.of(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                names=["doc_id", "fingerprint", "n_bytes", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, fingerprint binary, n_bytes long, text_sha256 string")


def exact_copies(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; other columns are ignored) by equal text.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest doc_id
    of the group, which stays), ``group_size``, ``kept`` and ``text_sha256``.
    Null and empty texts are equal. Rows that share a doc_id each count in
    ``group_size``. An empty table gives an empty result.
    """
    marks = fingerprints(docs, moduli).checkpoint()
    key = ["fingerprint", "n_bytes"]
    groups = marks.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored, as Spark splits a hot key's rows only in a join of plain shuffles, with no aggregate before or after it.
    proposed = groups.where("group_size > 1").checkpoint()
    members = marks.join(proposed.select(*key), key).select("doc_id", *key).repartition("doc_id").distinct()
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).join(members.hint("shuffle_hash"), "doc_id")

    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(COMPARED_CHARS))
    chunks = texts.select(*key, "text", F.explode(starts).alias("at")).select(
        *key, "at", F.substring("text", F.col("at") + 1, F.lit(COMPARED_CHARS)).alias("chunk"))
    mixed = (
        chunks.groupBy(*key, "at").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low <> high").select(*key).distinct().checkpoint()
    )
    out = marks.join(proposed, key, "left")
    if not mixed.isEmpty():
        by_text = texts.join(mixed, key, "left_semi").groupBy(*key, "text").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        split = texts.join(by_text, [*key, "text"]).select(
            "doc_id", *key, F.col("keep_id").alias("own_id"), F.col("group_size").alias("own_size")).distinct()
        out = (
            out.join(split, ["doc_id", *key], "left")
            .withColumn("keep_id", F.coalesce("own_id", "keep_id"))
            .withColumn("group_size", F.coalesce("own_size", "group_size"))
        )
    keep = F.coalesce("keep_id", "doc_id")
    return out.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      (keep == F.col("doc_id")).alias("kept"), "text_sha256")
