"""Near-duplicate detection by SimHash and an exact search for close fingerprints.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. Fingerprints that differ in at most ``radius`` bits are linked.

The search is a tiled comparison. Texts with one fingerprint count once. Each
distinct fingerprint belongs to a cell, named by the number of set bits in each
of its four 16-bit words. Two fingerprints whose counts differ by more than the
radius in total must differ in more bits, so only cells within that distance
meet. Cells are cut into tiles of bounded size, and each pair of tiles is
compared whole by exclusive-or and bit counts. The tiles of a large cell are dealt
over several groups, so that its comparisons spread over tasks. A task returns a spanning forest
of the links it finds, never all pairs of a dense group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components, spanning_links

SEED = 42
TILE = 1024
# Tiles of one cell that are compared with a neighbouring tile in one group.
GROUP = 32
# Texts are hashed this many shingles at a time.
SLAB = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLAB):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + SLAB], ends[at:at + SLAB])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (``bits``, a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct longs of ``prints.bits`` differing in 1 to ``radius`` bits.

    Each task's links are a spanning forest, so all links together have the
    components of all close pairs, not every pair.
    """
    # A cell's number has the four counts (0 to 16) as digits of base 64. For a radius below 24
    # a step out of that range gives a number that no cell has.
    cell = sum(F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF)).cast("long") * 64**i
               for i in range(4))
    cells = prints.select("bits", cell.alias("cell"))
    # At most 17^4 cells exist, whatever the number of fingerprints.
    sizes = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("n_tiles")))
    tiles = (
        cells.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("bits"), "n_tiles"))
        .groupBy("cell", "tile").agg(F.collect_list("bits").alias("prints"))
    )
    steps = sorted({
        sum(d * 64**i for i, d in enumerate(step))
        for step in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, step)) <= radius})
    left = tiles.select(F.col("cell").alias("own"), F.col("tile").alias("own_tile"), F.col("prints").alias("own_prints"),
                        F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])).alias("step"))
    # Each tile goes to every group of the cells around it; a group has the same few tiles at most.
    last_group = F.floor((F.col("n_tiles") - 1) / GROUP).cast("int")
    left = left.withColumn("cell", F.col("own") + F.col("step")).drop("own").join(sizes, "cell").select(
        "cell", "own_tile", "own_prints", "step", F.explode(F.sequence(F.lit(0), last_group)).alias("group"))
    dealt = tiles.withColumn("group", F.floor(F.col("tile") / GROUP).cast("int"))
    pairs = left.join(dealt, ["cell", "group"]).where("step > 0 or own_tile <= tile").select("own_prints", "prints")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            rows = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in batch.columns]
            (x, xo), (y, yo) = rows
            for i in range(batch.num_rows):
                a, b = x[xo[i]:xo[i + 1]], y[yo[i]:yo[i + 1]]
                near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
                if near.any():
                    r, c = np.nonzero(near)
                    u, v = spanning_links(a[r], b[c])
                    found_a.append(u)
                    found_b.append(v)
            u, v = spanning_links(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; other columns are ignored) by close SimHash fingerprints.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text of fewer than ``shingle`` words is one shingle. Null, empty and
    blank texts have the fingerprint zero and are linked like any other.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id reachable over links. Repeated rows
    stay repeated; an empty table gives an empty result.
    """
    prints = simhashes(docs, shingle).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(close_links(distinct, radius))
    rooted = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
