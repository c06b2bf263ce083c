"""Mix the sources of a corpus to target weights.

Every source's words are packed end to end into blocks of a fixed length. The
mix is a sequence of slots in output shards; each slot takes one block. A
source gives its blocks in passes: each pass takes them in a pseudorandom
order, so a source that is asked for more words than it has repeats evenly.

How many slots of a shard go to each source is a multinomial draw, given that
the whole mix takes each source's target exactly. Such draws have the
multivariate hypergeometric distribution, so the shards are split in halves
again and again, with a seed for each half. Any task can then work out any
shard's counts, and where they start in each source's order, by itself. The
words of a slot are found by joining on the block's index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# The generator's limit for one draw without replacement.
MAX_SLOTS = 10**9
# Documents whose sizes one task sums up in order.
RUN_DOCUMENTS = 10_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Share:
    """What the mix takes from one source, in words and in slots."""

    source: str | None
    size: int
    target: float
    block: int

    @property
    def words(self) -> int:
        return round(self.target)

    @property
    def tail(self) -> int:
        """Words of the short last block; it comes first in every pass."""
        return self.size % self.block

    @property
    def pass_slots(self) -> int:
        return -(-self.size // self.block)

    @property
    def slots(self) -> int:
        if not self.words:
            return 0
        passes, rest = divmod(self.words, self.size)
        last = (1 + -(-max(0, rest - self.tail) // self.block) if self.tail else -(-rest // self.block)) if rest else 0
        return passes * self.pass_slots + last


def targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Split ``share`` times all words by weight; no source gives over ``most`` times its size.

    What a full source can't give is shared again among the others by weight.
    """
    out = [0.0] * len(sizes)
    left, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            out[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def permuted(index: np.ndarray, n: int, seed: list[int]) -> np.ndarray:
    """A pseudorandom permutation of 0 to n-1, applied to ``index``: a Feistel network that walks until it is in range."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = np.random.default_rng(seed).integers(1, 2**63, 4, dtype=np.uint64)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            left, right = right, left ^ (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)) & mask
        return left << shift | right

    out = step(index.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = step(out[outside])
    return out.astype(np.int64)


def shard_counts(quota: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each source before a shard, and in it."""
    low, high, before, total = 0, shards, np.zeros_like(quota), int(quota.sum())
    while high - low > 1:
        middle = (low + high) // 2
        first = min(total, (middle - low) * SHARD_SLOTS)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(quota, first, method="marginals")
        if shard < middle:
            high, quota, total = middle, left, first
        else:
            low, before, quota, total = middle, before + left, quota - left, total - first
    return before, quota


def planned_blocks(spark, shares: list[Share], seed: int = 42) -> DataFrame:
    """The mix as a table of slots: shard, slot, source_no, pass_no, block, first_word and n_words.

    ``first_word`` counts within the source's packed words.
    """
    quota = np.array([s.slots for s in shares], np.int64)
    total = int(quota.sum())
    if total >= MAX_SLOTS:
        raise ValueError(f"the mix has {total} blocks; choose longer blocks, so that there are fewer than {MAX_SLOTS}")
    shards = -(-total // SHARD_SLOTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, counts = shard_counts(quota, shard, shards, seed)
                order = np.random.default_rng([seed, shard]).permutation(int(counts.sum()))
                at = 0
                for no, (s, start, n) in enumerate(zip(shares, before.tolist(), counts.tolist())):
                    if not n:
                        continue
                    passes, rank = np.divmod(np.arange(start, start + n), s.pass_slots)
                    short = (rank == 0) if s.tail else np.zeros(n, bool)
                    whole = s.size // s.block
                    block = np.full(n, whole)
                    for p in np.unique(passes):
                        own = (passes == p) & ~short
                        block[own] = permuted(rank[own] - (s.tail > 0), whole, [seed, no, int(p)])
                    length = np.where(short, s.tail, s.block)
                    taken = passes * s.size + np.where(short, 0, rank * s.block - (s.block - s.tail if s.tail else 0))
                    length = np.minimum(length, s.words - taken)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, shard)), pa.array(order[at:at + n]), pa.array(np.full(n, no)),
                         pa.array(passes), pa.array(block), pa.array(block * s.block), pa.array(length)],
                        names=["shard", "slot", "source_no", "pass_no", "block", "first_word", "n_words"])
                    at += n

    return spark.range(shards).mapInArrow(
        run, "shard long, slot long, source_no long, pass_no long, block long, first_word long, n_words long")


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, source_no, size and first_word of each row; ``slots``: see ``planned_blocks``."""

    shares: list[Share]
    documents: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """The words taken from each document: doc_id, source_no, first_word, pass_no, start and end within its words."""
        first, last = F.col("first_word"), F.col("first_word") + F.col("size") - 1
        block = self.shares[0].block if self.shares else 1
        parts = self.documents.where("size > 0").withColumn(
            "block", F.explode(F.sequence(F.floor(first / block), F.floor(last / block))))
        slots = self.slots.select("source_no", "block", "pass_no", F.col("first_word").alias("from_word"), "n_words")
        start = F.greatest(F.col("from_word"), first) - first
        end = F.least(F.col("from_word") + F.col("n_words"), last + 1) - first
        # The slots come from a short range, so Spark would take them for few and broadcast them, however many they are.
        return parts.join(slots.hint("merge"), ["source_no", "block"]).select(
            "doc_id", "source_no", "first_word", "size", "pass_no", start.alias("start"), end.alias("end")).where("start < end")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), block: int = BLOCK_WORDS, seed: int = 42) -> Mix:
    """Plan a mix of the sources of ``docs`` (doc_id, text, source).

    Sources in code-point order, null last, take the weights in turn. The list
    of sources, one row for each, is held by Spark's driver: it is the mix's
    setting, not data.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    goal = targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
    shares = [Share(r.source, r["size"], t, block) for r, t in zip(found, goal)]
    numbers = spark.createDataFrame([(s.source, i) for i, s in enumerate(shares)], "named string, source_no long")

    # A source's documents lie in runs of bounded length: sums within runs, then over the runs' totals.
    runs = 1 + sum(r.n for r in found) // RUN_DOCUMENTS
    placed = sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    totals = placed.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
    before = F.sum("run_size").over(Window.partitionBy("source_no").orderBy("run")) - F.col("run_size")
    within = F.sum("size").over(
        Window.partitionBy("source_no", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("within", within - F.col("size")).join(
        totals.select("source_no", "run", before.alias("before")), ["source_no", "run"])
    documents = placed.select("doc_id", "source_no", "size", (F.col("before") + F.col("within")).alias("first_word"))
    return Mix(shares, documents.checkpoint(), planned_blocks(spark, shares, seed))


def words_taken(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), block: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """What a mix takes from each row of ``docs``: doc_id, size, source_size, target and taken.

    ``size`` counts words, runs of characters other than ASCII white space;
    a null text has none. ``target`` is the source's. Documents without words
    give none. An empty table gives an empty result.
    """
    mix = plan_mix(docs, weights, block, seed)
    taken = mix.spans().groupBy("source_no", "first_word", "size").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    sources = docs.sparkSession.createDataFrame(
        [(i, s.size, float(s.target)) for i, s in enumerate(mix.shares)], "source_no long, source_size long, target double")
    return (
        mix.documents.join(taken, ["source_no", "first_word", "size"], "left").join(F.broadcast(sources), "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), block: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for each document and pass that takes words from it.

    A document taken whole keeps its text as it is. Where a pass takes part of
    the words, the row holds that passage; separate passages are joined by a
    line break. ``doc_id`` names the document a passage comes from and should
    be unique in ``docs``. An ``n_chars`` column is counted anew.
    """
    mix = plan_mix(docs, weights, block, seed)
    plan = mix.spans().groupBy("doc_id", "size", "pass_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")
    # Numbered, as a document's columns may have any names.
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    joined = numbered.join(plan, F.col(f"column_{id_at}") == F.col("doc_id")).select(*numbered.columns, "size", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for text, size, spans in zip(*(batch.column(i).to_pylist() for i in (text_at, -2, -1))):
                cut.append(passages(text, size, [(s["start"], s["end"]) for s in spans]))
            columns = list(batch.columns[:-2])
            columns[text_at] = pa.array(cut, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = docs.columns
    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def passages(text: str, size: int, spans: list[tuple[int, int]]) -> str:
    """The words of ``text`` within sorted spans of word numbers, white space between them as it is."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    if merged == [[0, size]]:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    return "\n".join(text[places[a][0]:places[b - 1][1]] for a, b in merged)
