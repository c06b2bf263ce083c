"""The trie of all beginnings that conversations share.

A node is a beginning: the first turns of at least one conversation. What it
costs to process every conversation from its start, and what sharing the work
on common beginnings saves, can be read from its counts.

Conversations that say the same are collapsed into one weighted sequence first,
with a list of the conversations that end there. Only one conversation of each
sequence is followed further, so thousands of copies cost as much as one. A
sequence that begins another one is no leaf.

A beginning is known by a key that adds up over its turns, so a conversation's
keys are running sums. The smallest conversation of a node also heads all nodes
on its own path from there on. Sums over subtrees therefore need no walk
through the tree: each sequence adds its part to every node on its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
# Ids of at most this many neighbouring conversations share a row of an end list.
BLOCK = 4096
ROOT = "0/0"
ENDS_DDL = "node string, ends_sha256 string"


def beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the keys of the beginnings up to it and before it, and the words up to it."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.select(
        "conv_id", "turn", F.regexp_count("text", F.lit(WORDS)).cast("long").alias("words"),
        F.sha2(F.concat(F.char_length("role"), F.lit(" "), "role", "text"), 256).alias("said"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    digest = F.sha2(F.concat("depth", F.lit(" "), "said"), 256)
    for name, start in (("a", 1), ("b", 17)):
        placed = placed.withColumn(name, F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(20,0)"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    key = {at: F.concat_ws("/", *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("decimal(38,0)").cast("string") for c in "ab"])
           for at, w in (("node", order), ("parent", before))}
    return placed.select("conv_id", "depth", "words", key["node"].alias("node"), key["parent"].alias("parent"),
                         F.sum("words").over(order).alias("upto"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and the lists of conversations that end at them.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are put in order by ``turn``, nulls first; turns with one number in an
    order that depends only on what they say. A null role or text counts as empty.
    Rows without a conv_id are left out. ``conversations`` (conv_id) adds
    conversations that may have no turns; these end at the root.

    Nodes have ``node`` (a key), ``conv_id`` (the smallest conversation that begins
    so), ``depth`` (turns; 0 for the root, which all conversations share),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, itself included) and ``saved_tokens``: the words
    that need no second processing in the subtree if each node is processed once.
    End lists have ``node``, ``block`` and ``conv_ids``; a node's blocks and the
    ids in them ascend. Without conversations, both are empty.
    """
    steps = beginnings(turns).checkpoint()
    ids = steps.select("conv_id")
    ids = ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct("node", "depth", "upto"), "depth").alias("last"))
    whole = ids.distinct().join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.lit(ROOT)).alias("node"),
        F.coalesce("last.depth", F.lit(0)).alias("length"), F.coalesce("last.upto", F.lit(0)).alias("total")).checkpoint()

    sequences = whole.groupBy("node", "length", "total").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    sequences = sequences.withColumnRenamed("node", "end").checkpoint()
    ends = whole.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))

    # The path of each sequence from the root: one row for every turn of one of its conversations.
    paths = steps.join(sequences, "conv_id").unionByName(
        sequences.select("*", F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                         *[F.lit(0).cast("long").alias(c) for c in ("depth", "words", "upto")]))
    heads = paths.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.max("length").alias("longest")).checkpoint()
    leaves = sequences.join(heads.where("longest > depth").select(F.col("node").alias("end")), "end", "left_anti")
    # Where a sequence's first conversation becomes the smallest one, and the words from there on.
    owned = heads.groupBy("conv_id").agg(F.min("depth").alias("since"), F.sum("words").alias("own"))
    facts = sequences.select("conv_id").join(owned, "conv_id", "left").join(
        leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left")

    since = F.coalesce("since", F.col("length") + 1)
    rest = F.col("total") - F.col("upto") + F.col("words")
    once = F.when(F.col("depth") >= since, rest).otherwise(F.coalesce("own", F.lit(0)))
    counts = paths.join(facts, "conv_id").groupBy("node").agg(
        F.sum("n").alias("n_convs"),
        F.count_if((since <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("n") * rest - once).alias("saved_tokens"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = heads.select("node", "parent", "conv_id", "depth").join(counts, "node").join(parents, "parent", "left")
    return nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's whole end list, read block by block."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                text = f",{text}"
            else:
                done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(text.encode())
        done = [d for d in done if d[0] is not None]
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with the digest of its end list: decimal conv_ids in order, joined by commas."""
    nodes, ends = conversation_trie(turns, conversations)
    texts = ends.select("node", F.concat_ws(",", F.col("conv_ids").cast("array<string>")).alias("ids"), "block")
    digests = texts.repartition("node").sortWithinPartitions("node", "block").mapInArrow(list_digests, ENDS_DDL)
    return nodes.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node")
