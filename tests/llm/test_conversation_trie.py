"""The trie of shared beginnings against a plain walk over made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

from paddock.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """What the trie should hold, found by going through every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows, ids=None) -> list[tuple]:
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return [tuple(r) for r in conversation_trie.shared_beginnings(turns, ids).select(COLUMNS).collect()]


def test_trie_agrees_with_a_walk_over_all_beginnings(spark):
    rng = random.Random(3)
    # Made-up turns, few enough that many conversations share their beginnings.
    said = [("user", "a b"), ("user", "ab"), ("", "a  b c"), ("user", ""), ("userab", ""), ("assistant", "x" * 50_000)]
    texts = {c: [rng.choice(said[:2] if d < 2 else said) for d in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(-20, 200)}
    texts |= {10_000 + c: said[:1] * 2 for c in range(9000)}
    rows = [(c, d, *turn) for c, turns in texts.items() for d, turn in enumerate(turns)]
    rng.shuffle(rows)
    out = found(spark, rows, texts)
    assert len(out) == len(set(out)) and set(out) == walked(texts)


def test_nulls_repeated_turns_and_no_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, 0, "", ""), (2, 5, "user", "b"), (None, 0, "user", "lost"), (3, 1, "u", "c"), (3, 1, "u", "c")]
    expected = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("u", "c")] * 2}
    assert set(found(spark, rows)) == walked(expected)
    assert found(spark, []) == []
    assert set(found(spark, [], [7, 7, None])) == walked({7: []})
