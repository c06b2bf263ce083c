"""Token counts by a linear longest-match automaton.

Greedy tokenisation takes the longest piece of a vocabulary at each place of a
word. Done directly, characters are read again after every failed match. Here
the vocabulary is a trie whose nodes know what to do when the next character
doesn't fit: how many pieces the text so far closes (``popped``), and which
node the rest of it stands at (``fail``). A word is then read once, and its
number of pieces is the sum of the popped counts; no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paddock.llm.pieces import SPACE, Vocabulary, default_model, text_parts

# Stands for a space mark within a text; like any character without a piece, it counts its bytes.
NO_SPACE = "\ue000"


class LongestMatch:
    """Counts the greedy pieces of words; a character that no piece has counts as its UTF-8 bytes."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.popped = [0], [0]
        for text in dict.fromkeys([*sorted({c for p in pieces for c in p}), *pieces]):
            node = 0
            for c in text:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
        self.fail, self.popped, self.rest = ([0] * len(self.next) for _ in range(3))
        whole = set(pieces)
        level = [("", 0)]
        while level:
            below = []
            for text, parent in level:
                for c, node in self.next[parent].items():
                    below.append((text + c, node))
                    if text + c in whole:
                        self.popped[node] = 1
                    elif not text:
                        self.popped[node] = len(c.encode())
                    else:
                        at, n = self.fail[parent], self.popped[parent]
                        while c not in self.next[at]:
                            at, n = self.fail[at], n + self.popped[at]
                        self.fail[node], self.popped[node] = self.next[at][c], n
                    self.rest[node] = self.popped[node] + self.rest[self.fail[node]]
            level = below

    def count(self, word: str) -> int:
        after, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in word:
            while c not in after[node]:
                if not node:
                    total += len(c.encode())
                    break
                total += popped[node]
                node = fail[node]
            else:
                node = after[node][c]
        return total + self.rest[node]


def token_lengths(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``n_tokens`` of every row of ``docs`` (doc_id, text; other columns are ignored) by greedy longest match.

    A word is what follows a space, with the space itself. A null text has no
    tokens; an empty one has the space that opens every text.
    """
    vocabulary = Vocabulary(model_file or default_model())
    pieces = [vocabulary.texts[i] for i in vocabulary.key_ids.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LongestMatch(pieces)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            for rows, part in text_parts(batch.column(1)):
                lists = pc.split_pattern(pc.replace_substring(part, SPACE, NO_SPACE), " ")
                words = pc.list_flatten(lists).dictionary_encode()
                counts = np.array([matcher.count(SPACE + w) for w in words.dictionary.to_pylist()], np.int64)
                at = rows[pc.list_parent_indices(lists).to_numpy()]
                totals += np.bincount(at, counts[words.indices.to_numpy()], len(totals)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals)], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
