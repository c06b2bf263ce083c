"""SentencePiece encoding by an exact N-best search over the piece lattice, and decoding.

The forward Viterbi pass gives every node of the lattice the best score from
the text's start. Backward A* search from the text's end uses these scores as
exact heuristics, so it takes segmentations off its queue in order of their
total scores.

A text is a chain of words. Changing a word costs at least the gap between its
best two segmentations, which the forward pass gives as well. The N best
segmentations of the text therefore differ only in the N - 1 words with the
smallest gaps, and the search runs over these.

The first segmentation is returned whole, the others as changes to it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paddock.llm.pieces import SPACE, Lattice, Vocabulary, default_model, text_parts

N_BEST = 4
PART_CHARS = 1 << 21

CHANGE = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("pieces", pa.list_(pa.int32()))])
OTHER = pa.struct([("score", pa.float64()), ("changes", pa.list_(CHANGE))])


class Words:
    """The best segmentations of the distinct words of some texts.

    ``pieces`` holds every word's best pieces from ``first`` on, ``count`` of
    them; a character without a piece of its own is spelled in bytes. ``score``
    is their total, ``gap`` how much the next best segmentation falls short.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self.vocabulary, self.scores = vocabulary, vocabulary.scores.tolist()
        self.lattice = lattice = Lattice(vocabulary, words)
        self.place = np.empty(len(words), np.int64)
        self.place[lattice.order] = np.arange(len(words))
        total = len(lattice.chars) + len(words)
        self.best = np.zeros(total)
        taken, short = np.zeros(total, np.int64), np.full(total, np.inf)
        for _, n, node, before, pieces in lattice.steps():
            scores = self.best[before] + vocabulary.scores[pieces]
            choice = scores.argmax(axis=1)
            row = np.arange(n)
            top = scores[row, choice]
            self.best[node], taken[node] = top, choice + 1
            scores[row, choice] = -np.inf
            short[node] = top - scores.max(axis=1)
        # From the last node back, all words at once.
        at, left, gap = lattice.lengths.copy(), np.arange(len(words)), np.full(len(words), np.inf)
        owners, steps, found = [], [], []
        step = 0
        while len(left):
            node = lattice.nodes[left] + at[left]
            k = taken[node]
            gap[left] = np.minimum(gap[left], short[node])
            last = lattice.starts[left] + at[left] - 1
            piece = lattice.ends[last, k - 1].astype(np.int64)
            spelled = piece == vocabulary.unknown
            piece[spelled] = -1 - (lattice.chars[last[spelled]].astype(np.int64) & 0xFFFFFF)
            owners.append(left)
            steps.append(np.full(len(left), -step))
            found.append(piece)
            at[left] -= k
            left = left[at[left] > 0]
            step += 1
        owner, piece = np.concatenate(owners or [left]), np.concatenate(found or [left])
        order = np.lexsort((np.concatenate(steps or [left]), owner))
        self.pieces, sizes = spell(piece[order], vocabulary)
        self.count = np.bincount(owner[order], sizes, len(words)).astype(np.int64)[self.place]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(owner[order], sizes, len(words)).astype(np.int64))])[self.place]
        self.score = self.best[lattice.nodes + lattice.lengths][self.place]
        self.gap = gap[self.place]

    def search(self, chosen: list[int], n: int) -> list[tuple[float, list[list[int]]]]:
        """The ``n`` best joint segmentations of some words: what each loses to the best, and the pieces of each word."""
        lattice, absent, unknown, scores = self.lattice, self.vocabulary.absent, self.vocabulary.unknown, self.scores
        ends, best = [], []
        for place in self.place[chosen].tolist():
            start, node, length = int(lattice.starts[place]), int(lattice.nodes[place]), int(lattice.lengths[place])
            ends.append(lattice.ends[start:start + length].tolist())
            best.append(self.best[node:node + length + 1].tolist())
        queue = [(0.0, 0, len(ends) - 1, len(ends[-1]), ())]
        made, out = 1, []
        while queue and len(out) < n:
            loss, _, word, at, path = heapq.heappop(queue)
            if at == 0 and word > 0:
                word -= 1
                at, path = len(ends[word]), (None, path)
            if at == 0:
                out.append((loss, self._unfolded(path)))
                continue
            reached = best[word]
            for before, piece in zip(range(at - 1, -1, -1), ends[word][at - 1]):
                if piece != absent:
                    more = loss + reached[at] - reached[before] - scores[piece]
                    if piece == unknown:
                        node = int(lattice.starts[self.place[chosen[word]]]) + before
                        piece = -1 - (int(lattice.chars[node]) & 0xFFFFFF)
                    heapq.heappush(queue, (more, made, word, before, (piece, path)))
                    made += 1
        return out

    def _unfolded(self, path: tuple) -> list[list[int]]:
        words: list[list[int]] = [[]]
        while path:
            piece, path = path
            if piece is None:
                words.append([])
            else:
                words[-1].append(piece)
        return [spell(np.array(w), self.vocabulary)[0].tolist() if min(w) < 0 else w for w in words]


def spell(pieces: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace each character, given as -1 - its code point, by the pieces of its UTF-8 bytes; and how many each entry became."""
    sizes = np.ones(len(pieces), np.int64)
    at = np.nonzero(pieces < 0)[0]
    if not len(at):
        return pieces.astype(np.int32), sizes
    characters = [chr(-1 - c).encode() for c in pieces[at].tolist()]
    sizes[at] = list(map(len, characters))
    out = np.repeat(pieces, sizes).astype(np.int32)
    out[out < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
    return out, sizes


def decoder(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes each piece stands for."""
    table = [t.replace(SPACE, " ").encode() for t in vocabulary.texts]
    for byte, piece in enumerate(vocabulary.byte_ids.tolist()):
        table[piece] = bytes([byte])
    return table


def decode(table: list[bytes], pieces: list[int]) -> str:
    """The text that some pieces stand for, without the space that opens it."""
    return b"".join(map(table.__getitem__, pieces))[1:].decode()


def gathered(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + count`` of each entry, one after the other."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def segmented(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> tuple[np.ndarray, np.ndarray, list[float], list[list[dict]]]:
    """For texts without nulls: all best pieces, how many each text has, its score, and its other segmentations."""
    lists = pc.split_pattern(texts, " ")
    coded = pc.list_flatten(lists).dictionary_encode()
    codes = coded.indices.to_numpy()
    words = Words(vocabulary, coded.dictionary.to_pylist())
    counts = words.count[codes]
    pieces = words.pieces[gathered(words.first[codes], counts)]
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    before = np.concatenate([[0], np.cumsum(counts)])
    totals, gaps = np.concatenate([[0], np.cumsum(words.score[codes])]), words.gap[codes]
    scores = (totals[bounds[1:]] - totals[bounds[:-1]]).tolist()
    others = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        near = np.argsort(gaps[a:b], kind="stable")[:n_best - 1] if b - a >= n_best else np.arange(b - a)
        near = np.sort(near) + a
        own = codes[near].tolist()
        found = words.search(own, n_best) if n_best > 1 else []
        base = found[0][1] if found else []
        others.append([
            {"score": scores[i] - loss, "changes": [
                {"at": int(before[w] - before[a]), "removed": len(old), "pieces": new}
                for w, old, new in zip(near.tolist(), base, choice) if old != new]}
            for loss, choice in found[1:]])
    return pieces, before[bounds[1:]] - before[bounds[:-1]], scores, others


def encoded(ids: pa.Array, pieces: pa.Array, counts: list, scores: list, others: list, restored: list) -> pa.RecordBatch:
    """One batch of the rows that ``encode`` returns."""
    return pa.RecordBatch.from_arrays(
        [ids, pieces, pa.array(counts, pa.int64()), pa.array(scores, pa.float64()), pa.array(others, pa.list_(OTHER)),
         pa.array(restored, pa.bool_())], names=["doc_id", "pieces", "n_pieces", "score", "others", "restored"])


def encode(docs: DataFrame, model_file: str | None = None, n_best: int = N_BEST) -> DataFrame:
    """Split every text of ``docs`` (doc_id, text; other columns are ignored) into pieces.

    Returns ``doc_id``, ``pieces`` (ids of the best segmentation), ``n_pieces``,
    ``score`` (its log-probability), ``others`` (the next ``n_best - 1``, best
    first: score, and changes to ``pieces``: from place ``at`` on, ``removed``
    pieces give way to ``pieces``) and ``restored``, whether the decoded pieces
    are the text. White space is kept as it is. An empty text is the piece of
    the space that opens every text. A null text has null in all columns but
    ``doc_id`` and ``n_pieces``, which is 0.
    """
    vocabulary = Vocabulary(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoder(vocabulary)
        for batch in batches:
            there = pc.is_valid(batch.column(1))
            gone = batch.column(0).filter(pc.invert(there))
            if len(gone):
                none = [None] * len(gone)
                yield encoded(gone, pa.nulls(len(gone), pa.list_(pa.int32())), [0] * len(gone), none, none, none)
            ids, texts = batch.column(0).filter(there), batch.column(1).filter(there)
            for rows, part in text_parts(texts, PART_CHARS, cut=False):
                pieces, counts, scores, others = segmented(vocabulary, part, n_best)
                ends = np.concatenate([[0], np.cumsum(counts)])
                restored = [decode(table, pieces[a:b].tolist()) == text
                            for a, b, text in zip(ends[:-1].tolist(), ends[1:].tolist(), part.to_pylist())]
                yield encoded(ids.take(pa.array(rows)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces)),
                              counts, scores, others, restored)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, score double, "
             "others array<struct<score: double, changes: array<struct<at: int, removed: int, pieces: array<int>>>>>, "
             "restored boolean")
