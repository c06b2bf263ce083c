"""The piece lattice of a fixed public vocabulary, for many words at once.

A SentencePiece vocabulary splits text into pieces, where ``▁`` stands for a
space and opens a word. No piece reaches over a word's start, so the lattice of
a text is a chain of word lattices, and each distinct word is worked out once.

``Lattice`` holds the pieces that end at each character of a list of words.
Words are ordered by length, so a step over the k-th character works on the
leading words only, as whole arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Characters whose distinct words are worked out together.
PART_CHARS = 1 << 23

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 20


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """Pieces of a SentencePiece model file, with log-probabilities.

    A file of merge ranks holds no probabilities; its pieces then get those of
    Zipf's law by rank. Control pieces are left out, and so are pieces of
    several spaces, which the file gives a score that never wins. ``byte_ids``
    are the pieces for single bytes, which spell characters without a piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        plain = []
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(self.texts[i][1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or SPACE in self.texts[i][1:]):
                plain.append(i)
        scores = np.array([model.get_score(i) for i in ids])
        ranked = np.array_equal(np.sort(-scores[plain])[-100:] % 1, np.zeros(100))
        if ranked:
            rank = np.maximum(-scores, 0)
            odds = 1 / (rank + 2)
            scores = np.log(odds / odds[plain].sum())
        # Entry -1 stands for no piece, entry -2 for a character without a piece.
        self.scores = np.concatenate([scores, [scores[plain].min() - 10, -np.inf]])
        self.longest = max(len(self.texts[i]) for i in plain)
        keys = np.array([self._key(self.texts[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(plain, np.int32)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slots(self.keys)] = True

    @staticmethod
    def _key(text: str) -> int:
        key = 0
        for c in text:
            key = (key * int(_BASE) + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return key

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return keys * _SPREAD >> np.uint64(64 - _FILTER_BITS)

    @property
    def unknown(self) -> int:
        return len(self.texts)

    @property
    def absent(self) -> int:
        return len(self.texts) + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these keys, or ``absent``."""
        out = np.full(len(keys), self.absent, np.int32)
        hit = np.nonzero(self.maybe[self._slots(keys)])[0]
        at = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
        same = self.keys[at] == keys[hit]
        out[hit[same]] = self.key_ids[at[same]]
        return out


class Lattice:
    """The pieces within each word of a list; every word starts with a space mark.

    ``ends[c, k]`` is the piece of k + 1 characters whose last one is character
    c of all words laid end to end, longest word first. ``order`` gives each
    laid word's place in the list. A character without a piece of its own ends
    the vocabulary's ``unknown`` piece. Node e of a word lies after e characters.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.nodes = self.starts + np.arange(len(words))
        joined = "".join([SPACE + words[i] for i in self.order.tolist()])
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
        # A space mark inside a word is text, and no piece's.
        marks = chars == ord(SPACE)
        marks[self.starts] = False
        chars[marks] |= np.uint64(1 << 24)
        self.chars = chars
        room = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(len(chars))
        self.longest = int(min(vocabulary.longest, self.lengths[0])) if len(words) else 0
        self.ends = np.full((len(chars), self.longest), vocabulary.absent, np.int32)
        keys = np.zeros(len(chars), np.uint64)
        at = np.arange(len(chars))
        for k in range(self.longest):
            if k:
                inside = room[at] > k
                at, keys = at[inside], keys[inside]
            keys = keys * _BASE + chars[at + k]
            self.ends[at + k, k] = vocabulary.find(keys)
        if len(words):
            single = self.ends[:, 0]
            single[single == vocabulary.absent] = vocabulary.unknown

    def steps(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For e from 1: e, the number of words that long, their nodes, the nodes before, and the pieces between.

        The last two have a column for each piece length.
        """
        active = len(self.lengths)
        for e in range(1, int(self.lengths[0]) + 1 if active else 0):
            while self.lengths[active - 1] < e:
                active -= 1
            width = min(e, self.longest)
            node = self.nodes[:active] + e
            yield e, active, node, node[:, None] - np.arange(1, width + 1), self.ends[self.starts[:active] + e - 1, :width]


def text_parts(texts: pa.Array, most: int = PART_CHARS, cut: bool = True) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The texts in order, in groups of about ``most`` bytes, with each one's row.

    With ``cut``, a longer text is cut at spaces, which are left out, and comes as several.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if size > most or held + size > most:
            if i > start:
                yield np.arange(start, i), texts.slice(start, i - start)
            start, held = i, 0
        if cut and size > most:
            text, at, parts = texts[i].as_py(), 0, []
            while at <= len(text):
                end = text.find(" ", at + most) if at + most < len(text) else -1
                end = len(text) if end < 0 else end
                parts.append(text[at:end])
                at = end + 1
            for part in parts:
                yield np.array([i]), pa.array([part], texts.type)
            start = i + 1
        else:
            held += size
    if start < len(sizes):
        yield np.arange(start, len(sizes)), texts.slice(start)
