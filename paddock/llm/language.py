"""Language identification by segmentation-marginalised piece unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all its segmentations into pieces, found
by the forward algorithm; a text's is the product over its words. The language
with the highest one is predicted.

The probabilities are learned by expectation maximisation: the
forward-backward algorithm spreads every training word over the pieces of all
its segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.pieces import Lattice, Vocabulary, default_model, text_parts
from paddock.llm.shares import hash_limit, hash_place

UNKNOWN_LANGUAGE = "und"
# About this many labelled documents of each language are learned from.
TRAINING_DOCUMENTS = 2000
TRAINING_PASSES = 2
# Longer words, as in languages written without spaces, are learned from in runs of this many letters.
TRAINING_WORD = 32
# Words and runs that are learned from at once.
TRAINING_STEP = 8192
SMOOTHING = 0.1
# Array cells of one step.
STEP_CELLS = 1 << 18
# Characters between two rescalings of a word's probabilities.
RESCALE = 4


@dataclass(frozen=True)
class LanguageModel:
    """``odds`` has a row for each piece, one for unknown characters, one of zeros, and a column for each language."""

    languages: list[str]
    vocabulary: Vocabulary
    odds: np.ndarray


def letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts in lower case without other characters than letters and their marks.

    Then each occurrence's word and text. Words without a letter are left out.
    """
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    raw = pc.list_flatten(lists).dictionary_encode()
    clean = pc.replace_substring_regex(pc.utf8_lower(raw.dictionary), r"[^\pL\pM]+", "")
    clean = pc.if_else(pc.match_substring_regex(clean, r"\pL"), clean, "").dictionary_encode()
    words = clean.dictionary.to_pylist()
    codes = clean.indices.to_numpy()[raw.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    rows = pc.list_parent_indices(lists).to_numpy()
    filled = np.array([w != "" for w in words], bool)[codes] if len(words) else np.zeros(0, bool)
    return words, codes[filled], rows[filled]


def forward(lattice: Lattice, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed probability of reaching each node, and the logarithm of what each word's last ones were scaled by."""
    words = len(lattice.lengths)
    sums = np.zeros((len(lattice.chars) + words, odds.shape[1]))
    sums[lattice.nodes] = 1
    scale = np.zeros((words, odds.shape[1]))
    for e, n, node, before, pieces in lattice.steps():
        sums[node] = np.einsum("nlk,nlk->nk", sums[before], odds[pieces])
        if e % RESCALE == 0:
            # Relative to the newest node, what later ones need stays in range however long the word is.
            window = node[:, None] - np.arange(min(e, lattice.longest) + 1)
            newest = sums[node]
            sums[window] /= newest[:, None]
            scale[:n] += np.log(newest)
    return sums, scale


def word_scores(vocabulary: Vocabulary, odds: np.ndarray, words: list[str]) -> np.ndarray:
    """The log-probability of each word in each language."""
    out = np.zeros((len(words), odds.shape[1]))
    step = max(1, STEP_CELLS // (vocabulary.longest * odds.shape[1]))
    for at in range(0, len(words), step):
        lattice = Lattice(vocabulary, words[at:at + step])
        sums, scale = forward(lattice, odds)
        out[at + lattice.order] = np.log(sums[lattice.nodes + lattice.lengths]) + scale
    return out


def expected_pieces(vocabulary: Vocabulary, odds: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``counts`` occurrences of the words, over all segmentations."""
    lattice = Lattice(vocabulary, words)
    with np.errstate(divide="ignore"):
        log_odds = np.log(odds)
    # In logarithms, as a long run of rare letters is less likely than the smallest number.
    upto = np.full(len(lattice.chars) + len(words), -np.inf)
    upto[lattice.nodes] = 0
    steps = list(lattice.steps())
    for _, _, node, before, pieces in steps:
        upto[node] = np.logaddexp.reduce(upto[before] + log_odds[pieces], axis=1)
    ends = lattice.nodes + lattice.lengths
    rest = np.full_like(upto, -np.inf)
    rest[ends] = np.log(counts[lattice.order]) - upto[ends]
    out = np.zeros(len(odds))
    for _, _, node, before, pieces in reversed(steps):
        flow = rest[node][:, None] + log_odds[pieces]
        # The nodes before one step's are different for each word and piece length.
        rest[before] = np.logaddexp(rest[before], flow)
        out += np.bincount(pieces.ravel(), np.exp(flow + upto[before]).ravel(), len(odds))
    return out


def learn_languages(labelled: DataFrame, model_file: str | None = None, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), about ``documents`` rows of each language chosen by a hash of doc_id.

    Rows without a language are passed over.
    """
    spark = labelled.sparkSession
    vocabulary = Vocabulary(model_file or default_model())
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    counts = sorted(labelled.groupBy("lang").count().collect())
    languages = [r.lang for r in counts]
    start = np.exp(vocabulary.scores)
    odds = np.repeat(start[:, None], len(languages), axis=1)
    if not languages:
        return LanguageModel(languages, vocabulary, odds)
    chosen = spark.createDataFrame(
        [(r.lang, i, hash_limit(documents / r["count"])) for i, r in enumerate(counts)],
        "lang string, language int, highest long")
    sample = labelled.join(F.broadcast(chosen), "lang").where(
        hash_place("doc_id") <= F.col("highest")).select("language", "text")

    for _ in range(TRAINING_PASSES):
        def run(batches: Iterator[pa.RecordBatch], odds: np.ndarray = odds) -> Iterator[pa.RecordBatch]:
            totals = np.zeros_like(odds)
            for batch in batches:
                labels = batch.column(0).to_numpy()
                for rows, texts in text_parts(batch.column(1)):
                    words, codes, at = letter_words(texts)
                    of = labels[rows][at]
                    for i in np.unique(of):
                        n = np.bincount(codes[of == i], minlength=len(words))
                        runs = [(words[j][k:k + TRAINING_WORD], n[j]) for j in np.nonzero(n)[0].tolist()
                                for k in range(0, len(words[j]), TRAINING_WORD)]
                        for k in range(0, len(runs), TRAINING_STEP):
                            some, times = zip(*runs[k:k + TRAINING_STEP])
                            totals[:, i] += expected_pieces(vocabulary, odds[:, i], list(some), np.array(times, float))
            piece, language = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(totals[piece, language])], names=["piece", "language", "n"])

        # One row for each piece and language at most.
        found = sample.mapInArrow(run, "piece long, language long, n double").groupBy("piece", "language").agg(
            F.sum("n").alias("n")).toPandas()
        # Sums in another order differ in their last digits.
        n = np.zeros_like(odds)
        n[found["piece"], found["language"]] = found["n"].round(6)
        smooth = n + SMOOTHING * start[:, None] * len(vocabulary.texts)
        odds = smooth / smooth.sum(axis=0)
        odds[vocabulary.unknown] = start[vocabulary.unknown]
        odds[vocabulary.absent] = 0
    return LanguageModel(languages, vocabulary, odds)


def predictions(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the place of its language, -1 without letters, and that language's posterior probability."""
    likely = np.zeros((len(texts), len(model.languages)))
    lettered = np.zeros(len(texts), bool)
    for rows, part in text_parts(texts) if model.languages else ():
        words, codes, at = letter_words(part)
        scores = word_scores(model.vocabulary, model.odds, words)
        lettered[rows[at]] = True
        for k in range(len(model.languages)):
            likely[:, k] += np.bincount(rows[at], scores[codes, k], len(texts))
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    best = likely.argmax(axis=1)
    share = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(lettered, best, -1), np.where(lettered, share, 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``und`` with score 0 marks texts that are null or have no letter, and all
    texts when no language was learned. Of equally likely languages the first
    by name is taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.languages, UNKNOWN_LANGUAGE]
        for batch in batches:
            best, share = predictions(model, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] for i in best.tolist()], pa.string()), pa.array(share)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is predicted with a score of at least ``least``, with all their columns."""
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, share = predictions(model, batch.column(text_at))
            yield batch.filter(pa.array((best >= 0) & (share >= least)))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def cross_checked(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Learn from the labelled documents that aren't held out and predict all: doc_id, held_out, lang_pred and score."""
    model = learn_languages(docs.where(~held_out()), model_file)
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
