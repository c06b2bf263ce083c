"""Licence scan: a trained paragraph classifier, confirmed by template comparison.

A sparse multinomial logistic regression over word n-grams gives each paragraph
a licence family or none. It is trained on excerpts of the families' usual
notices and on the lines of the corpus that could be taken for one but share
little wording with them: one half of these lines. The probability from which a
family is believed is calibrated on the other half. A prediction counts only when the paragraph also
holds enough of one of the family's notices.

Whatever holds enough of a notice has at least one of a few telling words, so
only lines with such a word are classified; no other line could be confirmed.
All of them are learned from, in every document.
The penalty leaves weights to few n-grams. A paragraph's score is a join with
them and a sum. Everything runs in DataFrame and Spark ML operations.

A notice may be wrapped over several lines. Texts with telling words are
therefore also searched in spans of neighbouring lines, and the shortest span
that holds most of a notice is taken.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands above open licences too, so it counts only in texts that name no other licence.
RESERVED = "All rights reserved."
# Usual notices of licence families, in natural wording.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004"],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0": [
        "Released under CC0 1.0 Universal Public Domain Dedication.",
        "This work is dedicated to the public domain."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 2 of the License, or any later version."],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."],
    "proprietary": [
        RESERVED,
        "This document is confidential and proprietary. Unauthorized copying is prohibited."],
}
# Words of the notices' excerpts that are learned from beside whole notices.
EXCERPT = 8
# The share of other paragraphs that may look more like a licence than the threshold.
FALSE_ALARMS = 0.0005
# Of the regression's weights; a higher one keeps fewer n-grams.
PENALTY = 0.002
# The share of a notice's word pairs that a paragraph must hold.
CONFIRMED = 0.6
# A paragraph with this share is not taken as one without a licence.
RESEMBLING = 0.3


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The lower-case words of a text; a version number is one word."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), lambda w: w != "")


def pairs(tokens: Column) -> Column:
    """Neighbouring words, joined by a space."""
    places = F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1)))
    return F.when(F.size(tokens) < 2, F.array().cast("array<string>")).otherwise(
        F.transform(places, lambda i: F.concat_ws(" ", F.get(tokens, i - 1), F.get(tokens, i))))


def grams(text: Column) -> Column:
    """The words and word pairs of a text, each once."""
    return once(words(text), lambda w: F.array_distinct(F.concat(w, pairs(w))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines of each text: doc_id, line (from 1), last (the same), text and grams."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("line", "text"))
    line = F.col("line") + 1
    return lines.select("doc_id", line.alias("line"), line.alias("last"), "text", grams(F.col("text")).alias("grams"))


def telling_words() -> list[str]:
    """Words of which any text that holds enough of a notice has at least one: long words, as they are rare."""
    out = set()
    for notice in (n for texts in NOTICES.values() for n in texts):
        tokens = [t for t in re.split(r"[^\w.-]+|[.-]+(?=\s|$)", notice.lower()) if t]
        left = every = set(zip(tokens, tokens[1:]))
        for word in sorted(set(tokens), key=lambda w: (-len(w), w)):
            if len(left) < CONFIRMED * len(every):
                break
            out.add(word)
            left = {p for p in left if word not in p}
    return sorted(out)


def tells(text: str) -> Column:
    """Whether a text has a telling word. Words with one first letter share a branch, which halves the search."""
    starts = itertools.groupby(telling_words(), key=lambda w: w[0])
    branches = [f"{first}(?:{'|'.join(re.escape(w[1:]) for w in group)})" for first, group in starts]
    return F.col(text).rlike(rf"(?i)\b(?:{'|'.join(branches)})(?![\p{{L}}\p{{N}}])")


def spans(docs: DataFrame) -> DataFrame:
    """Neighbouring lines without an empty one between, joined: doc_id, line (the first), last, text and grams.

    The lines between the first and the last have fewer words than twice the
    longest notice, so every wrapped notice is in one of the spans.
    """
    most = 2 * max(len(n.split()) for texts in NOTICES.values() for n in texts)
    lines = docs.select("doc_id", F.split("text", r"\n").alias("lines")).withColumn(
        "sizes", F.transform("lines", lambda x: F.size(words(x))))
    starts = lines.select("doc_id", "lines", "sizes", F.posexplode("sizes").alias("at", "size")).where("size > 0")
    # The number of following lines that may end a span; -1 once an empty line or enough words have come.
    ahead = F.slice("sizes", F.col("at") + 2, most)
    reach = F.aggregate(
        ahead, F.struct(F.lit(0).alias("n"), F.lit(0).alias("held")),
        lambda s, x: F.when((x == 0) | (s["held"] >= most), F.struct(s["n"].alias("n"), F.lit(most).alias("held"))).otherwise(
            F.struct((s["n"] + 1).alias("n"), (s["held"] + x).alias("held"))))["n"]
    ends = starts.withColumn("reach", reach).where("reach > 0").select(
        "doc_id", "lines", "at", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("more"))
    joined = ends.select("doc_id", (F.col("at") + 1).alias("line"), (F.col("at") + 1 + F.col("more")).alias("last"),
                         F.array_join(F.slice("lines", F.col("at") + 1, F.col("more") + 1), "\n").alias("text"))
    return joined.where(tells("text")).withColumn("grams", grams(F.col("text")))


def notices(spark: SparkSession) -> DataFrame:
    """The notices with their family, their word pairs and whether they are ``RESERVED``."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").select(
        "family", once(words(F.col("notice")), pairs).alias("notice_pairs"), (F.col("notice") == RESERVED).alias("reserved"))


def overlap(held: str) -> Column:
    """The share of a notice's word pairs that a paragraph holds."""
    return F.size(F.array_intersect(held, "notice_pairs")) / F.size(F.array_distinct("notice_pairs"))


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` has a row for each n-gram and a column for no licence and for each family."""

    families: list[str]
    terms: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    threshold: float

    def scored(self, found: DataFrame) -> DataFrame:
        """The likeliest ``family`` and its ``probability`` for each paragraph that holds an n-gram with a weight."""
        used = np.abs(self.weights).max(axis=1) > 0
        rows = [(t, *w) for t, w, u in zip(self.terms, self.weights.tolist(), used) if u]
        places = range(len(self.intercepts))
        weights = found.sparkSession.createDataFrame(rows, "gram string, " + ", ".join(f"w{i} double" for i in places))
        sums = (
            found.select("doc_id", "line", "last", "text", F.explode("grams").alias("gram")).join(F.broadcast(weights), "gram")
            .groupBy("doc_id", "line", "last", "text").agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in places])
        )
        logits = F.array(*[F.col(f"w{i}") + F.lit(float(b)) for i, b in enumerate(self.intercepts)])
        best = F.array_max(F.slice("logits", 2, len(self.families)))
        total = F.aggregate("logits", F.lit(0.0), lambda all_, x: all_ + F.exp(x - F.col("best")))
        names = F.array(*map(F.lit, self.families))
        return sums.select("doc_id", "line", "last", "text", logits.alias("logits")).withColumn("best", best).select(
            "doc_id", "line", "last", "text", (1 / total).alias("probability"),
            F.get(names, F.array_position(F.slice("logits", 2, len(self.families)), F.col("best")).cast("int") - 1).alias("family"))


def learn_licences(docs: DataFrame) -> LicenceModel:
    """Train on the notices and on every line of ``docs`` that has a telling word but is no notice."""
    spark = docs.sparkSession
    families = sorted(NOTICES)
    excerpts = []
    for label, family in enumerate(families, 1):
        for notice in NOTICES[family]:
            parts = notice.split()
            starts = range(0, max(1, len(parts) - EXCERPT + 1), 2)
            excerpts += [(float(label), text) for text in sorted({notice, *(" ".join(parts[i:i + EXCERPT]) for i in starts)})]
    known = spark.createDataFrame(excerpts, "label double, text string").select("label", grams(F.col("text")).alias("grams"))
    terms = sorted(r.gram for r in known.select(F.explode("grams").alias("gram")).distinct().collect())

    # The notices are a fixed short list.
    templates = [r.notice_pairs for r in notices(spark).collect()]
    likeness = once(F.col("grams"), lambda g: F.greatest(*[
        F.size(F.array_intersect(g, F.array(*map(F.lit, t)))) / len(set(t)) for t in templates]))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    unlike = paragraphs(docs.where(tells("text"))).where(tells("text")).where(likeness < RESEMBLING).withColumn("half", half).checkpoint()
    others = unlike.where("half = 0").select(F.lit(0.0).alias("label"), "grams")
    heavy = max(1.0, others.count() / len(excerpts))
    training = known.unionByName(others).withColumn("weight", F.when(F.col("label") > 0, heavy).otherwise(1.0))
    vectors = CountVectorizerModel.from_vocabulary(terms, "grams", "features").transform(training)
    fitted = LogisticRegression(
        family="multinomial", weightCol="weight", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, tol=1e-5,
    ).fit(vectors.select("label", "weight", "features").coalesce(4))
    model = LicenceModel(families, terms, fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray(), 0.5)
    # Lines without a telling word count as well: none of them looks like a licence.
    filled = F.size(F.filter(F.split("text", r"\n"), lambda x: F.trim(x) != ""))
    lines = docs.where(half == 1).agg(F.sum(F.when(F.col("text").isNotNull(), filled))).first()[0] or 0
    allowed = int(lines * FALSE_ALARMS)
    highest = model.scored(unlike.where("half = 1")).select("probability").orderBy(F.desc("probability")).take(allowed + 1)
    return replace(model, threshold=max(0.5, highest[-1][0] if len(highest) > allowed else 0.0))


def find_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """The licence notices in ``docs`` (doc_id, text; other columns are ignored), a row for each.

    Returns ``doc_id``, ``line`` (its first, from 1), ``family``, ``probability``,
    ``overlap`` (the share of a usual notice found) and ``notice``, the
    line or lines. A document with several notices has several rows; null, empty
    and other texts have none. Rows repeated in ``docs`` count once. Rights
    that are merely reserved have a row only where the document names no licence.
    """
    model = model or learn_licences(docs)
    told = docs.where(tells("text"))
    likely = model.scored(paragraphs(told).where(tells("text")).unionByName(spans(told))).where(F.col("probability") > model.threshold)
    held = likely.withColumn("held", once(words(F.col("text")), pairs))
    compared = held.join(F.broadcast(notices(docs.sparkSession)), "family").withColumn("overlap", overlap("held"))
    confirmed = compared.where(F.col("overlap") >= CONFIRMED).groupBy(
        "doc_id", "line", "last", "family", "probability", F.col("text").alias("notice")).agg(
        F.max("overlap").alias("overlap"), F.bool_and("reserved").alias("reserved")).checkpoint()
    named = confirmed.where(~F.col("reserved")).select("doc_id").distinct()
    found = confirmed.where(~F.col("reserved")).unionByName(confirmed.where("reserved").join(named, "doc_id", "left_anti"))
    # Of spans that share a line the one with most of a notice counts, then the shortest; a line that is enough alone comes first.
    rank = F.struct(F.col("line") < F.col("last"), -F.col("overlap"), F.col("last") - F.col("line"), "line")
    others = found.select(F.col("doc_id").alias("of"), F.col("family").alias("by"), F.col("line").alias("from"),
                          F.col("last").alias("to"), rank.alias("other"))
    wrapped = found.where("line < last").withColumn("rank", rank).join(
        others, (F.col("doc_id") == F.col("of")) & (F.col("family") == F.col("by")) & (F.col("from") <= F.col("last"))
        & (F.col("to") >= F.col("line")) & (F.col("other") < F.col("rank")), "left_anti")
    columns = ["doc_id", "line", "family", "probability", "notice", "overlap"]
    return found.where("line = last").select(*columns).unionByName(wrapped.select(*columns))
