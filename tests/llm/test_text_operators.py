"""Operators on texts, held against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
import xxhash

from paddock.llm import bit_neighbours, exact_copies, language, licences, mixture, segmentation, shares, token_lengths
from paddock.llm.pieces import SPACE, Vocabulary, default_model

SPACES = r"[\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " ", "a", "a ", "a  b", "a\tb", "a b", "A b", "é ☃\n▁x", "word " * 3000, "x" * 9000, "a  b"]


def frame(spark, texts, extra="clash"):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_model())


@pytest.mark.parametrize("moduli", [exact_copies.MODULI, (3, 2)])
def test_exact_copies_agree_with_grouping_by_text(spark, moduli):
    """With tiny moduli nearly all fingerprints collide, and the texts decide."""
    out = {r.doc_id: r for r in exact_copies.exact_copies(frame(spark, ODD_TEXTS), moduli).collect()}
    same = {i: re.sub(SPACES, " ", t or "") for i, t in enumerate(ODD_TEXTS)}
    for i, text in same.items():
        group = [j for j, other in same.items() if other == text]
        assert (out[i].keep_id, out[i].group_size, out[i].kept) == (min(group), len(group), i == min(group))
        assert out[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_hashes_of_parts_combine():
    hasher = exact_copies.Fingerprints()
    a, b = b"some text " * 300, b"more of it" * 77
    whole, left, right = hasher.of([a + b, a, b])
    assert np.array_equal(whole, hasher.combine(left, right, len(b)))


def test_near_copies_agree_with_comparing_all_fingerprints(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [*ODD_TEXTS, *(" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 40)), " ".join(base)]
    out = {r.doc_id: r for r in bit_neighbours.near_copies(frame(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [out[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    assert [out[i].component_id for i in range(len(texts))] == group


def test_mix_meets_its_targets_and_repeats(spark):
    docs = frame(spark, ODD_TEXTS * 4)
    out = mixture.words_taken(docs, block=16).collect()
    again = mixture.words_taken(docs, block=16).collect()
    assert sorted(out) == sorted(again) and len(out) == docs.count()
    assert all(r.taken <= 2 * r["size"] for r in out)
    by_source = {}
    for r in out:
        taken, _ = by_source.get(r.target, (0, 0))
        by_source[r.target] = (taken + r.taken, r.target)
    assert all(abs(taken - target) <= 1 for taken, target in by_source.values())


def test_targets_share_what_full_sources_cannot_give():
    assert mixture.targets([10, 100, 100], [3, 1, 2]) == pytest.approx([20, 295 / 3, 590 / 3])


def test_mixed_documents_hold_the_words_taken(spark):
    docs = frame(spark, [f"{i} a b c d e f" for i in range(30)])
    taken = {r.doc_id: r.taken for r in mixture.words_taken(docs, block=4).collect()}
    found = dict.fromkeys(taken, 0)
    for r in mixture.mixed_documents(docs, block=4).collect():
        found[r.doc_id] += len(r.text.split())
    assert found == taken


def test_slots_of_a_mix_are_joined_without_a_broadcast(spark):
    mix = mixture.plan_mix(frame(spark, [f"{i} a b c" for i in range(30)]), block=4)
    plan = mix.spans()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_language_scores_sum_over_all_segmentations(vocabulary):
    texts = {vocabulary.texts[i]: i for i in vocabulary.key_ids.tolist()}

    def total(word):
        if not word:
            return 1.0
        out = sum(np.exp(vocabulary.scores[texts[word[:k]]]) * total(word[k:])
                  for k in range(1, len(word) + 1) if word[:k] in texts)
        return out if word[0] in texts else out + np.exp(vocabulary.scores[vocabulary.unknown]) * total(word[1:])

    odds = np.exp(vocabulary.scores)[:, None]
    words = ["the", "x☃y", "", "reation"]
    assert np.allclose(language.word_scores(vocabulary, odds, words)[:, 0], [np.log(total(SPACE + w)) for w in words])


def test_held_out_languages_are_predicted(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    out = language.cross_checked(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(out) > 100 and sum(r.lang == r.lang_pred for r in out) / len(out) > 0.97


def test_languages_written_without_spaces_are_learned(spark):
    # Made-up sentences.
    texts = {
        "ja": ["私は毎朝早く起きて近くの公園を散歩します、それから家に帰って朝ご飯を食べて仕事に行きます。",
               "この町には古いお寺がたくさんあります、春になると多くの人が桜を見に来ます。"],
        "th": ["ทุกเช้าฉันตื่นแต่เช้าและเดินเล่นในสวนใกล้บ้านแล้วกลับมากินข้าวก่อนไปทำงาน",
               "เมืองนี้มีวัดเก่ามากมายและมีคนมาเที่ยวมากในฤดูหนาว"],
        "zh": ["我每天早上很早起床，在附近的公园里散步，然后回家吃早饭，再去公司上班，晚上和朋友们一起吃饭。",
               "这个城市有很多古老的寺庙，每年春天都有许多人来这里看花，他们在这里住几天，然后回家。"]}
    rows = [(i, both[0], lang) for i, (lang, both) in enumerate(texts.items())]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, both[1]) for i, both in enumerate(texts.values())], "doc_id long, text string")
    out = language.identify(asked, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out] == list(texts) and min(r.score for r in out) > 0.5


def test_long_runs_of_rare_letters_keep_finite_scores(spark):
    docs = [(i, f"the tea is good and the day number {i} is long", "en") for i in range(30)]
    docs += [(100 + i, f"der Tee ist gut und der Tag ist lang und {i} mal schön", "de") for i in range(30)]
    plain = language.learn_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    # A Lao and an Ethiopic text, without spaces, whose letters have no pieces of their own.
    rare = [(500, "ສະບາຍດີຂ້ອຍຢາກດື່ມຊາຮ້ອນໃນຕອນເຊົ້າທຸກໆມື້ກັບໝູ່ຂອງຂ້ອຍ", "lo"), (501, "ሁሉምሰዎችነጻናቸውበክብርእናበመብትእኩልናቸው", "am")]
    model = language.learn_languages(spark.createDataFrame(docs + rare, "doc_id long, text string, lang string"))
    words = ["ກ" * 100, "ሁ" * 100 + "tea", "tea" * 200]
    scores = language.word_scores(model.vocabulary, model.odds, words)
    assert np.isfinite(scores).all()
    # Adding up in logarithms gives the same.
    for word, own in zip(words, scores):
        lattice = language.Lattice(model.vocabulary, [word])
        logs = np.full((len(lattice.chars) + 1, len(model.languages)), -np.inf)
        logs[lattice.nodes[0]] = 0
        with np.errstate(divide="ignore"):
            for _, _, node, before, pieces in lattice.steps():
                logs[node] = np.logaddexp.reduce(logs[before] + np.log(model.odds[pieces]), axis=1)
        assert np.allclose(logs[lattice.nodes[0] + lattice.lengths[0]], own)
    asked = spark.createDataFrame([d[:2] for d in docs + rare], "doc_id long, text string")
    before, after = (language.identify(asked, m).orderBy("doc_id").collect() for m in (plain, model))
    assert [r.lang_pred for r in after] == [d[2] for d in docs + rare]
    assert [r.lang_pred for r in before][:60] == [r.lang_pred for r in after][:60]
    assert all(0 <= r.score <= 1 for r in after)


def test_a_share_of_any_table_is_never_nothing(spark):
    for share in (1e-15, 1e-9, 0.5, 1, 3.0):
        assert 0 < shares.hash_limit(share) <= shares.HIGHEST
    rows = spark.range(20_000)
    assert rows.where(shares.hash_place("id") <= shares.hash_limit(2.0)).count() == 20_000
    assert 900 < rows.where(shares.hash_place("id") <= shares.hash_limit(0.05)).count() < 1100


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None, "en"), (2, "12 ...", "en"), (3, "the cat", "en"), (4, "la maison", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language.identify(docs, language.learn_languages(docs)).collect()}
    assert [out[i].lang_pred for i in range(1, 5)] == ["und", "und", "en", "en"] and out[1].score == 0


def test_segmentations_are_the_best_of_all(spark, vocabulary):
    pieces = {vocabulary.texts[i]: i for i in vocabulary.key_ids.tolist()}

    def ways(word):
        if not word:
            yield 0.0, []
        for k in range(1, len(word) + 1):
            if word[:k] in pieces and SPACE not in word[1:k]:
                for score, rest in ways(word[k:]):
                    yield score + vocabulary.scores[pieces[word[:k]]], [pieces[word[:k]], *rest]

    texts = ["the cat sat", "", "abab on", "thnt  reation"]
    out = {r.doc_id: r for r in segmentation.encode(frame(spark, [*texts, None, "☃\n▁\t😀 "])).collect()}
    for i, text in enumerate(texts):
        all_ways = [(0.0, [])]
        for word in text.split(" "):
            all_ways = [(a + b, x + y) for a, x in all_ways for b, y in ways(SPACE + word)]
        best = sorted((s for s, _ in all_ways), reverse=True)[:segmentation.N_BEST]
        assert np.allclose([out[i].score, *(o.score for o in out[i].others)], best)
    assert all(out[i].restored for i in (0, 1, 2, 3, 5)) and out[4].pieces is None


def test_token_counts_agree_with_greedy_matching(vocabulary):
    pieces = [vocabulary.texts[i] for i in vocabulary.key_ids.tolist()]
    matcher, known = token_lengths.LongestMatch(pieces), set(pieces)
    for parts in itertools.product(["th", "e", "ion", "☃", "\n", "ing"], repeat=4):
        word, at, n = SPACE + "".join(parts), 0, 0
        while at < len(word):
            size = next((k for k in range(16, 0, -1) if word[at:at + k] in known and at + k <= len(word)), 0)
            n += 1 if size else len(word[at].encode())
            at += size or 1
        assert matcher.count(word) == n


def test_licence_notices_are_found_and_other_text_is_not(spark):
    texts = [f"the version of {w} is reserved to all under it" for w in ("tea", "work", "public", "code")] * 8
    texts += ["intro\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", None, ""]
    out = licences.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.family) for r in out} == {(32, 2, "MIT"), (33, 1, "GPL")}


def test_licences_are_learned_from_every_document(spark, monkeypatch):
    docs = spark.range(5000).selectExpr("id as doc_id", "'tea is licensed to all under it' as text")
    read, paragraphs = [], licences.paragraphs
    monkeypatch.setattr(licences, "paragraphs", lambda rows: read.append(rows.count()) or paragraphs(rows))
    licences.learn_licences(docs)
    assert read == [5000]


def test_a_notice_is_found_where_no_other_line_is_like_one(spark):
    out = licences.find_licences(frame(spark, ["tea", "milk\n\nsugar", "Released under the MIT License.", None])).collect()
    assert [(r.doc_id, r.line, r.family) for r in out] == [(2, 1, "MIT")]


def test_wrapped_licence_notices_are_found(spark):
    mit = """The tool

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version."""
    texts = [f"the version of {w} is reserved\nto all under it" for w in ("tea", "work", "public", "code")] * 8
    out = licences.find_licences(frame(spark, [*texts, mit, bsd, gpl, f"{bsd}\n{mit}"])).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in out) == [
        (32, 3, "MIT"), (33, 1, "BSD"), (34, 2, "GPL"), (35, 1, "BSD"), (35, 5, "MIT")]


def test_reserved_rights_above_an_open_licence_are_no_second_notice(spark):
    bsd = """Copyright (c) 2020, The Tea Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"""
    texts = [f"the version of {w} is reserved\nto all under it" for w in ("tea", "work", "public", "code")] * 8
    secret = "Released under the MIT License.\nThis document is confidential and proprietary. Unauthorized copying is prohibited."
    out = licences.find_licences(frame(spark, [*texts, bsd, "Tea\nAll rights reserved.", secret])).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in out) == [
        (32, 3, "BSD"), (33, 2, "proprietary"), (34, 1, "MIT"), (34, 2, "proprietary")]


def test_close_fingerprints_are_linked_across_the_groups_of_a_large_cell(spark, monkeypatch):
    monkeypatch.setattr(bit_neighbours, "TILE", 4)
    monkeypatch.setattr(bit_neighbours, "GROUP", 2)
    # All in cells of at most two set bits in one word, most of them in one cell.
    prints = sorted({1 << i | 1 << j for i in range(16) for j in range(16)} | {1 << 40 | 1 << 50 | 1 << 60, 1 << 40 | 1 << 50})
    links = bit_neighbours.close_links(spark.createDataFrame([(p,) for p in prints], "bits long"), 1).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    assert groups((r.a, r.b) for r in links) == groups(
        (a, b) for a in prints for b in prints if (a ^ b).bit_count() == 1)
