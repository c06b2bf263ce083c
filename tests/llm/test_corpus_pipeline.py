"""The stages of the corpus pipeline over a few made-up documents, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id int"
TEA = "the tea is hot and the day is long so we sit down and talk about the things that we like to do in the evening "
TEE = "der Tee ist heiß und der Tag ist lang also setzen wir uns und reden über die Dinge die wir am Abend gerne tun "


@pytest.fixture(scope="module")
def docs(spark):
    """Documents in two languages, with copies, near copies, repeated rows and nulls; two columns have names that operators use."""
    texts = [(i, TEA + f"and this one is about number {i} with {i * i} leaves", "en") for i in range(40)]
    texts += [(100 + i, TEE + f"und dieser hier handelt von Nummer {i} mit {i * i} Blättern", "de") for i in range(40)]
    long = " ".join(f"word{i}" for i in range(30_000))
    texts += [(200, texts[3][1].replace(" ", "  "), "en"), (201, None, "en"), (202, "", None), (203, "12 ...", "en"),
              (204, long, "en"), (205, long + " end", None), (None, TEA + "without a number", "en")]
    rows = [(i, t, lang, None if i is None or i % 7 == 0 else f"s{i % 3}", None, "x", 1) for i, t, lang in texts]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).checkpoint()


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_keeps_what_it_should(spark, docs):
    known = corpus_pipeline.known_languages(spark, docs, "").checkpoint()
    assert known.columns == docs.columns
    # Rows without letters go; clean documents stay, as often as they are there.
    assert set(range(40)) | {100 + i for i in range(40)} | {200, None} <= set(ids(known))
    assert not {201, 202, 203} & set(ids(known)) and ids(known).count(0) == 2

    single = corpus_pipeline.without_copies(spark, known, "").checkpoint()
    assert single.columns == docs.columns
    assert ids(single) == sorted(set(ids(known)) - {200, None})

    near = corpus_pipeline.without_near_copies(spark, single, "").checkpoint()
    assert near.columns == docs.columns
    assert set(ids(near)) <= set(ids(single)) and 204 in ids(near) and 205 not in ids(near)

    mixed = corpus_pipeline.mixed_sources(spark, near, "").checkpoint()
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(near)) and mixed.count() > 0
    assert corpus_pipeline.encoded(spark, mixed, "").count() > 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, docs, name, stage):
    out = stage(spark, docs.limit(0), "")
    assert out.count() == 0 and (name == "pieces" or out.columns == docs.columns)
