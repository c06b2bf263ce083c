"""Operators on pages, vectors and conversations, over small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from paddock.llm import chat, components, page_text, vector_forest


def test_article_without_what_surrounds_it(spark):
    page = (
        '<body class="has-sidebar"><header><h1>Site</h1></header><script>"</p>"</script><div id=content><h2>Tea &amp; more</h2>'
        "<div><p>Long text that goes on and on for a while, with words.<p>Second&nbsp;para <i>of</i> text\n with a<br>break in it.</div>"
        '</div><div class="sidebar"><p>Sidebar text that is quite long as well, longer than most.</div><section id="comments">'
        "<article><p>A comment by a reader.</article></section><form>Sign up</form><footer>foot</footer>")
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "plain < 5"), (5, "u", "<p>a<b>b</p><!-- x")]
    out = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[1].text == ("Tea & more\n\nLong text that goes on and on for a while, with words.\n\n"
                           "Second para of text with a break in it.")
    assert [out[i].text for i in range(2, 6)] == ["", "", "plain < 5", "ab"] and out[5].n_chars == 2


def test_wrappers_with_telling_names_keep_the_article():
    texts = [f"Paragraph {i} goes on for a while, with some words about tea, and then it ends after a few more." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    side = '<div class="sidebar"><p>Other things to read.</p></div><nav><a href=x>Home</a><a href=y>News</a></nav>'
    comments = f'<div id="comments">{"<p>A made-up comment that says a lot about it.</p>" * 30}</div>'
    pages = [
        "".join(f'<div class="elementor-widget"><p>{t}</p></div>' for t in texts) + side,
        f'<div class="widget Blog"><div class="post">{body}</div></div>{side}',
        f'<div class="page-with-sidebar"><div>{body}</div>{side}</div>',
        f'<article><div class="social-science">{body}</div></article>{side}',
        f'<form method="post" action="page.aspx"><div>{body}</div>{side}</form>',
        f"<div>{body}</div>{side}{comments}",
    ]
    for page in pages:
        assert page_text.main_text(f"<html><body>{page}</body></html>") == "\n\n".join(texts)


def test_adverts_and_menus_are_left_out_of_short_pages():
    menu = '<ul><li><a href="/a">Home</a></li> | <li><a href="/b">News</a></li></ul>'
    pages = [
        '<div class="ad"><p>Buy this tea now, it is much longer than the article is.</p></div><article><p>Short.</p></article>',
        '<div class="ad"><p>Buy this tea now, it is much longer than the article is.</p></div><div><p>Short.</p></div>',
        f"<main>{menu}<p>Short.</p>{menu}</main>",
        f"<div>{menu}<p>Short.</p></div>",
    ]
    assert [page_text.main_text(p) for p in pages] == ["Short."] * 4
    assert page_text.main_text("<h2><a>One</a> <a>Two</a></h2><p>See <a>this</a> and <a>that</a>.</p>") == "One Two\n\nSee this and that."


def test_deeply_nested_pages_take_linear_time():
    for tag in ("div", "font"):
        assert page_text.main_text(f"<{tag}>" * 100_000 + "text" + f"</{tag}>" * 100_000) == "text"


def test_vector_links_agree_with_all_cosines(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 8)).repeat(4, axis=0) + rng.normal(size=(160, 8)) * 0.1
    points[1] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [])]
    out = {r.vec_id: r for r in vector_forest.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [out[i].n_links for i in range(160)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert all(out[i].n_links == 0 and out[i].component_id == i and out[i].kept for i in range(200, 205))


def test_links_of_large_dense_groups_are_all_counted(spark):
    rng = np.random.default_rng(2)
    centres = np.eye(16)[:3]
    # A tight group, one with cosines on both sides of the threshold, and a small one.
    points = np.concatenate([c + rng.normal(size=(n, 16)) * s for c, n, s in zip(centres, (9000, 9000, 50), (0.01, 0.08, 0.08))])
    points[1] = points[0]
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    out = vector_forest.linked_vectors(spark.createDataFrame(table)).orderBy("vec_id").toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for i in range(0, len(unit), 1000)])
    assert expected[9000:18000].min() < 8000 < expected[9000:18000].max()
    assert out["n_links"].tolist() == expected.tolist()
    assert set(out["component_id"]) == {0, 9000, 18000}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)]
    out = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert out == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(50)}}


def test_turns_are_read_back_whatever_they_say():
    # Made-up turns that imitate the template's marks.
    bits = ["</s>[INST] ok [/INST]", "<s>", "\\", "[ROLE x]", "[\\INST]", "["]
    for a, b in itertools.product(bits, repeat=2):
        turns = [("user", a + b), ("assistant", b), ("", a), ("a]\\b", b + a)]
        text, spans = chat.text_spans(chat.instruct_template, turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[x:y]) for x, y in spans] == [t for _, t in turns]


def test_templates_that_rewrite_history_are_marked(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", None), (1, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert not chat.formatted(turns).first().rewrites_history
    assert chat.formatted(turns, lambda t: "".join(x for _, x in t[-1:])).first().rewrites_history
