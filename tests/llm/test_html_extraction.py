"""Tests for main-text extraction, using synthetic pages that the model was not trained on."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose
from tests.support import assert_rows, create_dataframe
from tillhouse.llm.dom import features, parse
from tillhouse.llm.example_pages import generate_example_pages
from tillhouse.llm.html_extraction import (
    decode,
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
)
from tillhouse.llm.queries import page_texts

FIRST, SECOND, OTHER = (f"{prose(n, 45)}, {prose(-n, 12)}." for n in (1, 2, 3))
LINKS = "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>"
STORY = f"<h1>Tea &amp; rain</h1><p>{FIRST}<p>Yes.</p>%s<h2>Later</h2><p> <b>{SECOND}</b>\n</p>"
LAYOUTS = {
    "elements": (
        f"<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>"
        f"{STORY % f'<aside><p>{OTHER}</p></aside>'}</article><section id=comments><h2>Replies</h2>"
        f"{f'<article><p>{OTHER}</p></article>' * 9}</section></main><footer>{OTHER}</footer>"
    ),
    "classes": (
        f"<div class=cookieBanner>We use cookies. <a>OK</a></div><div id=top-menu>{LINKS}</div>"
        f"<div class='layout has-sidebar'><div class=post-body>"
        f"{STORY % '<div class=ad-slot>Buy now, and save.</div>'}</div>"
        f"<div class=sidebar><p>{OTHER}</p>{LINKS}</div></div>"
        f"<div class=comments><div class=comment-text><p>{OTHER} {OTHER} {OTHER}</p></div></div>"
    ),
    "no names": (
        f"<div class=x1>{LINKS}</div><div class=x2><div class=x3>{STORY % ''}</div>"
        f"<div class=x4>{LINKS}</div></div><div class=x5>© 2024 The Site</div>"
    ),
    "unmarked neighbours": (
        f"<div>This site stores data, as all do.</div><article>{STORY % ''}</article>"
        f"<div>{f'<div><b>kim</b><p>{OTHER}</p></div>' * 6}</div>"
    ),
    "no container": f"<div id=mainnav>{LINKS}</div>{STORY % ''}<footer><p>{OTHER}</p></footer>",
    "table in a form": (
        f"<form><table><tr><td>{LINKS}<td>{STORY % ''}<tr><td class=footer>© Site</table></form>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    (text,) = extract_main_text_batch([LAYOUTS[layout]], default_extractor())
    assert text.split("\n\n") == ["Tea & rain", FIRST, "Yes.", "Later", SECOND]


def test_exact_match_rate_on_unseen_layouts_is_at_least_90_percent():
    pages, texts = zip(*generate_example_pages(200, seed=1))
    assert (
        sum(map(str.__eq__, extract_main_text_batch(pages, default_extractor()), texts))
        >= 180
    )


def test_parse_keeps_only_visible_text():
    page = (
        "<title>no</title><script>'</p>'</script><!-- no --><p>a<br>b<i>c</i>&#x41;&nbsp;\n d"
        "<span hidden>no</span>e<p style='display: none'>no<div>f<button>no</button><hr>g</b></div>"
    )
    assert [node.text for node in parse(page) if node.text] == ["a bcA de", "f", "g"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> </a> <svg> <![ <td> & x".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree_with_fixed_length_features(tags):
    nodes = parse("".join(tags))
    assert all(bool(node.text) != bool(node.children) for node in nodes)
    assert len(set(map(len, features(nodes)))) <= 1


def test_decode_finds_highest_scoring_consistent_selection():
    nodes = parse("<div><p>a<p>bb</div><div><ul><li>ccc<li>d</ul>ee</div>")
    rng = random.Random(0)
    selections = [
        [node for node in nodes if mask[node.index]]
        for mask in product([False, True], repeat=len(nodes))
        if all(
            mask[n.index] == any(mask[c.index] for c in n.children or [n])
            for n in nodes
        )
    ]
    for _ in range(50):
        scores = [rng.gauss(0, 1) for _ in nodes]
        best = max(
            selections,
            key=lambda selection: sum(scores[n.index] * n.chars for n in selection),
        )
        assert decode(nodes, scores) == best


def test_report_extracts_article_from_each_sample_page(spark, sample, sample_rows):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", article_html.replace("<b>", "").replace("<br>", " ")
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return text, len(text)

    pages = sample_rows("pages", "page_id", "url", "html")
    assert_rows(
        page_texts(spark, sample),
        [(id_, url, *extract_article(page)) for id_, url, page in pages],
    )


def test_edge_case_pages_yield_main_text_or_empty_string(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (f"😀 {FIRST}", f"😀 {FIRST}"),
        (f"{'<div>' * 5_000}<article><p>{FIRST}", FIRST),
        *[(f"<article>{f'<p>{FIRST}' * 3_000}", "\n\n".join([FIRST] * 3_000))] * 2,
    ]
    schema = "page_id long, url string, html string, text string, n_chars int"
    pages = create_dataframe(
        spark, schema, [(None, None, page, "old", 3) for page, _ in cases]
    )
    assert_rows(
        extract_main_text(pages), [(None, None, text, len(text)) for _, text in cases]
    )
    assert_rows(extract_main_text(pages.filter("html IS NULL")), [(None, None, "", 0)])
    assert extract_main_text(pages.limit(0)).collect() == []


def test_fit_extractor_learns_from_custom_labels(spark):
    pages = [
        (f"<p>{FIRST}</p><footer>{prose(n, 9)}</footer>", prose(n, 9))
        for n in range(30)
    ]
    model = fit_extractor(
        create_dataframe(spark, "html string, text string", pages), max_pages=20
    )
    assert extract_main_text_batch(
        [f"<p>{SECOND}</p><footer>small print</footer>"], model
    ) == ["small print"]
