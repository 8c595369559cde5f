"""Tests for HTML extraction on synthetic pages, and for the minimum cut against an exhaustive search."""

import html
import re
from itertools import product

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from popatlas.llm.extraction import (
    TRAIT_LOG_ODDS,
    extract_main_text,
    fit_block_classifier,
)
from popatlas.llm.min_cut import find_source_side
from popatlas.llm.queries import page_texts
from popatlas.runtime import create_local_table
from tests.compare import assert_same_rows, rows, table
from tests.llm.samples import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"

ONE, TWO, THREE, OTHER = (prose(seed, 40) for seed in range(4))
ARTICLE_HTML = f"<h1>The headline</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p><ul><li>An item</ul><p>{THREE}<p>End."
ARTICLE_TEXT = "\n".join(
    ["The headline", ONE, "Yes.", "More", TWO, "An item", THREE, "End."]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{prose(n, n)}</a>" for n in range(1, 7))
    + "</ul>"
)
COMMENTS_HTML = f"<p>{OTHER}</p>" * 6

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section><h3>Readers say</h3>{COMMENTS_HTML}</section></main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    "named": f"<div id='cookie-notice'>{OTHER}</div><div class='page has-sidebar'><div class='text'>{ARTICLE_HTML}</div>"
    f"<div class='sideBar'><p>{OTHER}</div></div><div class='site_footer'>{OTHER}</div>",
    "comments": f"<div>{ARTICLE_HTML}</div><div id=comments><article>{COMMENTS_HTML}</article></div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>{prose(9, 12)}</p>{LINKS_HTML}</div></div>"
    "<div>© Example, all rights reserved</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Last changed in May</table>",
    "whole form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class='ad'>{OTHER}</div>{LINKS_HTML}<form><p>{OTHER}<button>Go</button></form><h2>",
    )
    + f"<p hidden>{OTHER}<div style='display: none'>{OTHER}</div></article>",
    "own header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header><div>')}</article>",
    "teasers": f"<article><p>{OTHER}</article><article>{ARTICLE_HTML}</article><article><p>{OTHER}</article>",
    "headline apart": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "sections": f"<div>{LINKS_HTML}</div><div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
}


@settings(deadline=None, max_examples=200)
@for_all(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_exhaustive_search(gains, edges):
    def score_labelling(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_capacity, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labelling
    )


@pytest.mark.scenario
def test_page_texts_match_article_elements(spark, given):
    expected = []
    for page in table(given, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(rows(page_texts(spark, given)), expected)


@pytest.mark.scenario
@pytest.mark.parametrize("fitted", [False, True])
def test_extracts_article_across_layouts(spark, given, fitted):
    weights = (
        fit_block_classifier(spark.read.parquet(f"{given}/pages.parquet"))
        if fitted
        else TRAIT_LOG_ODDS
    )
    assert (weights["paragraph"] > TRAIT_LOG_ODDS["paragraph"]) == fitted
    actual = rows(
        extract_main_text(
            create_local_table(spark, LAYOUTS.items(), "name string, html string"),
            weights,
        )
    )
    assert {
        row["name"]: row["text"] for row in actual if row["text"] != ARTICLE_TEXT
    } == {}


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        (
            "<article>a &lt;b&gt;\n &#233;<i>c</i>&nbsp;d<br>e<script>'<p>x'</script><!-- y --><![z",
            "a <b> éc d\ne",
        ),
        (ONE, ONE),
        (ONE, ONE),
        (f"{ONE}&#{'9' * 5000};", f"{ONE}\ufffd"),
        ("</p></div>" + "<div><b>" * 20_000 + ONE, ONE),
        (f"<article>{f'<p>{ONE}' * 20_000}", "\n".join([ONE] * 20_000)),
    ]
    pages_df = create_local_table(
        spark, [(n or None, page) for n, (page, _) in enumerate(cases)], PAGES_SCHEMA
    )
    pages_df = with_conflicting_columns(pages_df, "text", "blocks", "b")
    actual = rows(
        extract_main_text(pages_df, fit_block_classifier(pages_df)).sort("page_id")
    )
    assert [(row["text"], row["blocks"]) for row in actual] == [
        (text, "extra") for _, text in cases
    ]


@pytest.mark.scenario
def test_handles_empty_table(spark):
    pages_df = create_local_table(spark, [], PAGES_SCHEMA)
    assert (
        fit_block_classifier(pages_df) == TRAIT_LOG_ODDS
        and rows(extract_main_text(pages_df)) == []
    )
