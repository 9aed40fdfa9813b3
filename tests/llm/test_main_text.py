"""Tests for message passing against brute-force enumeration, and for main text extraction on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.llm import main_text
from airledger.llm.page_layouts import generate_labelled_layouts
from airledger.llm.page_trees import parse_pages
from tests.llm.texts import LONG_TEXT, make_text, table
from tests.made_up import collect_tuples

A = make_text(1, 70)
B = make_text(2, 40)
C = make_text(3, 25)
NOISE = make_text(4, 30)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a>b'>News</a><li><a href=/c>Contact us</a></ul>"

PAGES = {
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><h1>Title</h1><p>{A}<div class='ad'>Buy now</div>"
    f"<ul><li>one<li>two</ul><p>{B}</p></article>"
    f"<section id=comments><h3>Comments</h3><p>{NOISE}</p><p>{A}</p></section>"
    f"</main><aside><p>{NOISE}</p></aside><footer>&copy; Site</footer>": f"Title {A} one two {B}",
    f"<div id='topMenu'>{MENU}</div><div class='cookie-notice'>{NOISE}<button>OK</button></div><div class='post-body'>"
    f"<h2>Title</h2><p>{A}</p><form><label>Mail</label><input></form><p>No.</p></div>"
    f"<div class=sidebar>{MENU}</div>": f"Title {A} No.",
    f"<div>{MENU}</div><div><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div><div>{MENU}</div>": f"Title {A} {B} {C}",
    "<ARTICLE><P>caf&eacute; &#38;\n\t<b>bo</b>ld<br>next 1 < 2<script>x='</p><p>no'</script>"
    f"<!-- <p>no --></span><p>{C}<a": f"café & bold next 1 < 2 {C}",
    f"<article><p>{A} <span class='advert'>Buy <span>this</span> now</span>un<span hidden>seen</span>done"
    f"<p><ins class=adsbygoogle>Win</ins><p><span class=dropcap>O</span>n <a class='link' href=/>it</a> "
    f"<code class=comment>goes</code> {B}</article>": f"{A} undone On it goes {B}",
    "just some words": "just some words",
    f"<title>Empty</title><nav>{MENU}</nav><footer>Imprint</footer>": "",
}


@pytest.fixture(scope="module")
def weights():
    return main_text.train(generate_labelled_layouts())


def test_marginals_match_brute_force_enumeration():
    forest = parse_pages(["<div><p>a</p><p>b</p></div>c", "d"])
    nodes = np.arange(len(forest.parent))
    scores = np.random.default_rng(0).normal(size=(len(nodes), 2, 2))
    expected = np.zeros((len(nodes), 2, 2))
    for labels in product((0, 1), repeat=len(nodes)):
        indices = nodes, np.array([*labels, 0])[forest.parent], np.array(labels)
        expected[indices] += np.exp(scores[indices].sum())
    assert main_text.compute_marginals(forest, scores) == pytest.approx(
        expected / expected[0].sum()
    )


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_extracts_main_text_from_handwritten_pages(weights, page):
    assert main_text.extract_main_texts([page], weights) == [PAGES[page]]


def test_accuracy_on_held_out_layouts(weights):
    forest = parse_pages(generate_labelled_layouts(300, seed=7))
    is_content = (
        main_text.compute_marginals(
            forest, main_text.compute_log_potentials(forest, weights)
        )[:, :, 1].sum(axis=1)
        > 0.5
    )
    assert (is_content == forest.labels)[
        [bool(text) for text in forest.texts]
    ].mean() > 0.985


def test_extracts_article_text_from_sample_pages(weights, data_root):
    pages = pq.read_table(data_root / "sf0.1" / "pages.parquet")["html"].to_pylist()
    articles = [
        re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in pages
    ]
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for article in articles
    ]
    assert main_text.extract_main_texts(pages, weights) == expected


def test_model_fitted_on_dataframe_handles_edge_case_rows(spark):
    labelled_df = table(
        spark,
        [(page,) for page in [None, *generate_labelled_layouts(300)]],
        "html string",
    )
    weights = main_text.fit(labelled_df, max_pages=250)
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    nested_page = "<article>" + "<div>" * 3000 + f"<p>{A}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", long_page),
        *[(4, "u", f"<p>{A}🙂")] * 2,
        (5, "u", nested_page),
    ]
    schema = "page_id long, url string, html string"
    actual = collect_tuples(main_text.extract(table(spark, rows, schema), weights))
    assert actual[:4] == [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(4, "u", A + "🙂", len(A) + 1)] * 2,
    ]
    assert actual[4][2] == A and actual[5] == (
        None,
        "u",
        LONG_TEXT.replace("\n", " "),
        len(LONG_TEXT),
    )
    assert main_text.extract(table(spark, [], schema), weights).isEmpty()
