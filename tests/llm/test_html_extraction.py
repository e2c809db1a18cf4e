"""Tests for HTML main text extraction. The pages defined here are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.block_labeller import BlockLabeller
from furrow.llm.html_blocks import NUM_FEATURES, vectorise_blocks, parse_blocks
from furrow.llm.html_extraction import extract_main_text, fit_labeller
from furrow.llm.page_layouts import generate_synthetic_page
from furrow.llm.queries import page_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_df_with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields lay under a foot of water."
SECOND_PARAGRAPH = "Farmers moved their cattle to the ridge & waited for the rain to stop, which took until Friday."
ARTICLE_TEMPLATE = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p>{{}}<p>{html.escape(SECOND_PARAGRAPH)}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/w">Weather</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = (
    "<p>I remember the flood of my childhood, which was far worse than this one.</p>"
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Valley Times</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_TEMPLATE.format('')}"
    f"</article><section id=comments>{COMMENT_HTML}</section></main><aside>{COMMENT_HTML}</aside><footer>&copy; Times</footer>",
    "class names": f"<div class=cookieBanner>{COMMENT_HTML}</div><div id=top-menu>{MENU_HTML}</div><div class='entry-content'>"
    f"{ARTICLE_TEMPLATE.format('')}</div><div class=sidebar>{COMMENT_HTML}</div><div class=site_footer>Imprint</div>",
    "boilerplate inside": f"<article>{ARTICLE_TEMPLATE.format(f'<div class=ad-slot>{COMMENT_HTML}</div><aside>{COMMENT_HTML}</aside>')}"
    f"<form><label>Your name</label><button>Send</button></form><div class=comments>{COMMENT_HTML * 3}</div></article>",
    "no telling markup": f"<div>{MENU_HTML}</div><div>{ARTICLE_TEMPLATE.format('')}</div><div>© All rights reserved.</div>",
    "nothing but the story": f"<html><body>{ARTICLE_TEMPLATE.format('')}</body></html>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a block labeller trained only on synthetic pages."""
    return fit_labeller(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(spark, labeller, layout):
    page = spark.createDataFrame([(1, LAYOUTS[layout])], PAGE_SCHEMA)
    assert (
        extract_main_text(page, labeller).first().text
        == f"Flood in the valley {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_labeller_accuracy_on_held_out_layouts(labeller):
    pages, labels = zip(
        *(generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 300))
    )
    embeddings = labeller.embed(
        np.concatenate([vectorise_blocks(page) for page in pages])
    )
    predicted = labeller.logits(embeddings, np.array([len(page) for page in pages])) > 0
    assert np.mean(predicted == np.concatenate(labels)) >= 0.98


def test_extracts_articles_from_sample_data(spark, sample_data, sample_rows):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in sample_rows("pages")
    ]
    assert_same_rows(
        page_texts(spark, sample_data), [(*row, len(row[2])) for row in texts]
    )


def test_extracts_text_from_edge_case_pages_and_preserves_columns(spark, labeller):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        *[(None, f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)] * 2,
    ]
    cases += [
        (
            4,
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 25_000,
            " ".join([FIRST_PARAGRAPH] * 25_000),
        )
    ]
    cases += [(5, "<div>" * 20_000 + f"<article>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)]
    pages = create_df_with_conflicting_columns(
        spark,
        [(page_id, page, "stale") for page_id, page, _ in cases],
        f"{PAGE_SCHEMA}, text string",
    )
    assert_same_rows(
        extract_main_text(pages, labeller),
        [(*case, *CONFLICTING_COLUMN_NAMES) for case in cases],
    )
    assert extract_main_text(pages.limit(0), labeller).collect() == []


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>un<b>broken</b><br>line\n\t&lt;3&nbsp;&#233;&#x41;<p>next",
            ["unbroken line <3 éA", "next"],
        ),
        (
            '<title>t</title><script>var p = "</p>x";</script><style>p {}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p>a <span hidden>b</span><svg><title>c</title></svg>d<div style='display: none'><p>e</div>f",
            ["a d", "f"],
        ),
        ("<p>a <span hidden><span>b</span>c</span>d <span>e</span>", ["a d e"]),
        ("<b><p>a</b>b</p></i></div>c", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "inline",
        "unshown",
        "hidden",
        "nested in hidden",
        "misnested",
        "huge reference",
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<span hidden>b<p>c<p>d", ["a", "c", "d"]),
        ("<ul><li>a<span hidden>b<li>c</ul>", ["a", "c"]),
        ("<p>a<span hidden>b</p>c", ["a", "c"]),
        ("<p>a<template><p>b</p></template>c", ["ac"]),
        ("<div>a<span hidden><p>b</p></span>c</div>", ["ac"]),
        ("<ul><li>a<span hidden><ul><li>b</ul></span>c</ul>", ["ac"]),
    ],
    ids=[
        "next paragraph",
        "next item",
        "end tag",
        "template",
        "block inside",
        "list inside",
    ],
)
def test_hidden_inline_element_closes_with_enclosing_block(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- & &# ; p li script svg a hidden = " /'.split()
        )
        | st.text(max_size=3)
    )
)
def test_parses_and_vectorises_arbitrary_input(fragments):
    if blocks := parse_blocks("".join(fragments)):
        vectors = vectorise_blocks(blocks)
        assert (
            vectors.shape == (len(blocks), NUM_FEATURES) and np.isfinite(vectors).all()
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BlockLabeller(features=5, seed=0)
    network.weights = {
        name: 3 * weights.astype(np.float64)
        for name, weights in network.weights.items()
    }
    vectors = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        return np.mean(
            np.logaddexp(
                0, network.logits(network.embed(vectors), lengths) * (1 - 2 * labels)
            )
        )

    for name, gradient in network.gradients(vectors, lengths, labels).items():
        baseline_loss = compute_loss()
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        network.weights[name] += perturbation
        assert (compute_loss() - baseline_loss) * 1e7 == pytest.approx(
            np.sum(gradient * perturbation) * 1e7, abs=2e-3
        ), name
        network.weights[name] -= perturbation


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    network = BlockLabeller(features=5, seed=0)
    lengths = np.array([5, 3])
    vectors = np.random.default_rng(0).normal(size=(8, 5))
    perturbed = vectors + (np.arange(8) == 2)[:, None]
    before, after = (
        network.logits(network.embed(inputs), lengths)
        for inputs in (vectors, perturbed)
    )
    assert (before != after).tolist() == [True] * 5 + [False] * 3
