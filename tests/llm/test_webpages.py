"""Test HTML parsing, inference against exhaustive enumeration, and extraction from synthetic held-out pages."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from recohort.llm.queries import page_texts
from recohort.llm.webpages import tree_model
from recohort.llm.webpages.dom import Forest
from recohort.llm.webpages.extraction import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from recohort.llm.webpages.layouts import compose_page, generate_synthetic_pages
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, physical_plan

# Hand-written layouts, unlike the training pages. Article placeholders: T = title, P = paragraph, W = phrase.
# Boilerplate placeholders: p = paragraph, s = sentence, w = phrase, L = menu.
LAYOUTS = {
    "semantic": """<header>{L}<p>{s}</p></header><main><article><h1>{T}</h1><p>{P}<p>{P}<h2>{W}</h2>
        <aside><p>{s}</p></aside><p>{P}</p><ul><li>{W}<li>{W}</ul></article><section id=comments>
        <h3>{w}</h3><p>{p}<p>{p}<p>{p}</section></main><aside><p>{p}</aside><footer>{s}</footer>""",
    "blog": """<body class="single has-sidebar"><div id=page><div id=masthead><h1><a href=/>{w}</a>
        </h1></div><div class=content-sidebar-wrap><div class="post tag-social"><header
        class=entry-header><h1>{T}</h1></header><div class=entry-content><p>{P}</p><div
        class="adSlot inline">{s}</div><blockquote>{P}</blockquote><p>{P}</p></div></div><ol
        class=commentlist><li><cite>{w}</cite><p>{p}<li><cite>{w}</cite><p>{p}</ol><div
        class=widget-area>{L}<p>{p}</p></div></div><div class=cookieBar>{s} <button>{w}</button>""",
    "unnamed": """<div class=a1>{L}</div><div class=b2><div class=c3><h1>{T}</h1><div>{P}</div>
        <div>{P}</div><div>{P}</div></div><div class=d4><h4>{w}</h4>{L}<p>{s}</p></div></div>
        <div class=e5><div class=f><b>{w}</b><p>{p}</p></div><div class=f><b>{w}</b><p>{p}</p></div>
        </div><div class=g7>&copy; {s}</div>""",
    "table": """<TABLE><TR><TD COLSPAN=2>{L}<TR><TD>{L}<TD><H2>{T}</H2><FONT>{P}<BR><BR>{P}<BR><BR>
        {P}</FONT><TR><TD><SMALL>{s}</SMALL></TABLE>""",
    "in a form": """<form id=page><div role=navigation>{L}</div><div role=main><h1>{T}</h1><p>{P}</p>
        <form><p>{s}</p><label>{w}</label><input></form><p>{P}</p><p hidden>{s}</p><pre>{P}</pre>
        </div><div role=contentinfo>{s}</div></form>""",
    "short": """<nav>{L}</nav><div class=notice>{p}</div><article><h1>{T}</h1><p>{W}</p></article>
        <div class=comments><div class=comment><p>{p}<p>{p}</div></div><footer>{p}</footer>""",
    "untitled": """<div id=menu>{L}</div><div class=ad>{s}</div><div id=content><p>{P}</p><p>{P}</p>
        <table><tr><td>{W}<td>{W}<tr><td>{W}<td>{W}</table></div><div id=footer>{s}</div>""",
    "split": """<div class=top>{L}</div><h1>{T}</h1><div class=story><p>{P}</p><p>{P}</p></div>
        <div class=promo><p>{s}</p></div><div class=story><p>{P}</p><p>{P}</p></div>
        <div class=related>{L}</div><div class=legal>{s}</div>""",
    "bare": """<header><h1>{w}</h1>{L}</header><h2>{T}</h2><p>{P}</p><p>{P}</p><footer>{s}</footer>""",
}
PAGE_SCHEMA = "page_id long, url string, html string"


def render_page(layout: str, seed: int) -> tuple[str, str]:
    rng, blocks = Random(seed), []
    word_count_ranges = {
        "T": (3, 9),
        "P": (10, 120),
        "W": (2, 5),
        "p": (20, 80),
        "s": (5, 15),
        "w": (1, 2),
    }

    def render_placeholder(match: re.Match) -> str:
        if match[1] == "L":
            return (
                "<ul>"
                + "".join(
                    f"<li><a href=/>{generate_text(rng, 1)}</a>" for _ in range(5)
                )
                + "</ul>"
            )
        text = generate_text(rng, rng.randint(*word_count_ranges[match[1]])) + "." * (
            match[1] in "Pps"
        )
        blocks.extend([text] * match[1].isupper())
        return text

    body = re.sub(r"\{(\w)\}", render_placeholder, layout)
    return f"<title>{blocks[0][:60] if seed % 2 else 'Site'}</title>{body}", "\n".join(
        blocks
    )


def accuracy(weights: np.ndarray, pages: list[tuple[str, str]]) -> float:
    """Return the mean Jaccard similarity of predicted and expected blocks, weighted by character count."""
    scores = []
    for (predicted, _), (_, expected) in zip(
        predict_main_texts(weights, [page for page, _ in pages]), pages
    ):
        predicted = set(predicted.split("\n"))
        expected = set(expected.split("\n"))
        scores.append(
            (sum(map(len, predicted & expected)) + 1)
            / (sum(map(len, predicted | expected)) + 1)
        )
    return np.mean(scores)


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;",
            ["a bc d", "<e> &amp; é"],
        ),
        (
            '<script>x="</p><p>y"</script><style>p{}</style><!-- <p>z --><p title="a>b">c',
            ["c"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ("<b>a<p>b</b>c</p>d</div></span>e", ["a", "bc", "d", "e"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><select><option>d</select>",
            ["a", "b", "c"],
        ),
        (
            "<noscript><p>a</p></noscript><svg><title>b</title></svg>1 < 2<![x]><a href='",
            ["1 < 2"],
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in Forest([markup]).nodes if node.text] == blocks


def test_message_passing_marginals_and_gradient_match_enumeration():
    forest = Forest(["<div>a<p>b</div>c", "d"])
    rng = np.random.default_rng(1)
    nodes = np.arange(len(forest.nodes))
    features = rng.normal(size=(len(nodes), 2))
    trees = tree_model.Trees(features, forest.is_text, forest.parent, forest.levels())
    states = np.array(list(product(tree_model.STATES, repeat=len(nodes))))
    parent_states = np.where(
        forest.parent < 0, tree_model.AROUND, states[:, forest.parent]
    )

    def compute_probabilities(weights: np.ndarray) -> np.ndarray:
        potentials = np.exp(
            tree_model.log_potentials(weights, trees)[nodes, parent_states, states].sum(
                axis=1
            )
        )
        return potentials / potentials.sum()

    weights = rng.normal(size=(2, 2, 9))
    perturbation = 1e-6 * rng.normal(size=(2, 2, 9))
    expected = compute_probabilities(weights) @ (states == tree_model.CONTENT)
    assert tree_model.content_marginals(weights, trees) == pytest.approx(expected)
    loss_delta = np.log(
        compute_probabilities(weights)[100]
        / compute_probabilities(weights + perturbation)[100]
    )
    gradient = tree_model.gradient(weights, trees, states[100])
    assert np.sum(gradient * perturbation) == pytest.approx(loss_delta, rel=1e-3)


def test_accuracy_on_held_out_synthetic_pages(weights):
    assert (
        accuracy(weights, [compose_page(seed) for seed in range(10_000, 10_300)]) > 0.95
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_accuracy_on_unseen_layouts(weights, layout):
    assert (
        accuracy(weights, [render_page(LAYOUTS[layout], seed) for seed in range(40)])
        > 0.95
    )


def test_extractor_learns_from_custom_labels(spark):
    pages = [
        (f"<article><p>{n} words.</p></article><footer>n{n}</footer>", f"n{n}")
        for n in range(9)
    ]
    labelled_df = make_dataframe(
        spark, [*pages[1:], (None, "x"), ("x", None)], "html string, text string"
    )
    assert accuracy(train_extractor(labelled_df), pages[:1]) == 1
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(labelled_df.limit(0))


def test_extraction_handles_edge_cases_without_shuffle(spark, weights):
    typical_page = render_page(LAYOUTS["semantic"], 1)
    long_page = render_page("<nav>{L}</nav><article><h1>{T}</h1>" + "<p>{P}" * 3000, 1)
    nested_page = render_page("<div>" * 3000 + "<article><h1>{T}</h1><p>{P}", 1)
    pages = [
        (1, None, ""),
        (2, "", ""),
        (None, *typical_page),
        (None, *typical_page),
        (3, *long_page),
        (4, *nested_page),
    ]
    pages_df = make_dataframe(
        spark, [(page_id, None, markup) for page_id, markup, _ in pages], PAGE_SCHEMA
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df), weights)
    assert "Exchange" not in physical_plan(extracted_df)
    assert_same_rows(
        extracted_df.drop("confidence"),
        [(page_id, None, text) for page_id, _, text in pages],
    )
    assert (
        extract_main_text(make_dataframe(spark, [], PAGE_SCHEMA), weights).collect()
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, corpus).drop("confidence"), expected)
