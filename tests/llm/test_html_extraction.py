"""Tests for main text extraction on pages outside the model's training set. The pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyrail.llm import html_extraction
from tallyrail.llm.boosting import fit_forest
from tallyrail.llm.html_extraction import (
    decode,
    default_forest,
    main_texts,
    train_extractor,
)
from tallyrail.llm.html_layouts import generate_pages
from tallyrail.llm.html_tree import TEXT_TAG, Node, parse_tree
from tallyrail.llm.queries import page_main_texts
from tests.llm.corpus import prose, table

PARTS = {
    "title": "A title of some words",
    "one": prose(1, 60),
    "two": prose(2, 45),
    "three": prose(3, 70),
    "other": prose(4, 50),
    "short": prose(5, 12),
    "links": "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6)),
    "talk": "".join(
        f"<div><b>Reader {i}</b><p>{prose(10 + i, 80)}</p></div>" for i in range(9)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article><h1>{title}</h1>
        <p>{one}<p>{two}<p>{three}</article><section id="comments">{talk}</section></main>
        <aside><p>{other}</p></aside><footer><p>{short}</p></footer>""",
    "classes": """<div class="cookie-banner"><p>{other}</p><button>OK</button></div>
        <div id="topMenu"><ul>{links}</ul></div><div class="wrap"><div class="post"><h1>{title}</h1>
        <div class="entry-content"><p>{one}</p><p>{two}</p><p>{three}</p></div></div>
        <div class="sidebar"><p>{other}</p></div></div><div class="site-footer">{short}</div>""",
    "interrupted": """<article><header><h1>{title}</h1></header><p>{one}</p><div class="ad-slot">{short}</div>
        <p>{two}</p><aside><p>{other}</p></aside><form><p>{short}</p><input></form>
        <span class="sponsored">{short}</span><p>{three}</p>
        <div class="share"><a href="/">Share</a></div><div class="comments">{talk}</div></article>""",
    "unnamed": """<div class="x1"><ul>{links}</ul></div><div class="x2"><div class="x3"><h1>{title}</h1><p>{one}</p>
        <p>{two}</p><p>{three}</p></div><div class="x4"><h3>More</h3><ul>{links}</ul></div></div>
        <div class="x5">{short}</div>""",
    "unnamed_comments": """<div><ul>{links}</ul></div><div><h1>{title}</h1><p>{one}</p><p>{two}</p><p>{three}</p></div>
        <div><h3>Readers</h3>{talk}</div><div>{short}</div>""",
    "table": """<table><tr><td colspan=2><a href="/">Home</a> | <a href="/a">About</a><tr><td><ul>{links}</ul>
        <td><h1>{title}</h1><p>{one}<p>{two}<p>{three}<tr><td colspan=2>{short}</table>""",
    "misleading": """<body class="has-sidebar"><form id="page"><ul class="nav">{links}</ul><div id="content">
        <h1>{title}</h1><p>{one}</p><p hidden>{other}</p><p>{two}</p><p>{three}</p></div>
        <div id="footer">{short}</div></form></body>""",
    "line_breaks": """<div id="menu"><ul>{links}</ul></div>
        <div id="main"><h2>{title}</h2>{one}<br><br>{two}<br>{three}</div><div id="foot">{short}</div>""",
    "lists_and_quotes": """<nav><ul>{links}</ul></nav><article><h1>{title}</h1><section><p>{one}</p></section>
        <section><ul><li>{two}</li></ul><blockquote><p>{three}</p></blockquote></section></article>""",
    "tagged_article": """<div id="top"><nav><ul>{links}</ul></nav><article class="post tag-social category-ads">
        <h1>{title}</h1><p>{one}</p><div><div><p>{two}</p></div></div><p>{three}</p></article>
        <ol class="commentlist">{talk}</ol></div>""",
    "no_container": """<nav><ul>{links}</ul></nav><h1>{title}</h1><p>{one}</p><div class="advert">{other}</div>
        <p>{two}</p><p>{three}</p><footer>{other}</footer>""",
    "teasers": """<div role="navigation"><ul>{links}</ul></div><div role="main"><h2>{title}</h2><div>{one}</div>
        <div>{two}</div><div>{three}</div></div><aside><article><h2>More</h2><p>{other}</p></article></aside>""",
    "split": """<div class="k1"><p>{short}</p><a href="/ok">Accept</a></div><div class="k2"><ul>{links}</ul></div>
        <div class="k3"><div class="k4"><h1>{title}</h1></div><div class="k5"><p>{one}</p></div>
        <div class="k5"><p>{two}</p></div><div class="k5"><p>{three}</p></div></div>
        <div class="k6"><h4>About</h4><p>{other}</p><ul>{links}</ul></div>""",
    "bare": "<h1>{title}</h1><p>{one}</p><p>{two}</p><p>{three}</p>",
}


def main_text(page: str) -> str:
    return main_texts(default_forest(), [page.encode()])[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(
        LAYOUTS[layout].format(**PARTS)
    ) == "{title} {one} {two} {three}".format(**PARTS)


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    pages = pq.read_table(samples / "sf0.01" / "pages.parquet").to_pylist()
    articles = (
        re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        for page in pages
    )
    expected_texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert sorted(page_main_texts(spark, str(samples / "sf0.01")).collect()) == [
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, expected_texts)
    ]


def test_accuracy_on_held_out_synthetic_pages():
    correct_chars = total_chars = 0
    for nodes in map(parse_tree, generate_pages(150, seed=1)):
        predictions = decode(
            nodes,
            default_forest().log_odds(html_extraction._build_feature_matrix([nodes])),
        )
        correct_chars += sum(
            len(node.text)
            for node, predicted in zip(nodes, predictions)
            if predicted == node.marked
        )
        total_chars += sum(len(node.text) for node in nodes)
    assert correct_chars / total_chars > 0.98


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &#233;&#x41;&nbsp;\n c<p>un<b>bro</b>ken<br>line",
            ["a&b éA c", "unbroken line"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c -->a<template><p>x</template>",
            ["a"],
        ),
        ("<div>a<p>b</p>c</div><ul><li>d<ul><li>e</ul><li>f</ul>", list("abcdef")),
        (
            "<p hidden>x<p>a<div style='DISPLAY: none'><div>x</div>x</div></span></div><![odd]>b",
            ["a", "b"],
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;", ["A\ufffd\ufffd"]),
    ],
    ids=["references", "unseen", "order", "broken", "deep", "odd_references"],
)
def test_parses_visible_text_blocks(page, blocks):
    assert [node.text for node in parse_tree(page) if node.tag == TEXT_TAG] == blocks


def test_extracts_long_article_in_full_and_nothing_from_boilerplate_page():
    paragraphs = [prose(i, 1 + i % 90) for i in range(3000)]
    boilerplate = "<nav><ul>{links}</ul></nav><footer>{short}</footer>".format(**PARTS)
    assert main_text(
        f"<article><p>{'<p>'.join(paragraphs)}</article>{boilerplate}"
    ) == " ".join(paragraphs)
    assert main_text(boilerplate) == main_text("") == ""


def test_decode_finds_highest_scoring_consistent_labelling():
    rng = Random(0)
    for _ in range(100):
        parents = [0, *(rng.randrange(i) for i in range(1, 8))]
        nodes = [
            Node("div" if i in parents else TEXT_TAG, parent)
            for i, parent in enumerate(parents)
        ]
        log_odds = np.array([rng.uniform(-1, 1) for _ in nodes])
        consistent_labellings = (
            list(labels)
            for labels in product((False, True), repeat=len(nodes))
            if all(
                labels[i] == any(labels[j] for j in range(1, 8) if parents[j] == i)
                for i in set(parents)
            )
        )
        assert decode(nodes, log_odds) == max(consistent_labellings, key=log_odds.dot)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:3000], labels[:3000], trees=30, feature_share=1)
    assert np.mean((forest.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_extractor_learns_from_custom_labelled_pages(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "COMPOSED_PAGES", 0)
    pages = [
        f"<article>{prose(i, 50)}</article><aside data-main>{prose(i + 1, 9)}</aside>"
        for i in range(60)
    ]
    forest = train_extractor(spark.createDataFrame(table(html=[*pages, None])))
    assert main_texts(forest, [pages[0].replace(" data-main", "").encode()]) == [
        prose(1, 9)
    ]
