"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each element or text block contains main text. Independent
predictions can be inconsistent, such as selecting a paragraph inside a dropped sidebar, so each page
is decoded jointly: the result is the most likely selection in which every selected node has a selected
parent and every selected element has a selected child. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.boosting import Forest, fit_forest
from tallyrail.llm.columns import batch_udf, encode_utf8
from tallyrail.llm.html_features import extract_node_features
from tallyrail.llm.html_layouts import generate_pages
from tallyrail.llm.html_tree import MAIN_CONTENT_ATTRIBUTE, TEXT_TAG, Node, parse_tree

COMPOSED_PAGES = 1000
MAX_TRAINING_PAGES = 2000


def extract_main_text(pages: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Add a ``text`` column with the main text blocks of ``html``, joined by single spaces in document order.

    The value is an empty string if the page is null, empty or has no main text. If ``forest``
    is omitted, the default model trained on synthetic pages is used.
    """
    extract_udf = batch_udf(partial(main_texts, forest or default_forest()), "string")
    return pages.withColumn("text", extract_udf(encode_utf8("html")))


def train_extractor(
    labeled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Forest:
    """Train the model on synthetic pages plus up to ``max_pages`` labeled pages, sampled by hash.

    In the ``html`` column, elements containing main text must have the ``data-main`` attribute.
    """
    labeled_html_df = labeled_pages.select("html").filter(
        F.col("html").contains(MAIN_CONTENT_ATTRIBUTE)
    )
    sampled_pages = [
        html for (html,) in labeled_html_df.orderBy(F.xxhash64("html")).take(max_pages)
    ]
    return fit_on_pages([*generate_pages(COMPOSED_PAGES), *sampled_pages])


@cache
def default_forest() -> Forest:
    return fit_on_pages(generate_pages(COMPOSED_PAGES))


def fit_on_pages(labeled_pages: Iterable[str]) -> Forest:
    dom_trees = [parse_tree(html) for html in labeled_pages]
    return fit_forest(
        _build_feature_matrix(dom_trees),
        np.concatenate([_label_nodes(nodes) for nodes in dom_trees]),
    )


def main_texts(forest: Forest, pages: Sequence[bytes]) -> list[str]:
    """Return the main text of each page, scoring the nodes of all pages in one batch."""
    dom_trees = [parse_tree(html.decode(errors="replace")) for html in pages]
    if not dom_trees:
        return []
    log_odds = np.split(
        forest.log_odds(_build_feature_matrix(dom_trees)),
        np.cumsum([len(nodes) for nodes in dom_trees]),
    )
    return [
        " ".join(
            node.text
            for node, selected in zip(nodes, decode(nodes, page_log_odds.tolist()))
            if selected and node.text
        )
        for nodes, page_log_odds in zip(dom_trees, log_odds)
    ]


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[bool]:
    """Return a mask for the consistent node selection that maximizes the total log odds.

    Scores are computed bottom-up. The best score for a selected node is its own log odds plus
    the scores of its positive-scoring children, or of its best child if none is positive.
    """
    scores = list(log_odds)
    positive_child_sums = [0.0] * len(nodes)
    best_child: list[int | None] = [None] * len(nodes)
    for index in range(len(nodes) - 1, -1, -1):
        node, best_index = nodes[index], best_child[index]
        if node.tag != TEXT_TAG:
            scores[index] += (
                -np.inf
                if best_index is None
                else positive_child_sums[index] or scores[best_index]
            )
        if index:
            positive_child_sums[node.parent] += max(scores[index], 0)
            if (
                best_child[node.parent] is None
                or scores[index] >= scores[best_child[node.parent]]
            ):
                best_child[node.parent] = index
    selected = [scores[0] > 0]
    for index, node in enumerate(nodes[1:], start=1):
        selected.append(
            selected[node.parent]
            and (scores[index] > 0 or best_child[node.parent] == index)
        )
    return selected


def _build_feature_matrix(trees: Sequence[Sequence[Node]]) -> np.ndarray:
    return np.concatenate(
        [np.array(extract_node_features(nodes), np.float32) for nodes in trees]
    )


def _label_nodes(nodes: Sequence[Node]) -> list[bool]:
    has_main_text = [node.marked for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        has_main_text[nodes[index].parent] |= has_main_text[index]
    return has_main_text
