"""Main-text extraction: boosted trees score each DOM node, then the DOM tree is decoded jointly.

A node's score is the log-odds that its subtree contains main text. Pages are processed
independently within their input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from tillhouse.llm.boosting import BoostedTrees, fit_trees
from tillhouse.llm.dom import Node, features, parse
from tillhouse.llm.example_pages import generate_example_pages
from tillhouse.llm.texts import map_chunks, sizes_to_offsets, text_or_empty


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees | None = None,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``keep`` columns, the main ``text`` of its ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. Null HTML and pages without an article yield
    an empty string. Malformed markup is repaired, and duplicate rows are preserved.
    """
    model = model or default_extractor()

    def extract_batch(htmls: pa.Array) -> list:
        return [
            extract_main_text_batch(
                [html.decode(errors="replace") for html in htmls.to_pylist()], model
            )
        ]

    extracted_df = map_chunks(
        pages,
        [text_or_empty("html").cast("binary")],
        extract_batch,
        "text string",
        keep,
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Train an extractor on up to ``max_pages`` rows of ``html`` and ground-truth main ``text``."""
    training_df = labelled_df.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    return _fit_node_classifier(
        training_df.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return the model for unlabelled corpora, trained on synthetic pages with common layouts."""
    return _fit_node_classifier(generate_example_pages(1000))


def extract_main_text_batch(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page, scoring the nodes of all pages in one batch."""
    trees = [parse(html) for html in htmls]
    scores = model.log_odds(
        np.array([row for tree in trees for row in features(tree)], float)
    )
    scores_by_page = np.split(
        scores, sizes_to_offsets([len(tree) for tree in trees])[1:]
    )
    return [
        "\n\n".join(
            node.text for node in decode(tree, page_scores.tolist()) if node.text
        )
        for tree, page_scores in zip(trees, scores_by_page)
    ]


def decode(nodes: list[Node], log_odds: list[float]) -> list[Node]:
    """Select the consistent set of nodes that maximises the sum of log-odds times character count.

    A set is consistent if it includes each selected node's parent and, unless the node is a leaf,
    at least one of its children. A strongly negative sidebar is therefore dropped along with its
    weakly positive paragraphs, while a low-scoring wrapper cannot exclude a high-scoring article.
    The optimum for each subtree is computed bottom-up.
    """
    gains = [score * node.chars for node, score in zip(nodes, log_odds)]
    best_child_by_node = {}
    for node in reversed(nodes):
        if node.children:
            best_child = best_child_by_node[node] = max(
                node.children, key=lambda child: gains[child.index]
            )
            selected_children = (
                child
                for child in node.children
                if gains[child.index] > 0 or child is best_child
            )
            gains[node.index] += sum(gains[child.index] for child in selected_children)
    selected = {None}
    for node, gain in zip(nodes, gains):
        if node.parent in selected and (
            gain > 0 or best_child_by_node.get(node.parent) is node
        ):
            selected.add(node)
    return [node for node in nodes if node in selected]


def _fit_node_classifier(pages: Iterable[tuple[str, str]]) -> BoostedTrees:
    feature_rows, labels = [], []
    for html, text in pages:
        nodes, blocks = parse(html), set(text.split("\n\n")) - {""}
        has_main_text = [node.text in blocks for node in nodes]
        for node in reversed(nodes[1:]):
            has_main_text[node.parent.index] |= has_main_text[node.index]
        feature_rows += features(nodes)
        labels += has_main_text
    return fit_trees(
        np.array(feature_rows, float), np.array(labels, float), trees=50, depth=6
    )
