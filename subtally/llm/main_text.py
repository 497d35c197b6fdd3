"""Main content extraction from web pages, using boosted trees to classify DOM elements."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from subtally.llm.batches import map_texts
from subtally.llm.boosting import BoostedTrees, fit_trees
from subtally.llm.dom import Page, extract_node_features, extract_node_labels


def train_extractor(annotated_html: Iterable[str]) -> BoostedTrees:
    """Train a main text classifier on pages whose elements are labeled with ``data-main-text``."""
    pages = [Page(html) for html in annotated_html]
    features = np.vstack([extract_node_features(page) for page in pages])
    return fit_trees(
        features, np.concatenate([extract_node_labels(page) for page in pages])
    )


def select_content_elements(
    parents: Sequence[int], log_odds: Sequence[float]
) -> list[bool]:
    """Return a mask of the most likely connected subtree that includes the root.

    Parents must precede their children. An element's subtree score is its own log odds plus the
    positive subtree scores of its children.
    """
    subtree_scores = list(log_odds)
    for node in range(len(subtree_scores) - 1, 0, -1):
        subtree_scores[parents[node]] += max(subtree_scores[node], 0.0)
    is_content = [True]
    for node in range(1, len(subtree_scores)):
        is_content.append(is_content[parents[node]] and subtree_scores[node] > 0)
    return is_content


def extract_texts_from_html(htmls: list[bytes], model: BoostedTrees) -> list[str]:
    pages = [Page(html.decode(errors="replace")) for html in htmls]
    log_odds = model.log_odds(
        np.vstack([extract_node_features(page) for page in pages])
    )
    end_offsets = np.cumsum([len(page.parents) for page in pages])
    texts = []
    for page, scores in zip(pages, np.split(log_odds, end_offsets[:-1])):
        is_content = select_content_elements(page.parents, scores.tolist())
        texts.append(
            "\n".join(text for node, text, _ in page.blocks if is_content[node])
        )
    return texts


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    carry: Sequence[str | Column] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``carry`` columns and ``text``, the content blocks of ``html``, one per line.

    Character references are decoded, and whitespace within a block (including line breaks) is
    collapsed to a single space. Each row is processed independently and without truncation,
    regardless of its ID or URL. Null or empty HTML, or a page with no main content, yields an empty
    string. Other columns are ignored.
    """
    return map_texts(
        pages,
        lambda htmls: [extract_texts_from_html(htmls, model)],
        "text string",
        carry,
        "html",
    )
