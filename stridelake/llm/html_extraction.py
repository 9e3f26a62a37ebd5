"""Extract the main text of web pages using the marginals of a conditional random field (CRF) over the DOM tree.

Each node is classified as content or boilerplate. Its features are combined with edge potentials that favour agreement
with its parent and children, so a short line inside the article is kept while a long one in a sidebar is dropped.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import sizes_to_bounds
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.dom import FEATURES, Page
from stridelake.llm.sampling import bounded_sample
from stridelake.llm.tree_crf import Forest, TreeCRFModel, fit

# Prior feature weights. They determine predictions for cases the labelled pages do not cover.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "in furniture": -8.0,
    "in marked article": 3.0,
    "outside marked article": -2.0,
    "in densest container": 2.0,
    "link share": -2.5,
    "prose tag": 0.5,
    "log length": 0.5,
}
PRIOR_MODEL = TreeCRFModel(
    np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in FEATURES]), 2 * np.eye(2)
)

# Weight of the prior relative to one labelled page.
_PRIOR_STRENGTH = 0.05


def _parse_page(html: bytes) -> Page:
    return Page(html.decode(errors="replace"))


def _build_forest(
    parents: Sequence[np.ndarray],
    depths: Sequence[np.ndarray],
    features: Sequence[np.ndarray],
) -> Forest:
    offsets = sizes_to_bounds([len(page_parents) for page_parents in parents])
    global_parents = np.concatenate(
        [page_parents + offset for page_parents, offset in zip(parents, offsets)]
    )
    return Forest(
        global_parents,
        np.concatenate(depths),
        np.concatenate(features).reshape(-1, len(FEATURES)),
    )


def _extract_marked_texts(htmls: list[bytes]) -> dict:
    def extract_article_text(page: Page) -> str | None:
        boilerplate_mask = page.furniture()
        article_index = page.marked_article(boilerplate_mask)
        return (
            None
            if article_index is None
            else page.text(page.within(article_index) & ~boilerplate_mask)
        )

    return {"main_text": [extract_article_text(_parse_page(html)) for html in htmls]}


def label_by_markup(
    pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 100_000
) -> DataFrame:
    """Weakly label a sample of pages from their article or main markup, for use when manual labels are unavailable."""
    is_eligible = F.col("html").rlike(r"(?i)<(article|main)\b") & (
        F.octet_length("html") <= max_page_bytes
    )
    sample = bounded_sample(pages.select("html").filter(is_eligible), max_pages)
    return sample.withColumn(
        "main_text",
        map_texts_to_struct(_extract_marked_texts, "main_text string", "html")[
            "main_text"
        ],
    )


def node_labels(page: Page, main_text: str) -> np.ndarray:
    """Return a mask of the content nodes.

    These are the blocks of ``main_text``, matched in order, and their ancestors up to the lowest common ancestor.
    """
    block_indices = np.flatnonzero(page.is_text)
    texts = [page.nodes[index].text for index in block_indices]
    matched = np.zeros(len(page.nodes), bool)
    search_start = 0
    for block_text in main_text.split("\n\n"):
        if block_text in texts[search_start:]:
            search_start = texts.index(block_text, search_start) + 1
            matched[block_indices[search_start - 1]] = True
    match_counts = page.count_below(matched)
    common_ancestor = np.flatnonzero((match_counts == match_counts[0]) & ~page.is_text)[
        -1
    ]
    return (match_counts > 0) & page.within(common_ancestor)


def _build_training_examples(htmls: list[bytes], main_texts) -> dict:
    pages = [_parse_page(html) for html in htmls]
    return {
        "parents": [page.parents for page in pages],
        "depths": [page.depths for page in pages],
        "features": [page.features().ravel() for page in pages],
        "plain_features": [page.features(use_markup=False).ravel() for page in pages],
        "labels": list(map(node_labels, pages, main_texts.to_pylist())),
    }


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 100_000
) -> TreeCRFModel:
    """Fit the CRF on at most ``max_pages`` rows of ``html`` and ``main_text`` (blocks separated by blank lines).

    Each page is used twice, with and without markup features, so the model also handles pages with no semantic markup.
    Rows that contain a null or exceed ``max_page_bytes`` are skipped. Returns the prior model if no pages remain.
    """
    valid_pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    ddl = "parents array<int>, depths array<int>, features array<float>, plain_features array<float>"
    example = map_texts_to_struct(
        _build_training_examples,
        f"{ddl}, labels array<boolean>",
        "html",
        F.col("main_text"),
    )
    sample = bounded_sample(valid_pages, max_pages).select(
        F.xxhash64("*").alias("place"), example.alias("example")
    )
    table = (
        sample.select("place", "example.*")
        .toArrow()
        .sort_by("place")
        .drop_columns("place")
    )
    if not len(table):
        return PRIOR_MODEL
    parents, depths, features, plain_features, labels = (
        list(column.to_numpy()) for column in table.columns
    )
    forest = _build_forest(2 * parents, 2 * depths, features + plain_features)
    return fit(
        forest, np.concatenate(2 * labels), PRIOR_MODEL, _PRIOR_STRENGTH * len(table)
    )


def _extract(model: TreeCRFModel, htmls: list[bytes]) -> dict:
    pages = [_parse_page(html) for html in htmls]
    forest = _build_forest(
        *zip(*((page.parents, page.depths, page.features()) for page in pages))
    )
    marginals = np.split(
        forest.marginals(model)[0], np.cumsum([len(page.nodes) for page in pages])
    )
    texts = [page.text(probs > 0.5) for page, probs in zip(pages, marginals)]
    uncertainties = [
        np.minimum(probs, 1 - probs)[page.is_text].max(initial=0)
        for page, probs in zip(pages, marginals)
    ]
    return {
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "confidence": 1 - np.array(uncertainties),
    }


def extract_main_text(pages: DataFrame, model: TreeCRFModel = PRIOR_MODEL) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text``, ``n_chars`` and ``confidence``.

    ``text`` holds the blocks with content probability above 0.5, in document order and separated by blank lines, with
    character references decoded and whitespace collapsed. ``confidence`` is the marginal of the least certain block.
    A null ``html`` yields no text, and a truncated page yields whatever text is present.
    """
    extracted = map_texts_to_struct(
        partial(_extract, model),
        "text string, n_chars bigint, confidence double",
        "html",
    )
    return pages.select("page_id", "url", extracted.alias("extracted")).select(
        "page_id", "url", "extracted.*"
    )
