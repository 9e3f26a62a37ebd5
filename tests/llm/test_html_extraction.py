from itertools import product

import numpy as np
import pytest

from stridelake.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from stridelake.llm.queries import read_table
from stridelake.llm.tree_crf import Forest, TreeCRFModel, fit
from tests.llm.corpus import generate_text
from tests.llm.pages import LAYOUTS, generate_page

LABELLED_SCHEMA = "html string, main_text string"
LONG_TEXT = generate_text("body", 60)

# Synthetic pages with deliberately messy or malformed HTML.
EDGE_CASE_PAGES = [
    (None, ""),
    ("", ""),
    (
        "<html><body><nav><a>Home</a></nav><article></article><footer>Only a footer.</footer>",
        "",
    ),
    (
        f"<article><h1> A &amp;amp; B&#233;&nbsp;&lt;p&gt;</h1><p>in<b>line</b>\n\t<a href=x>link</a><br>{LONG_TEXT}",
        f"A &amp; Bé <p>\n\ninline link {LONG_TEXT}",
    ),
    (
        "<html class=nav-open><ARTICLE><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->"
        f"<a name=top><P>{LONG_TEXT}<p hidden>no<p>end</i></div>",
        f"{LONG_TEXT}\n\nend",
    ),
    (
        f"<article><header><h1>Title</h1></header>loose<p>{LONG_TEXT}</p>text<ul><li>one<li>two</ul>"
        "<table><tr><td>a<td>b<tr><td>c</table><form><p>Write to us, please.<button>Send</button></form></article>",
        f"Title\n\nloose\n\n{LONG_TEXT}\n\ntext\n\none\n\ntwo\n\na\n\nb\n\nc",
    ),
    (
        f"<form><div class='sidebar-layout'><h1>T</h1><p>{LONG_TEXT}<p>{LONG_TEXT}</div></form>",
        f"T\n\n{LONG_TEXT}\n\n{LONG_TEXT}",
    ),
    (f"<![odd[ x ]]><article>{'<div>' * 3000}<p>{LONG_TEXT}", LONG_TEXT),
    (f"<article>{f'<p>{LONG_TEXT}' * 3000}", "\n\n".join([LONG_TEXT] * 3000)),
    (LONG_TEXT, LONG_TEXT),
    (f"<p>{LONG_TEXT}</p>", LONG_TEXT),
]


def extract(spark, htmls, model):
    rows = [(page_id, None, html, "extra", 0) for page_id, html in enumerate(htmls)]
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string, n_chars int"
    )
    extracted = sorted(extract_main_text(pages, model).collect())
    assert all(
        row.n_chars == len(row.text) and 0.5 <= row.confidence <= 1 for row in extracted
    )
    return [row.text for row in extracted]


@pytest.fixture(scope="module")
def self_taught(spark, sample_dir):
    return train_extractor(label_by_markup(read_table(spark, sample_dir, "pages")))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 4, 6, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    features = rng.normal(size=(8, 3))
    model = TreeCRFModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    labellings = np.array(list(product((0, 1), repeat=8)))
    transition_counts = np.array(
        [
            np.bincount((2 * labels[parents] + labels)[depths > 0], minlength=4)
            for labels in labellings
        ]
    )
    potentials = np.exp(
        labellings @ features @ model.weights + transition_counts @ model.edges.ravel()
    )
    marginals, edge_counts = Forest(parents, depths, features).marginals(model)
    assert marginals == pytest.approx(potentials @ labellings / potentials.sum())
    assert edge_counts.ravel() == pytest.approx(
        potentials @ transition_counts / potentials.sum()
    )


def test_fit_learns_to_propagate_parent_labels_to_featureless_children():
    labels = np.repeat(np.arange(40) % 2, 2)
    depths = np.arange(80) % 2
    forest = Forest(
        np.arange(80) - depths, depths, ((2.0 * labels - 1) * (depths == 0))[:, None]
    )
    model = fit(forest, labels, TreeCRFModel(np.zeros(1), np.zeros((2, 2))), 0.1)
    assert forest.marginals(model)[0] == pytest.approx(labels, abs=0.05)


def test_supervised_model_extracts_held_out_articles(spark):
    labelled_df = spark.createDataFrame(
        [generate_page(seed, layout) for layout in LAYOUTS for seed in range(40)],
        LABELLED_SCHEMA,
    )
    htmls, articles = zip(
        *(generate_page(seed, layout) for layout in LAYOUTS for seed in range(100, 140))
    )
    assert (
        np.mean(
            np.array(extract(spark, htmls, train_extractor(labelled_df))) == articles
        )
        >= 0.95
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_model_trained_on_markup_labels_generalizes_to_unseen_layouts(
    spark, self_taught, layout
):
    htmls, articles = zip(*(generate_page(seed, layout) for seed in range(60)))
    assert np.mean(np.array(extract(spark, htmls, self_taught)) == articles) >= 0.95


def test_handles_edge_case_pages(spark, self_taught):
    htmls, articles = zip(*EDGE_CASE_PAGES)
    assert extract(spark, htmls, self_taught) == list(articles)


def test_falls_back_to_prior_without_usable_pages(spark):
    assert (
        train_extractor(
            spark.createDataFrame([(None, "a"), ("<p>a", None)], LABELLED_SCHEMA)
        )
        is PRIOR_MODEL
    )
    assert extract(spark, [], PRIOR_MODEL) == []
