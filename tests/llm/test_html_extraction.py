"""Test HTML extraction on hand-written pages, and message passing against exhaustive enumeration."""

import html
import re
from itertools import product

import numpy as np
import pytest

from showledger.llm import queries
from showledger.llm.dom import parse_pages
from showledger.llm.html_extraction import extract_main_text, train_extractor
from showledger.llm.starter_pages import generate_synthetic_pages
from showledger.llm.tree_model import TreeModel, FeatureTrees
from tests.llm.corpora import get_data_folder, read_test_table, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"

# The article and reader comment are synthetic test data.
ARTICLE_TEXT = "The river rose overnight. By morning the lower town had moved its boats to the square."
COMMENT_TEXT = (
    "I have read this twice and I still disagree. It was quite different in my day. "
    * 4
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'

LAYOUTS = [
    (
        f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><div class=cookie-notice>We use cookies."
        f"</div><main><article><h1>Flood</h1><p>{ARTICLE_TEXT}</p><div class='ad'>Buy boots now.</div>"
        f"<p>Yes.</p></article><section id=comments>{f'<article><p>{COMMENT_TEXT}</article>' * 200}"
        f"</section></main><aside><p>{COMMENT_TEXT}</p></aside><form><p>Sign up.</p></form>"
        "<footer>&copy; Daily</footer>",
        f"Flood {ARTICLE_TEXT} Yes.",
    ),
    (
        f'<div id="topMenu">{MENU_HTML}</div><div class="wrap has-sidebar"><div class="post"><h1>Flood'
        f"</h1><p>{ARTICLE_TEXT}<h2>Then</h2><ul><li>one<li>two</ul><p>{ARTICLE_TEXT}</div>"
        f'<div class="sidebar">{MENU_HTML}</div></div><div class="site-footer">All rights kept.</div>',
        f"Flood {ARTICLE_TEXT} Then one two {ARTICLE_TEXT}",
    ),
    (
        f'<div class="x1">{MENU_HTML}</div><div class="x2"><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>'
        f'</div><div class="x3">Daily 2020 {MENU_HTML}</div>',
        f"Flood {ARTICLE_TEXT} {ARTICLE_TEXT}",
    ),
    (
        f'<div id="content"><h1>Flood</h1><p>{ARTICLE_TEXT}</p></div><div class="comments">'
        + f'<div class="comment"><p>{COMMENT_TEXT}</p></div>' * 9,
        f"Flood {ARTICLE_TEXT}",
    ),
    (
        f'<ARTICLE><p title="a > b">{ARTICLE_TEXT} Un<b>bro</b>ken\n\t<a href=x>link</a> &amp;lt; &#233;'
        '<br>1 < 2<!-- <p>no --><script>s = "</p>"</script><style>p {}</style>'
        "<span hidden>no</span><svg><text>no</text></svg>!<p>Last",
        f"{ARTICLE_TEXT} Unbroken link &lt; é 1 < 2! Last",
    ),
    (
        f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1><p>{ARTICLE_TEXT}<tr><td>Daily, all rights kept.</table>",
        f"Flood {ARTICLE_TEXT}",
    ),
    (
        f"<main><article><h1>Flood</h1><p>{ARTICLE_TEXT}</p></article><section><article><h3><a href=x>"
        "Drought</a></h3><p>It has not rained.</p></article></section></main>",
        f"Flood {ARTICLE_TEXT}",
    ),
    (
        f"<article><p>{ARTICLE_TEXT} &#{'9' * 9000}; &#{'0' * 9000}65;",
        f"{ARTICLE_TEXT} \ufffd A",
    ),
    (f"<article>{f'<p>{ARTICLE_TEXT}' * 20_000}", " ".join([ARTICLE_TEXT] * 20_000)),
    (f"{'<div>' * 3000}<article><p>{ARTICLE_TEXT}", ARTICLE_TEXT),
    (f"<nav>{MENU_HTML}</nav><footer>Daily</footer>", ""),
    ("<script>never closed <p>", ""),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def run_extraction(spark, model, pages) -> list[str]:
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA)), model
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize("page, text", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_layouts(spark, model, page, text):
    assert run_extraction(spark, model, [page]) == [text]


def test_accuracy_on_held_out_pages(spark, model):
    pages = [
        row.html for row in generate_synthetic_pages(spark, count=200, seed=1).collect()
    ]
    exact_matches = 0
    for page, text in zip(pages, run_extraction(spark, model, pages)):
        forest = parse_pages([page])
        kind_labels = np.array(
            [["", "content", "boilerplate"].index(k.label) for k in forest.kinds]
        )
        leaf_labels = forest.inherit(kind_labels[forest.kind])[forest.leaves]
        exact_matches += (
            text.split()
            == "".join(t for t, n in zip(forest.texts, leaf_labels) if n == 1).split()
        )
    assert exact_matches >= 0.9 * len(pages)


def test_learns_site_specific_class_names_from_custom_labels(spark):
    def make_page(label_attr):
        return f"<div class=uno{label_attr}><p>{ARTICLE_TEXT}</p></div><div class=dos><p>{COMMENT_TEXT}</p></div>"

    labelled_df = make_df(
        spark, [(make_page(' data-label="content"'),), (None,)] * 5, "html string"
    )
    assert run_extraction(spark, train_extractor(labelled_df), [make_page("")]) == [
        ARTICLE_TEXT
    ]
    assert run_extraction(
        spark, train_extractor(labelled_df.limit(0)), [make_page("")]
    ) == [""]


def test_duplicate_rows_and_empty_tables(spark, model):
    rows = [(None, None, "<article><p>Né 🙂.")] * 2
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA), model)
    assert_same_rows(result_df, [(None, None, "Né 🙂.", 5)] * 2)
    assert run_extraction(spark, model, []) == []


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 4, 5])
    levels = [np.array(level) for level in ([0], [1, 4], [2, 3, 5], [6])]
    trees = FeatureTrees(parent, np.arange(7)[:, None], rng.integers(2, size=7), levels)
    crf = TreeModel(rng.normal(size=7), rng.normal(size=(2, 2)))
    labellings = np.array(list(product([0, 1], repeat=7)))
    parent_labels = np.where(np.arange(7) == 0, 1, labellings[:, parent])
    scores = np.exp(
        (labellings * (crf.weights + crf.potentials[trees.role, parent_labels])).sum(
            axis=1
        )
    )
    assert crf.marginals(trees) == pytest.approx(scores @ labellings / scores.sum())


def test_query_on_stored_pages(spark):
    def build_expected_row(page_id, url, page):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    rows = read_test_table("pages", "page_id", "url", "html", scale="sf0.1")
    result_df = queries.main_texts(spark, str(get_data_folder("sf0.1")))
    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])
