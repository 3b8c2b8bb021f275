"""Tests for main text extraction from HTML. Pages, comments and malformed markup are synthetic."""

import html
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import count_rows_by, make_df, read
from windrow.llm import jobs
from windrow.llm.decision_tree import Split, fit_tree
from windrow.llm.html_blocks import split_blocks
from windrow.llm.html_examples import generate_starter_examples
from windrow.llm.html_extraction import extract_main_text, fit_block_tree

LONG_PARAGRAPH = " ".join(
    ["The turbine turned all night and the logger wrote down every gust."] * 4
)
MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About", "Help")
)

PAGES = [
    (None, ""),
    ("", ""),
    ("just some words", "just some words"),
    (f"<nav><ul>{MENU}</ul></nav><footer>{LONG_PARAGRAPH}</footer>", ""),
    (
        f"<body class='has-sidebar'><header><h1>Site</h1></header><div id='cookieNotice'>{LONG_PARAGRAPH}"
        f"</div><article><header><h1>Title</h1><p>by someone</p></header><p>{LONG_PARAGRAPH}<p>Yes."
        f"<div class='ad-slot'>Buy {LONG_PARAGRAPH}</div><form>Your mail <button>Go</button></form>"
        f"<p>See <a href=x>this</a> too.</article><aside><article>{LONG_PARAGRAPH}</article></aside>"
        f"<section id='comments'><article><p>First! {LONG_PARAGRAPH}</p></article></section>",
        f"Title\n{LONG_PARAGRAPH}\nYes.\nSee this too.",
    ),
    (
        f"<form><ul>{MENU}</ul><div class='post'><p>Short.</p></div><p>{LONG_PARAGRAPH}</p></form>",
        "Short.",
    ),
    (
        f"<div><ul>{MENU}</ul></div><div><h1>No marks here</h1><p>{LONG_PARAGRAPH}</p><p>And then?</p>"
        f"<p>{LONG_PARAGRAPH}</p></div><div><ul>{MENU}</ul></div><div>Made in 2025 by us</div>",
        f"No marks here\n{LONG_PARAGRAPH}\nAnd then?\n{LONG_PARAGRAPH}",
    ),
    ("<article>" + f"<p>{LONG_PARAGRAPH}" * 5_000, "\n".join([LONG_PARAGRAPH] * 5_000)),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_starter_examples(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x41;&nbsp;&amp;lt;\n\t z</p>",
            ["a&b <p> éA &lt; z"],
        ),
        ("<p>un<b>break</b>able<br>line<br> <br>next", ["unbreakable line", "next"]),
        ('<title>t</title><script>var p = "</p>"</script>a<STYLE>p{}</STYLE>b', ["ab"]),
        ("<!DOCTYPE html><!-- <p>no</p> -->1 < 2 <a title='>'>b</a>", ["1 < 2 b"]),
        (
            "<p hidden>no<p style='display: none'>no</p><svg><text>no</text></svg>yes",
            ["yes"],
        ),
        ("</div></p>stray<p>cut off <a href='", ["stray", "cut off"]),
        ("kept<script>never closed <p>no", ["kept"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "<a '" * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_link_density_and_implied_end_tags():
    blocks = split_blocks("<p class=ad>one <a href=/>two three four</a><p>five")
    actual = [(block.words, block.link_density, block.furniture) for block in blocks]
    assert actual == [(4, 0.75, True), (1, 0, False)]


@given(
    st.lists(
        st.sampled_from(
            "< > / ! -- = ' a p li td br svg script & # 1 ;".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(parts):
    for block in split_blocks("".join(parts)):
        assert block.text == " ".join(block.text.split()) != ""


def test_decision_tree_learns_two_feature_rule():
    grid = pd.DataFrame(
        [(a, b) for a in range(10) for b in range(10)], columns=["a", "b"]
    )
    labels = ((grid.a > 6) & (grid.b <= 4)).to_numpy()
    assert fit_tree(grid, labels, 5, 1) == Split(
        "a", 6.5, False, Split("b", 4.5, True, False)
    )
    assert fit_tree(grid[:0], np.zeros(0, bool), 5, 1) is True


def test_extracts_expected_main_text(spark, tree):
    pages_df = make_df(
        spark, [(i, None, page) for i, (page, _) in enumerate(PAGES)] * 2, "pages"
    )
    expected = {(i, text): 2 for i, (_, text) in enumerate(PAGES)}
    assert (
        count_rows_by(extract_main_text(pages_df, tree), "page_id", "text") == expected
    )
    assert extract_main_text(make_df(spark, [], "pages"), tree).count() == 0


def test_accuracy_on_unseen_pages_with_training_layouts(spark, tree):
    n_correct = n_errors = 0
    for page in extract_main_text(
        generate_starter_examples(spark, seed=1), tree
    ).collect():
        actual = set(page.text.split("\n"))
        expected = set(page.main_text.split("\n"))
        n_correct = n_correct + len(actual & expected)
        n_errors = n_errors + len(actual ^ expected)
    assert n_errors <= 0.03 * n_correct


def test_training_labels_determine_extracted_text(spark):
    examples = [
        (
            f"<nav><ul>{MENU}</ul></nav>" + f"<p>{LONG_PARAGRAPH}" * 4,
            "Home\nNews\nAbout\nHelp",
        )
    ]
    labeled_df = spark.createDataFrame(
        [*examples, (None, None)], "html string, main_text string"
    )
    extracted_df = extract_main_text(labeled_df, fit_block_tree(labeled_df))
    assert count_rows_by(extracted_df, "text") == {(examples[0][1],): 1, ("",): 1}


def test_job_extracts_article_text(spark, fleet_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = read(fleet_dir, "pages").to_pylist()
    texts = {page["page_id"]: extract_article_text(page["html"]) for page in pages}
    expected = {(page_id, text, len(text)): 1 for page_id, text in texts.items()}
    assert (
        count_rows_by(jobs.main_texts(spark, fleet_dir), "page_id", "text", "n_chars")
        == expected
    )
