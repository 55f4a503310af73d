"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from doseline.llm.corpus_queries import page_main_text
from doseline.llm.decision_tree import predict, format_tree, fit_tree
from doseline.llm.extraction import extract_main_text, train_block_classifier
from doseline.llm.html_blocks import FEATURES, Page
from doseline.llm.html_examples import generate_labelled_pages
from doseline.session import create_small_dataframe
from tests.llm.corpus import collect_sorted, make_prose, with_conflicting_columns

ARTICLE = [
    "A headline",
    make_prose(1, 60),
    "Short.",
    "A subheading",
    make_prose(2, 35),
    "Last words.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>Latest news</a><li><a href=/us>About us</a></ul>"
UNRELATED_HTML = f"<p>{make_prose(3, 70, 'bb')}</p>"

LAYOUTS = {
    "sections": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{UNRELATED_HTML}</aside></main>",
    "classes": f'<div id=cookieBar>{UNRELATED_HTML}</div><div class="entry-content">{BODY}</div><div id=footer>{UNRELATED_HTML}</div>',
    "bare": f"<div>{MENU}</div><div>Buy one now</div><div>{BODY}</div><div>{MENU}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved</table>",
    "long comments": f"<article>{BODY}</article><div id=comments>{f'<article>{UNRELATED_HTML * 4}</article>' * 12}</div>",
    "comments within": f"<article>{BODY}<div class=ad>{UNRELATED_HTML}</div><div class=comment-list>{UNRELATED_HTML * 3}</div></article>",
    "unnamed comments": f"{MENU}<div>{BODY}</div><div>{f'<div><a href=/u>Ada</a>{UNRELATED_HTML}</div>' * 4}</div>",
    "wrappers": f'<body class="nav-open"><form><div class="has-sidebar"><div>{BODY}</div>{MENU}</div></form>',
    "article header": "<article>"
    + BODY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1>By Ada</header>"),
    "headline apart": "<main>"
    + BODY.replace("</h1>", "</h1><div class=post-body>")
    + f"</div></main>{MENU}",
    "inner sections": "<article>"
    + BODY.replace("</h1>", "</h1><section>").replace(
        "<h2>", "</section><section><h2>"
    ),
    "form": f"<article>{BODY}<form>{UNRELATED_HTML}<label>Mail</label><input><button>Send</button></form></article>",
    "only the article named": f"<div>{UNRELATED_HTML}{MENU}<article>{BODY}</article><div>{UNRELATED_HTML * 5}</div>{UNRELATED_HTML}</div>",
    "wrapped and bare": f"<div>{MENU}<div>Buy one now</div><div>{BODY}</div>{MENU}<div>All rights reserved</div></div>",
    "line breaks": f"{MENU}<div id=content><h1>{ARTICLE[0]}</h1>{'<br> <br/>'.join(ARTICLE[1:])}</div>{MENU}",
    "no container": f"<nav>{MENU}</nav>{BODY}<footer>{UNRELATED_HTML}</footer>",
}


@pytest.fixture(scope="module")
def classifier():
    return train_block_classifier()


def kept(source, classifier):
    page = Page(source)
    return [
        block.text
        for block, is_content in zip(page.blocks, predict(classifier, page.features()))
        if is_content
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    assert kept(LAYOUTS[layout], classifier) == ARTICLE


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p> a\n b&nbsp;&amp;&#x41;&eacute; &lt;p&gt; </p>", ["a b &Aé <p>"]),
        ("<P>un<B>broken</b><br>word<p>next", ["unbroken word", "next"]),
        (
            '<title>t</title><script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2</div></span>still', ["1 < 2", "still"]),
        (
            '<p hidden>no<p style="display: none">no<p><svg/><svg><text>no</text></svg>yes<script>open',
            ["yes"],
        ),
        ("<p>&#" + "1" * 5000 + "; <a href='cut", ["�"]),
    ],
    ids=["references", "inline", "raw text", "stray", "unseen", "broken"],
)
def test_parses_html_into_clean_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_block_features_include_adjacent_blocks():
    features = Page(
        "<p><a href=x>one two</a><p>one <a href=x>two</a> three four<p>one"
    ).features()
    assert dict(zip(FEATURES[:6], features[1])) == dict(
        zip(FEATURES, [4, 0.25, 2, 1, 1, 0])
    )


def test_decision_tree_generalises_to_unseen_pages(classifier):
    is_correct = []
    for source, main_text in generate_labelled_pages(120, seed=1):
        extracted = kept(source, classifier)
        is_correct += [
            (block.text in extracted) == (block.text in main_text)
            for block in Page(source).blocks
        ]
    assert np.mean(is_correct) > 0.98
    assert re.search(
        "(next|previous)_(words|link_density)", format_tree(classifier, FEATURES)
    )


def test_decision_tree_fits_training_labels():
    features = np.random.default_rng(0).uniform(size=(400, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    assert (
        predict(fit_tree(features, labels, 3, 0), features).tolist() == labels.tolist()
    )
    menu_classifier = train_block_classifier(
        [(MENU + BODY, "Home\n\nLatest news\n\nAbout us")], split_cost=0
    )
    assert kept(MENU + BODY, menu_classifier) == ["Home", "Latest news", "About us"]
    assert train_block_classifier([]) is False


def test_handles_null_empty_large_and_duplicate_pages(spark, classifier):
    large_page = (
        "<div>" * 20_000 + "<article><h1>Long</h1>" + f"<p>{ARTICLE[1]}" * 5_000
    )
    sources = [None, "", MENU, large_page, LAYOUTS["bare"], LAYOUTS["bare"]]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, list(enumerate(sources)), "page_id long, html string"
        ),
        "text",
    )
    expected = [[], [], [], ["Long", *[ARTICLE[1]] * 5_000], ARTICLE, ARTICLE]
    extracted = collect_sorted(extract_main_text(pages_df, classifier), "page_id")
    assert [row["text"] for row in extracted] == list(map("\n\n".join, expected))
    assert extract_main_text(pages_df.limit(0), classifier).collect() == []


def test_query_returns_full_article_text(spark, typical):
    pages = collect_sorted(spark.read.parquet(f"{typical}/pages.parquet"), "page_id")
    for page, row in zip(
        pages, collect_sorted(page_main_text(spark, typical), "page_id"), strict=True
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        assert row["text"] == "\n\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])
