"""Tests for leaf blocks, the conditional random field (CRF) and extraction from synthetic pages."""

import html
import itertools
import re

import numpy as np
import pytest

from kerbline.llm import crf, queries
from kerbline.llm.html_blocks import extract_leaf_blocks
from kerbline.llm.html_extraction import DEFAULT_MODEL, extract_main_text, fit_extractor
from tests.llm.support import generate_random_words, table
from tests.support import collect_sorted_tuples

ONE, TWO, OTHER = (" ".join(generate_random_words(seed, 40)) + "." for seed in range(3))
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
STORY = f"<h1>A title</h1><p>{ONE}<p>Short.<p>{TWO}"
STORY_TEXT = f"A title\n{ONE}\nShort.\n{TWO}"
BODY = STORY.removeprefix("<h1>A title</h1>")
MISLEADING_LAYOUTS = {
    "a form around the page": f"<form><nav>{MENU}</nav><div>{STORY}</div><footer>{OTHER}</form>",
    "a wrapper named for its sidebar": f"<div class=content-sidebar-wrap><article>{STORY}</article>"
    f"<div class=sidebar><p>{OTHER}</div></div>",
    "an article named for its state": f"<article class=comments-open><header><h1>A title</h1>"
    f"</header>{BODY}<div class=comment><p>{OTHER}</div></article>",
    "a headline in a named header": "<div class=main-header><h1>A site</h1></div><div class=post>"
    f"<div class=entry-header><div><h1>A title</h1></div><p>By me</div>{BODY}</div>",
    "teasers and nested replies": f"<article>{STORY}<article><p>{OTHER}</article></article>"
    f"<article><h3>Next up</h3><p>{OTHER}</article>",
    "comments known by their heading": f"<main><div>{STORY}</div><div><h3>2 Comments</h3>"
    f"<div><p>{OTHER}<p>{OTHER}<p>{OTHER}</div></div></main>",
    "no names at all": f"<div><p>We use cookies, and by reading on you agree to that.</div>{MENU}"
    f"<div>{STORY}</div><div><h2>Leave a reply</h2><p>{OTHER}</div><p>All rights reserved.",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(queries.read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (None, []),
        ("bare  &amp;\n text&nbsp;&#x41; &amp;lt; R&D", ["bare & text A &lt; R&D"]),
        ("<p>o<b>n</b>e<br>line<p><b>two</div><p>three", ["one line", "two", "three"]),
        ("<div>before<p>in</p>after</div>", ["before", "in", "after"]),
        (
            "<title>t</title><script>a='</p>'</script><p>x<!-- c -->y<style>p{}</style>",
            ["xy"],
        ),
        ("<p hidden>no</p><p style='display: none'>no<p>yes<![odd]>", ["yes"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>cut <a href='", ["a", "b", "c", "cut"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless number"),
    ],
)
def test_splits_pages_into_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    feature_names = ["a", "b", "c"]
    chain = crf.Chain(
        [["a"], ["a", "b"], [], ["c"], ["b"]], [0, 1, 0, 1, 1], [0, 1, 1, 0, 1]
    )
    params = rng.standard_normal(11)

    def compute_score(params, labels):
        transitions = params[3:].reshape(2, 2, 2)
        weights = dict(zip(feature_names, params))
        active_features = [
            name for item in itertools.compress(chain.features, labels) for name in item
        ]
        return (
            sum(map(weights.get, active_features))
            + transitions[chain.edges[1:], labels[:-1], labels[1:]].sum()
        )

    def compute_loss(params):
        scores = [
            compute_score(params, labels)
            for labels in itertools.product((0, 1), repeat=5)
        ]
        return 2 * (np.logaddexp.reduce(scores) - compute_score(params, chain.labels))

    weights = params[:3]
    transitions = params[3:].reshape(2, 2, 2)
    loss, gradient = crf._Batch([chain, chain], feature_names).loss_and_gradient(
        weights, transitions
    )
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(11) * 1e-6
    ]
    assert loss == pytest.approx(compute_loss(params)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    best_labels = max(
        itertools.product((0, 1), repeat=5),
        key=lambda labels: compute_score(params, labels),
    )
    assert crf.Crf(dict(zip(feature_names, weights)), transitions).decode(
        chain
    ) == list(best_labels)


def test_extracts_main_text_from_unseen_layouts(spark, model):
    comments = f"<section id=comments><article><p>{OTHER}<p>{OTHER}<p>{OTHER}</article></section>"
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
        f"<header>{MENU}</header><div class=cookie-notice><p>{OTHER}</div><main><article>{STORY}"
        f"<div class=ad><p>{OTHER}</div><form><p>Sign up</form>{comments}</article>"
        f"<aside><p>{OTHER}</aside><p>{OTHER}</main>": STORY_TEXT,
        f"<body class=has-sidebar>{MENU}<div id=mainContent>{STORY}</div>{comments}": STORY_TEXT,
        f"<div>{MENU}</div><div>{STORY}</div><div>© Somebody</div>": STORY_TEXT,
        "<article class=tag-ads><header><h1>Top</h1><p>By me</header><p>Text.": "Top\nText.",
        "<article><ul><li>Salt<li>Oil</ul><div>Stir</div></article>": "Salt\nOil\nStir",
        f"<article>{STORY * 2000}</article>": "\n".join([STORY_TEXT] * 2000),
    }
    rows = [(page_id, page, 0) for page_id, page in enumerate(expected_by_page)]
    extracted_df = extract_main_text(
        table(spark, "id int, html string, text int", rows * 2), model
    )
    assert collect_sorted_tuples(extracted_df, "id", "text")[::2] == list(
        enumerate(expected_by_page.values())
    )


@pytest.mark.parametrize("page", MISLEADING_LAYOUTS.values(), ids=MISLEADING_LAYOUTS)
def test_handles_misleading_or_non_semantic_markup(spark, model, page):
    pages_df = table(spark, "html string", [(page,)])
    assert extract_main_text(pages_df, model).first().text == STORY_TEXT


def test_excludes_boilerplate_when_article_is_short_or_missing(spark, model):
    site_header = f"<div class=header><h1>A site</h1><p>{OTHER}</div>"
    expected_by_page = {
        f"{site_header}<article><p>Brief.</article>": "Brief.",
        f"<div class=header><h1>A site</h1><p>Its motto</div><div id=comments><p>{OTHER}</div>": "",
        f"<header><h1>A site</h1><p>{OTHER}</header>": "",
        f"<article>{STORY}<h2>Comments</h2><p>{OTHER}": f"{STORY_TEXT}\nComments\n{OTHER}",
    }
    extracted_df = extract_main_text(
        table(spark, "id int, html string", enumerate(expected_by_page)), model
    )
    assert collect_sorted_tuples(extracted_df, "id", "text") == list(
        enumerate(expected_by_page.values())
    )


def test_learns_from_labelled_pages_without_markup_hints(spark):
    def make_labelled_page(seed):
        main_text, boilerplate = (
            " ".join(generate_random_words(seed + n, 3 + seed)) for n in (0, 100)
        )
        return (
            f"<div><blockquote>{main_text}</blockquote><p>{boilerplate}</div>"
            * (1 + seed % 7),
            main_text,
        )

    labelled_df = table(
        spark,
        "html string, main string",
        [*map(make_labelled_page, range(40)), ("<p>x", None)],
    )
    model = fit_extractor(labelled_df, main_text_column="main")
    held_out_row = extract_main_text(
        table(spark, "html string, main string", [make_labelled_page(49)]), model
    ).first()
    assert held_out_row.text == held_out_row.main


def test_empty_input_returns_default_model_and_no_rows(spark):
    pages_df = table(spark, "html string", [])
    assert (
        fit_extractor(pages_df) is DEFAULT_MODEL
        and extract_main_text(pages_df, DEFAULT_MODEL).isEmpty()
    )


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    def get_article_text(page):
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted_tuples(queries.read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_tuples(queries.extract_page_texts(spark, data_dir)) == expected
    )
