"""Tests for main text extraction across HTML page layouts. All pages are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.extraction import (
    find_max_score_region,
    extract_page_text,
    fit_weights,
    label_by_markup,
    extract_main_text,
)
from tests.llm.corpus import (
    run_duckdb_query,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, table

RNG = random.Random(0)
TITLE = make_random_text(RNG, 6)
FIRST = make_random_text(RNG, 70)
SECOND = make_random_text(RNG, 50)
NOISE = make_random_text(RNG, 150)
LINKS = "<ul>" + '<li><a href="/x?a>b">a link to another page</a></li>' * 8 + "</ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    "unnamed sidebar": f"<div><p>{NOISE}</p></div><article>{ARTICLE_HTML}</article><div><p>{NOISE}</p></div>",
    "furniture inside": f"""<main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div>
        <aside>{NOISE}</aside><p>{SECOND}<form>Write to us<textarea><p>here</textarea></form><p hidden>secret
        <p style="display: none">secret</p></article>
        <section id=comments><article>{NOISE}</article></section></main>""",
    "named blocks": f"""<div id="cookie-notice">{NOISE}</div><div class="page has-sidebar"><div class=post>{ARTICLE_HTML}</div>
        <div class="sidebar">{NOISE}</div><div class="userComments"><div>{NOISE}</div></div></div>""",
    "plain blocks": f"<div>{LINKS}</div><div>Hello</div><div>{ARTICLE_HTML}</div><div>{LINKS}</div><div>All rights</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<td>{LINKS}</table><div>Imprint</div>",
    "wrapping form": f"<body class=nav-open><form><div class=menu>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "unnamed prose around": f"<div><p>{NOISE}</div><div><div>{ARTICLE_HTML}</div><div><div><p>{NOISE}</div></div></div>",
    "blocks as paragraphs": f"<div><div><h2>{TITLE}</h2></div><div>{FIRST}</div><div>{SECOND}</div></div><p>The end",
    "no headline": f"<div>{LINKS}</div><div><p>{TITLE}<p>{FIRST}<p>{SECOND}</div><div>{LINKS}</div><div>Imprint</div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><a href=x>Read this other story</a> now</article></div>",
    "scripts": f"<title>{NOISE}</title><script>t='</p><article>'</script><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>p{{}}",
}


def pages(spark, rows):
    return with_conflicting_columns(table(spark, rows, "page_id bigint, html string"))


@pytest.fixture(scope="module", params=["learned", "default"])
def weights(request, spark, small_dir):
    pages_df = (
        queries.read_corpus_table(spark, small_dir, "pages")
        if request.param == "learned"
        else pages(spark, [])
    )
    return fit_weights(label_by_markup(pages_df))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_score_region_matches_brute_force(scores):
    start, end = find_max_score_region(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == symbol.endswith("word") and weight
        for (_, symbol), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == f"{TITLE}\n{FIRST}\n{SECOND}"


def test_decodes_html_entities_once_and_converts_blocks_to_lines(weights):
    page = "<article><h2> A&amp;lt;B\n&#x1F600; </h2><p>un<b>bro</b>ken,\t1 < 2&nbsp;<a>here</a><ul><li>x<li></ul>"
    assert extract_page_text(page, weights) == "A&lt;B 😀\nunbroken, 1 < 2 here\nx"


def test_training_labels_determine_content_boundary(spark):
    page = f"<p>{FIRST}</p><section>so ends</section><div><div><div>menu"

    def fit_and_extract(content_end):
        labelled_df = table(
            spark,
            [(page, 0, content_end)] * 300,
            "html string, content_start int, content_end int",
        )
        return extract_page_text(page, fit_weights(labelled_df))

    assert fit_and_extract(page.index("<section>")) == FIRST
    assert fit_and_extract(page.index("<div>")) == f"{FIRST}\nso ends"


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", '<a b="', "<!--", "<div>", "<nav>x", "</p>", "<script ", "&#9", "9"],
)
def test_parses_malformed_html_in_linear_time(weights, junk):
    start_time = time.process_time()
    assert extract_page_text(f"<p>{FIRST}</p>&#" + junk * 50_000, weights).startswith(
        FIRST
    )
    assert time.process_time() - start_time < 5


def test_handles_null_empty_long_and_duplicate_pages(spark, weights):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p></p>"),
        (4, "bare"),
        (4, "bare"),
        (None, f"<p>{FIRST}</p>" * 3000),
    ]
    expected_texts = ["", "", "", "bare", "bare", "\n".join([FIRST] * 3000)]
    result_df = pages(spark, rows).select("page_id", extract_main_text(weights))
    assert_rows(
        result_df, [(page_id, text) for (page_id, _), text in zip(rows, expected_texts)]
    )
    assert fit_weights(label_by_markup(pages(spark, rows))).keys() == weights.keys()


def test_extracts_article_without_semantic_markup(weights, medium_dir):
    original_pages = [
        page
        for (page,) in run_duckdb_query("SELECT html FROM pages", medium_dir, "pages")
    ]
    stripped_pages = [
        re.sub("<(/?)(article|div|footer|nav)[^>]*>", r"<\1div>", page)
        for page in original_pages
    ]
    assert sum(
        extract_page_text(a, weights) == extract_page_text(b, weights)
        for a, b in zip(original_pages, stripped_pages)
    ) >= 0.9 * len(original_pages)


def test_page_texts_query_returns_article_for_each_page(spark, small_dir):
    blocks_expr = r"regexp_split_to_array(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>')"
    expected = []
    for page_id, url, blocks in run_duckdb_query(
        f"SELECT page_id, url, {blocks_expr} FROM pages", small_dir, "pages"
    ):
        text = html.unescape(
            "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, small_dir), expected)
