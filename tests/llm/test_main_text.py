"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from palmares.llm import jobs, main_text
from palmares.llm.main_text import TokenWeights
from palmares.llm.page_features import extract_page_features
from tests.llm.support import assert_no_shuffle, generate_text, with_conflicting_columns

LINES = ["A headline", *(generate_text(size, size) for size in (60, 3, 90)), "End."]
HEADLINE = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES[1:])
BODY = HEADLINE + PARAGRAPHS
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BLURB = generate_text(12, 1)
REMARK = generate_text(35, 2)
COMMENTS_HTML = f"<div><div><a href=/u>someone</a></div><p>{REMARK}</p></div>" * 3

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><script>x = "</p><p>no"</script>
        <body><header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section>{COMMENTS_HTML * 9}</section></main><aside><article>{REMARK}</article></aside>
        <footer>{BLURB}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=cookieBanner><p>{REMARK}</p></div>
        <div class="post">{BODY}</div><div class="side-bar">{REMARK}</div>
        <div id="comments">{COMMENTS_HTML * 9}</div></div>""",
    "nameless boxes": f"""<div class=a1>{MENU}</div><div class=b2>{BLURB}</div>
        <div class=c3>{BODY}</div><div class=d4>{COMMENTS_HTML}</div><div class=e5>{BLURB}</div>""",
    "table": f"""<TABLE><TR><TD>{MENU}<TD>{BODY}<TD>{BLURB}<TR><TD>{BLURB}</TABLE>""",
    "boxes as paragraphs": f"""<div>{MENU}</div><div>{HEADLINE}
        {"".join(f"<div>{line}</div>" for line in LINES[1:])}</div><div>{BLURB}</div>""",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(LINES)}</div><div>{BLURB}</div>",
    "furniture inside": f"""<article><header>{HEADLINE}</header><div class="share">{BLURB}</div>
        {PARAGRAPHS.replace("</p><p>", f"</p><div class=ad>{REMARK}</div>{MENU}<p>")}
        <form><label>{BLURB}</label></form><p hidden>{BLURB}</p></article>""",
    "form around the page": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "nothing closed": f"<nav>{MENU}</nav><article>{BODY.replace('</p>', '<b>')}<footer>{BLURB}",
}


@pytest.fixture(scope="module")
def weights(spark, larger_sample_dir):
    pages_df = jobs.read_table(spark, larger_sample_dir, "pages")
    return main_text.fit_token_weights(main_text.label_by_markup(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert weights.main_text(LAYOUTS[layout]) == "\n".join(LINES)
    assert TokenWeights().main_text(LAYOUTS[layout]) == "\n".join(LINES)


def test_word_scores_are_positive_and_tag_scores_negative(weights):
    for item in (
        item
        for page in LAYOUTS.values()
        for item in extract_page_features(page)
        if item.count
    ):
        assert (weights.score(item) > 0) == isinstance(
            item.token, str
        ) and weights.score(item)


def test_training_labels_determine_main_text_boundary(spark):
    page = f"<div>{BODY}</div><div><p>{BLURB}</p></div>"
    for lines in (LINES, [*LINES, BLURB]):
        rows = [(page, "\n".join(lines))] * 500 + [(None, "x"), (page, None)]
        fitted_weights = main_text.fit_token_weights(
            spark.createDataFrame(rows, ["html", "main_text"])
        )
        assert fitted_weights.main_text(page) == "\n".join(lines)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#xE9; &am</p>", "a&b <p> éé &am"),
        (
            "<p>  un<b>brok</b>en\n\t<a href='a>b'>link</a> 1 < 2<!-- <p>x --></p>",
            "unbroken link 1 < 2",
        ),
        ("<pre><span class=comment># kept</span> code</pre>", "# kept code"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("plain text", "plain text"),
        ("<p>shown<script>never closed", "shown"),
        (f"<nav>{BLURB}</nav>{MENU}<a href=/>Home</a><footer>{BLURB}</footer>", ""),
    ],
)
def test_renders_html_as_plain_text(page, text):
    assert TokenWeights().main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#x;!-", "div", "p", "a", "li", "nav", "script", "h1"]
        )
    )
)
def test_parser_handles_arbitrary_markup(parts):
    assert isinstance(TokenWeights().main_text("".join(parts)), str)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", '<a b="', "<!--", "</i>", "<b>", "<script "]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert TokenWeights().main_text(
        f"<article>{BODY}</article>" + unit * 50_000
    ) == "\n".join(LINES)


def test_handles_edge_cases_without_shuffle(spark, weights):
    rows = [
        (None, None),
        (1, ""),
        (2, BODY),
        (2, BODY),
        (3, f"<article>{BODY * 3_000}"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    articles_df = main_text.extract_main_text(df, weights)
    assert_no_shuffle(articles_df)
    assert [row.text for row in articles_df.collect()] == [
        "\n".join(LINES * repeats) for repeats in (0, 0, 1, 1, 3_000)
    ]
    assert (
        main_text.fit_token_weights(main_text.label_by_markup(df.limit(0)))
        == TokenWeights()
    )
    assert main_text.extract_main_text(df.limit(0)).collect() == []


def test_extracts_full_articles_from_held_out_pages(spark, larger_sample_dir):
    pages_df = jobs.read_table(spark, larger_sample_dir, "pages")
    rows = (
        jobs.extract_articles(spark, larger_sample_dir, 20)
        .join(pages_df, "page_id")
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = row.html.split("<article>")[1].split("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
