"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tripmart.llm.main_text import extract_main_text, main_text
from tripmart.llm.queries import page_main_text

FIRST = "The night bus left the terminal an hour late and made up the time on the coast road."
SECOND_PARAGRAPH = "By dawn most of the passengers were asleep, and the rest were asking about breakfast."
ARTICLE_HTML = f"<h1>Night bus</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Night bus\n{FIRST}\nYes.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
HTML_FRAGMENTS = "< > </ <! <![ <? <!-- p a li td div br href= & &# ; x ' ]".split()
POST = (
    f"<div><div><a href=/reader>A reader</a> today</div><p>{SECOND_PARAGRAPH}</p></div>"
)
COMMENTS_HTML = (
    "<p>I took that very bus last year and have a great deal to say about it.</p>" * 12
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><b>More</b>{NAV_LINKS_HTML}</div></div><div>2024",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside><footer>x",
        f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
        f'<article>{ARTICLE_HTML}<section class="comments"><article>{COMMENTS_HTML}</article></section>',
        f'<div class="cookie-notice">{COMMENTS_HTML}</div><article>{ARTICLE_HTML}<div class=ad>Buy</div>{NAV_LINKS_HTML}',
        f"<article>{ARTICLE_HTML}<form><label>Mail<input></form><p hidden>x<script>'</p>'</script>",
        f'<form><div>{NAV_LINKS_HTML}</div><div class="with-sidebar"><div>{ARTICLE_HTML}</div></div></form>',
        f"<article><header><h1>Night bus</h1></header><div><p>{FIRST}<p>Yes.<p>{SECOND_PARAGRAPH}</div>",
        f"<div>{NAV_LINKS_HTML}</div><div>Night bus<br>{FIRST}<br><br>Yes.<br>{SECOND_PARAGRAPH}</div>",
        f"<div><h1>Night bus</h1><ul><li>{FIRST}<li>Yes.<li>{SECOND_PARAGRAPH}</ul></div>{NAV_LINKS_HTML}",
        f"<div>{ARTICLE_HTML}<div><h3>Replies</h3>{POST * 9}</div></div>",
        f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div><div><p>A company of the group.</p><p>Call us.</p></div>",
        f"{NAV_LINKS_HTML}<div><h1>Night bus</h1><div><p>{FIRST}<p>Yes.<p>{SECOND_PARAGRAPH}</div></div>",
        f"<title>Site</title><style>p {{}}</style><!-- <p>old</p> -->{ARTICLE_HTML}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_keeps_second_subtree_above_density_threshold():
    second_section = f"<div><p>{SECOND_PARAGRAPH}</p><p>{FIRST}</p></div>"
    page = f"<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div>{second_section}"
    assert main_text(page) == f"{ARTICLE_TEXT}\n{SECOND_PARAGRAPH}\n{FIRST}"


@pytest.mark.parametrize("paragraphs", [3, 1])
@pytest.mark.parametrize(
    "footer", ["", f"<div><p>© 2024 {'Night Bus Press, ' * 5}<p>Call us."]
)
def test_keeps_short_section_next_to_long_section(paragraphs, footer):
    long_section = f"<p>{FIRST}</p>" * 10
    short_section = f"<p>{SECOND_PARAGRAPH}</p>" * paragraphs
    page = f"{NAV_LINKS_HTML}<h1>Night bus</h1><section>{long_section}</section><section>{short_section}</section>{footer}"
    assert main_text(page).split("\n") == [
        "Night bus",
        *[FIRST] * 10,
        *[SECOND_PARAGRAPH] * paragraphs,
    ]


def test_table_with_links_is_not_classified_as_comments():
    row = f"<tr><td><a href=/line>Line 7</a><td>{FIRST}"
    assert (
        main_text(f"<div>{ARTICLE_HTML}<table>{row * 3}</table></div>").count(
            f"Line 7\n{FIRST}"
        )
        == 3
    )


def test_article_with_byline_and_no_headline_is_not_classified_as_comments():
    article = f"<div><div><a href=/me>Me</a></div><p>{FIRST}<p>{SECOND_PARAGRAPH}</div>"
    page = f"<div>{article}<div><div><a href=/>Home</a></div><p>Ours.</div></div>"
    assert main_text(page) == f"Me\n{FIRST}\n{SECOND_PARAGRAPH}"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = (
        "<p> a &amp;amp;\n\t<b>b</b>c&nbsp;<a href=x>&#233;</a> </p><p></p><p>&lt;p&gt;"
    )
    assert main_text(page) == "a &amp; bc é\n<p>"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert main_text(f"<article>{ARTICLE_HTML * 10_000}") == "\n".join(
        [ARTICLE_TEXT] * 10_000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(
        main_text("".join(fragments)) + main_text(" ".join(fragments)), str
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, ARTICLE_HTML),
        (1, ARTICLE_HTML),
        (None, None),
        (2, ""),
        (3, "<nav>only a menu</nav>"),
    ]
    pages_df = corpora.create_documents_df(spark, rows).toDF("page_id", "html")
    records = corpora.collect_records(
        extract_main_text(corpora.with_conflicting_columns(pages_df, "text"))
    )
    assert sorted(row["text"] for row in records) == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert corpora.preserves_conflicting_columns(records)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, large_data):
    rows_by_id = corpora.collect_by_id(page_main_text(spark, large_data), "page_id")
    for page in corpora.read_input_table(large_data, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected = [page["page_id"], page["url"], text, len(text)]
        assert list(rows_by_id[page["page_id"]].values()) == expected
