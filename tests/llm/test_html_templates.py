from __future__ import annotations

import html
import re

import pytest

from cohortwatch.llm.html_templates import (
    class_layouts,
    deduce_templates,
    extract_main_text,
    main_text,
)
from cohortwatch.llm.queries import page_main_text
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, generate_text, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_article(markup):
    """Return the text of a test page's single ``<article>``, falling back to the whole page."""
    match = re.search("<article>(.*)</article>", markup or "", re.DOTALL)
    inner_html = re.sub("</?b>", "", match[1] if match else markup or "")
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def unmarked_page(number):
    """Return a page with no semantic markup for its main content, and the expected article text."""
    paragraphs = [
        generate_text(10 * number + n, 3 if number == 0 else 60)
        for n in range(1 + number % 3)
    ]
    markup = f"""<html><body>
        <div>The Daily Example</div><div>{generate_text(number + 500, 25)}</div>
        <div><h2>Story {number}</h2>{"".join(f"<p>{text}" for text in paragraphs)}
          <p>Tell your friends about this story.</p></div>
        <div>{generate_text(0, 300)}</div></body></html>"""
    return markup, " ".join([f"Story {number}", *paragraphs])


def test_extracts_article_text_from_every_page(spark, corpus):
    pages = read_rows(corpus, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_rows_equal(page_main_text(spark, corpus), expected)


@pytest.mark.usefixtures("any_plan")
def test_template_extraction_succeeds_where_single_page_extraction_fails(spark):
    markups, articles = zip(*map(unmarked_page, range(12)), strict=True)
    assert all(main_text(markup, (), {}) not in articles for markup in markups)
    rows = [(n, f"http://example.org/{n}", markup) for n, markup in enumerate(markups)]
    actual = extract_main_text(local_table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(actual, enumerate(articles))


@pytest.mark.parametrize(
    "usual",
    ["<article><p>{}</p></article>", "<div>Shop</div><div><p>{}</div><div>Legal</div>"],
)
def test_rare_layout_on_large_host_gets_separate_template(spark, usual):
    pages = [unmarked_page(n) for n in range(12)]
    pages += [
        (usual.format(generate_text(n, 20)), generate_text(n, 20))
        for n in range(1000, 1400)
    ]
    markups, articles = zip(*pages, strict=True)
    rows = [(n, f"http://example.org/{n}", markup) for n, markup in enumerate(markups)]
    actual = extract_main_text(local_table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(actual, enumerate(articles))


def test_templates_apply_to_unseen_pages(spark):
    markups, articles = zip(*map(unmarked_page, range(14)), strict=True)
    rows = [(n, f"http://example.org/{n}", markup) for n, markup in enumerate(markups)]
    templates = deduce_templates(local_table(spark, rows[2:], PAGES_SCHEMA))
    actual = extract_main_text(local_table(spark, rows[:2], PAGES_SCHEMA), templates)
    assert_rows_equal(actual.select("page_id", "text"), enumerate(articles[:2]))


def test_shared_paragraphs_and_duplicate_articles_are_not_boilerplate(spark):
    texts = [f"<p>own {n}</p>" + "<p>a common line</p>" * (n % 2) for n in range(10)]
    rows = [
        (n, "http://a.org/", f"<article>{text}</article>")
        for n, text in enumerate(texts)
    ]
    rows += [
        (n, "http://b.org/", "<article><p>one story</p></article>")
        for n in range(10, 15)
    ]
    actual = extract_main_text(local_table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(
        actual, [(page_id, extract_article(markup)) for page_id, _, markup in rows]
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &lt;b&gt; &#233;&#x21; &amp;amp; 1 < 2", "a <b> é! &amp; 1 < 2"),
        ("<p title='x>y'>un<i>broken</i>\n\t words</p><P>next", "unbroken words next"),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p>z<script>w",
            "z",
        ),
        (
            "<header>h</header><main><p>a</p><aside>b</aside><form>c</form></main><p>d",
            "a",
        ),
        (
            "<article><p>a</p><div class='ad-slot'>b</div><div id=comments><p>c</div></article>",
            "a",
        ),
        (
            "<div class='post has-sidebar'><ul><li>a<li><a href=x>menu</a></ul><p>b</div>",
            "a b",
        ),
        ("<form><nav>menu</nav><article><p>wrapped</p></article></form>", "wrapped"),
        ("<nav>menu</nav><div class='cookieNotice'>Accept?</div>", ""),
        (
            "<article><table><tr><td>a long cell<td>b</table><p hidden>c</article>",
            "a long cell b",
        ),
    ],
)
def test_extracts_main_text_without_template(markup, text):
    assert main_text(markup, (), {}) == text


@pytest.mark.parametrize(
    ("keys", "valid"),
    [([1, 3, 4, 3, 4, 2], [0, 1]), ([1, 3, 2, 4], [0]), ([1, 3, 4, 4, 3, 2], [0])],
)
def test_classes_must_be_ordered_and_nested(keys, valid):
    layouts = class_layouts(keys, [[1, 2], [3, 4]])
    assert [
        class_id for class_id, layout in layouts.items() if layout is not None
    ] == valid
