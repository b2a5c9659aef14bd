"""Tests for template inference and text extraction on synthetic sites with known article text."""

import html
import re
from collections import Counter

import pytest

from spanledger.llm import queries
from spanledger.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    find_class_nesting,
)
from spanledger.llm.html_slots import extract_article_text
from spanledger.llm.html_tokens import Page
from tests.llm.rows import collect_multiset, prose, table, with_conflicting_columns

COOKIE_NOTICE = "Our site stores small files on your device, and by staying here you agree to all of our many terms."

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        <p>{advert}</p></header>{body}<aside>{advert}</aside><footer>{advert}</footer></article>
        <section id="comments">{comments}</section></main><form><p>{advert}</p><button>Send</button></form>""",
    "named": """<div class="page has-sidebar"><div class="topMenu">{links}</div><div class="cookie-bar">{notice}</div>
        <div class="post"><h1>{title}</h1>{body}<div class="ad-slot">{advert}</div></div></div>""",
    "opaque": """<div class="k1">{links}</div><div class="k2"><p>{notice}</p></div><div class="k3">{advert}</div>
        <div class="k4"><h1>{title}</h1><div class="k5">{body}<p>{notice}</p>{links}
        <div class="k6"><h4>Read on</h4><p>{advert}</p></div></div></div><div class="k7">{comments}</div>""",
    "nameless": "<div>{links}</div><div>{notice}</div><div><h1>{title}</h1>{body}</div><div>{notice} {notice}</div>",
    "boxed": "<div class=a>{advert} {advert}</div><div class=b><h1>{title}</h1>{boxes}</div><div>{comments}</div>",
    "inserted": "<article><h1>{title}</h1>{body}<div class=x>{advert}</div><div class=y>{comments}</div></article>",
    "table": """<table><tr><td class=l>{links}<td class=m><h1>{title}</h1>{body}<td class=r>{advert}
        <tr><td>{notice}</table>""",
}


def make_site(layout: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, article text) tuples. The first article is shorter than its advert and its comments."""
    pages = []
    for page_index in range(num_pages):
        title = prose((page_index, "title"), 4)
        paragraphs = [
            prose((page_index, i), 60 if page_index else 3)
            for i in range(1 + page_index % 5)
        ]
        comments = (
            f"<div><p>{prose((page_index, -n), 25)}</p><p>Reply</p></div>"
            for n in range(1, 4 - page_index % 4)
        )
        page_html = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            links=f"<ul>{''.join(f'<li><a href=/{n}>{prose((page_index, n), 5)}</a>' for n in range(2 + page_index % 3))}</ul>",
            advert=prose((page_index, "advert"), 30),
            comments="".join(comments),
            notice=COOKIE_NOTICE,
        )
        pages.append(
            (
                f"https://{layout}.example/{page_index}",
                page_html,
                "\n\n".join([title, *paragraphs]),
            )
        )
    return pages


def make_pages_df(spark, rows):
    page_rows = ((None, url, page_html) for url, page_html, _ in rows)
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", page_rows)
    )


def assert_extracted(spark, rows):
    assert collect_multiset(
        extract_main_text(make_pages_df(spark, rows)), "url", "text"
    ) == Counter((url, text) for url, _, text in rows)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_extracts_articles_from_all_layouts(request, session):
    assert_extracted(
        request.getfixturevalue(session),
        [row for layout in LAYOUTS for row in make_site(layout, 12)],
    )


@pytest.mark.parametrize("layout", ["semantic", "named", "nameless", "boxed", "table"])
def test_extracts_article_without_template(layout):
    _, page_html, expected_text = make_site(layout, 4)[-1]
    assert extract_article_text(Page(page_html), {}) == expected_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x4E2D; &lt;p&gt; &#; AT&T",
            "a &amp; b é中 <p> &#; AT&T",
        ),
        ("<P> in<B>line</B>\n\t and<br>broken </P>tail", "inline and broken\n\ntail"),
        (
            '<title>t</title><script>x = "</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<article><p>a<p hidden>b<p style='display: none'>c<ul><li>d<li>e</ul></div></article>",
            "a\n\nd\n\ne",
        ),
        (
            "<div><section><p>a<p>b</section><section><p>c</section></div>",
            "a\n\nb\n\nc",
        ),
        (
            "<article><p>text<p><a href=x>only a link</a></article>",
            "text\n\nonly a link",
        ),
        ("<p>kept<script>never closed<p>", "kept"),
        ("<p>kept<svg>" + "<a " * 50_000, "kept"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("&#" + "1" * 5_000 + ";", "�"),
        ("<nav>only a menu</nav>", ""),
        (
            "<nav>a very long menu</nav><article class=has-comments><div class=post-header><h1>a</div><p>b",
            "a\n\nb",
        ),
    ],
    ids=range(12),
)
def test_parses_html_like_a_browser(page, text):
    assert extract_article_text(Page(page), {}) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='layout with-sidebar'>{}</div>",
        "<div class=noAds>{}</div>",
        "<article class='post tag-social category-cookies'>{}</article>",
        "<div class=content-sidebar-wrap><main>{}</main></div>",
        "<form id=whole-page><article>{}</article></form>",
    ],
)
def test_extracts_article_without_h1_from_boilerplate_like_wrapper(wrapper):
    boilerplate = f"<div class=sidebar>{COOKIE_NOTICE}</div><section id=comments><article><p>{COOKIE_NOTICE}</article></section>"
    assert (
        extract_article_text(
            Page(wrapper.format("<h2>a</h2><p>b</p>") + boilerplate), {}
        )
        == "a\n\nb"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a <span hidden>x <span>y</span> z</span>b", "a b"),
        (
            "<p>a <i style='display:none'>x</i><a class='sponsored-link' href=y>Buy</a> b",
            "a b",
        ),
        ("<p>a <span class=ad>never closed<p>b", "a\n\nb"),
        ("<p>a <img class=ad src=x> b <input hidden> c <span hidden/> d", "a b c d"),
        (
            "<pre>a <span class=comment># b</span> <a href='/ads/hidden'>c</a></pre>",
            "a # b c",
        ),
    ],
)
def test_removes_inline_hidden_text_and_ads(page, text):
    assert extract_article_text(Page(page), {}) == text


def test_only_ordered_and_nested_classes_are_valid():
    outer = [1, 2, 3]
    inner = [4, 5]
    innermost = [6]
    overlapping = [7, 8]
    unordered = [9, 10]
    roles = [1, 4, 6, 5, 4, 6, 6, 5, 7, 2, 8, 9, 10, 10, 9, 3]
    nesting = find_class_nesting(
        roles, [unordered, overlapping, innermost, inner, outer]
    )
    assert [(class_id, parent_id) for class_id, parent_id, _ in nesting] == [
        (1, None),
        (4, 1),
        (6, 4),
    ]


def test_template_nests_repeating_classes_under_root(spark):
    classes = infer_templates(
        make_pages_df(spark, make_site("opaque", 12) + make_site("table", 3))
    ).collect()
    (root,) = [row for row in classes if row.parent_id is None]
    assert (root.host, root.support) == ("opaque.example", 12)
    (comment,) = [row for row in classes if row.support == 9 and len(row.tokens) == 3]
    assert comment.parent_id == root.class_id and {
        token.times for token in comment.tokens
    } == {0}


def test_repeated_articles_and_paragraphs_are_not_treated_as_boilerplate(spark):
    def make_page(host: str, page_index: int, *paragraphs: str) -> tuple:
        page_html = f"<div class=a>{prose(page_index, 5)}</div><div class=b><p>{'<p>'.join(paragraphs)}</div>"
        return f"http://{host}/{page_index}", page_html, "\n\n".join(paragraphs)

    mirror_pages = [
        make_page("mirror", page_index, prose("a"), prose("b"))
        for page_index in range(6)
    ]
    blog_pages = [
        make_page(
            "blog", n, prose(("own", n)), prose("shared" if n % 3 else ("more", n))
        )
        for n in range(12)
    ]
    assert_extracted(spark, mirror_pages + blog_pages)


def test_handles_edge_case_rows(spark):
    long_article = [prose(i, 20) for i in range(8_000)]
    rows = [
        *make_site("semantic", 5) * 2,
        (None, "<p>no address", "no address"),
        (None, None, ""),
    ]
    rows += [("https://semantic.example/", page_html, "") for page_html in (None, "")]
    rows.append(
        (
            "https://semantic.example/long",
            "<p>" + "<p>".join(long_article),
            "\n\n".join(long_article),
        )
    )
    assert_extracted(spark, rows)
    assert_extracted(spark, [])


def test_query_returns_article_element_text_for_sample_pages(spark, sample_dir):
    def get_expected_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    page_rows = queries.read_table(spark, sample_dir, "pages").collect()
    expected = Counter(
        (row.page_id, row.url, text := get_expected_text(row.html), len(text))
        for row in page_rows
    )
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == expected
