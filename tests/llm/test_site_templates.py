from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm.html_blocks import outline
from forgelens.llm.queries import page_main_text
from forgelens.llm.site_templates import extract_main_text
from tests.llm.corpus import collect_by_id, prose
from tests.support import collect_multiset, frame

PAGE_SCHEMA = (
    "page_id long, url string, html string, text string, row string, site string"
)
LINK_LIST_HTML = "<ul>" + "<li><a href=/>link</a>" * 4 + "</ul>"


def extract_unmarked_text(html: str) -> str:
    page = outline(html)
    return " ".join(
        text for n, text in enumerate(page["blocks"]) if n not in page["marked"]
    )


@pytest.mark.parametrize(
    "html,text",
    [
        (
            "<title>t</title><script>x='</p>'</script><p>a<b>b</b>\n c<br>d<p>&lt;&eacute;&#33;",
            "ab c d <é!",
        ),
        ("<nav>n</nav><div class='top-ad'>x</div><div>a</div><footer>f</footer>", "a"),
        (
            "<header>site</header><article><header><h1>h</h1></header><p>a</article>rest",
            "h a",
        ),
        (
            "<article><h1>h</h1>a<aside>x</aside><article>reply</article>b</article>",
            "h a b",
        ),
        (
            "<main><p>a</p><section id=userComments><article>reply</article></section></main>",
            "a",
        ),
        (
            "<h1>h</h1><div>by</div><article><p>the long body</article>",
            "h the long body",
        ),
        (
            "<form><div class=has-sidebar><h1>h</h1><p>body</div></form><form>Search</form>",
            "h body",
        ),
        (
            "<p>a<span hidden>x</span><p class=ad>x</p><div style='display: none'>x</div>",
            "a",
        ),
        (f"{LINK_LIST_HTML}<p>a <a href=/>link</a>", "a link"),
        (f"<article><h1>h</h1>{LINK_LIST_HTML}</article>", "h link link link link"),
        (
            "<b><p>a</b>b</p></div><table><tr><td>c<td>d<tr><td>e</table><!-- x",
            "ab c d e",
        ),
        ("<div>" * 20000 + "deep", "deep"),
    ],
    ids=range(12),
)
def test_excludes_boilerplate_markup(html, text):
    assert extract_unmarked_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        '<div class="content no-sidebar"><article><h2>a</h2><p>b c</article></div>',
        '<h1>a</h1><main><article class="post tag-cookies"><p>b c</article></main>',
        '<div class="sidebar-left"><article class="post cookies"><h2>a</h2><p>b c</article></div>',
        '<article class="sponsored"><h1>a</h1><p>b c</article>',
        '<article><h1>a</h1><section id="social-impact"><h2 id="related-work">b</h2>c</section>',
        '<article><h1>a</h1><section id="cookies"><h2 id="comments">b</h2>c</section><div id=comments>x',
        '<article><p>a <a class="share-price">b</a> <span class="share">c</span></article>',
        '<article><pre><code>a <span class="hljs-comment">b</span><div class="comment">c</div></code>',
        *(
            "<div class=has-sidebar><article><h1>a</h1><p>b c</article></div>"
            + f"<div class=comment>{prose(0, 40)}</div>" * num_comments
            for num_comments in (1, 9, 900)
        ),
    ],
    ids=range(11),
)
def test_preserves_article_despite_misleading_attributes_or_surrounding_text(html):
    assert extract_unmarked_text(html) == "a b c"


TOKENS = "<p> </p> <div> </div> <a> </a> <b> </b> <li> <nav> <svg> </svg> <article> <h1> <![ <! x &"


@given(st.lists(st.sampled_from(TOKENS.split())).map("".join))
def test_malformed_html_yields_valid_subtree_ranges(html):
    page = outline(html)
    assert all(
        0 <= start < end <= len(page["blocks"]) for _, start, end, _ in page["subtrees"]
    )


def make_unmarked_page(body: str, page_id: int) -> str:
    """Build a page without semantic markup, so boilerplate is detectable only by frequency."""
    return (
        f"<div class=a>Welcome to our site</div><div class=b>Offer {page_id % 2}</div>"
        f"<div class=c>{body}<p>Tell your friends.</p></div><p>All rights reserved</p>"
    )


def test_removes_host_boilerplate_but_keeps_quotes_and_duplicate_articles(any_spark):
    articles = [
        [prose(n, 30)] + ["A much quoted sentence."] * (n % 3 == 0) for n in range(12)
    ]
    articles += [articles[1]] * 20
    bodies = ["".join(f"<p>{line}</p>" for line in lines) for lines in articles]
    rows = [
        (n, f"https://Site.example:8{n}/{n}", make_unmarked_page(b, n))
        for n, b in enumerate(bodies)
    ]
    rows.append(
        (
            99,
            "https://other.example/",
            "<div class=a>Welcome to our site</div><p>its only page, in full",
        )
    )
    texts = collect_by_id(
        extract_main_text(frame(any_spark, PAGE_SCHEMA, rows)), "text", "page_id"
    )
    other_host_texts = {99: "Welcome to our site its only page, in full"}
    assert texts == dict(enumerate(map(" ".join, articles))) | other_host_texts


def test_template_detection_is_independent_of_host_size(spark):
    rows, expected = [], {}
    for size in (100, 3000):
        for n in range(size):
            notice = "<p>We use cookies.</p>" * (n < 70)
            promo = "<div>Our offer</div>" * (n < 3)
            inner = "<p>Sign up!</p>" * (n < 0.7 * size) + "<p>A quote.</p>" * (
                n < 0.5 * size
            )
            tag = "article" if n % 2 else "div"
            html = f"{promo}{notice}<{tag}><p>{size} {prose(n, 20)}</p>{inner}</{tag}>"
            rows.append(
                (
                    len(rows),
                    f"//host{size}/",
                    html + "<div>Seen twice</div>" * (n in (0, 2)),
                )
            )
            suffix = " A quote." * (n < 0.5 * size) + " Seen twice" * (n in (0, 2))
            expected[rows[-1][0]] = f"{size} {prose(n, 20)}{suffix}"
    assert (
        collect_by_id(
            extract_main_text(frame(spark, PAGE_SCHEMA, rows)), "text", "page_id"
        )
        == expected
    )


def extract_visible_text(html: str) -> str:
    return " ".join(unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", html))).split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    texts = [
        extract_visible_text(
            re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        for page in pages
    ]
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, texts)
    ]
    assert collect_multiset(
        page_main_text(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == collect_multiset(expected)


def test_matches_frequency_baseline_without_semantic_markup(spark, large_sample_dir):
    pages = pq.read_table(f"{large_sample_dir}/pages.parquet").to_pylist()
    layout_pattern = r'<nav>(.*)</nav>.*<div class="ad">(.*)</div><article>(.*)</article><footer>(.*)</footer>'
    parts = [
        [
            extract_visible_text(block)
            for block in re.search(layout_pattern, page["html"], re.S).groups()
        ]
        for page in pages
    ]
    hosts = [page["url"].split("/")[2].lower() for page in pages]
    counts = Counter(
        (host, block) for host, (a, b, _, c) in zip(hosts, parts) for block in {a, b, c}
    )
    rows, expected = [], {}
    for page_id, (host, (menu, advert, article, footer)) in enumerate(
        zip(hosts, parts)
    ):
        body = [prose(page_id, 60), article]
        html = f"<div>{menu}</div><div>{advert}</div><div><div>{body[0]}</div><div>{body[1]}</div></div>"
        rows.append((page_id, f"//{host}/", f"{html}<div>{footer}</div>"))
        content_blocks = [
            text
            for text in (menu, advert, *body, footer)
            if text in body or counts[host, text] < 3
        ]
        expected[page_id] = extract_visible_text(" ".join(content_blocks))
    result_df = extract_main_text(frame(spark, PAGE_SCHEMA, rows))
    assert collect_by_id(result_df, "text", "page_id") == expected
    assert (
        result_df.filter("marked_blocks > 0").isEmpty()
        and result_df.filter("template_blocks > 0").count() > 500
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", f"<p>{long_text}"),
        *[(3, "//h/", "<p>a")] * 4,
    ]
    result_df = extract_main_text(frame(spark, PAGE_SCHEMA, rows))
    assert collect_multiset(result_df, "page_id", "text") == collect_multiset(
        [(1, ""), (2, ""), (None, long_text), *[(3, "a")] * 4]
    )
    assert not extract_main_text(frame(spark, PAGE_SCHEMA, [])).count()
