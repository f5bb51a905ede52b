"""All pages, articles and reader comments in this file are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.llm.corpus import make_df, prose, collect_multiset, with_conflicting_columns
from tripgauge.llm.extraction import extract_articles
from tripgauge.llm.markup import parse_page
from tripgauge.llm.page_templates import (
    SLOT,
    Token,
    extract_article_blocks,
    build_class_tree,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def article(seed: int) -> list[str]:
    return [prose(seed, 4), *(prose(100 * seed + n, 30) for n in range(2 + seed % 3))]


def body(blocks: list[str]) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic tags or classes, and more boilerplate than article text."""
    comment = f"<div class=c><h4>{prose(seed, 1)}</h4>{prose(seed + 3, 6)}</div>"
    return (
        f"<div><h1>The Site</h1><a href=/>{prose(seed, 9)}</a></div><div><p>{prose(-1, 300)}<p>Ok"
        f"</div><div>{body(article(seed))}<div class=x>Tell your friends</div></div>"
        f"<div>{comment * (seed % 3)}</div><div>{prose(seed + 7, 8)}</div>"
    )


def make_pages_df(spark, htmls: list[str]):
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    return make_df(spark, rows, PAGE_SCHEMA)


def collect_article_blocks(pages_df, templates=None) -> list[list[str]]:
    return [
        row.blocks for row in sorted(extract_articles(pages_df, templates).collect())
    ]


def test_page_with_unique_layout_falls_back_to_host_template(spark):
    htmls = [make_non_semantic_page(seed) for seed in range(1, 25)]
    htmls[0] += "<section>Only here</section>"
    assert collect_article_blocks(make_pages_df(spark, htmls)) == [
        article(seed) for seed in range(1, 25)
    ]


def test_template_detects_unmarked_boilerplate_inside_article(spark):
    def make_page(seed: int) -> str:
        return (
            f"<article>{body(article(seed))}<blockquote>{prose(seed, 5)}</blockquote>"
            f"<ul><li><a href=/>{prose(seed, 3)}</a></ul>"
            f"<div class=k><h3>Your views</h3><p>{prose(seed + 1, 9)}</div></article>"
        )

    actual = collect_article_blocks(
        make_pages_df(spark, list(map(make_page, range(1, 9))))
    )
    assert actual == [[*article(seed), prose(seed, 5)] for seed in range(1, 9)]


def test_class_with_inconsistent_token_order_is_dropped_with_its_descendants():
    def make_token(
        token_id: int, parent: int | None, min_position: int, max_position: int
    ) -> Token:
        return Token(
            token_id,
            parent,
            SLOT,
            9,
            90,
            min_position,
            (min_position + max_position) / 2,
            max_position,
        )

    unordered_class = [make_token(2, 1, 1, 4), make_token(3, 1, 1, 4)]
    classes = [
        [make_token(1, None, 0, 0)],
        unordered_class,
        [make_token(4, 2, 2, 5)],
        [make_token(5, 1, 7, 9)],
    ]
    assert [(node.parent, node.tokens) for node in build_class_tree(classes)] == [
        (None, [1]),
        (0, [5]),
    ]


@pytest.mark.parametrize("varying", [None, 0, 2])
def test_duplicate_and_near_duplicate_pages_keep_shared_content(spark, varying):
    copies = [article(1) for _ in range(8)]
    for index, blocks in enumerate(copies if varying is not None else []):
        blocks[varying] += f" {index}"
    htmls = [
        f"<nav>{n}</nav><article>{body(blocks)}</article>"
        for n, blocks in enumerate(copies)
    ]
    assert collect_article_blocks(make_pages_df(spark, htmls)) == copies


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("just  text &amp; a < b", ["just text & a < b"]),
        (
            "<p>a<b>b</b>\n c<br>d<p>&#x1F600;&eacute;&amp;lt;&nbsp;",
            ["ab c d", "😀é&lt;"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->ok',
            ["ok"],
        ),
        ('<P title="a>b">1</i></div><UL><li>2<li>3</UL>4<p', ["1", "2", "3", "4"]),
        (
            "<p>kept<span class=ad>buy <span>it</span> now</span><p hidden>no<!-- open",
            ["kept"],
        ),
        (
            "<header><h1>Site</h1></header><div id=cookie-bar>We use it</div><form><main><article>"
            "<header><h1>Title</h1></header><p>Text<aside>More</aside><form>Mail</form>"
            "<section class=comments><article>A long comment</article></section></article></main>"
            "<div class=sidebar>Links</div></form><footer>End</footer>",
            ["Title", "Text"],
        ),
        (
            "<h1>Title</h1><div><a href=/>Home</a></div><p>Lead</p><div class=text>"
            "<p>The longest part by far<p>and its end</div><div class=z>Other</div>",
            ["Title", "Lead", "The longest part by far", "and its end"],
        ),
        (
            "<div>A long first paragraph</div><div>Short</div>",
            ["A long first paragraph", "Short"],
        ),
        ("<nav>Only a menu</nav>", []),
        (
            "<table><tr><td><a href=/>A</a> | <a href=/>B</a><td>The text<td>End",
            ["The text"],
        ),
        ("<ul><li><a href=/>Home</a></ul><p>One<p><a href=/>Two</a>", ["One", "Two"]),
        (
            "<div class=sidebar-left><div class=post-header><h1>Title</h1></div><p>The text"
            "<h2 id=related-work>Related work</h2><div class=widget>More</div></div>",
            ["Title", "The text", "Related work"],
        ),
    ],
)
def test_page_without_template_falls_back_to_markup_heuristics(html, blocks):
    assert extract_article_blocks(parse_page(html), []) == blocks


@pytest.mark.parametrize(
    "opening",
    [
        "<!-->",
        "<!--->",
        "<!-- a remark --!>",
        "<script>run('</scripts>')</script type=module>",
        "<h2 class=promo>An offer</h3>",
        "<h2 class=promo>An offer<h3 class=promo>Another</h3>",
        "<p><span class=ad>Buy <span>it",
    ],
)
def test_improperly_closed_markup_does_not_drop_article_text(opening):
    page = parse_page(
        f"<article><h1>Title</h1>{opening}<p>One<!-- a remark --><p>Two</article>"
    )
    assert extract_article_blocks(page, []) == ["Title", "One", "Two"]


@pytest.mark.parametrize(
    "furniture",
    [
        "<div class=topnav>Start here</div>",
        "<div id=cookiebar>We use them</div>",
        "<ol class=commentlist><li>Well said</ol>",
        "<div role=dialog>Sign up</div>",
        "<video src=clip>Your browser cannot play this</video>",
    ],
)
def test_boilerplate_inside_article_is_dropped(furniture):
    page = parse_page(
        f"<article><h1>Title</h1><p>One{furniture}<p class=commentary>Two</article>"
    )
    assert extract_article_blocks(page, []) == ["Title", "One", "Two"]


def test_code_comments_and_table_headers_are_not_boilerplate():
    page = parse_page(
        "<h1>Title</h1><pre>x = 1 <span class=comment># one</span></pre>"
        "<table><thead><tr class=header><th>Year</thead><tr><td>2020</table>"
    )
    assert extract_article_blocks(page, []) == ["Title", "x = 1 # one", "Year", "2020"]


def test_uppercase_link_tags_are_detected_as_navigation():
    page = parse_page(
        "<TABLE><TR><TD><A HREF=/>The front page of the site</A><TD>The text"
    )
    assert extract_article_blocks(page, []) == ["The text"]


def test_each_edge_case_row_produces_one_result(spark):
    long_article = [prose(seed, 100) for seed in range(2_000)]
    rows = [
        (1, "https://site.example/1", None, []),
        (2, "https://site.example/2", "", []),
        *[(3, "HTTP://me@Site.example:80/3", "<p>twice", ["twice"])] * 2,
        (None, None, "<p>no address", ["no address"]),
        (4, "not a url", "<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (5, "https://site.example/5", body(long_article), long_article),
    ]
    result_df = extract_articles(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    )
    assert collect_multiset(result_df) == Counter(
        (page_id, url, tuple(blocks)) for page_id, url, _, blocks in rows
    )
