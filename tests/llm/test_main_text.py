"""Test main text extraction on synthetic HTML pages with various layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import queries
from outskirts.llm.html_blocks import parse_blocks
from outskirts.llm.main_text import (
    extract_main_text,
    extract_page_text,
    build_tag_paths,
)
from outskirts.llm.page_layout import PageLayout
from tests.llm.corpus import LONG_TEXT, generate_text, read_parquet_rows
from tests.support import collect_by_key, make_df, get_physical_plan, collect_multiset

FIRST, SECOND, THIRD, CHATTER = (generate_text(seed, 70) for seed in range(4))
BODY_HTML = f"<p>{FIRST}</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}<table><tr><td>x<td>y</table><p>{THIRD}</p>"
ARTICLE_BLOCKS = ["Title", FIRST, "More", "one", "two", SECOND, "x", "y", THIRD]
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 6)}</a></li>' for n in range(9)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{CHATTER}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Title</h1></header><div>{BODY_HTML}</div><footer>Filed today.</footer></article>
        <section id="comments"><article><p>{CHATTER * 5}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><label>Name, please.</label></form><footer>{CHATTER}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{CHATTER}</div>
        <div class="post tag-ads"><h1>Title</h1>{BODY_HTML}<div class="ad-slot">{CHATTER}</div></div>
        <div id="sidebar"><p>{CHATTER}</p></div><div class="comment"><p>{CHATTER * 5}</p></div>""",
    "ratios alone": f"""<div class="a"><ul>{LINKS_HTML}</ul></div><div class="b"><p>Buy now, and save.</p></div>
        <h1>Title</h1><div class="c">{BODY_HTML}<ol>{LINKS_HTML}</ol></div>
        <div class="d"><h3>About</h3><p>We write things.</p></div><div class="e">(c) 2020, somebody.</div>""",
    "nameless containers": f"""<div><p>We use cookies, and so on.</p></div><div><ul>{LINKS_HTML}</ul></div>
        <div><h1>Title</h1>{BODY_HTML}</div><div><h3>About</h3><p>{CHATTER}</p></div>
        <div><h3>Replies</h3>{f"<div><p>Somebody, at noon:</p><p>{CHATTER}</p></div>" * 8}</div>""",
    "meaningless names": f"""<div class="c1"><h1>Title</h1>{BODY_HTML}</div>
        <div class="c2">{f'<div class="c3"><p>{CHATTER}</p></div>' * 8}</div><div class="c4"><p>{CHATTER}</p></div>""",
    "a wrapper for each block": "<div><h1>Title</h1>"
    + "".join(f'<div class="w"><p>{text}</p></div>' for text in ARTICLE_BLOCKS[1:])
    + "</div><div>(c) 2020, somebody.</div>",
    "table cells": f"<table><tr><td><ul>{LINKS_HTML}</ul><p>Hello, you.<td><h1>Title</h1>{BODY_HTML}<tr><td>(c) 2020.</table>",
    "inside a form": f"""<form><div class="x"><ul>{LINKS_HTML}</ul></div><div class="y"><h1>Title</h1>{BODY_HTML}</div></form>""",
    "inside a sidebar layout": f"""<div class="sidebar-left"><main><h1>Title</h1>{BODY_HTML}</main></div>""",
    "an article in a sidebar layout": f"""<div class="content-sidebar-wrap"><article><h1>Title</h1>{BODY_HTML}</article>
        <div class="sidebar"><h1>About</h1><p>{CHATTER}</p></div></div>""",
    "two sidebar layouts": f"""<div class="sidebar-right"><div class="content-sidebar"><div><h1>Title</h1>{BODY_HTML}</div>
        <div class="sidebar"><p>{CHATTER}</p></div></div></div><div>(c) 2020, somebody.</div>""",
    "named after its comments": f"""<article class="post comments-open"><h1>Title</h1>{BODY_HTML}</article>
        <div class="comments"><p>{CHATTER * 9}</p></div>""",
    "comments with a headline": f"""<div><h1>Title</h1>{BODY_HTML}</div>
        <section id="comments"><h1>Comments</h1><article><p>{CHATTER * 9}</p></article></section>""",
    "comments as inner articles": f"""<article><h1>Title</h1>{BODY_HTML}
        <section>{f"<article><p>{CHATTER}</p></article>" * 3}</section></article>""",
    "an article around the article": f"<article><article><h1>Title</h1>{BODY_HTML}</article></article>",
    "a named header of its own": f"""<div class="site-header"><h1>Site</h1></div>
        <div><div class="entry-header"><h1>Title</h1></div><div class="entry-content">{BODY_HTML}</div></div>""",
    "a header tag of its own": f"""<header><h1>Site</h1><ul>{LINKS_HTML}</ul></header>
        <div class="post"><header><h1>Title</h1></header>{BODY_HTML}</div>""",
    "inline adverts": f"""<article><h1>Title</h1>{BODY_HTML}<span class="advert">Buy now.</span><img class="ad">
        <ins class="ad-slot">And save.</ins></article>""",
    "a second-level title": f"""<article class="post comments-open"><h2>Title</h2>{BODY_HTML}</article>""",
    "a second-level title in a sidebar layout": f"""<div class="content-sidebar-wrap"><h2>Title</h2>{BODY_HTML}</div>""",
    "a second-level title in a form": f"<form><ul>{LINKS_HTML}</ul><div><h2>Title</h2>{BODY_HTML}</div></form>",
    "the site's name as a headline": f"""<h1>Site</h1><div class="content-sidebar-wrap"><article><h1>Title</h1>{BODY_HTML}
        </article></div>""",
    "linked headings": f"""<article><h1><a href="/">Title</a></h1>{BODY_HTML.replace("More", '<a href="#a">More</a>')}""",
    "an inline notice": f"""<article><h1>Title</h1>{BODY_HTML}<span class="cookie-notice">We <span>use</span> cookies.
        </span></article>""",
    "a header of its own without names": f"<section><header><h1>Title</h1></header>{BODY_HTML}</section>",
    "the site's header around a menu": f"<div><header><h1>Site</h1><ul>{LINKS_HTML}</ul></header><p>Title</p>{BODY_HTML}</div>",
    "the site's header inside main": f'<main><div class="site-header"><h1>Site</h1></div><div><h2>Title</h2>{BODY_HTML}',
    "comments as nameless articles": f"""<main><article><h1>Title</h1>{BODY_HTML}</article>
        {f"<article><h4>Somebody</h4><p>{CHATTER}</p></article>" * 12}</main>""",
    "custom elements": f"""<site-nav><a href="/">Home</a></site-nav><x-story><h1>Title</h1>{BODY_HTML}</x-story>
        <site-footer>(c) 2020, somebody.</site-footer>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


INLINE_BOILERPLATE = {
    "a bare link": '<div class="q1"><a href="/shop">Buy cheap shoes now</a></div>',
    "a field outside a form": '<div><p>Get our letter.</p><label>Email <input type="email"></label></div>',
    "a labelled advert": '<div aria-label="Advertisement"><p>Buy now, and save.</p></div>',
    "a decoration": '<div aria-hidden="true"><p>Buy now, and save.</p></div>',
    "a dialog": '<div role="dialog"><p>We value your privacy.</p></div>',
    "a comment by microdata": f'<div itemprop="comment"><p>{CHATTER}</p></div>',
    "custom elements": "<amp-ad><div>Buy now.</div></amp-ad><cookie-banner><p>We use cookies.</p></cookie-banner>",
    "a linked card": f'<a href="/other"><div><h3>Another story</h3><p>{generate_text(9, 15)}</p></div></a>',
    "links under a heading": f"<div><h3>Read more</h3><ul>{LINKS_HTML}</ul></div>",
}
TRAILING_BOILERPLATE = {
    "nothing": "",
    "a form under a heading": "<h3>Leave a reply</h3><form><label>Name</label><input></form>",
    "links under a heading": f"<h3>Read more</h3><ul>{LINKS_HTML}</ul>",
    "a named thread": f'<section><h2>Replies</h2><div class="comment"><p>{CHATTER}</p></div></section>',
    "a nameless thread": "<h3>3 replies</h3>"
    + f'<div class="k"><p>Somebody</p><p>{CHATTER}</p></div>' * 3,
    "a thread as a list": "<ol>"
    + f'<li><div>Somebody</div><p>{CHATTER}</p><a href="#r">Reply</a></li>' * 12
    + "</ol>",
}


@pytest.mark.parametrize("insert", INLINE_BOILERPLATE)
@pytest.mark.parametrize("ending", TRAILING_BOILERPLATE)
def test_removes_boilerplate_and_its_headings_inside_article(insert, ending):
    body = BODY_HTML.replace("<h2>", f"{INLINE_BOILERPLATE[insert]}<h2>")
    assert (
        extract_page_text(
            f"<article><h1>Title</h1>{body}{TRAILING_BOILERPLATE[ending]}</article>"
        ).split("\n\n")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    "part, texts",
    [
        ('<p><a href="/study">The full study</a></p>', ["The full study"]),
        (
            '<div><ul><li><input type="checkbox"> eggs<li><input type="checkbox"> milk</ul></div>',
            ["eggs", "milk"],
        ),
        ("<div><button>Copy</button><pre>x = 1</pre></div>", ["x = 1"]),
        (
            f"<section><h2>Try it</h2><p>{CHATTER}</p><input></section>",
            ["Try it", CHATTER],
        ),
        (
            '<figure aria-label="Ad spending by year"><figcaption>It grew.</figcaption></figure>',
            ["It grew."],
        ),
        (
            "<ol>" + "<li><p>Stir.</p><p>Wait.</p></li>" * 3 + "</ol>",
            ["Stir.", "Wait."] * 3,
        ),
        (
            '<h2>Part</h2><div class="ad">Buy now.</div><h3>Detail</h3><p>Brief.</p>',
            ["Part", "Detail", "Brief."],
        ),
        ("<h2>To be continued</h2>", ["To be continued"]),
        ("<div><h2>To be continued</h2></div>", ["To be continued"]),
    ],
    ids=range(9),
)
def test_keeps_article_content_that_resembles_boilerplate(part, texts):
    page = f"<article><h1>Title</h1>{BODY_HTML}{part}</article><footer>Bye.</footer>"
    assert extract_page_text(page).split("\n\n") == ARTICLE_BLOCKS + texts


def test_keeps_article_after_unclosed_link():
    assert (
        extract_page_text(
            f'<article><a href="/"><h1>Title</h1>{BODY_HTML}</article>'
        ).split("\n\n")
        == ARTICLE_BLOCKS
    )


WRAPPER_TAGS = ["<div>", "<form>", "<main>", "<section>"]
WRAPPER_TAGS += [
    f'<div class="{name}">'
    for name in "sidebar-left comments-open page-ad has-nav share x1 cookie".split()
]
HEADER_HTML = "<header><h1>Site</h1></header>"
BOILERPLATE = [
    f"<nav><ul>{LINKS_HTML}</ul></nav>",
    f'<div class="x2"><ul>{LINKS_HTML}</ul></div>',
    f'<div class="sidebar"><h3>About</h3><p>{CHATTER}</p></div>',
    '<div class="x3">(c) 2020, somebody.</div>',
    f"<footer>{CHATTER}</footer>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(WRAPPER_TAGS), min_size=1, max_size=2),
    st.integers(1, 6),
    st.lists(st.sampled_from(BOILERPLATE), max_size=4, unique=True),
    st.integers(0, 4),
)
def test_keeps_article_with_any_wrapper_and_heading_level(
    wrappers, level, boilerplate, position
):
    article_html = f'<div class="x4"><h{level}>Title</h{level}>{BODY_HTML}</div>'
    page = "".join(
        [
            HEADER_HTML,
            *wrappers,
            *boilerplate[:position],
            article_html,
            *boilerplate[position:],
        ]
    )
    assert extract_page_text(page).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize("wrapper", [*WRAPPER_TAGS, "<article>"])
@pytest.mark.parametrize("level", [1, 2, 4])
def test_keeps_article_whose_wrapper_has_boilerplate_name(wrapper, level):
    page = f"{HEADER_HTML}{''.join(BOILERPLATE)}{wrapper}<h{level}>Title</h{level}>{BODY_HTML}"
    assert extract_page_text(page).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "name", ["related-work", "market-share", "social-history", "cookie-recipes"]
)
@pytest.mark.parametrize("text", ["Little is known.", SECOND * 2])
def test_keeps_section_whose_id_contains_boilerplate_keyword(name, text):
    page = f"""<article><h1>Title</h1><p>{FIRST}</p><section id="{name}"><h2>More</h2><p>{text}</p></section>
        <div class="related-posts"><p>{CHATTER}</p></div></article>"""
    assert extract_page_text(page).split("\n\n") == ["Title", FIRST, "More", text]


@pytest.mark.parametrize(
    "comment", ["<p>{}</p>", "<p>Somebody, at noon:</p><p>{}</p>", "{}"]
)
@pytest.mark.parametrize(
    "page",
    ['<div class="a">{}</div><div class="b">{}</div>', "{}<div>{}</div>", "{}{}"],
)
@pytest.mark.parametrize("level", [1, 2])
def test_prefers_short_article_over_long_comment_thread(page, comment, level):
    paragraphs = [generate_text(1, 30), generate_text(2, 25)]
    comments_html = "".join(
        f'<div class="c3">{comment.format(generate_text(n, 30))}</div>'
        for n in range(10, 50)
    )
    html = page.format(
        f"<h{level}>Title</h{level}><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p>",
        comments_html,
    )
    assert extract_page_text(f"<main>{html}</main>").split("\n\n") == [
        "Title",
        *paragraphs,
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.lists(st.integers(1, 40), min_size=2, max_size=6)
        ),
        min_size=1,
    )
)
def test_tag_path_ratios_match_reference(groups):
    containers = [
        (class_name, [generate_text(n, n) for n in sizes])
        for class_name, sizes in groups
    ]
    page = "".join(
        f'<div class="{class_name}"><p>{"<p>".join(paragraphs)}</div>'
        for class_name, paragraphs in containers
    )
    for path in build_tag_paths(PageLayout(*parse_blocks(page))).values():
        parents = [
            paragraphs
            for class_name, paragraphs in containers
            if class_name == path.element.parent.classes
        ]
        blocks = sum(parents, [])
        totals = sum(len(text) + 1 for text in blocks), sum(
            text.count(",") + text.count(".") + 0.5 for text in blocks
        )
        blocks_per_parent = min(4, len(blocks) / len(parents))
        assert path.ratios() == pytest.approx(
            [total / len(blocks) * blocks_per_parent**0.5 for total in totals]
        )


@pytest.mark.parametrize(
    "nest",
    [
        lambda n: "<ul><li><ol>" + "<div>" * n + "<li>x</li>" * n,
        lambda n: ("<section>x" * (n // 3) + "</section>" * (n // 3)) * 2,
        lambda n: '<b class="ad"><h2>x' * (n // 2) + "</i></p>" * (n // 2),
        lambda n: '<a href="/">' + "<div><input>x" * (n // 2) + "</a>" * n,
    ],
    ids=["lists", "twin chains", "inline names", "fields in a link"],
)
def test_extraction_scales_linearly_on_deeply_nested_html(nest):
    def measure_cpu_seconds(n):
        start_time = time.process_time()
        extract_page_text(nest(n))
        return time.process_time() - start_time

    assert measure_cpu_seconds(70_000) < 40 * measure_cpu_seconds(7000)


def test_zero_threshold_keeps_unlabeled_boilerplate():
    assert "Buy now, and save." in extract_page_text(
        LAYOUTS["ratios alone"], threshold=0
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;\n\t b&nbsp;&#233;&#x41; &lt;i&gt; <b>bo</b>ld </p>",
            "a & b éA <i> bold",
        ),
        ("<p>a<br>b<br> <br>c", "a b\n\nc"),
        (
            '<title>t</title><style>p{}</style><script>"</p>x"</script><!-- c --><p>a<span hidden>b</span>',
            "a",
        ),
        (
            '<p>See <a href="/">this</a> for more.</p><p style="display: none">Hidden.</p>',
            "See this for more.",
        ),
        ("<nav>Home</nav><article></article><footer>Bye.</footer>", ""),
        ("plain text", "plain text"),
        (
            '<p>a<button>left open</p><h2 id="cookie-recipes">b</h2><svg><p>c</p></svg>',
            "a\n\nb",
        ),
        ("</div></p><![if x]><p><b>open", "open"),
        ("<div>" * 5000 + "deep", "deep"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<header><h1>Site</h1><p>All the news, every day.</p></header><p>Brief.</p>",
            "Brief.",
        ),
        (
            '<div class="masthead"><h1>The name of the site</h1></div><p>Brief.</p>',
            "Brief.",
        ),
        (
            '<p>One <span class="ad">Buy!</span> sentence, <i class="market-share">20%</i>.</p>',
            "One sentence, 20%.",
        ),
        (
            '<div class="ad">Buy now, and save.</div><article><h1>A</h1></article><footer>Bye.</footer>',
            "A",
        ),
    ],
    ids=range(14),
)
def test_extracted_text_follows_browser_rendering(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <li> <td> <main> <form> <h1> </h2> <![ <!-- &# & ; a . "'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [
        (1, None, "t"),
        (None, "", None),
        *[(2, "<p>a</p>", "t")] * 2,
        (3, f"<p>{LONG_TEXT}", "t"),
    ]
    pages_df = make_df(spark, rows, "page_id bigint, html string, text string")
    assert collect_multiset(extract_main_text(pages_df)) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, "a"): 2,
        (3, LONG_TEXT): 1,
    }
    assert extract_main_text(pages_df.limit(0)).isEmpty()
    assert "Exchange" not in get_physical_plan(extract_main_text(pages_df))


def test_page_texts_query_extracts_articles_from_stored_pages(spark, larger_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    pages = read_parquet_rows(larger_dir, "pages", "page_id", "url", "html")
    assert collect_by_key(queries.page_texts(spark, larger_dir)) == {
        i: (url, *extract_article(page)) for i, url, page in pages
    }
