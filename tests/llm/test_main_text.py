"""Test main text extraction across layouts. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import collect_dicts, with_extra_columns
from tests.rows import create_df
from tickengine.llm.jobs import article_texts
from tickengine.llm.main_text import extract_main_text

LONG_PARAGRAPH = (
    "The river had been rising for a week, and it was not about to stop. " * 3
    + "So they left."
)
ARTICLE = f"""<h1>Flood &amp; after</h1><p>By noon.</p><p>{LONG_PARAGRAPH}</p><h2>Later</h2>
<p>A <a href="/m">map</a> of the\n\tto<b>wn</b>&nbsp;is<br>in the caf&#233;,
which &lt;still&gt; has a dry floor for all.
<ul><li>Sand<li>Bags</ul><p>{LONG_PARAGRAPH}</p><table><tr><td>3 m</td></tr></table><p>The end.</p>"""
EXPECTED_TEXT = f"""Flood & after\nBy noon.\n{LONG_PARAGRAPH}\nLater
A map of the town is in the café, which <still> has a dry floor for all.
Sand\nBags\n{LONG_PARAGRAPH}\n3 m\nThe end."""

HEAD = (
    "<head><title>T</title><style>p{}</style><script>var a='<p>x</p>'</script></head>"
)
MENU = "<ul>" + '<li><a href="/a">Home and garden</a></li>' * 4 + "</ul>"
COOKIE_NOTICE = (
    "<p>We use cookies on this site, and by the use of it you agree to all of this.</p>"
)
USER_COMMENT = (
    "<p>I was there at the time, and it was not as bad as they would have it here.</p>"
)
FORM = "<form><label>Your address</label><input><button>Send</button></form>"


def build_page(
    notice_tag: str,
    menu_tag: str,
    article_tag: str,
    sidebar_tag: str,
    comments_tag: str,
    footer_tag: str,
) -> str:
    sidebar = f"<h3>More</h3>{MENU}{USER_COMMENT}"
    comments = f"<h3>3 said</h3>{USER_COMMENT * 12}"
    contents = [COOKIE_NOTICE, MENU, ARTICLE, sidebar, comments, "© Us"]
    sections = zip(
        [notice_tag, menu_tag, article_tag, sidebar_tag, comments_tag, footer_tag],
        contents,
        strict=True,
    )
    return (
        HEAD
        + "".join(
            f"<{tag}>{inner_html}</{tag.split()[0]}>" for tag, inner_html in sections
        )
        + FORM
    )


def div_tags_with_classes(*names: str) -> list[str]:
    return [f'div class="{name}"' for name in names]


PAGES = {
    "semantic": (
        build_page("dialog", "nav", "article", "aside", "section", "footer"),
        EXPECTED_TEXT,
    ),
    "main_only": (build_page("div", "div", "main", "div", "div", "div"), EXPECTED_TEXT),
    "named": (
        build_page(
            *div_tags_with_classes(
                "cookieBar", "top-menu", "post", "sidebar", "comments", "foot"
            )
        ),
        EXPECTED_TEXT,
    ),
    "opaque_names": (
        build_page(
            *div_tags_with_classes("c1", "c2", "c3ad9 no-ads", "c4", "c5", "c6")
        ),
        EXPECTED_TEXT,
    ),
    "no_names": (build_page(*["div"] * 6), EXPECTED_TEXT),
    "table_layout": (
        f"<table><tr>{build_page(*['td'] * 6)}</tr></table>",
        EXPECTED_TEXT,
    ),
    "misleading_wrapper": (
        f'<form><div class="layout-sidebar">{MENU}{ARTICLE}</form>',
        EXPECTED_TEXT,
    ),
    "furniture_inside": (
        f"""<article><header><h1>Up</h1><p>By us</p></header>{ARTICLE}<div class="ad">{LONG_PARAGRAPH}</div>
        <p hidden>no</p><span style="display: none">no</span><!-- no --><noscript>no</noscript>
        <p><a href="/n">Next story</a></p><article>{USER_COMMENT}</article></article>""",
        f"Up\n{EXPECTED_TEXT}",
    ),
    "stop_words_decide": (
        f"{MENU}<div>{'cheap flights hotels deals ' * 30}</div><div>{LONG_PARAGRAPH}<br><br>Bye.</div>{MENU}",
        f"{LONG_PARAGRAPH}\nBye.",
    ),
    "stop_words_decide_in_an_article": (
        f"<article>{ARTICLE}<div>{'cheap flights hotels deals ' * 30}</div><p>Bye.</p></article>",
        f"{EXPECTED_TEXT}\nBye.",
    ),
    "article_in_another_language": (
        f"<article><h1>Up</h1><div>{'漢字かな' * 30}</div></article>",
        f"Up\n{'漢字かな' * 30}",
    ),
    "short_blocks_inherit": (
        f"<div>{MENU}<p>Log in</p></div><div><p>Hi.</p><p>{LONG_PARAGRAPH}</p><p>So.</p></div>"
        f"<div>Top</div>{MENU}",
        f"Hi.\n{LONG_PARAGRAPH}\nSo.",
    ),
    "divs_for_paragraphs": (
        f"{MENU}<div><h1>Up</h1><div>{LONG_PARAGRAPH}</div><div>So.</div></div><div>{USER_COMMENT * 4}</div>",
        f"Up\n{LONG_PARAGRAPH}\nSo.",
    ),
    "body_apart_from_headline": (
        f"<div><h1>Site</h1></div>{MENU}<div><h1>Up</h1><p>In short.</p></div>"
        f"<div><p>{LONG_PARAGRAPH}</p></div><div><h3>Said</h3>{USER_COMMENT * 6}</div>",
        f"Up\nIn short.\n{LONG_PARAGRAPH}",
    ),
    "unclosed_advert": (
        f'<article><p>A<span class="ad">Buy</p><p>{LONG_PARAGRAPH}',
        f"A\n{LONG_PARAGRAPH}",
    ),
    "unclosed_link": (
        f'<div><a href="/">Home</div><p>{LONG_PARAGRAPH}',
        LONG_PARAGRAPH,
    ),
    "other_language": (f"{MENU}<div><p>{'漢字かな' * 30}</p></div>", "漢字かな" * 30),
    "broken": (
        f"</div><![odd]><article><p>1 < 2<p><b>{LONG_PARAGRAPH}</i><a hre",
        f"1 < 2\n{LONG_PARAGRAPH}",
    ),
    "hostile": (
        f"<article>&#{'9' * 5000};&#{'0' * 5000}65;{'<!--' * 100_000}",
        "\ufffdA",
    ),
    "very_long": (
        f"<article>{f'<p>{LONG_PARAGRAPH}' * 5000}",
        "\n".join([LONG_PARAGRAPH] * 5000),
    ),
    "very_deep": (f"<article>{'<div>a' * 5000}", "\n".join("a" * 5000)),
    "only_a_menu": (MENU, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list[dict]:
    rows = [(name, page) for name, (page, _) in PAGES.items()] * 2
    pages = with_extra_columns(
        create_df(spark, "name string, html string", rows), "text", "n_blocks"
    )
    return collect_dicts(extract_main_text(pages), "name")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(extracted, name):
    actual = [
        (row["text"], row["odd.name"]) for row in extracted if row["name"] == name
    ]
    assert actual == [(PAGES[name][1], "own")] * 2


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, "html string", [])).collect() == []


def test_article_texts_match_html_article_elements(spark, sample_dir):
    pages = collect_dicts(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id")
    for row, page in zip(
        collect_dicts(article_texts(spark, sample_dir), "page_id"), pages, strict=True
    ):
        text_nodes = re.split("<[^>]*>", re.split("</?article>", page["html"])[1])
        expected_text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected_text,
            len(expected_text),
        )
