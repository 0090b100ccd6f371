"""Tests for main-text extraction on the sample pages and on handwritten synthetic pages."""

import html
import re
from collections import Counter

import pytest

from cartclock.llm import queries
from cartclock.llm.html_blocks import parse_page
from cartclock.llm.html_extraction import (
    label_by_markup,
    train_extractor,
    train_without_labels,
)
from cartclock.llm.html_layouts import generate_synthetic_pages
from cartclock.sources.tables import create_small_df
from tests.llm.corpus import table, with_extra_columns, words
from tests.samples import values

TITLE = "How carts are routed"
FIRST, SECOND, THIRD, OTHER, LONG = (
    " ".join(words(count, seed)).capitalize() + "."
    for seed, count in enumerate([60, 45, 50, 25, 400])
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><p>{OTHER}</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>
        <header><h1>{TITLE}</h1></header><p>{FIRST}</p><aside><p>{OTHER}</p></aside><p>{SECOND}</p>
        <div class="ad-slot">{OTHER}</div><p>{THIRD}</p><footer>{OTHER}</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{LONG}</p></article></section></main>
        <footer>{OTHER}</footer>""",
    "class names": f"""<div id=cookieBanner><p>{OTHER}</p><button>OK</button></div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class=wrap><div class="sidebar left"><h3>About</h3><p>{OTHER}</p></div><div class=post><h1>{TITLE}</h1>
        <div class=entry-content><p>{FIRST}</p><div class=promo><p>{OTHER}</p></div><p>{SECOND}</p><p>{THIRD}</p></div>
        <div class=comment-list><div class=comment-body><p>{LONG}</p></div></div></div></div>
        <div id=site-footer><p>{OTHER}</p></div>""",
    "no names": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=a2><p>{OTHER}</p></div><div class=a3><h1>{TITLE}</h1>
        <p>{FIRST}</p><p>{SECOND}</p><form><p>{OTHER}</p><label>Mail</label><input></form><p>{THIRD}</p></div>
        <div class=a4>{f"<div><div>Kim</div><p>{OTHER}</p></div>" * 3}</div><div class=a5>&copy; 2020 Site</div>""",
    "table": f"""<TABLE><TR><TD>{NAV_LINKS_HTML}<TD><H1>{TITLE}</H1><P>{FIRST}<P>{SECOND}<P>{THIRD}<TD>{NAV_LINKS_HTML}
        <TR><TD colspan=3>All rights reserved.</TABLE>""",
    "divs only": f"""<div id=topnav>{NAV_LINKS_HTML}</div><div class=cookiebar>{OTHER}</div><div id=content><h1>{TITLE}</h1>
        <div class=para>{FIRST}</div><div class=para>{SECOND}</div><div class=ad>{OTHER}</div>
        <div class=para>{THIRD}</div><div id=commentbox><div class=c><p>{OTHER}</p></div></div></div>""",
    "bare": f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>",
}


def _create_pages_df(spark, sources):
    return create_small_df(spark, enumerate(sources), "page_id long, html string")


@pytest.fixture(scope="module")
def extract(spark):
    extractor = train_without_labels(_create_pages_df(spark, []))
    return lambda *sources: values(
        with_extra_columns(_create_pages_df(spark, sources), "text").select(
            extractor.main_text()
        )
    )


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in table(medium_data, "pages"):
        parts = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<b>|<br>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(values(queries.page_texts(spark, medium_data))) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extract, layout):
    assert extract(f"<title>{TITLE} - Site</title>{LAYOUTS[layout]}") == [
        "\n\n".join([TITLE, FIRST, SECOND, THIRD])
    ]


def test_block_precision_and_recall_on_held_out_layouts(spark, extract):
    sources, expected_texts = zip(*values(generate_synthetic_pages(spark, 300, seed=1)))
    predicted, expected = (
        Counter(
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n\n")
            if block
        )
        for texts in (extract(*sources), expected_texts)
    )
    true_positives = (predicted & expected).total()
    assert (
        true_positives >= 0.97 * predicted.total()
        and true_positives >= 0.97 * expected.total()
    )


def test_extractor_learns_from_provided_labels(spark):
    rows = [
        (f"<article><p>{FIRST} {n}</p></article><aside><p>{OTHER}</p></aside>", OTHER)
        for n in range(20)
    ]
    labelled_df = create_small_df(
        spark,
        [*rows, (None, "x"), ("<p>x", None), ("", "")],
        "html string, main_text string",
    )
    assert values(
        _create_pages_df(spark, [rows[0][0]]).select(
            train_extractor(labelled_df).main_text()
        )
    ) == [OTHER]
    assert values(
        _create_pages_df(spark, [rows[0][0]]).select(
            train_extractor(labelled_df.limit(0)).main_text()
        )
    ) == [""]


def test_label_by_markup_labels_only_unambiguous_pages(spark):
    semantic_html = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST}</article>"
    )
    pages_df = _create_pages_df(
        spark,
        [
            semantic_html,
            f"{semantic_html}<div>{OTHER}</div>",
            LAYOUTS["no names"],
            None,
        ],
    )
    assert values(label_by_markup(pages_df)) == [(semantic_html, f"{TITLE}\n\n{FIRST}")]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b> <i>c<br>d<p>e\n\t f&nbsp;</P>g", ["ab c d", "e f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy &bogus; 1 < 2",
            ["<b> &amp; éé © &bogus; 1 < 2"],
        ),
        (
            "<script>'</p>'</script><STYLE>p{}</style ><!-- <p>no --><?x?><p title='a>b'>yes<svg><text>no</svg>",
            ["yes"],
        ),
        (
            "</div><ul><li>a<li>b</ul><div>c<hr>d</div><svg/>e<!-- never closed",
            ["a", "b", "c", "d", "e"],
        ),
        (f"&#{'9' * 5_000};<a href='cut", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "references", "hidden", "broken", "hostile"],
)
def test_parse_page_splits_html_into_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(extract):
    long_page = f"<article><h1>{TITLE}</h1>" + f"<p>{FIRST}</p>" * 10_000
    edge_cases = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>",
        "<a " * 200_000,
        "<a x='" * 50_001,
    ]
    assert extract(*edge_cases) == [""] * len(edge_cases) and extract() == []
    assert (
        extract(long_page, long_page) == ["\n\n".join([TITLE, *[FIRST] * 10_000])] * 2
    )
    assert extract("<div>" * 50_000 + LAYOUTS["bare"]) == extract(LAYOUTS["bare"])
