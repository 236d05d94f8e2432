"""Test main-text extraction. All pages, notices and comments are synthetic."""

import html
import re

import pyarrow.parquet
import pytest

from callhouse.llm import queries
from callhouse.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import (
    PAGES_SCHEMA,
    records,
    table,
    values,
    with_conflicting_columns,
)

ENGLISH_PARAGRAPH = " ".join(
    ["The river was high in the spring and the mill had to stop for a week."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Der Fluss war im Mai so hoch, dass die Mühle für eine Woche stand."] * 4
)
OTHER = " ".join(
    ["We and our partners would like to ask you for a moment of your time."] * 4
)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> | <a href='/a'>About the mill</a></div>"
KEYWORDS = " ".join(["mill flour river wheel grain"] * 5)

EXTRACTION_CASES = {
    "short blocks between good ones": (
        f"{NAV_LINKS_HTML}<div><p>{ENGLISH_PARAGRAPH}<p>It was.<div>Truly</div><p>{GERMAN_PARAGRAPH}</div>{NAV_LINKS_HTML}",
        f"{ENGLISH_PARAGRAPH} It was. Truly {GERMAN_PARAGRAPH}",
    ),
    "short blocks between bad ones": (
        f"{NAV_LINKS_HTML}<p>Log in</p>{NAV_LINKS_HTML}<p>{ENGLISH_PARAGRAPH}</p>",
        ENGLISH_PARAGRAPH,
    ),
    "a headline and a last line": (
        f"{NAV_LINKS_HTML}<h2>Flood</h2><div><p>{ENGLISH_PARAGRAPH}</p><p>The end.</p></div><div>© Mill</div>",
        f"Flood {ENGLISH_PARAGRAPH} The end.",
    ),
    "long blocks without stop words or full of links": (
        f"<p>{ENGLISH_PARAGRAPH}</p><div>{KEYWORDS}</div><p><a href=x>{OTHER}</a></p><p>{GERMAN_PARAGRAPH}</p>",
        f"{ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}",
    ),
    "marked furniture": (
        f"<header>{OTHER}</header><div id=cookieNotice>{OTHER}</div><div class=has-sidebar>"
        f"<p>{ENGLISH_PARAGRAPH}</p><aside><p>{OTHER}</aside></div><form>{OTHER}</form>"
        f"<ol class=comment-list><li>{OTHER}<li>{OTHER}</ol><footer>{OTHER}",
        ENGLISH_PARAGRAPH,
    ),
    "a marked article": (
        f"<p>{OTHER}</p><form><article><header><h1>Flood</h1><p>By a miller</p></header><p>No.</p>"
        f"<div class='ad'>{OTHER}</div><p>{KEYWORDS}</p><p>{ENGLISH_PARAGRAPH}</p>{NAV_LINKS_HTML}Share{NAV_LINKS_HTML}"
        f"<article>{OTHER}</article></article></form>",
        f"Flood No. {KEYWORDS} {ENGLISH_PARAGRAPH}",
    ),
    "an article marked only by its headline": (
        f"<div><p>{OTHER}</p></div><div><h1>Flood</h1><div>{ENGLISH_PARAGRAPH}</div><div>No.</div></div>",
        f"Flood {ENGLISH_PARAGRAPH} No.",
    ),
    "comments marked only by their heading": (
        f"<div><p>{ENGLISH_PARAGRAPH}</p><h3>2 Comments</h3><p>{OTHER}</p><div><p>{OTHER}</div></div>",
        ENGLISH_PARAGRAPH,
    ),
    "a teaser marked as an article": (
        f"<div><p>{ENGLISH_PARAGRAPH}</p><p>{GERMAN_PARAGRAPH}</p></div>{NAV_LINKS_HTML}<article>Next week</article>",
        f"{ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}",
    ),
    "a page wrapped in a form": (
        f"<form>{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</p></div><footer>{OTHER}</footer></form>",
        f"Flood {ENGLISH_PARAGRAPH}",
    ),
    "a layout named after its sidebar": (
        f"<div class=sidebar-left><div class=sidebar>{OTHER}</div>"
        f"<article><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</p></article></div><div>© Mill</div>",
        f"Flood {ENGLISH_PARAGRAPH}",
    ),
    "a headline in a real sidebar": (
        f"<div class=sidebar><h1>The mill</h1><p>{OTHER}</p></div><p>Closed today.</p>",
        "Closed today.",
    ),
    "highlighted code": (
        f"<article><p>{ENGLISH_PARAGRAPH}</p><pre>stop() <span class=comment># too high</span></pre></article>",
        f"{ENGLISH_PARAGRAPH} stop() # too high",
    ),
    "unread parts": (
        f"<title>{OTHER}</title><style>p {{}}</style><script>x = '</p>{OTHER}'</script><!-- {OTHER}"
        f"--><main><![odd]><p>Seen <span hidden>not</span><button>Buy</button></p></main>",
        "Seen",
    ),
    "references, inline tags and white space": (
        "<ARTICLE><P> Fl<b>oo</b>d &amp;\n\t&#x4d;&#105;ll&nbsp;&lt;p&gt;<br>caf&eacute;</i></div>",
        "Flood & Mill <p> café",
    ),
    "only a short text": (f"{NAV_LINKS_HTML}<p>Closed today.</p>", "Closed today."),
    "only furniture": (f"<nav>{OTHER}</nav>{NAV_LINKS_HTML}", ""),
}


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_keeps_main_text_and_drops_boilerplate(name):
    page, expected = EXTRACTION_CASES[name]
    assert extract_page_text(page) == expected


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{ENGLISH_PARAGRAPH}</p><p>🙂</p>" * 5_000
    nested_page = "<div><b>" * 20_000 + ENGLISH_PARAGRAPH
    rows = [
        (0, None, None),
        (1, "u", ""),
        (2, "u", long_page),
        *[(3, "u", nested_page)] * 2,
        (None, "u", "<"),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "text n_chars other"
    )
    expected = [
        "",
        "",
        " ".join([ENGLISH_PARAGRAPH, "🙂"] * 5_000),
        ENGLISH_PARAGRAPH,
        ENGLISH_PARAGRAPH,
        "<",
    ]
    actual = records(extract_main_text(pages))
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert {row["other"] for row in actual} == {"clash"}
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_full_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pyarrow.parquet.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id")
    expected = [extract_article_text(page) for page in pages["html"].to_pylist()]
    assert values(queries.main_texts(spark, sample_dir), "text") == expected
