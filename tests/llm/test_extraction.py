"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

from coverdesk.llm import queries
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.extraction import with_main_text
from tests.llm.samples import with_conflicting_columns

SENTENCE = (
    "The river rose in the night, and by morning it was over the steps of the old mill."
)
PROSE = " ".join([SENTENCE] * 3)
OTHER = PROSE.replace("river", "water")
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
KEYWORDS = "cheap flights hotels cruises rentals tickets tours resorts deals offers coupons maps"


def extract_text_lines(spark, *pages):
    rows = [[page, "old"] for page in pages]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "html string, text string")
    )
    return [
        row.text.split("\n") for row in with_main_text(pages_df.coalesce(1)).collect()
    ]


def test_classifies_blocks_by_links_length_and_stop_words(spark):
    page = f"{NAV_LINKS_HTML}<p>{PROSE}<p>{KEYWORDS * 3}<p>{OTHER}<p><a>{OTHER}</a><p>{PROSE}<p>© {PROSE}"
    assert extract_text_lines(spark, page) == [[PROSE, OTHER, PROSE]]


def test_short_blocks_inherit_class_from_nearest_classified_neighbours(spark):
    assert extract_text_lines(
        spark,
        f"<p>{PROSE}<p>One.<p>Two.<p>{OTHER}",
        f"{NAV_LINKS_HTML}<p>One.<p>{SENTENCE}{NAV_LINKS_HTML}<p>{PROSE}",
        f"<p>{PROSE}<p>One.<p>{SENTENCE}<p>Two.{NAV_LINKS_HTML}",
        f"{NAV_LINKS_HTML}<p>One.<h2>Title</h2><p>Two.<p>{PROSE}<h2>More</h2>{NAV_LINKS_HTML}",
        f"{NAV_LINKS_HTML}<p>{SENTENCE}{NAV_LINKS_HTML}",
    ) == [
        [PROSE, "One.", "Two.", OTHER],
        [PROSE],
        [PROSE, "One.", SENTENCE],
        ["Title", "Two.", PROSE],
        [SENTENCE],
    ]


def test_removes_boilerplate_that_resembles_prose(spark):
    page = f"""<html><head><title>Tab</title><script>x = "</p><p>{OTHER}"</script>
        <body class="with-menu"><header><h1>Site</h1></header>
        <div class="cookie-bar">{OTHER}</div><div class="wrap has-sidebar"><main>
        <article><header><h1><a href=#>Flood</a></h1><p>By a reporter</p></header>
        <p>Short start.<div class=ad>{OTHER}</div><p>Between adverts.<p class=promo>{OTHER}
        <p>{PROSE}<span class=share>Share</span><p hidden>{OTHER}<p>{KEYWORDS}<p>The end.
        <section id=comments><article><p>{OTHER}</article></section></article>
        <div>{OTHER}</div><form><p>{OTHER}<button>Go</button></form></main>
        <aside><p>{OTHER}</aside></div><footer>{OTHER}"""
    expected = [
        "Flood",
        "Short start.",
        "Between adverts.",
        PROSE,
        KEYWORDS,
        "The end.",
    ]
    assert extract_text_lines(spark, page) == [expected]


def test_extracts_titled_article_from_boilerplate_like_wrapper(spark):
    page = f"<form><div class=sidebar-left>{NAV_LINKS_HTML}<article><h1>Flood</h1><p>Brief.</article>{OTHER}"
    assert extract_text_lines(spark, page) == [["Flood", "Brief."]]


def test_handles_html_entities_whitespace_and_malformed_markup(spark):
    page = (
        "<article><p> Fish &amp;\n chips&nbsp;&#233;&#x41; &lt;b&gt; <b>un<i>clo</b>sed<br>line"
        "<br> <br>next</span></div><![odd]><!-- <p>no --><p>1 < 2<noscript><p>no</noscript>"
    )
    assert extract_text_lines(spark, page) == [
        ["Fish & chips éA <b> unclosed line", "next", "1 < 2"]
    ]
    assert extract_text_lines(spark, f"<article>&#{'9' * 5000};") == [["\ufffd"]]


def test_handles_empty_duplicate_and_very_long_pages(spark):
    long_page = f"<p>{PROSE}" + "<div><p>Short." * 20_000 + f"<p>{OTHER}"
    *empty_results, long_page_lines = extract_text_lines(
        spark, None, "", "", NAV_LINKS_HTML, "<article></article>", long_page
    )
    assert empty_results == [[""]] * 5
    assert long_page_lines == [PROSE, *["Short."] * 20_000, OTHER]
    assert extract_text_lines(spark) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = set()
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (html.unescape(part).split() for part in re.split("<[^>]*>", article))
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.add((page.page_id, page.url, text, len(text)))
    assert set(queries.page_texts(spark, sample_dir).collect()) == expected
