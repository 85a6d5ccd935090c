"""Text extraction and archives of web pages, on pages that the tests build."""

from __future__ import annotations

import glob
import gzip
import hashlib
import time

import pytest

from crashframe.llm import html_text, warc
from crashframe.session import new_work_dir

SCHEMA = "page_id long, url string, html string, host string, payload string"
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="with-sidebar"><header>Site</header>
<nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>old</p> -->
<article><h1>A &amp; B</h1><p>First <b>bold</b>\n line&nbsp;here<br>next<p>Second &lt;tag&gt; caf&#233;<div class="ad">Buy</div>
<form><input name=q><button>Go</button></form><p class='share'>Share this</p><ul><li>x<li>y</ul>
<section id="comments"><p>Nice post!</p></section></article><aside>More</aside><footer>&copy; 2024</footer>"""


def test_article_text_without_its_surroundings():
    assert html_text.main_text(PAGE) == "A & B\n\nFirst bold line here next\n\nSecond <tag> café\n\nx\n\ny"
    assert html_text.main_text("<div>plain <i>page</div><p>two &am") == "plain page\n\ntwo &am"
    assert html_text.main_text("") == html_text.main_text("<nav>only</nav>") == ""


@pytest.mark.parametrize("html", [
    "<head><title>T</title><body><article>Text</article>", "<head><title>T<body><p>Text", "<title>T</title><p>Text",
    "<div><object data=x>none</div><p>Text", "<div><select><option>1<option>2</div><p>Text", "<div><svg><path></div><p>Text",
    "<p><svg/>Text", "<div><iframe src=x></div><p>Text", "<div><svg><svg>a</svg>b</svg>Text</div>",
    "<p><noscript><p>no</p>no</noscript>Text"])
def test_skipped_elements_without_end_tags_leave_the_rest(html):
    assert html_text.main_text(html) == "Text"


STORY = "<p>One long story.</p><p>It has an end.</p>"


@pytest.mark.parametrize("html", [
    f"<form id=aspnetForm action=x><nav>Menu</nav>{STORY}<button>Go</button></form>",
    f"<article><div class='elementor-widget-container'>{STORY}</div></article>",
    f"<div class='post social-science'>{STORY}</div>",
    f"<div class=mainSidebar>Other</div><div class='modal-page'>{STORY}</div><div id=site-footer-2>End</div>",
    "<p alt='John's car'>One long story.</p><p title='it's'>It has an end.</p>",
    f"<div class='related'><article>More</article></div>{STORY}",
    f"<article><header>One long story.</header><p>It has an end.</p></article><article class=comment-7>{STORY * 3}</article>",
    f"<main>{STORY}</main><div hidden>no</div><div class=comments>{STORY * 9}</div>"])
def test_ordinary_layouts_keep_their_article(html):
    assert html_text.main_text(html) == "One long story.\n\nIt has an end."


def test_teaser_articles_do_not_replace_the_text():
    text = "A paragraph of the real text. " * 20
    assert text.strip() in html_text.main_text(f"<div><p>{text}</p></div><article>Read this too</article>")


@pytest.mark.parametrize("piece", ["<a b=\"", "<a b='x' ", "<p title=\">\" ", "<", "<!", "<!--", "</", "<b>", "</i>", "<div>", "<li>x", "<p>word ", "<script>",
                                   "<td><b>", "='", "&amp", "<svg>"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    html_text.main_text("<p>Text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_template_equals_one_found_by_hand(spark):
    """Occurrence vectors written out in full, for pages with an optional box and a list of any length."""
    def page(i: int) -> str:
        box = "<section class=box><h4>Log in</h4><i>now</i></section>" if i % 10 else ""
        return (f"<div class=top><h2>The Daily</h2></div>{box}<div class=story><h1>Story {i}</h1>" + f"<p>Part {i} of it</p>" * (1 + i % 3)
                + "</div><ul>" + "".join(f"<li>{n}<em>x</em>" for n in range(i % 4)) + "</ul><h5>Printed in town</h5>")

    pages = [page(i) for i in range(40)]
    read = [html_text.read_page(html) for html in pages]
    tokens = {t for numbers, _ in read for t in numbers}
    vectors: dict = {}
    for token in tokens:
        vector = tuple(numbers.count(token) for numbers, _ in read)
        if sum(n > 0 for n in vector) >= 0.8 * len(pages):
            vectors.setdefault(vector, set()).add(token)
    want = sorted(sorted(c) for c in vectors.values() if len(c) >= 3)
    df = spark.createDataFrame([("site", html) for html in pages + pages[:9]], "host string, html string")
    [row] = html_text.page_templates(df).collect()
    assert sorted(sorted(c["tokens"]) for c in row["template"]) == want and len(want) == 2
    assert html_text.main_text(page(7), html_text._classes([c.asDict() for c in row["template"]])).startswith("Story 7\n\nPart 7 of it")


def test_classes_have_to_keep_their_order_and_nest():
    one, two, three = {1: 10, 2: 10, 3: 10}, {4: 20, 5: 20}, {6: 30, 7: 30}
    fits, slots = html_text.fit_template([1, 4, 99, 5, 4, 5, 2, 98, 3], one | two)
    assert all(fits.values()) and slots[2] == (20, 1) and slots[7] == (10, 2)
    assert html_text.fit_template([1, 4, 5, 2, 3], one | two)[0] == fits
    assert html_text.fit_template([2, 1, 4, 5, 3], one | two)[0][10] != fits[10]
    assert html_text.fit_template([6, 4, 7, 5], two | three)[0] == {30: fits.get(30, html_text.fit_template([6, 7], three)[0][30]), 20: 0}
    assert html_text.fit_template([4, 5, 5, 4], two)[0] == {20: 0}


def test_template_text_of_a_host_is_left_out(spark):
    frame = "<div><p>Welcome to our pages</p><h2>Story {0}</h2><p>Text of story {0}</p><p>Come back soon</p></div>"
    rows = [(i, "http://site.example/%d" % i, frame.format(i), "x", "y") for i in range(30)]
    rows += [(100, "http://other.example/", frame.format(100), None, None), (101, None, None, None, None), (102, "no url", "", "", "")]
    texts = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(texts) == len(rows) and texts[7].text == "Story 7\n\nText of story 7" and texts[7].n_chars == len(texts[7].text)
    assert texts[100].text.startswith("Welcome") and texts[101].text == texts[102].text == ""


def test_articles_served_at_many_addresses_are_kept(spark):
    page = "<a href='?session={0}'>Print</a><div><h1>Storm</h1><p>It rained.</p><p>Then it stopped.</p><p>{1}</p></div>"
    rows = [(i, f"http://site.example/?session={i}", page.format(i, "The end." if i < 10 else i), "", "") for i in range(12)]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all("Storm\n\nIt rained.\n\nThen it stopped." in text for text in texts.values())


@pytest.mark.parametrize("range_bytes", [10**9, 700])
def test_archives_hold_every_page(spark, range_bytes):
    long = "payload é " * 200
    rows = [(i, f"http://h.example/{i}?q=é", long if i % 3 else f"<p>{i}</p>" * i, "x", "y") for i in range(40)]
    rows += [(50, None, None, None, None), (51, "bad\r\nWARC-Type: x", "", "", ""), (52, "u", "\x1f\x8b\x08" * 500, "", "")]
    folder = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    for path in glob.glob(f"{folder}/part-*"):
        with gzip.open(path) as archive:
            assert archive.read(5) in (b"WARC/", b"")
    records = {r.page_id: r for r in warc.read_archives(spark, folder, range_bytes).collect()}
    assert len(records) == len(rows)
    keeper = max(i for i, _, html, *_ in rows if html == long)
    for page_id, _, html, *_ in rows:
        record, data = records[page_id], (html or "").encode()
        revisit = html == long and page_id != keeper
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", keeper) if revisit else ("response", None))
        assert record.payload == (None if revisit else data)


def test_no_pages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert html_text.extract_text(none).count() == warc.archive_report(none).count() == 0
