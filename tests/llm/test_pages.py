"""Main text of made-up pages; WARC archives round trip in ranges of any size."""

import io
import random

from pyspark.sql import functions as F

from callscope.llm.html_text import extract_text, main_text
from callscope.llm.warc import payload_digest, read_archives, record, records_in_range, storage_uri, write_archives

SCHEMA = "page_id long, url string, html string, text string, size long"
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Site</a> The best site, really.</header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="notice">We changed our terms, please read them.</div>
<div class="content"><h1>Caf&eacute; &amp; more</h1><p>A first   paragraph, with <b>bold
text</b> and a <a href="x">link</a>, that goes on.<br>Then on.<p>A second one. Short.
<ul><li>item one<li>item two</ul><script>if (a < b) document.write("</p><p>no")</script>
<form><p>Subscribe now, please! It is free.</p></form></div>
<aside><p>Other news, from today. Read on.</p></aside>
<section id="comments"><p>Nice article, I liked it. Really!</p></section><footer>&copy; 2020, all rights.</footer>"""


def test_main_text():
    article = "Café & more\nA first paragraph, with bold text and a link, that goes on. Then on.\nA second one. Short.\nitem one\nitem two"
    assert main_text(PAGE) == article
    assert main_text(PAGE.replace('<div class="content">', "<article>").replace("</form></div>", "</form></article>")) == article
    assert main_text("<p>only < text &lt;b&gt; <b>here") == "only < text <b> here"
    for odd in (None, "", " ", "<!-- open", "<div", "</p></b>", "<script>x", "<p " + 'a="' * 50):
        assert main_text(odd) == ""
    assert main_text("<div>" * 3000 + "deep, text." + "</div>" * 3000) == "deep, text."


BODY = """<h1>On rivers</h1><p>Rivers carry water, silt and stories. They bend, they flood, and they feed the plains below.</p>
<table><tr><td>Length</td><td>1200 km</td></tr></table><p>Some run dry in summer, but most do not. That is what the old maps say, at least.</p>
<blockquote><a href="x">All rivers run into the sea, yet the sea is not full.</a></blockquote><ul><li><a href="a">A survey of maps</a></li><li><a href="b">Notes on silt</a></li></ul>"""
TEXT = """On rivers
Rivers carry water, silt and stories. They bend, they flood, and they feed the plains below.
Length
1200 km
Some run dry in summer, but most do not. That is what the old maps say, at least.
All rivers run into the sea, yet the sea is not full.
A survey of maps
Notes on silt"""


def test_names_that_only_mention_other_parts():
    around = '<div class="site-nav"><a href="/">Home</a> <a href="/b">Rivers, lakes and seas</a></div>{}<div class="comment-list"><p>I liked this, thank you. More of it, please!</p></div><div class="main-footer">Imprint, terms.</div>'
    for name in ("layout-with-sidebar", "page-with-comments", "post share-enabled", "content search-result", "content"):
        assert main_text(f"<html><body>{around.format(f'<div class={chr(34)}{name}{chr(34)}>{BODY}</div>')}</body></html>") == TEXT
        assert main_text(f'<body><div class="{name}"><div class="text">{BODY}</div><div class="related-links"><a href="x">Seas, and more of them</a></div></div></body>') == TEXT


def test_article_elements_of_other_stories():
    teaser = '<article class="card"><h2>On lakes</h2><p>Lakes are still, mostly. Read on.</p></article>'
    for page in (f'<div class="story">{BODY}</div>{teaser}', f"{teaser}<main><div>{BODY}</div></main>", f"<main><article>{BODY}</article></main><p>Best site, ever.</p>"):
        assert main_text(f"<body><header><p>The site of sites, since 1999.</p></header>{page}</body>") == TEXT


def test_extract_text(spark):
    rows = [(1, "u", PAGE, "x", 1), (1, "u", PAGE, "x", 1), (None, None, None, None, None), (2, "v", "", "x", 1)]
    got = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, 0), (1, len(main_text(PAGE))), (1, len(main_text(PAGE))), (2, 0)]
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(1)
    htmls = [None, "", "same", "é" * 5000, "\r\n\r\nWARC/1.1\r\n\r\n", *["".join(rng.choices("ab<>é\n", k=rng.randint(1, 4000))) for _ in range(40)]]
    rows = [(i, rng.choice([None, f"http://x.org/ä b?{i}\n"]), rng.choice(htmls), "x", 1) for i in range(200)] + [(None, "u", "same", "x", 1), (None, "u", "alone", "x", 1)]
    pages = spark.createDataFrame(rows, SCHEMA)
    last = {}
    for i, _, h, *_ in rows:
        last[h or ""] = max(-1 if i is None else i, last.get(h or "", -1))
    want = []
    for i, url, h, *_ in rows:
        to = None if last[h or ""] in (i, -1) else last[h or ""]
        data = (h or "").encode()
        want.append((i, "response" if to is None else "revisit", to, url, payload_digest(data), len(data), data if to is None else None))
    archives = write_archives(pages, f"file:{tmp_path}/a")
    for size in (97, 3000, 1 << 20):
        got = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in read_archives(archives, size).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert read_archives(write_archives(pages.limit(0), f"file:{tmp_path}/b")).count() == 0


def test_gzip_header_inside_a_payload_is_no_record(tmp_path):
    import gzip
    import pyarrow as pa
    inner = b"\x1f\x8b\x08" * 50 + gzip.compress(b"not a record")
    data = b"".join(gzip.compress(record(k, None, inner, "X", None, "d"), compresslevel=0) for k in range(5))
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    for step in (1, 100, 333):
        assert sum(len(list(records_in_range(file, a, min(a + step, len(data))))) for a in range(0, len(data), step)) == 5


def test_names_of_shared_storage():
    names = {"/a/b": "file:///a/b", "file:/a": "file:///a", "file:///a": "file:///a", "s3a://bucket/a": "s3://bucket/a", "dbfs:/a": "file:///dbfs/a", "hdfs://host/a": "hdfs://host/a"}
    assert {k: storage_uri(k) for k in names} == names
