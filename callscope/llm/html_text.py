"""Main text of web pages by tag-path ratios.

Article text sits on few tag paths that hold long, punctuated stretches; menus
and adverts sit on paths of short ones. For every path from the root to a text
block, text length and punctuation per block are taken, smoothed over
neighbouring blocks of the page, multiplied and compared with the best path's.
The element that holds the chosen paths' text is the article, with all that is
in it. Elements that name their own purpose (nav, footer, class="ad") take no
part, unless the name only mentions one (class="page-with-comments") and the
page has next to nothing outside.
"""

from __future__ import annotations

import html
import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PUNCTUATION = re.compile(r"""[.,;:!?…。、，！？；：]""")

#: Elements within a line of text; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = set("script style textarea title xmp noembed".split())
#: Elements that never hold article text.
ASIDE = set("head nav footer aside form script style noscript template button select textarea iframe svg math canvas object audio video menu dialog title".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in class and id that mark an element as no part of the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar nav navbar navigation menu "
    "breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup "
    "comment comments disqus respond reply replies share sharing social related recommended pagination pager toolbar widget login search copyright disclaimer".split()
)
#: A class that only says what else is on the page, such as has-sidebar.
_ABOUT_OTHERS = re.compile(r"^(?:with|has|no|without|show|hide|is)[-_]")
#: Elements that a start tag of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LEAST_SHARE, MOST_LINKED = 0.15, 0.6
#: Share of the chosen paths' text that the article's element holds.
ROOT_SHARE = 0.8


class Block(NamedTuple):
    text: str
    path: int
    parents: tuple  # chain of element numbers: (number, parent chain)
    article: int  # number of the article element around it, negative for a main element, or 0
    linked: int
    doubtful: tuple  # elements around it that a part of their name marks as no article


class _Element(NamedTuple):
    tag: str
    path: int
    chain: tuple
    aside: bool
    header: bool
    article: int
    link: bool
    doubtful: tuple = ()


def _named_aside(tag: str, attributes: dict[str, str]) -> tuple[bool, bool]:
    """Whether a class or id says that the element is no part of the article, and whether a part of one does."""
    if tag in ("html", "body", "main"):
        return False, False
    names = [n for n in (attributes.get("class", "") + " " + attributes.get("id", "")).split() if not _ABOUT_OTHERS.match(n)]
    if any(n.lower() in ASIDE_NAMES for n in names):
        return True, False
    return False, tag != "article" and any(w.lower() in ASIDE_NAMES for n in names for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", n))


def _open(tag: str, raw: str, parent: _Element, paths: dict, number: int) -> _Element:
    attributes = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(raw)} if raw.strip(" /") else {}
    role = attributes.get("role", "").lower()
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
    named, doubtful = _named_aside(tag, attributes)
    aside = parent.aside or tag in ASIDE or role in ASIDE_ROLES or hidden or named
    article = parent.article
    if article <= 0 and (tag == "article" or "articleBody" in attributes.get("itemprop", "")):
        article = number
    elif not article and (tag == "main" or role == "main"):
        article = -number
    header = parent.header or tag == "header" or "header" in re.findall(r"[a-z]+", (attributes.get("class", "") + " " + attributes.get("id", "")).lower()) and tag not in ("html", "body")
    path = parent.path if tag in INLINE else paths.setdefault((parent.path, tag, attributes.get("class", "")), len(paths) + 1)
    chain = parent.chain if tag in INLINE or tag in ("html", "body") else (number, parent.chain)
    return _Element(tag, path, chain, aside, header, article, parent.link or tag == "a", (*parent.doubtful, number) if doubtful else parent.doubtful)


def text_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, without elements that name themselves as no part of the article."""
    blocks: list[Block] = []
    stack = [_Element("", 0, (), False, False, 0, False)]
    open_tags: dict[str, int] = {}
    paths: dict = {}
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                at = next(e for e in reversed(stack) if e.tag not in INLINE)
                blocks.append(Block(text, at.path, at.chain, at.article, linked, at.doubtful))
            pieces.clear()
            linked = 0

    def close(tags: set[str]) -> None:
        while stack[-1].tag not in tags:
            open_tags[stack.pop().tag] -= 1
        open_tags[stack.pop().tag] -= 1

    def add(text: str) -> None:
        nonlocal linked
        here = stack[-1]
        if text and not here.aside and (not here.header or any(open_tags.get(h) for h in _HEADINGS) and here.article):
            pieces.append(text)
            linked += len(text) if here.link else 0

    at = 0
    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            end_block()
        if found[1]:
            if open_tags.get(tag):
                close({tag})
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and open_tags.get("p"):
            close({"p"})
        group = CLOSES.get(tag)
        if group:
            inside = next((e.tag for e in reversed(stack) if e.tag in group or e.tag in ("ul", "ol", "dl", "table", "select")), "")
            if inside in group:
                close(group if tag != "tr" else {"tr"} if open_tags.get("tr") else group)
        stack.append(_open(tag, found[3] or "", stack[-1], paths, at))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    add(page[at:])
    end_block()
    return blocks


def _smooth(values: list[float]) -> list[float]:
    """Each value with its neighbours, by a Gaussian of one block's width."""
    near = [(k, math.exp(-k * k / 2)) for k in (-2, -1, 0, 1, 2)]
    out = []
    for i in range(len(values)):
        own = [(values[i + k], w) for k, w in near if 0 <= i + k < len(values)]
        out.append(sum(v * w for v, w in own) / sum(w for _, w in own))
    return out


def _values(blocks: list[Block]) -> list[float]:
    """How much like article text each block is: its path's text length and punctuation, smoothed over the page, less linked text."""
    sums: dict[int, list[float]] = {}
    for b in blocks:
        own = sums.setdefault(b.path, [0, 0, 0, 0])
        for k, v in enumerate((len(b.text), len(_PUNCTUATION.findall(b.text)), 1, b.linked)):
            own[k] += v
    lengths = _smooth([sums[b.path][0] / sums[b.path][2] for b in blocks])
    marks = _smooth([sums[b.path][1] / sums[b.path][2] for b in blocks])
    return [n * (0.5 + m) * max(0, 1 - sums[b.path][3] / sums[b.path][0]) for b, n, m in zip(blocks, lengths, marks, strict=True)]


def _without_asides(blocks: list[Block]) -> list[Block]:
    """Drop elements that a part of their name marks, unless next to nothing is left of the page outside."""
    if not any(b.doubtful for b in blocks):
        return blocks
    size = [len(b.text) - b.linked for b in blocks]
    inside = {e: sum(n for b, n in zip(blocks, size, strict=True) if e in b.doubtful) for b in blocks for e in b.doubtful}
    kept: set[int] = set()
    for e in sorted(inside, key=inside.__getitem__, reverse=True):
        rest = sum(n for b, n in zip(blocks, size, strict=True) if e not in b.doubtful and kept.issuperset(b.doubtful))
        if rest < LEAST_SHARE * inside[e]:
            kept.add(e)
    return [b for b in blocks if kept.issuperset(b.doubtful)]


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line a block; empty for a null or empty page."""
    blocks = _without_asides(text_blocks(page or ""))
    if not blocks:
        return ""
    values = _values(blocks)
    worth: dict[int, float] = {}
    for b, value in zip(blocks, values, strict=True):
        worth[b.article] = worth.get(b.article, 0) + value
    articles = {k: v for k, v in worth.items() if k > 0}
    if articles and 2 * sum(articles.values()) >= sum(worth.values()):
        return "\n".join(b.text for b in blocks if articles.get(b.article, -1) >= LEAST_SHARE * max(articles.values()))
    # Articles of little worth are teasers; the text is in a main element or in none.
    within = min(worth) if 2 * worth[min(worth)] >= sum(v for k, v in worth.items() if k <= 0) else 0
    own = [(b, v) for b, v in zip(blocks, values, strict=True) if b.article == within] or [*zip(blocks, values, strict=True)]
    scores: dict[int, float] = {}
    lengths: dict[int, list[int]] = {}
    for b, v in own:
        scores.setdefault(b.path, v)
        scores[b.path] = max(scores[b.path], v)
        text = lengths.setdefault(b.path, [0, 0])
        text[0], text[1] = text[0] + len(b.text), text[1] + b.linked
    linked = {p: s[1] > MOST_LINKED * s[0] for p, s in lengths.items()}
    chosen = {p for p, s in scores.items() if s >= LEAST_SHARE * max(scores.values()) and not linked[p]}
    root = _root([b for b, _ in own if b.path in chosen])
    # Headings, lists, tables and short paragraphs stand in the same element as the chosen blocks.
    return "\n".join(b.text for b, _ in own if (root in _numbers(b.parents) if root else b.path in chosen or not linked[b.path]))


def _numbers(chain: tuple) -> list[int]:
    out = []
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return out


def _root(blocks: list[Block]) -> int:
    """The innermost element that holds ROOT_SHARE of the blocks' text; 0 if only the page does."""
    held: dict[int, int] = {}
    for b in blocks:
        for e in _numbers(b.parents):
            held[e] = held.get(e, 0) + len(b.text)
    longest = max(blocks, key=lambda b: len(b.text), default=None)
    total = sum(len(b.text) for b in blocks)
    return next((e for e in (_numbers(longest.parents)[1:] if longest else ()) if held[e] >= ROOT_SHARE * total), 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) for every row, from its whole html.

    Null and empty pages give an empty text. Broken markup is read as far as it
    goes. Repeated rows are treated alike; other columns are ignored.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(page).encode("utf-8", "replace").decode() for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
