"""Main text of web pages, read from the slots of each host's page template.

Pages of a host are filled into a template.  Its parts give themselves away:
tags and texts that belong to the same piece of template occur equally often
on every page, so they share one occurrence vector.  Spark condenses the vector
of each tag and text to a number and groups those with equal vectors into
classes.  A class is valid if its parts keep one order on all pages and lie in
one gap of the class around it.  The valid classes, nested this way, are the
template, and what varies between their parts fills its slots.

Names of elements and words in class names only judge what is in a slot: text in
menus, footers, adverts and the like is left out, and so are slots that hold
little but links.  The page of a host with few pages is a single slot.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows
from crashframe.session import ensure_checkpoint_dir

#: Hosts with fewer different pages have no template; template parts are on this share of a host's pages.
MIN_PAGES = 10
MIN_SHARE = 0.8
MIN_CLASS_TOKENS = 3
#: Token that every page has once.
WHOLE_PAGE = 0
#: Templates are sent to all executors up to this many tokens, and joined by host beyond.
MAX_BROADCAST_TOKENS = 2_000_000
#: An article element with less than this share of the page's text is a teaser; a slot with more of it in links is a menu.
MIN_ARTICLE = 0.25
MENU_LINKS = 0.8
#: Elements nested deeper are taken as neighbours, as browsers do.
MAX_DEPTH = 512

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?/][^>]*>""", re.S)
#: For the rest of a page with a tag that only ends inside of quotes.
PLAIN_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden|style)(?=[\s=/]|$)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content.  The head counts as one, as both of its tags may be missing.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that hold characters and no elements, and others whose text isn't the page's.
RAW = frozenset("script style textarea title iframe".split())
SKIPPED = RAW | frozenset("noscript template svg math object select".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr br""".split())
SIDE_ELEMENTS = frozenset("nav header footer aside form button dialog menu".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: A class name or id marks what is not part of an article if it has one of these words
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar
    navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget cookie cookies consent gdpr notice
    notices banner popup modal overlay newsletter subscribe subscription signup login comment comments disqus replies
    respond share sharing social related recommended pagination pager toolbar""".split())
#: and besides only words like these, which tell place or form.
PLACE_WORDS = frozenset("""area bar block bottom box button buttons center col column container content desktop fixed form
    global group holder icons inner item items left link links list main message mobile module outer page panel placeholder
    posts primary reader region right row secondary section site slot sticky sub text thread title top unit user widgets wrap
    wrapper zone""".split())
#: Side elements of these kinds count as such only while they hold no more than half of the page's text.
MAY_HOLD_PAGE = frozenset("form header dialog banner modal overlay popup widget notice promo promotion login share social".split())
#: An open element of the first kind ends when one of the second begins inside the same list or table.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table".split())


class Element(NamedTuple):
    """An open element, with what it inherits from those around it."""

    name: str
    path: int
    sides: tuple[int, ...] = ()  # side elements around the text; negative if one can hold the whole page
    article: bool = False
    skipped: bool = False


class Text(NamedTuple):
    """A block of text: its characters in links, and the elements that it stands in."""

    text: str
    links: int
    sides: tuple[int, ...]
    article: bool


def _number(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(map(str, parts))) - 2**63


@lru_cache(maxsize=10_000)
def _read_attributes(tag: str, attributes: str) -> tuple[str, str]:
    """The element's class name, and why it holds no article text: an element name, a role or a word; empty if it may."""
    name_of_class, reason = "", tag if tag in SIDE_ELEMENTS else ""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "class":
            name_of_class = value
        if reason or tag in ("html", "body", "main"):
            continue
        if name == "hidden" or (name, value.lower()) == ("aria-hidden", "true") or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            reason = "hidden"
        elif name == "role" and value.lower() in SIDE_ROLES:
            reason = value.lower()
        elif name in ("class", "id"):
            for word in value.split():
                parts = [p.lower() for p in NAME_PART.findall(word)]
                side = [p for p in parts if p in SIDE_WORDS]
                if side and all(p in SIDE_WORDS or p in PLACE_WORDS for p in parts):
                    reason = side[0]
    return name_of_class, reason


def read_page(html: str) -> tuple[list[int], list[Text | None]]:
    """The page's tags and texts in order, as numbers, and beside each text what is known of it.

    Equal tags and texts in equal elements have equal numbers.  Block elements
    divide the text; character references are decoded and white space becomes
    single blanks.  A skipped element without an end tag ends with the element
    around it.  Each character is read once, whatever is broken.
    """
    tokens: list[int] = []
    texts: list[Text | None] = []
    stack = [Element("", 0)]
    pieces: list[str] = []
    links = elements = in_link = 0
    markup, last_end = MARKUP, html.rfind(">")
    unclosed: set[str] = set()  # raw elements that have no end tag in the rest of the page

    def close_block() -> None:
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            around = stack[-1]
            tokens.append(_number(around.path, text))
            texts.append(Text(text, links, around.sides, around.article))
        pieces.clear()
        links = 0

    def add_text(raw: str) -> None:
        nonlocal links
        if raw and not stack[-1].skipped:
            pieces.append(unescape(raw))
            if in_link:
                links += len(pieces[-1].strip())

    at = look = 0
    while True:
        begin = html.find("<", look)
        if begin < 0:
            add_text(html[at:])
            break
        if not (html[begin + 1:begin + 2].isalpha() or html[begin + 1:begin + 2] in ("/", "!", "?")):
            look = begin + 1
            continue
        mark = markup.match(html, begin) if begin < last_end or html.startswith("<!--", begin) else None
        if not mark and begin < last_end and markup is MARKUP:
            markup = PLAIN_MARKUP
            mark = markup.match(html, begin)
        if not mark and begin < last_end:
            look = begin + 1
            continue
        add_text(html[at:begin])
        if not mark:  # a tag that the end of the page cuts off
            break
        at = look = mark.end()
        tag = mark[2] and mark[2].lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
            in_link = 0
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not mark[1]
        if mark[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == tag:
                    del stack[depth:]
                    break
        elif tag in SKIPPED:
            closing = None
            if tag in RAW and tag not in unclosed:
                closing = _end_of(tag).search(html, at)
            if closing:
                at = look = closing.end()
            elif not (tag in ("svg", "math") and mark[3].endswith("/")) and len(stack) < MAX_DEPTH:
                if tag in RAW:
                    unclosed.add(tag)
                stack.append(stack[-1]._replace(name=tag, skipped=True))
        elif tag not in VOID:
            if tag == "body" and all(e.name != "body" for e in stack):
                while stack[-1].name not in ("", "html"):
                    stack.pop()
            elif tag not in INLINE:
                _end_implied(stack, tag)
            around = stack[-1]
            if around.skipped:
                if len(stack) < MAX_DEPTH:
                    stack.append(around._replace(name=tag))
                continue
            name_of_class, side = _read_attributes(tag, mark[3])
            if tag == "header" and around.article:
                side = ""  # an article's own heading
            path = around.path
            if tag not in INLINE:
                path = _number(path, tag, name_of_class)
                tokens.append(path)
                texts.append(None)
            sides = around.sides
            if side:
                elements += 1
                sides += (-elements if side in MAY_HOLD_PAGE else elements,)
            if len(stack) < MAX_DEPTH:
                stack.append(Element(tag, path, sides, around.article or tag in ("article", "main")))
    close_block()
    return tokens, texts


@lru_cache(maxsize=None)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.I)


def _end_implied(stack: list[Element], tag: str) -> None:
    """Close the paragraph, list item or cell that ends where a block element begins."""
    ends = SIBLINGS.get(tag, ())
    for depth in range(len(stack) - 1, 0, -1):
        name = stack[depth].name
        if name == "p" or name in ends:
            del stack[depth:]
            return
        if name in SCOPES or (name not in INLINE and not ends):
            return


def fit_template(tokens: list[int], classes: dict[int, int]) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """How the classes lie on one page: a number for each class's order and place, and the slot of every token.

    The number is zero where a class doesn't keep one order or crosses another
    one.  A slot is a class and the number of its parts that come before.
    """
    parts: dict[int, dict[int, None]] = {}
    found: dict[int, list[int]] = {}
    for token in tokens:
        group = classes.get(token)
        if group is not None:
            found.setdefault(group, []).append(token)
            parts.setdefault(group, {})[token] = None
    order = {g: list(tokens_of) for g, tokens_of in parts.items()}
    whole = {g for g, once in order.items() if found[g] == once * (len(found[g]) // len(once))}
    place = {token: i for g in whole for i, token in enumerate(order[g])}
    around: dict[int, set[tuple[int, int]]] = {g: set() for g in whole}
    crossed: set[int] = set()
    opened: list[tuple[int, int]] = [(WHOLE_PAGE, 0)]
    slots = []
    for token in tokens:
        if token in place:
            group = classes[token]
            if place[token] == 0:
                around[group].add(opened[-1])
                opened.append((group, 0))
            while len(opened) > 1 and opened[-1][0] != group:
                crossed.add(opened.pop()[0])
            if len(opened) > 1:
                opened.pop()
                if place[token] + 1 < len(order[group]):
                    opened.append((group, place[token] + 1))
        slots.append(opened[-1])
    return {g: _number(order[g], around[g]) if g in whole - crossed and len(around[g]) == 1 else 0 for g in order}, slots


def main_text(html: str, classes: dict[int, int] | None = None) -> str:
    """The text in the slots of a page's template that belongs to its article, blocks joined by an empty line."""
    tokens, texts = read_page(html)
    slots = fit_template(tokens, classes)[1] if classes else [(WHOLE_PAGE, 0)] * len(tokens)
    blocks = [(slot, text) for token, slot, text in zip(tokens, slots, texts) if text and not (classes and token in classes)]
    total = sum(len(t.text) for _, t in blocks)
    held: dict[int, int] = {}
    inside: dict[tuple[int, int], int] = {}
    linked: dict[tuple[int, int], int] = {}
    for slot, text in blocks:
        for side in text.sides:
            held[side] = held.get(side, 0) + len(text.text)
        inside[slot] = inside.get(slot, 0) + len(text.text)
        linked[slot] = linked.get(slot, 0) + text.links
    kept = [t for slot, t in blocks if all(side < 0 and 2 * held[side] > total for side in t.sides)
            and (t.article or slot[0] == WHOLE_PAGE or linked[slot] <= MENU_LINKS * inside[slot])]
    article = [t for t in kept if t.article]
    if sum(len(t.text) for t in article) >= MIN_ARTICLE * sum(len(t.text) for t in kept):
        kept = article or kept
    return "\n\n".join(t.text for t in kept)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def page_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the tokens of the host's template, each with the number of its class.

    Pages of a host with the same text count as one, whatever their addresses
    and links are: an article is no template because it is served often.
    """
    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, digests, values, counts, tags = [], [], [], [], []
        for row, html in enumerate(batch.column(1).to_pylist()):
            found: dict[int, list[int]] = {WHOLE_PAGE: [1, 1]}
            numbers, texts = read_page(html or "")
            for number, text in zip(numbers, texts):
                found.setdefault(number, [0, text is None])[0] += 1
            rows += [row] * len(found)
            digests += [_number(*[t.text for t in texts if t])] * len(found)
            values += found
            counts += [n for n, _ in found.values()]
            tags += [bool(tag) for _, tag in found.values()]
        at = pa.array(np.array(rows, np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), pa.array(digests, pa.int64()), pa.array(values, pa.int64()), pa.array(counts, pa.int32()),
             pa.array(tags, pa.bool_())], ["host", "page", "token", "n", "is_tag"])

    found = map_rows(pages.where("host != ''").select("host", "html"), tokens,
                     "host string, page long, token long, n int, is_tag boolean").distinct()
    vectors = (found.groupBy("host", "token", "is_tag")
               .agg(F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"))
               .where(F.col("pages") >= MIN_SHARE * MIN_PAGES).checkpoint())
    sizes = vectors.where((F.col("token") == WHOLE_PAGE) & (F.col("pages") >= MIN_PAGES)).select(
        "host", F.col("pages").alias("host_pages"))
    frequent = vectors.where(F.col("token") != WHOLE_PAGE).join(sizes, "host").where(
        F.col("pages") >= MIN_SHARE * F.col("host_pages"))
    classes = (frequent.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens"), F.bool_or("is_tag").alias("has_tag"))
               .where((F.size("tokens") >= MIN_CLASS_TOKENS) & F.col("has_tag")).drop("has_tag").checkpoint())

    def fit(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, groups, fits = [], [], []
        for row, (html, template) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            for group, number in fit_template(read_page(html or "")[0], _classes(template))[0].items():
                rows.append(row)
                groups.append(group)
                fits.append(number)
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(groups, pa.int64()),
                                           pa.array(fits, pa.int64())], ["host", "vector", "fit"])

    fitted = map_rows(_with_templates(pages, _by_host(classes), "inner").select("host", "html", "template"), fit,
                      "host string, vector long, fit long")
    valid = fitted.groupBy("host", "vector").agg(F.min("fit").alias("least"), F.max("fit").alias("most")).where(
        (F.col("least") == F.col("most")) & (F.col("least") != 0))
    return _by_host(classes.join(valid, ["host", "vector"], "left_semi"))


def _by_host(classes: DataFrame) -> DataFrame:
    return classes.groupBy("host").agg(F.collect_list(F.struct("vector", "tokens")).alias("template"))


def _classes(template: list[dict] | None) -> dict[int, int]:
    return {token: group["vector"] for group in template or () for token in group["tokens"]}


def _with_templates(pages: DataFrame, templates: DataFrame, how: str) -> DataFrame:
    """The pages with their host's template, which goes to all executors only if all templates are small."""
    templates = templates.checkpoint()
    tokens = F.aggregate("template", F.lit(0), lambda n, group: n + F.size(group["tokens"]) + 1)
    size = templates.agg(F.sum(tokens)).first()[0] or 0
    return pages.join(F.broadcast(templates) if size <= MAX_BROADCAST_TOKENS else templates, "host", how)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Blocks are joined by an empty line.  A null or empty page has an empty
    text; pages without a host are extracted without a template.  Repeated rows
    each have their text, other columns are ignored, and an empty table has no
    rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    known = _with_templates(rows, page_templates(rows), "left")

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html or "", _classes(template)) for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                           pa.array([len(t) for t in texts], pa.int64())],
                                          ["page_id", "url", "text", "n_chars"])

    return map_rows(known.select("page_id", "url", "html", "template"), extract,
                    "page_id long, url string, text string, n_chars long")
