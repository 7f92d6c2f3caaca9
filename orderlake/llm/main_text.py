"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags from the root to
it. Text length and punctuation are added up for each tag path and set against
the number of blocks on it: articles have few, long, punctuated blocks, menus
many short ones. The two ratios are smoothed with those of the surrounding
path and fused into one value. The best path leads to the element that holds the
article, and all text in that element is kept, however short: lists, quotations,
captions, small sections, whatever they are called. Only what the page marks as
navigation, a form, an advert or reader comments is left out there. Outside that
element, paths well below the best one go, and so does what is named like a side part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import by_text_size, read_table

# elements whose content is not text of the page
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "math", "object"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "select", "button", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# a paragraph ends where one of these begins
ENDS_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
SAME_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HOLDS = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "main"}
# words in class or role of what is no part of an article wherever it stands
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor(?:ed|s)?|promo|nav|navbar|navigation|menu|breadcrumbs?|form|newsletter|subscribe|signup"
    r"|login|comments?|respond|disqus|replies)(?=$|[\s_-])",
    re.I,
)
# words in class, id or role that name a side part, unless it stands in the article
SIDE = re.compile(
    r"(?:^|[\s_-])(?:nav\w*|menu\w*|promo\w*|sponsor\w*|banner|sidebar\w*|side|footer|masthead|cookies?|consent|notices?|notification|alert"
    r"|popup|modal|overlay|search|comments?|reply|share|sharing|social|related|recommended|widget|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
# as in browsers, a quote opens a value only after an equals sign
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
PUNCTUATION = re.compile(r"[.,;:!?…。，！？؟]")


class Block(NamedTuple):
    """Text of a page: its tag path, where each tag of it stands in the page, and
    whether the page names it, or what it stands in, like a side part."""

    path: tuple[str, ...]
    opened: tuple[int, ...]
    side: bool
    text: str


def attributes(source: str) -> dict[str, str]:
    """The attributes of a tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def unseen(named: dict[str, str]) -> bool:
    style = "".join(named.get("style", "").lower().split())
    return "hidden" in named or "display:none" in style or named.get("aria-hidden", "").lower() == "true"


def text_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order; character references decoded, white
    space made one space. Unclosed and stray tags are taken as browsers take them in the
    common cases. Foreign parts (see ``FOREIGN`` and ``ASIDE``) are left out."""
    blocks: list[Block] = []
    path: list[str] = []
    opened: list[int] = []
    skipped = 0  # path length at which the part being skipped began, or 0
    held: list[str] = []
    held_path: tuple[str, ...] = ()
    held_opened: tuple[int, ...] = ()
    sides: list[int] = []  # path lengths at which side parts began
    held_side = False

    def flush() -> None:
        if held and (text := " ".join(unescape("".join(held)).split())):
            blocks.append(Block(held_path, held_opened, held_side, text))
        held.clear()

    def keep(text: str) -> None:
        nonlocal held_path, held_opened, held_side
        if not skipped and text:
            if not held:
                held_path = tuple(t for t in path if t.partition(".")[0] not in INLINE)
                held_opened = tuple(n for t, n in zip(path, opened) if t.partition(".")[0] not in INLINE)
                held_side = bool(sides)
            held.append(text)

    def close(upto: int) -> None:
        nonlocal skipped
        if any(t.partition(".")[0] not in INLINE for t in path[upto:]):
            flush()
        del path[upto:], opened[upto:]
        if skipped > upto:
            skipped = 0
        while sides and sides[-1] > upto:
            sides.pop()

    at = 0
    while m := TOKEN.search(html, at):
        keep(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].partition(".")[0] == tag:
                    close(i)
                    break
            continue
        if tag in RAW:
            if end := re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at):
                at = end.end()
            elif not m[3].endswith("/"):
                at = len(html)
            continue
        if tag in VOID:
            if tag in INLINE:
                keep(" ")
            else:
                flush()
            continue
        names = [t.partition(".")[0] for t in path[-12:]]
        closes = {"p"} if tag in ENDS_P else SAME_CLOSES.get(tag, set())
        for back, name in enumerate(reversed(names), 1):
            if name in closes:
                close(len(path) - back)
                break
            if name in HOLDS:
                break
        if tag not in INLINE:
            flush()
        has = attributes(m[3])
        kind = " ".join(filter(None, (has.get("class"), has.get("role"))))
        named = " ".join(filter(None, (kind, has.get("id"))))
        path.append(f"{tag}.{named}" if named else tag)
        opened.append(m.start())
        if skipped or tag in ("html", "body", "article", "main"):
            continue
        within = any(t.partition(".")[0] in ("article", "main") for t in path[:-1])
        if tag in ASIDE or tag == "header" and not within or FOREIGN.search(kind) or unseen(has):
            flush()
            skipped = len(path)
        elif tag not in HEADINGS and SIDE.search(named):
            flush()
            sides.append(len(path))
    # a tag cut off by the end of the page is no text
    keep(re.sub(r"<[!/?a-zA-Z][^<]*\Z", "", html[at:]))
    flush()
    return blocks


def _value(r: list[float]) -> float:
    """Of [characters, punctuation marks, blocks]."""
    return ((r[0] / r[2]) * (r[1] / r[2] + 0.1)) ** 0.5 * r[0] ** 0.5


def _content_root(text_path: tuple[str, ...], ratios: dict[tuple[str, ...], list[float]]) -> tuple[str, ...]:
    """The path of the element that holds the article with text on ``text_path``: the
    outermost article, else main, else the one whose whole text has the highest value."""
    for name in ("article", "main"):
        for i, tag in enumerate(text_path, 1):
            if tag.partition(".")[0] == name:
                return text_path[:i]
    best = text_path[:-1]
    held = [[0.0, 0.0, 0.0] for _ in range(len(best) + 1)]
    for path, r in ratios.items():
        for i in range(len(best) + 1):
            if path[:i] != best[:i]:
                break
            for k in range(3):
                held[i][k] += r[k]
    return best[: max(range(len(best) + 1), key=lambda i: (_value(held[i]), i))]


def content_blocks(blocks: list[Block], threshold: float = 0.2) -> list[str]:
    """The blocks of the article. A path's value is the geometric mean of its
    text and punctuation ratios after smoothing; the block elements around the
    text (the path without its last tag) carry the smoothed ratios. All blocks in the
    element that holds the best path's article are kept, and others whose path has
    ``threshold`` of the best value unless they are side parts. Where no element but the
    page itself holds the article's text, all blocks are judged like those others."""
    # side parts are considered only if there is nothing else
    ratios: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for b in [b for b in blocks if not b.side] or blocks:
        r = ratios[b.path]
        r[0] += len(b.text)
        r[1] += len(PUNCTUATION.findall(b.text))
        r[2] += 1
    if not ratios:
        return []
    around: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, r in ratios.items():
        for k in range(3):
            around[path[:-1]][k] += r[k]
    values = {path: _value(r) for path, r in around.items()}
    best = max(values, key=values.__getitem__)
    leading = max((path for path in ratios if path[:-1] == best), key=lambda path: ratios[path][0])
    root = _content_root(leading, ratios)
    roots = {b.opened[: len(root)] for b in blocks if b.path == leading}
    whole_page = all(tag.partition(".")[0] in ("html", "body") for tag in root)

    def stays(b: Block) -> bool:
        if b.opened[: len(root)] in roots and not whole_page:
            return True
        return b.path in ratios and values[b.path[:-1]] >= threshold * values[best]

    return [b.text for b in blocks if stays(b)]


def main_text(html: str | None, threshold: float = 0.2) -> str:
    return "\n\n".join(content_blocks(text_blocks(html or ""), threshold))


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``
    (page_id, url, html). Null, empty and text-free pages give an empty text;
    repeated rows stay repeated; other columns are left out."""
    page = pages.select("page_id", "url", "html")
    out = "page_id {}, url string, text string, n_chars long".format(page.schema["page_id"].dataType.simpleString())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches, "html"):
            texts = [main_text(h, threshold) for h in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return page.mapInArrow(extract, out)


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
