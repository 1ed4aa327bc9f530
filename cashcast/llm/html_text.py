"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at block-level tags.  First pass: blocks in menus, forms, adverts,
notices, comments and the like are out, and so are blocks that are mostly links; long blocks
with many function words are in, long ones with hardly any are out, and the rest, short or
ambiguous, stay open.  Second pass: open blocks inherit the label of the nearest block that
is decided, the one before them if two are equally near.

Pages that mark their article (``article`` or ``main``) are judged inside it, where a lack of
function words alone does not put a block out and neighbours from outside have no say.
Where nothing is decided, open blocks are in.

Null and empty pages give an empty text.  Tags cut off at the end of a page are dropped.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cashcast.llm.common import FUNCTION_WORDS, blocks, read_table

MOST_LINKS = 0.5
SHORT = 70
FEW_WORDS, MANY_WORDS = 0.1, 0.25

_WORDS = frozenset(w for words in FUNCTION_WORDS.values() for w in words.split())
# What has no visible text, up to its end tag or the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
_CONTAINERS = _BLOCKS - frozenset("p hr h1 h2 h3 h4 h5 h6 html body".split())
_OUT = frozenset("nav aside footer form menu dialog button label fieldset".split())
# Words in class, id and role that name what is not part of an article.
_OUT_NAMES = frozenset("""ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header
masthead comment comments disqus reply replies share sharing social related recommended newsletter subscribe signup login
search pagination widget contentinfo complementary""".split())


@dataclass
class Block:
    text: str
    n_linked: int
    out: bool
    article: bool


def _names(attributes: str) -> set[str]:
    found = (a or b or c for a, b, c in _ATTRIBUTE.findall(attributes))
    return {w for value in found for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())}


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order, with white space and references resolved."""
    out: list[Block] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, whether all inside is out, whether it is an article
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, linked, any(o for _, o, _ in open_tags), any(a for _, _, a in open_tags)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS or name == "button" or name == "label":
            close()
            in_link = in_link and name not in _CONTAINERS
            if name not in _CONTAINERS and name not in _OUT:
                continue
            if m[2]:
                where = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
                if where is not None:
                    del open_tags[where:]
            elif not m[4].endswith("/"):
                article = name in ("article", "main")
                inside = article or any(a for _, _, a in open_tags)
                bad = name in _OUT or (name == "header" and not inside) or bool(_HIDDEN.search(m[4])) or (
                    not article and bool(m[4].strip()) and not _OUT_NAMES.isdisjoint(_names(m[4])))
                open_tags.append((name, bad, article))
    if at < len(page):
        add(page[at:])
    close()
    return out


def label(block: Block) -> bool | None:
    """First pass: True for text, False for the rest of the page, None if the block alone does not tell."""
    if block.out or block.n_linked > MOST_LINKS * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    words = block.text.lower().split()
    share = sum(w in _WORDS for w in words) / len(words)
    return True if share >= MANY_WORDS else False if share < FEW_WORDS and not block.article else None


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: each open label becomes that of the nearest decided one; True if there is none."""
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, x in enumerate(labels):
        last = (i, x) if x is not None else last
        before.append(last)
    out, following = [True] * len(labels), None
    for i in range(len(labels) - 1, -1, -1):
        following = (i, labels[i]) if labels[i] is not None else following
        near = [x for x in (before[i], following) if x]
        if near:
            out[i] = min(near, key=lambda x: abs(x[0] - i))[1]
    return out


def main_text(page: str | None) -> str:
    """The text blocks of a page, joined by one space."""
    found = page_blocks(page or "")
    if any(b.article and not b.out for b in found):
        found = [b for b in found if b.article]
    found = [b for b in found if not b.out]
    return " ".join(b.text for b, good in zip(found, inherit([label(b) for b in found])) if good)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""
    types = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "html"):
            texts = [main_text(h) for h in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"{types}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))
