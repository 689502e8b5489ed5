"""Main text of web pages by two passes of rules over their text blocks."""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches

#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i if in into is it its not of on or our she so
    than that the their there they this to was we were which who will with would you your
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist
    mit nach nicht noch nur oder sich sie sind so über um und uns von vor war wie wir wird zu zum zur
    al como con de del el en entre es esta este fue ha la las lo los más no nos o para pero por que se sin sobre su sus
    un una y ya
    au aux avec ce ces cette dans des du elle est et il ils je l le les leur mais ne nous on ou où par pas plus pour
    qu que qui sa ses son sont sur une vous
    """.split()
)

#: Blocks with more of their text in links than this are navigation.
MAX_LINK_DENSITY = 0.4

#: Longer blocks with this share of stop words are running text; shorter ones depend on their neighbours.
MIN_STOP_DENSITY, SHORT_WORDS = 0.15, 12

#: What counts as a word: what white space separates, and each character of scripts that don't use it
#: (Thai, Lao, Burmese, Khmer, Japanese and Chinese).
_WORD = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]|[^\s\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]+")

#: Elements whose content is raw text, which only their end tag ends, and others whose content is no text of the page.
_RAW = "script style title noscript iframe textarea".split()
_HIDDEN = frozenset("template svg object canvas select button audio video math datalist".split())
_BLOCKS = frozenset(
    """
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1
    h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead
    tr ul
    """.split()
)
_AROUND = frozenset("nav aside footer menu dialog".split())
_CLOSED_BY_NEXT = frozenset("option p li dt dd td th tr".split())

#: Names of readers' comments.
_COMMENTS = r"(?:blog|page|post|reader|user)?comments?(?:area|block|body|box|form|list|section|thread|wrap\w*)?"

#: Words in class, id and role that hint at what surrounds an article.
_AROUND_NAMES = re.compile(
    r"(?<!\bwith)(?<!\bhas)(?<!\bno)(?:^|[\s_-])(?:ad|ads|advert\w*|adbox|banner|breadcrumbs?|" + _COMMENTS + r"|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Those of them that name texts of others than the page's author, however long these are.
_FOREIGN_NAMES = re.compile(r"ads?|advert.*|adbox|" + _COMMENTS + r"|consent|cookies?|disqus|gdpr|modal|newsletter|notices?|popup|promo.*|related|replies|signup|sponsor.*|subscribe")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'])*?\shidden(?=[\s=/]|$)""", re.I)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(_RAW) + r")(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I,
)


@dataclass
class Block:
    text: str
    section: int
    in_article: bool
    around: bool
    link_density: float
    hints: tuple[tuple[int, str], ...] = ()
    good: bool | None = None

    @cached_property
    def is_long(self) -> bool:
        """Whether the block has enough words to be judged by itself, and few of them are links."""
        return self.link_density <= MAX_LINK_DENSITY and next(islice(_WORD.finditer(self.text), SHORT_WORDS, None), None) is not None

    @cached_property
    def has_stop_words(self) -> bool:
        words = [w.strip(".,;:!?()\"'«»“”").lower() for w in self.text.split()]
        return sum(w in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * len(words)


def running_text(blocks: list[Block]) -> list[Block]:
    """The long blocks with stop words; all long ones if none has any, as in other languages."""
    long = [b for b in blocks if b.is_long]
    return [b for b in long if b.has_stop_words] or long


def _weigh_hints(blocks: list[Block], wrappers: set[int]) -> None:
    """Decide which forms and named elements surround the main text, and mark their blocks.

    Those that hold the page's title or its article wrap the main text, and so do those that
    hold most of the running text, be it in one element or in many of the same name. Names of
    comments, notices and the like need the title or article.
    """
    for block in blocks:
        block.hints = tuple(h for h in block.hints if h[0] not in wrappers)
    running = running_text([b for b in blocks if not b.around and not any(_FOREIGN_NAMES.fullmatch(name) for _, name in b.hints)])
    half = sum(len(b.text) for b in running) / 2
    sizes = Counter()
    for block in running:
        for part in {part for hint in block.hints for part in hint}:
            sizes[part] += len(block.text)

    def wraps(hints: tuple[tuple[int, str], ...], i: int) -> bool:
        """Whether the element, or it and others of its name that don't hold it, has most of the running text."""
        number, name = hints[i]
        return max(sizes[number], sizes[name] - max((sizes[n] for n, other in hints[:i] if other == name), default=0)) > half

    for block in blocks:
        block.hints = tuple(h for i, h in enumerate(block.hints) if not wraps(block.hints, i))
    for block in blocks:
        block.around = block.around or bool(block.hints)


def _hidden_ends(tokens: list[re.Match], size: int) -> dict[int, int]:
    """Where each hidden element ends, by the number of its start tag.

    One that isn't closed before the block around it ends at the next block-level tag.
    """
    ends: dict[int, int] = {}
    open_: list[tuple[str, int]] = []
    unended: list[int] = []
    counts = Counter()
    for i, token in enumerate(tokens):
        tag = (token["tag"] or "").lower()
        if tag not in _HIDDEN and tag not in _BLOCKS:
            continue
        if tag in _BLOCKS and tag != "option":
            ends.update((start, token.start()) for start in unended)
            unended.clear()
        if token["end"]:
            while counts[tag]:
                last, start = open_.pop()
                counts[last] -= 1
                if last == tag:
                    if tag in _HIDDEN:
                        ends[start] = token.end()
                        unended = [u for u in unended if u < start]
                    break
        elif tag not in ("html", "body", "hr") and not (tag in ("svg", "math") and token["attributes"].endswith("/")):
            open_.append((tag, i))
            counts[tag] += 1
            if tag in _HIDDEN:
                unended.append(i)
    ends.update((start, size) for start in unended)
    return ends


def text_blocks(page: str) -> list[Block]:
    """Split a page into the texts between block-level tags, with what the tags say about them."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, bool, bool, tuple[tuple[int, str], ...]]] = [("", 0, False, False, ())]
    wrappers: set[int] = set()
    seen: set[str] = set()
    parts: list[str] = []
    linked, in_link, sections = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, section, in_article, around, hints = open_[-1]
            blocks.append(Block(text, section, in_article, around, min(1.0, linked / len(text)), hints))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    at = 0
    tokens = list(_TOKEN.finditer(page))
    hidden_ends = _hidden_ends(tokens, len(page))
    for i, token in enumerate(tokens):
        if token.start() < at:
            continue
        add(page[at : token.start()])
        at = hidden_ends.get(i, token.end())
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            in_link = False
            if token["end"]:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
                if depth:
                    del open_[depth:]
            elif tag not in ("html", "body", "hr"):
                if tag in _CLOSED_BY_NEXT and open_[-1][0] == tag:
                    open_.pop()
                _, section, in_article, around, hints = open_[-1]
                names = " ".join(a or b or c for _, a, b, c in _ATTRIBUTE.findall(token["attributes"]))
                own = {name.strip(" \t\r\n\f_-").lower() for name in _AROUND_NAMES.findall(names)} | ({"form"} if tag == "form" else set())
                if tag in ("article", "main", "h1") and not own and not around and tag not in seen:
                    seen.add(tag)
                    wrappers.update(number for number, _ in hints)
                apart = tag in _AROUND or (tag == "header" and not in_article) or bool(_HIDDEN_ATTRIBUTE.match(token["attributes"]))
                if apart or own or tag in ("article", "main"):
                    sections += 1
                    section = sections
                hints += tuple((sections, name) for name in sorted(own))
                open_.append((tag, section, in_article or tag in ("article", "main"), around or apart, hints))
    add(page[at:])
    close()
    _weigh_hints(blocks, wrappers)
    return blocks


def classify(blocks: list[Block]) -> None:
    """Mark blocks as main text or not.

    The first pass decides by place, link density, length and stop words. Long blocks without stop
    words, such as lists, are main text too if their section holds running text or is an article,
    or if the page has no other running text. Short blocks are left open. They take the label of the
    nearest decided block, one of their own section if there is any; at equal distance main text
    wins. Open blocks of an article or page in which nothing is decided are main text. Links between
    main texts of one article belong to it.
    """
    inside = [b for b in blocks if not b.around]
    sections = {b.section for b in running_text(inside)}
    for block in blocks:
        if block.around or block.link_density > MAX_LINK_DENSITY:
            block.good = False
        elif block.is_long:
            block.good = block.in_article or block.section in sections
    decided = [(i, b.section, b.good) for i, b in enumerate(blocks) if b.good is not None]
    by_section: dict[int, list[tuple[int, bool]]] = {}
    for i, section, good in decided:
        by_section.setdefault(section, []).append((i, good))
    everywhere = [(i, good) for i, _, good in decided]
    for i, block in enumerate(blocks):
        if block.good is None:
            near = by_section.get(block.section) or ([] if block.in_article else everywhere)
            block.good = _nearest(near, i)
    _keep_links_between(inside)


def _keep_links_between(blocks: list[Block]) -> None:
    """Mark blocks of links as main text where main text of the same article stands before and after them."""
    before: Block | None = None
    links: list[Block] = []
    for block in blocks:
        if block.link_density > MAX_LINK_DENSITY:
            links.append(block)
            continue
        if before and before.good and block.good and before.section == block.section:
            for link in links:
                link.good = link.in_article and link.section == block.section
        before, links = block, []


def _nearest(decided: list[tuple[int, bool]], i: int) -> bool:
    at = bisect(decided, (i, False))
    near = decided[max(0, at - 1) : at + 1]
    return min(near, key=lambda x: (abs(x[0] - i), not x[1]))[1] if near else True


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in order, joined by empty lines; `` if there is none."""
    blocks = text_blocks(page or "")
    classify(blocks)
    return "\n\n".join(b.text for b in blocks if b.good)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page (page_id, url, html).

    Returns page_id, url, text and n_chars. The text is that of the article, without menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments; forms and
    sidebars by name that wrap the article itself don't count as such. It is empty
    for a null or empty page, or one without main text. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return in_small_batches(pages).select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
