"""Main text of web pages, found by the ratio of text to tags along each tag path."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

# Elements that start a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary
table tbody td tfoot th thead title tr ul""".split())

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose content is not text of the page; all but the last hold no further tags.
RAW = frozenset("script style textarea title template noscript iframe select svg".split())

# Elements that frame a page, unless they hold most of its text.
FRAMES = frozenset("nav header footer aside form button dialog menu head".split())

# Words in class, id and role attributes that name the same, or adverts, notices and comments.
FRAME_WORDS = re.compile(r"""(?ix)(?<![a-z])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|pager|pagination
|header|masthead|footer|foot|sidebar\w*|side|widget\w*|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login
|cookies?|consent|gdpr|notices?|popup|modal|overlay|alert|disclaimer|comments?|commentlist|replies|reply|respond|disqus|reviews?
|complementary|contentinfo|navigation|search|form|toolbar|skip|hidden|copyright|legal|tags?)(?![a-z])""")

# Those of them that can hold more text than the article does.
FIRM_WORDS = re.compile(r"""(?ix)(?<![a-z])(comments?|commentlist|replies|reply|respond|disqus|reviews?|cookies?|consent|gdpr
|disclaimer|copyright|legal|ads?|advert\w*|sponsor\w*|promo\w*)(?![a-z])""")

# What marks the head of an article as well as that of a page, and the words that tell the page's.
HEAD_WORDS = re.compile(r"(?i)(?<![a-z])header(?![a-z])")
PAGE_WORDS = re.compile(r"(?i)(?<![a-z])(site|page|global|top|main|masthead|logo)(?![a-z])")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that are parts of an article and never all of it.
PARTS = HEADINGS | frozenset("""address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary table tbody
tfoot th thead tr ul""".split())

# An end tag that is left out before the start of these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.S)
_NAMES = re.compile(r"""(?is)\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"""(?is)\bhidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?]")


#: Share of a page's text at which an element no longer counts as a frame, by kind of mark: what is
#: hidden always does, and comments or adverts may well be longer than the article.
HIDDEN, FIRM, LOOSE = 2.0, 0.9, 0.5


class Piece(NamedTuple):
    """Text between two tags; the marked elements around its block, and those within the block."""

    text: str
    around: tuple[int, ...]
    within: tuple[int, ...]
    linked: bool


@dataclass
class Block:
    """A run of text between block tags: the tags and numbers of the elements around it."""

    path: tuple[str, ...]
    places: tuple[int, ...]
    pieces: list[Piece] = field(default_factory=list)
    text: str = ""
    linked: int = 0


class Element(NamedTuple):
    tag: str
    place: int
    around: tuple[int, ...]
    within: tuple[int, ...]


def _mark(tag: str, rest: str, open_tags: list[Element]) -> float | None:
    """Kind of frame that an element seems to be, if any."""
    if rest and _HIDDEN.search(rest):
        return HIDDEN
    if tag in FRAMES and not (tag == "header" and any(t.tag in ("article", "main") for t in open_tags)):
        return LOOSE if tag == "form" else FIRM
    if not rest or tag in ("html", "body", "article", "main"):
        return None
    names = " ".join("".join(m) for m in _NAMES.findall(rest)).replace("_", "-")
    if not FRAME_WORDS.search(names):
        return None
    return FIRM if FIRM_WORDS.search(names) else LOOSE


def _may_head_article(tag: str, rest: str) -> bool:
    """Whether a marked element may be the head of an article: only its being a header marks it."""
    names = " ".join("".join(m) for m in _NAMES.findall(rest or "")).replace("_", "-")
    return ((tag == "header" or bool(HEAD_WORDS.search(names))) and (tag == "header" or tag not in FRAMES)
            and not FRAME_WORDS.search(HEAD_WORDS.sub("", names)) and not PAGE_WORDS.search(names))


def blocks_of(page: str) -> tuple[list[Block], dict[int, float], set[int]]:
    """All blocks in page order, their texts without frames; the frames; and the frames that are headers
    and may belong to an article."""
    open_tags, marks, headers = [Element("", 0, (), ())], {}, set()
    found, current, at, count = [], None, 0, 0

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            kept = [t for t in open_tags if t.tag in BLOCKS]
            current = Block(tuple(t.tag for t in kept), tuple(t.place for t in kept))
            found.append(current)
        current.pieces.append(Piece(html.unescape(text), open_tags[-1].around, open_tags[-1].within,
                                    any(t.tag == "a" for t in open_tags)))

    def close(depth: int) -> None:
        del open_tags[depth:]

    while match := _TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        ending, tag, rest = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCKS:
            current = None
        if ending:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].tag == tag), 0)
            if depth:
                if any(t.tag in BLOCKS for t in open_tags[depth:]):
                    current = None
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:  # a paragraph ends where another block starts
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].tag in BLOCKS), 0)
            if depth and (open_tags[depth].tag == "p" or tag in CLOSED_BY.get(open_tags[depth].tag, ())):
                close(depth)
        count += 1
        mark, (_, _, around, within) = _mark(tag, rest, open_tags), open_tags[-1]
        if mark:
            marks[count] = mark
            if mark < HIDDEN and _may_head_article(tag, rest):
                headers.add(count)
        own = (count,) if mark else ()
        open_tags.append(Element(tag, count, around + within + own, ()) if tag in BLOCKS else
                         Element(tag, count, around, within + own))
    add(page[at:])
    frames = _frames(found, marks)
    for block in found:
        _fill(block, frames)
    return found, frames, headers


def _frames(blocks: list[Block], marks: dict[int, float]) -> dict[int, float]:
    """The marked elements that do frame the page.  One that holds most of the text is the page's
    own body; links don't count.  If hardly any text is outside loosely marked elements, they say nothing."""
    pieces = [({*p.around, *p.within}, len(p.text.strip())) for b in blocks for p in b.pieces if not p.linked]
    frames = {place: HIDDEN for place, mark in marks.items() if mark == HIDDEN}
    for kind in (FIRM, LOOSE):
        pieces = [(places, n) for places, n in pieces if not places & frames.keys()]
        total, held = sum(n for _, n in pieces), defaultdict(int)
        for places, n in pieces:
            for place in places:
                held[place] += n
        chosen = {place: kind for place, mark in marks.items() if mark == kind and held[place] <= kind * total}
        if kind == LOOSE and sum(n for places, n in pieces if not places & chosen.keys()) <= (1 - FIRM) * total:
            break
        frames |= chosen
    return frames


def _fill(block: Block, frames: dict[int, float]) -> None:
    """Sets a block's text from its pieces outside frames.  A loosely marked tag within the block is a
    label when it comes first; later it is a part of the sentence."""
    kept: list[Piece] = []
    for piece in block.pieces:
        inner = [frames[x] for x in piece.within if x in frames]
        if any(x in frames for x in piece.around) or inner and (
                max(inner) > LOOSE or not any(p.text.strip() for p in kept)):
            continue
        kept.append(piece)
    block.text = _SPACE.sub(" ", "".join(p.text for p in kept)).strip()
    block.linked = sum(len(p.text) for p in kept if p.linked)


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, by a bell-shaped weight."""
    weights = np.exp(-np.arange(-1, 2) ** 2 / 2)
    padded = np.pad(values, 1, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(page: str | None, spread: float = 0.5) -> str:
    """Main text of a page, one line per block.

    All blocks of one tag path share its ratios: text length per block, and punctuation per
    block, link text left out.  Both are smoothed in page order and multiplied; paths above
    ``spread`` standard deviations are content.  The smallest element that holds all of it, with
    its title, is the article, and gives all its blocks, short ones too, except those in frames.
    A header within the article is its own."""
    every, frames, headers = blocks_of(page or "")
    blocks = [b for b in every if b.text]
    if not blocks:
        return ""
    by_path: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for b in blocks:
        sums = by_path[b.path]
        sums[0] += max(0, len(b.text) - b.linked)
        sums[1] += len(_PUNCTUATION.findall(b.text)) if b.linked < len(b.text) / 2 else 0
        sums[2] += 1
    length, points = (np.array([by_path[b.path][i] / by_path[b.path][2] for b in blocks]) for i in (0, 1))
    fused = _smooth(length) * (1 + _smooth(points))
    least = min(spread * fused.std(), fused.max())
    content = (fused >= least) & (length * (1 + points) >= least)  # not by its neighbours alone
    article = _article(blocks, [b for b, chosen in zip(blocks, content) if chosen] or blocks)
    if article is None:
        return "\n".join(b.text for b in blocks)
    inside, others = [b for b in every if article in b.places], {x: kind for x, kind in frames.items() if x not in headers}
    if inside[0].path[inside[0].places.index(article)] not in ("html", "body"):
        for block in inside:
            if not block.text:
                _fill(block, others)
    return "\n".join(b.text for b in inside if b.text)


def _article(blocks: list[Block], content: list[Block]) -> int | None:
    """The element that holds all content and its title; None for the whole page.

    Lists, tables and single blocks are parts of an article.  An element named article or main
    that holds the content is taken whole.  Elsewhere the element grows as long as that adds a
    heading before the content, and more text than links."""
    around = list(zip(content[0].path, content[0].places))
    while around and not all(around[-1][1] in b.places for b in content):
        around.pop()
    while around and (around[-1][0] in PARTS or all(b.places[-1] == around[-1][1] for b in blocks if around[-1][1] in b.places)):
        around.pop()
    for name in ("article", "main"):
        if named := [place for tag, place in around if tag == name]:
            return named[-1]
    article = around.pop()[1] if around else None
    for place in [*(place for _, place in reversed(around)), None] if article else []:
        inside = [article in b.places for b in blocks]
        added = [(i, b) for i, b in enumerate(blocks) if not inside[i] and (place is None or place in b.places)]
        if 2 * sum(b.linked for _, b in added) > sum(len(b.text) for _, b in added):
            break
        if any(i < inside.index(True) and HEADINGS & {*b.path} for i, b in added):
            article = place
    return article


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (empty if there is none) of every page.

    Character references are decoded, white space within a block is one space, blocks are joined
    by line ends.  A null page counts as empty; repeated rows are extracted each; broken markup
    is read as far as tags can be told; an empty table gives no rows."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield batch.set_column(2, "text", texts)
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
