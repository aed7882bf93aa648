"""The main text of web pages: block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides what it can: blocks in
menus, footers, forms and the like are out by their markup; others are judged by length, by the
share of common function words, which prose has and lists lack, and by the share of linked text.
Short blocks and borderline ones stay open. The second pass gives these the label of the nearest
decided blocks around them, so a heading goes with its text and a stray label with its menu.

An <article> or <main> is one more sign. Its blocks pass the same rules, but those that lack function
words stay open there instead of falling, and open ones look to the decided blocks of the article first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.common import free_name

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)\]\]>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>|</?[a-zA-Z][^>]*\Z""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is no text of the page.
SKIPPED = frozenset("script style noscript template textarea select svg math iframe object title head canvas audio video button".split())
# Without a closing tag these run to the end of the page. Of others only the tag itself is dropped then.
RAW = frozenset("script style textarea".split())
# A second opening tag of these ends the first element.
NEVER_NESTED = frozenset("button select".split())
# Elements that end a block of text, and those of them that hold other blocks.
CONTAINERS = frozenset("div section article main nav header footer aside form ul ol dl table tbody thead tfoot tr figure details dialog fieldset blockquote body menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre hr figcaption address caption summary legend option html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers that never hold the article, and words in class, id or role that say the same.
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " nav navigation navbar menu breadcrumb breadcrumbs pagination pager sidebar widget footer complementary contentinfo"
    " cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search"
    " comment comments commentlist disqus respond reply replies share sharing social related recommended".split()
)
# Words that go with these in the name of an element. Within an article other words do not: a "login-guide" is text.
NAME_FILLERS = frozenset("area bar block box button buttons container content form group icons inline inner item items link links list message post posts section slot text thread unit widget wrap wrapper".split())
READER_WORDS = frozenset("comment comments commentlist disqus respond reply replies".split())
# An <article> in one of these is a teaser. The names count only as a whole: "has-sidebar" marks whole pages.
SIDES = frozenset("nav footer aside menu dialog".split())
SIDE_NAMES = frozenset("sidebar widget related recommended".split())

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with be by this have from or an which you not at"
    " der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach"
    " le la les de des du et en un une est que qui dans pour par sur pas au ce il elle plus ne se sont avec"
    " el los las del y una por con para su al lo como más pero sus o si no"
    " di che il per non della sono nel gli uma do da em os dos não mais het een van op te zijn voor met".split()
)

LONG, SHORT = 200, 70  # characters
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.32, 0.25
MANY_LINKS, ALMOST_ALL_LINKS = 0.3, 0.9
IN, OUT, OPEN = "in", "out", "open"


@dataclass
class Block:
    """A run of text between block-level tags; ``linked`` counts its characters inside links."""

    inside: bool
    outside: bool
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Element:
    name: str
    article: bool
    outside: bool
    readers: bool
    side: bool


def _enter(name: str, rest: str, parent: Element) -> Element:
    """The state inside a container. An article within a marked container counts as article again, unless that is a sidebar."""
    words: set[str] = set()
    names: set[str] = set()
    hidden = False
    for attribute, *values in ATTRIBUTE.findall(rest) if rest else ():
        attribute, value = attribute.lower(), next((v for v in values if v), "")
        if attribute in ("class", "id", "role"):
            for whole in value.split():
                parts = {w.lower() for w in NAME_PART.findall(whole)}
                if not parent.article or parts <= OUTSIDE_WORDS | NAME_FILLERS:
                    words |= parts
            names.update(value.lower().split())
        elif attribute == "style":
            hidden |= "display:none" in value.replace(" ", "").lower()
        else:
            hidden |= value.lower() != "false"
    if name == "body":
        return Element(name, False, False, False, False)
    readers = parent.readers or hidden or bool(words & READER_WORDS)
    side = name != "main" and (parent.side or name in SIDES or bool(names & SIDE_NAMES))
    if name in ("article", "main"):
        return Element(name, not (readers or side), readers or side, readers, side)
    outside = parent.outside or readers or name in OUTSIDE or bool(words & OUTSIDE_WORDS) or (name == "header" and not parent.article)
    return Element(name, parent.article, outside, readers, side)


def blocks(html: str) -> list[Block]:
    """The page's blocks with text, in order, with white space tidied and references decoded."""
    found: list[Block] = []
    open_elements = [Element("", False, False, False, False)]
    current, in_link, heading, at, end = Block(False, False), False, False, 0, len(html)
    unclosed: set[str] = set()  # names without a closing tag in the rest of the page

    def add(text: str) -> None:
        if text:
            current.pieces.append(text)
            if in_link:
                current.linked += len(text)

    def close() -> Block:
        if current.pieces:
            current.text = " ".join(unescape("".join(current.pieces)).split())
            if current.text:
                found.append(current)
        return Block(open_elements[-1].article, open_elements[-1].outside, heading)

    while at < end:
        tag = TAG.search(html, at)
        if not tag:
            add(html[at:])
            break
        add(html[at : tag.start()])
        at = tag.end()
        if tag["cdata"]:
            add(tag["cdata"])
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            if name in CONTAINERS:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth].name == name:
                        del open_elements[depth:]
                        break
            elif name == "a":
                in_link = False
        elif name in SKIPPED:
            if not tag["rest"].endswith("/") and name not in unclosed:
                opening = "?" if name in NEVER_NESTED else ""
                closing = re.compile(rf"</{opening}{name}\b[^>]*>", re.I).search(html, at)
                if not closing:
                    unclosed.add(name)
                    at = end if name in RAW else at
                elif closing[0].startswith("</"):
                    at = closing.end()
            continue
        elif name in CONTAINERS:
            open_elements.append(_enter(name, tag["rest"], open_elements[-1]))
        elif name == "a":
            in_link = True
        if name in BLOCKS:
            heading = name in HEADINGS and not tag["end"]
            current = close()
        elif name in ("br", "img", "wbr"):
            current.pieces.append(" " if name == "br" else "")
    close()
    return found


def stop_word_share(block: Block) -> float:
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def first_label(block: Block, stop_words: float, known_language: bool = True) -> str:
    """What the block's own properties decide.

    In an article, text with links is still text; only blocks that are little else fall, and no headings.
    Where no block of the page has function words, its language is unknown and length decides.
    """
    if block.outside:
        return OUT
    linked = block.linked / len(block.text)
    if linked > (ALMOST_ALL_LINKS if block.inside else MANY_LINKS) and not (block.inside and block.heading):
        return OUT
    if len(block.text) < SHORT:
        return OPEN
    if not known_language:
        return IN
    if stop_words >= MANY_STOP_WORDS or (stop_words >= SOME_STOP_WORDS and len(block.text) >= LONG):
        return IN
    return OPEN if block.inside or stop_words >= SOME_STOP_WORDS else OUT


def _nearest(labels: list[str], places: list[int], in_article: bool) -> dict[int, str]:
    """For each of these places the label of the nearest decided one among them, if any is decided.

    Of two equally near the one after it counts, since headings lead their text. In an article text
    counts before anything else that is equally near.
    """
    decided = [i for i in places if labels[i] != OPEN]
    found, after = {}, 0
    for i in places if decided else ():
        while after < len(decided) and decided[after] < i:
            after += 1
        around = decided[max(after - 1, 0) : after + 1]
        found[i] = labels[min(around, key=lambda j: (abs(i - j), in_article and labels[j] != IN, -j))]
    return found


def settle(labels: list[str], inside: list[bool]) -> list[bool]:
    """Give every open block the label of the nearest decided block.

    Blocks of a marked article follow decided blocks of the article, and stay if it has none. So do
    all open blocks of a page with nothing decided.
    """
    article = [i for i, is_inside in enumerate(inside) if is_inside]
    near = _nearest(labels, list(range(len(labels))), False) | dict.fromkeys(article, IN) | _nearest(labels, article, True)
    return [(near.get(i, IN) if label == OPEN else label) == IN for i, label in enumerate(labels)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = blocks(html or "")
    shares = [stop_word_share(b) for b in page]
    known_language = any(share >= SOME_STOP_WORDS and len(b.text) >= SHORT for b, share in zip(page, shares) if not b.outside)
    kept = settle([first_label(b, share, known_language) for b, share in zip(page, shares)], [b.inside and not b.outside for b in page])
    return "\n".join(b.text for b, keep in zip(page, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of every page.

    A null or empty page, and one without prose, gives an empty text. Repeated rows give repeated
    results. If the input has a column ``text`` already, the new one is ``_text``.
    """
    text = free_name(pages, "text")
    rest = [f for f in pages.schema.fields if f.name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            kept = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*kept.columns, texts], names=[*kept.schema.names, text])

    return pages.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"`{text}` string"]))
