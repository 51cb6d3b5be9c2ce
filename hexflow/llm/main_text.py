"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and commas to the elements around
it, fewer with each step up.  An element's points are discounted by the share of
its text that stands in links.  The best element holds the article.  On pages without
an article element, the text around it that isn't made of links belongs to it as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import read_table

#: Elements that never hold article text, with all they contain.
DROPPED = set("head nav footer aside script style noscript template button select textarea iframe svg object menu dialog".split())
#: Elements whose content isn't markup: it ends at their own end tag only.
RAW = set("script style textarea title noscript iframe template svg".split())
#: Elements within a line; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are a paragraph of their container rather than a container.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre tr td th caption figcaption ul ol dl table tbody thead blockquote".split())
#: An open element that ends when the same or a similar one begins.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
#: Words in class, id or role that mark what readers write, which can be longer than the article.
DISCUSSION = "comments?(?:list|area|section|thread)?|disqus|replies"
#: Those that mark menus, adverts, forms and notices, and those that page builders put on any part of a page.
BOILERPLATE = ("ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|form|masthead|menu|nav|navbar|navigation|"
               "newsletter|notices?|popup|promo|related|search|share|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar")
LAYOUT = "modal|widget"
#: A container with this share of the page's text outside links can be the article in spite of such a word.
SPARED = ((DISCUSSION, None), (BOILERPLATE, 0.9), (LAYOUT, 0.5))
#: Another article element stays if it has this share of the best one's score.
SIBLING_SHARE = 0.2
#: Blocks and elements with a larger share of their text in links are lists of links.
LINKED_SHARE = 0.4

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$)|</?[A-Za-z][^>]*(?:>|$)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


def _words(words: str) -> re.Pattern:
    """These words as parts of a name; after has-, no- or with- they tell about the rest of the page."""
    return re.compile(rf"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)({words})(?![a-z])", re.IGNORECASE)


_SPARED = [(_words(words), share) for words, share in SPARED]
#: Within text only names that are nothing but such a word count, as in "share-links" but not in "share-price".
_WHOLE = re.compile(rf"({DISCUSSION}|{BOILERPLATE}|{LAYOUT})([-_](s|links?|buttons?|label|list|text|box|bar))?", re.IGNORECASE)


class _Element:
    """An element with what its ancestors tell about it, and sums over the text in it."""

    __slots__ = ("tag", "parent", "depth", "dropped", "marks", "holder", "article", "link", "headed", "gone", "plain", "points", "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, marks: str = ""):
        self.tag, self.parent, self.dropped, self.marks = tag, parent, dropped, marks
        self.depth = parent.depth + 1 if parent else 0
        # The container that the element's text stands in, the innermost article around it.
        self.holder = parent.holder if parent and (tag in PARAGRAPHS or tag in INLINE) else self
        self.article = self if tag == "article" else parent and parent.article
        self.link = tag == "a" or bool(parent and parent.link)
        self.headed = tag == "h1"
        self.gone = False

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


@dataclass(slots=True)
class _Block:
    holder: _Element
    text: str
    linked: int


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    """A new element; containers with unwanted names are only marked, since these can stand on the article too."""
    if parent.dropped or tag in DROPPED or tag == "header" and not parent.article:
        return _Element(tag, parent, True)
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = " ".join(found.get(name, "") for name in ("class", "id", "role"))
    if tag in INLINE or tag in PARAGRAPHS and tag not in ("ul", "ol", "dl", "table"):
        return _Element(tag, parent, "hidden" in found or any(map(_WHOLE.fullmatch, names.split())))
    if tag in PARAGRAPHS:
        return _Element(tag, parent, "hidden" in found or any(words.search(names) for words, _ in _SPARED))
    names += " form" if tag == "form" else ""
    unwanted = tag != "main" and any(words.search(names) for words, _ in _SPARED)
    return _Element(tag, parent, "hidden" in found, names if unwanted else "")


def _blocks(page: str) -> tuple[list[_Element], list[_Block]]:
    """All elements, outer ones first, and the text blocks outside dropped ones, in page order."""
    here = _Element("html", None)
    elements, blocks = [here], []
    pieces: list[str] = []
    open_ = Counter()
    linked = at = 0

    def end_block():
        nonlocal pieces, linked
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append(_Block(here.holder, text, min(linked, len(text))))
        pieces, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text and not here.dropped:
            pieces.append(text := html.unescape(text))
            linked += len(text.strip()) if here.link else 0

    def close(tags: set[str]):
        """Close all elements up to the innermost one of these."""
        nonlocal here
        while here.parent:
            tag, here = here.tag, here.parent
            open_[tag] -= 1
            if tag in tags:
                break

    while match := _TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br" and not here.dropped:
            pieces.append(" ")
        if closing:
            if open_[tag]:
                close({tag})
            continue
        if tag in VOID or tag in ("html", "body"):
            continue
        ends = CLOSED_BY.get(tag, ())
        if any(open_[t] for t in ends):
            around = here
            while around.parent and around.tag in INLINE:
                around = around.parent
            if around.tag in ends:
                close(ends)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>]|$)[^>]*(?:>|$)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if not attributes.endswith("/") or tag not in INLINE:
            here = _opened(tag, attributes, here)
            open_[tag] += 1
            elements.append(here)
    add(page[at:])
    end_block()
    return elements, blocks


def _score(elements: list[_Element], blocks: list[_Block]) -> None:
    """Give every element its sums over the blocks: points that halve with each step up, and characters."""
    for element in elements:
        element.plain = element.chars = element.linked = 0
        element.points = 0.0
    for block in blocks:
        holder, n = block.holder, len(block.text)
        holder.points += 1 + block.text.count(",") + min(n / 100, 3)
        holder.chars += n
        holder.linked += block.linked
        holder.plain += n - block.linked
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.points += element.points / 2
        parent.chars += element.chars
        parent.linked += element.linked
        parent.plain += element.plain
        parent.headed |= element.headed


def _wanted(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """The blocks outside containers with unwanted names, which go kind by kind.

    An outermost article element stays, and so does a container with enough of the
    text that is left, or for discussions one with the page's main heading.  A kind that
    all text outside links belongs to tells nothing, and stays.
    """
    for words, share in _SPARED:
        _score(elements, blocks)
        total = elements[0].plain
        for element in elements:
            spared = element.tag == "article" and not element.parent.article or (element.headed if share is None else element.plain >= share * total)
            element.gone = bool(element.parent and element.parent.gone) or bool(element.marks) and not spared and bool(words.search(element.marks))
        left = [b for b in blocks if not b.holder.gone]
        if any(b.linked < len(b.text) for b in left):
            blocks = left
    return blocks


def main_text(page: str) -> str:
    """The article of a page, one line for each block; empty if the page has no text outside dropped elements.

    Character references are decoded, white space inside a block becomes one space,
    and unclosed or cut off tags end where a browser ends them.
    """
    elements, blocks = _blocks(page)
    blocks = _wanted(elements, blocks)
    if not blocks:
        return ""
    _score(elements, blocks)
    best = max((e for e in elements if e.chars), key=lambda e: (e.score, e.depth))
    article, whole = best.article, best
    if article:
        least = SIBLING_SHARE * article.score
        chosen = {e for e in elements if e is article or e.parent is article.parent and e.tag == "article" and not e.marks and e.score >= least}
    else:
        chosen = {best}
        # Up to the largest element around the best one that isn't mostly links.
        while whole.tag != "main" and whole.parent and whole.parent.linked <= LINKED_SHARE * whole.parent.chars:
            whole = whole.parent
    inside, around = set(), set()
    for element in elements:
        if element in chosen or element.parent in inside:
            inside.add(element)
        if not article and (element is whole or element.parent in around):
            around.add(element)
    return "\n".join(b.text for b in blocks if b.holder in inside or b.holder in around and b.linked <= LINKED_SHARE * len(b.text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null page counts as empty, and other columns are ignored."""
    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = pages.select("page_id", "url", "html")
    kinds = dict(columns.dtypes)
    return (columns.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def corpus_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
