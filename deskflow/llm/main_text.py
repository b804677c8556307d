"""Main text of web pages by minimum-cut labelling of their text blocks.

A small classifier gives each block a cost for calling it content and one for calling it
boilerplate: these become the capacities of its edges to the two terminals. Neighbouring blocks
and blocks close to each other in the document tree are tied by smoothness edges. The minimum
cut of this network is the cheapest labelling as a whole, so that a short paragraph follows
the article around it.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.DOTALL
)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
SILENT = {
    "script", "style", "template", "noscript", "svg", "iframe", "select", "textarea", "title", "object", "annotation",
    "annotation-xml",
}
# Of these, the ones that hold elements, perhaps of their own kind; the others end at the first end tag.
NESTING = {"template", "noscript", "svg", "select", "object", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a block; any other tag ends the block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
    # Formulas.
    "math", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts",
    "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder",
    "munderover", "semantics",
}
# Elements that an opening tag of the same kind, or of the other ones named, closes.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_HINTS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "related", "replies", "respond",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words at the end of a class name that say where the element is, and words at its start that tell a state.
PLACES = {"left", "right", "top", "bottom", "first", "last", "primary", "secondary"}
STATES = {"has", "no", "with", "without", "is", "not", "show", "hide", "enable", "disable"}
CONTENT_HINTS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
# So many of the elements around a text that speak for boilerplate are remembered.
MAX_DEPTH = 20
# Capacities, in hundredths of a unit of log-odds.
NEXT_TO, SAME_PARENT = 60, 90


@dataclass
class Block:
    text: str
    linked: int
    parent: int
    content: int
    against: tuple[int, ...]
    boilerplate: int = 0


def _names_boilerplate(words: list[str]) -> bool:
    """Whether a class name, cut into words, names a kind of boilerplate.

    Its last word says what the element is: ``cookie-notice`` is a notice, but ``comments-open`` and
    ``has-sidebar`` describe a page that may hold an article.
    """
    named = [w for i, w in enumerate(words) if w not in PLACES or not i]
    return bool(named) and named[-1] in BOILERPLATE_HINTS and named[0] not in STATES


def _hint_cost(tag: str, attributes: str) -> tuple[int, int]:
    """What an element says about the text in it: evidence for content and for boilerplate."""
    content = 500 if tag in CONTENT_TAGS else 0
    boilerplate = 1500 if tag in BOILERPLATE_TAGS else 0
    if "=" in attributes and tag not in ("html", "body"):
        for found in HINT.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").split():
                words = [w.lower() for w in WORDS.findall(name)]
                if _names_boilerplate(words):
                    boilerplate = 1500
                elif CONTENT_HINTS.intersection(words):
                    content = max(content, 200)
    return content, boilerplate


def _nested_ends(html: str, tag: str) -> dict[int, int]:
    """Where each element of a kind ends, by its start; elements without an end tag are left out."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    tags = rf"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?){re.escape(tag)}(?=[\s/>])([^>]*)>"
    for found in re.finditer(tags, html, re.IGNORECASE | re.DOTALL):
        if found[2] is None:
            continue
        if not found[2]:
            if not found[3].rstrip().endswith("/"):
                opened.append(found.start())
        elif opened:
            ends[opened.pop()] = found.end()
    return ends


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, each with the evidence of the elements around it."""
    blocks: list[Block] = []
    # Open elements: tag, number, evidence for content, elements that speak for boilerplate, in an article.
    stack: list[tuple[str, int, int, tuple[int, ...], bool]] = [("", 0, 0, (), False)]
    # Elements around the first article; whatever they are called, they are no boilerplate.
    around_article: set[int] | None = None
    parts: list[str] = []
    linked = number = 0
    links = 0
    nested_ends: dict[str, dict[int, int]] = {}
    never_closed: set[str] = set()

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e[0] not in INLINE and e[0] != "p")
            blocks.append(Block(text, min(linked, len(text)), holder[1], stack[-1][2], stack[-1][3]))
        parts.clear()
        linked = 0

    def silent_end(tag: str, start: int, inside: int) -> int:
        """Where to go on after the opening tag of a silent element."""
        if tag in NESTING:
            if tag not in nested_ends:
                nested_ends[tag] = _nested_ends(html, tag)
            return nested_ends[tag].get(start, inside)
        end = None if tag in never_closed else re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, inside)
        if end:
            return end.end()
        never_closed.add(tag)
        # Without an end tag, code runs to the end of the page; of other elements only the tag goes.
        return size if tag in ("script", "style") else inside

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(e[0] == "a" for e in stack[depth:])
        del stack[depth:]

    at, size, last_tag = 0, len(html), html.rfind(">")
    while at < size:
        if at > last_tag:
            parts.append(html[at:])
            break
        token = TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            piece = token[0]
            if piece[:2] not in ("<!", "<?"):
                parts.append(piece)
                linked += len(piece) if links else 0
            continue
        tag = tag.lower()
        if token[1]:
            if tag not in INLINE:
                flush()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            elif tag == "br":
                parts.append(" ")
            continue
        if tag in SILENT:
            if not token[3].rstrip().endswith("/"):
                at = silent_end(tag, token.start(), at)
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
            if stack[-1][0] in INLINE or stack[-1][0] in CLOSED_BY:
                # Text-level elements and paragraphs left open end where a new block begins.
                depth = len(stack)
                while depth > 1 and (stack[depth - 1][0] in INLINE or stack[depth - 1][0] == "p"):
                    depth -= 1
                if depth > 1 and tag in (CLOSED_BY.get(stack[depth - 1][0]) or ()):
                    depth -= 1
                close(depth)
        elif tag == "br":
            parts.append(" ")
        if tag in VOID or token[3].endswith("/"):
            continue
        number += 1
        content, boilerplate = _hint_cost(tag, token[3])
        _, _, outer_content, against, article = stack[-1]
        if tag in CONTENT_TAGS and around_article is None:
            around_article = {*against}
        # A page header is boilerplate, the header of an article holds its title.
        if boilerplate or tag == "header" and not article:
            against = (*against[-MAX_DEPTH:], number)
        stack.append((tag, number, max(content, outer_content), against, article or tag in CONTENT_TAGS))
        links += tag == "a"
    flush()
    for block in blocks:
        block.boilerplate = 1500 if set(block.against) - (around_article or set()) else 0
    return blocks


def costs(block: Block) -> tuple[int, int]:
    """Costs of calling a block boilerplate and of calling it content."""
    words = block.text.count(" ") + 1
    content = block.content + min(words, 40) * 5 + (80 if block.text[-1] in ".!?…。" else 0)
    boilerplate = block.boilerplate + 80 + 300 * block.linked // len(block.text)
    return content, boilerplate


def minimum_cut(terminals: list[tuple[int, int]], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut (Dinic's maximum flow).

    ``terminals`` holds the capacities from the source and to the sink of each node, ``ties``
    (node, node, capacity in both directions).
    """
    spare = [a - b for a, b in terminals]
    links: list[list[int]] = [[] for _ in terminals]
    heads: list[int] = []
    room: list[int] = []
    for a, b, capacity in ties:
        links[a].append(len(heads))
        links[b].append(len(heads) + 1)
        heads += (b, a)
        room += (capacity, capacity)
    while True:
        level = [0 if s > 0 else -1 for s in spare]
        queue = deque(i for i, s in enumerate(spare) if s > 0)
        reached = False
        while queue:
            node = queue.popleft()
            for edge in links[node]:
                if room[edge] and level[heads[edge]] < 0:
                    level[heads[edge]] = level[node] + 1
                    reached = reached or spare[heads[edge]] < 0
                    queue.append(heads[edge])
        if not reached:
            return [depth >= 0 for depth in level]
        following = [0] * len(links)
        for source in [i for i, s in enumerate(spare) if s > 0]:
            path: list[int] = []
            node = source
            while spare[source] > 0:
                if spare[node] < 0:
                    flow = min(spare[source], -spare[node], *(room[e] for e in path))
                    spare[source] -= flow
                    spare[node] += flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], source
                elif following[node] < len(links[node]):
                    edge = links[node][following[node]]
                    if room[edge] and level[heads[edge]] == level[node] + 1:
                        path.append(edge)
                        node = heads[edge]
                    else:
                        following[node] += 1
                elif path:
                    node = heads[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The blocks labelled as content, one to a line."""
    blocks = blocks_of(html or "")
    ties, last_of = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT_TO))
        if block.parent in last_of:
            ties.append((last_of[block.parent], i, SAME_PARENT))
        last_of[block.parent] = i
    kept = minimum_cut([costs(b) for b in blocks], ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    White space inside a block becomes one space, character references are decoded, and blocks
    are joined in page order by a line end. A null or empty page, or one without any content,
    has an empty text. Null and repeated ids are passed on; other columns are ignored.
    """
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return chosen.mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
