"""Reading book records and author links out of fetched HTML.

This runs inside Spark tasks, one Arrow batch of pages at a time. A page of
plain markup is split into tags and text by one regular expression; any other
page goes, whole, to the standard library's ``html.parser`` tokenizer, which
gives the same tree in about twice the time. Pages are real-world markup:
classes in any order, entities, void and unclosed tags, and decoy markup
inside scripts and comments. The small tree built here follows two rules:
an end tag closes the nearest open element of that name (and everything
opened inside it), and an end tag with no open element of that name is
ignored, so an unclosed element ends where its parent ends. Comment and
script/style text is never markup and never counts as text.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text, not part of the page's visible text.
RAW_TEXT_TAGS = frozenset({"script", "style"})

BOOK_ITEMTYPE = "http://schema.org/Book"
UNKNOWN_TITLE = "Unknown Title"

# One piece of plain markup: text, an end tag, a start tag with its attributes, a script or style
# with its content, or a comment or declaration. The last group takes the rest of a page that is not plain.
_ATTRIBUTES = r'((?:[ \t\n]+[a-zA-Z][a-zA-Z0-9:_-]*(?:="[^"&]*(?:&#?[a-zA-Z0-9]+;[^"&]*)*")?)*)[ \t\n]*'
_PLAIN = re.compile(
    r"([^<]+)|</([a-zA-Z][a-zA-Z0-9]*)>"
    rf"|<(script|style){_ATTRIBUTES}>([^<]*(?:<(?!!--|/\s*(?i:script|style))[^<]*)*)</\3>"
    rf"|<([a-zA-Z][a-zA-Z0-9]*){_ATTRIBUTES}(/?)>"
    r"|<!--(?!-?>)[^-]*(?:-[^-]+)*-->|<![a-zA-Z][^>]*>"
    r"|((?s:.+))"
)
_NAME_AND_VALUE = re.compile(r'([a-zA-Z][a-zA-Z0-9:_-]*)(?:="([^"]*)")?')
# Elements that some tokenizers read as text up to their end tag: plain only without markup inside.
_TEXT_ONLY_TAGS = frozenset("iframe noembed noframes noscript plaintext textarea title xmp".split())
_NO_CLASSES: frozenset = frozenset()

# An Arrow batch can hold thousands of pages; the books of so many are in a worker's memory together.
PAGES_AT_ONCE = 100


class Node:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else _NO_CLASSES

    def descendants(self):
        """Element descendants in document order (pre-order), excluding self."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += [c for c in reversed(node.children) if isinstance(c, Node)]

    def text(self) -> str:
        """All text below this element, joined without separators."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    """Builds the small tree from start tags, end tags and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open = [self.root]

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _attributes(source: str) -> dict:
    return {name.lower(): unescape(value) for name, value in _NAME_AND_VALUE.findall(source)} if source else {}


def parse_plain(html: str) -> Node | None:
    """The tree of a page of plain markup, or None when any part of it is not plain."""
    root = Node("#document", {})
    opened = [root]
    text_only = None
    for text, end_tag, raw_tag, raw_attributes, raw, tag, attributes, closed, rest in _PLAIN.findall(html):
        if text:
            opened[-1].children.append(unescape(text))
            continue
        end_tag = end_tag.lower()
        if rest or (text_only and end_tag != text_only):
            return None
        text_only = None
        if tag:
            tag = tag.lower()
            if tag in RAW_TEXT_TAGS or (closed and tag in _TEXT_ONLY_TAGS):
                return None
            node = Node(tag, _attributes(attributes))
            opened[-1].children.append(node)
            if not closed and tag not in VOID_TAGS:
                opened.append(node)
                text_only = tag if tag in _TEXT_ONLY_TAGS else None
        elif end_tag:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == end_tag:
                    del opened[i:]
                    break
        elif raw_tag:
            node = Node(raw_tag, _attributes(raw_attributes))
            node.children.append(raw)
            opened[-1].children.append(node)
    return None if text_only else root


def parse(html: str) -> Node:
    # Browsers read '<![' like any other unknown declaration, up to the next '>'.
    html = html.replace("<![", "<!")
    root = parse_plain(html)
    return root if root is not None else parse_any(html)


def parse_any(html: str) -> Node:
    """The tree of any page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def book_containers(root: Node) -> list[Node]:
    return [
        n for n in root.descendants() if n.tag == "tr" and n.attrs.get("itemtype") == BOOK_ITEMTYPE
    ]


def book_record(container: Node) -> tuple[str, str | None, list[str]]:
    """(title, series note, grey-text fragments) of one book container."""
    title = UNKNOWN_TITLE
    series_note = None
    grey: list[str] = []
    title_seen = False
    for node in container.descendants():
        if not title_seen and "bookTitle" in node.classes:
            title_seen = True
            span = next((d for d in node.descendants() if d.tag == "span"), None)
            if span is not None:
                title = span.text().strip()
        if "greyText" in node.classes:
            text = node.text().strip()
            grey.append(text)
            if series_note is None and node.tag == "span" and "smallText" in node.classes:
                series_note = text
    return title, series_note, grey


def author_href(root: Node) -> str | None:
    """href of the first <a> with class token 'authorName'."""
    for node in root.descendants():
        if node.tag == "a" and "authorName" in node.classes:
            return node.attrs.get("href")
    return None


PAGES_ARROW = pa.schema(
    [
        ("url", pa.string()),
        ("author_href", pa.string()),
        (
            "books",
            pa.list_(
                pa.struct(
                    [
                        ("book_title", pa.string()),
                        ("series_note", pa.string()),
                        ("grey_texts", pa.list_(pa.string())),
                    ]
                )
            ),
        ),
        ("first_text", pa.string()),
        ("error", pa.string()),
    ]
)


def read_page(html: str | None) -> tuple:
    """(author_href, books, first_text, error) of one page.

    Whatever a page makes the parser raise becomes its ``error``, and its other
    values are null: one odd page costs nothing but itself.
    """
    if html is None:
        return None, [], None, None
    try:
        root = parse(html)
        containers = book_containers(root)
        books = [dict(zip(("book_title", "series_note", "grey_texts"), book_record(c))) for c in containers]
        return author_href(root), books, containers[0].text() if containers else None, None
    except Exception as error:
        return None, None, None, f"{type(error).__name__}: {error}"


def pages_from_batches(batches):
    """Arrow batches of (url, html) to one row per page, handed on ``PAGES_AT_ONCE`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            read = [read_page(html.as_py()) for html in pages.column(1)]
            columns = [pa.array(values, field.type) for values, field in zip(zip(*read), list(PAGES_ARROW)[1:])]
            yield pa.RecordBatch.from_arrays([pages.column(0), *columns], schema=PAGES_ARROW)
