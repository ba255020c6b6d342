"""Parse an HTML page into a tree of blocks, tolerating malformed markup much as a browser does.

Inline elements are flattened to their text. Scripts, styles and other non-rendered content are
dropped. Elements whose markup identifies them as menus, adverts and so on are flagged as boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Deeper elements are merged into their ancestor, which bounds recursion depth in tree traversals.
MAX_DEPTH = 100

# Standard HTML elements, grouped by how the parser treats them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | set(
    "p pre blockquote address figcaption caption li dt dd".split()
)
CONTAINERS = frozenset(
    "article main section div center header hgroup figure details summary fieldset"
    " ul ol dl table thead tbody tfoot tr td th".split()
)
BOILERPLATE_TAGS = frozenset("nav menu aside footer form dialog".split())
CONTROLS = frozenset("button select template svg canvas object video audio".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"

# Each start tag closes an open element in the first set, unless one in the second set is nearer.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    masthead topbar banner footer contentinfo sidebar aside complementary widget related
    cookie cookies consent notice popup modal dialog newsletter subscribe share social
    ad ads advert adverts advertisement sponsor sponsored promo comment comments replies
    """.split())

MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      | ({HIDDEN_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """An HTML element whose ``parts`` are text nodes and child blocks in document order.

    ``label`` is the key used to match blocks across pages. ``words`` holds the tag and the tokens
    of its id, classes and role. ``size`` is the character count of its direct text nodes, and
    ``linked`` is the number of those characters that are inside links.
    """

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.label, self.words = tag, tag, {tag}
        self.is_furniture = tag in BOILERPLATE_TAGS or tag in CONTROLS
        if attributes:
            self._read(attributes)
        self.parts: list[Block | str] = []
        self.children: list[Block] = []
        self.size = self.linked = 0

    def walk(self) -> Iterator[Block]:
        yield self
        for child in self.children:
            yield from child.walk()

    def keep(self, children: list[Block]) -> None:
        """Keep only the given children, replacing each removed block-level child with a space."""
        removed = {
            child: " " * _is_block(child.tag)
            for child in set(self.children) - set(children)
        }
        self.parts, self.children = [
            removed.get(part, part) for part in self.parts
        ], children

    def own_text(self) -> str:
        return "".join(part for part in self.parts if isinstance(part, str))

    def _read(self, attributes: str) -> None:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        self.label = ".".join(
            [self.tag, *SERIAL_NUMBER_PATTERN.sub("", names).split()[:1]]
        )
        self.words.update(word.lower() for word in NAME_TOKEN_PATTERN.findall(names))
        hidden = "hidden" in values or bool(
            HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        self.is_furniture |= hidden or not BOILERPLATE_KEYWORDS.isdisjoint(self.words)


def parse_html(html: str) -> Block:
    """Parse a page into a tree of blocks whose root represents the body."""
    stack = [Block("body")]
    position = 0
    in_link = False
    for markup in MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            _add_text(stack[-1], html[position : markup.start()], in_link)
        position = markup.end()
        _, closing, tag, attributes = markup.groups("")
        if (tag := tag.lower()) == "a":
            in_link = not closing and "href" in attributes.lower()
        if closing:
            in_link &= not _close_element(stack, tag)
        elif tag:
            _open_element(stack, tag, attributes)
    _add_text(stack[-1], html[position:], in_link)
    return stack[0]


def _add_text(block: Block, raw: str, in_link: bool) -> None:
    # Truncate to avoid Python's integer parsing limit; eight digits already exceed any code point.
    text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw)
    block.parts.append(text)
    size = len(text.strip())
    block.size += size
    block.linked += size * in_link


def _is_block(tag: str) -> bool:
    return tag in TEXT_BLOCKS or tag in CONTAINERS or tag in BOILERPLATE_TAGS


def _open_element(stack: list[Block], tag: str, attributes: str) -> None:
    is_block = _is_block(tag)
    if is_block and (
        stack[-1].tag == "p" or stack[-1].tag in HEADINGS and tag in TEXT_BLOCKS
    ):
        stack.pop()
    if tag in IMPLIED_END_TAGS:
        tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
        nearest = next(
            (
                b.tag
                for b in reversed(stack)
                if b.tag in tags_to_close or b.tag in scope_tags
            ),
            None,
        )
        if nearest in tags_to_close:
            _close_element(stack, nearest)
    is_empty = (
        tag in VOID_TAGS
        or tag in ("html", "body")
        or not is_block
        and attributes.endswith("/")
    )
    block = Block(tag, attributes)
    if (is_block or block.is_furniture) and len(stack) < MAX_DEPTH and not is_empty:
        stack[-1].parts.append(block)
        stack[-1].children.append(block)
        stack.append(block)
    elif is_block or tag in ("br", "hr"):
        stack[-1].parts.append(" ")


def _close_element(stack: list[Block], tag: str) -> bool:
    """Close the innermost open ``tag`` block and its descendants. Return whether one was found."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return True
    if _is_block(tag) or tag == "br":
        stack[-1].parts.append(" ")
    return False
