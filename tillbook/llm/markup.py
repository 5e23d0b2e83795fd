"""Extract text lines from HTML with a single-pass parser that tolerates malformed markup."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text extraction. All others, such as b or span, are inline.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes iframe".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    """p br hr pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup
    table caption thead tbody tfoot tr""".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center form td th".split()
)
# Synthetic tag wrapping the content after a heading such as "3 comments". No real tag has this name.
COMMENTS_TAG = "#comments"
BOILERPLATE_TAGS = frozenset(
    [*"nav menu header footer aside dialog fieldset".split(), COMMENTS_TAG]
)
WIDGET_TAGS = frozenset(
    "button label select datalist template svg canvas object video audio".split()
)

# Keywords in an element's class, id or role that identify it as boilerplate.
HEADER_NAMES = frozenset("header masthead banner topbar nav navbar navigation".split())
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
BOILERPLATE_NAMES = (HEADER_NAMES | ADVERT_NAMES).union(
    """menu menubar breadcrumb breadcrumbs pagination pager toolbar foot footer contentinfo
    copyright sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login
    search comment comments reply replies disqus""".split()
)
# Keywords that describe an element's position or layout rather than its topic.
LAYOUT_NAMES = frozenset(
    """top bottom left right main site page inline inner bar box block area panel section slot unit
    wrap wrapper container list item links buttons tools form content entry story post posts article
    articles user reader""".split()
)
# Minimum length for a line to count as prose.
MIN_PROSE_CHARACTERS = 80
# A line counts as a link if its fraction of link text exceeds this threshold.
LINK_DENSITY_THRESHOLD = 0.7
# Common comment section headings in English, German, French and Spanish, with an optional count.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:(?:reader|user|your)\S* )?comments?|replies|leave a (?:reply|comment)"
    r"|(?:leser)?kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifiers such as "has-sidebar" and "tag-search" describe the content, not the element's role.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_][\w-]+")
_MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?main\b""", re.IGNORECASE)
# Used to truncate numeric character references: eight digits already exceed every code point, and
# Python rejects integer strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Opening one of these tags implicitly closes an open element with the same tag.
_AUTO_CLOSING_TAGS = frozenset("p li dt dd td th a".split())
# The class, id and role of these tags describe part of a table, not part of the page.
_TABLE_PART_TAGS = frozenset("thead tfoot tr th".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context it inherits from its ancestors.

    `style` holds its class, id and role; `look` is the same without the id. `box` is the nearest
    ancestor container. `article` is the nearest article, `section` the outermost of several nested
    sections and `furniture` the nearest boilerplate element; each of these three may be the element
    itself. `in_own_header` is set inside a header that belongs to an article or the main content.
    `lines` is the number of lines in the element, capped at two.
    """

    name: str
    style: str = ""
    parent: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    section: "Element | None" = None
    look: str = ""
    in_link: bool = False
    in_main: bool = False
    in_own_header: bool = False
    wraps_content: bool = False
    lines: int = 0

    @property
    def is_article(self) -> bool:
        """Whether this element is marked up as an article."""
        return self.article is self

    @property
    def is_page(self) -> bool:
        """Whether this element contains the whole page."""
        return self.name in ("html", "body")


class Line(NamedTuple):
    """A block's text, link character count and tag name.

    `box` is the enclosing article, or else the nearest container that also holds other lines.
    `wrapper` is the outermost container that holds only this line, if there is one.
    """

    text: str
    linked: int
    name: str
    box: Element
    wrapper: Element | None

    @property
    def home(self) -> Element:
        """The line's `wrapper`, falling back to its `box`."""
        return self.wrapper or self.box

    @property
    def is_link(self) -> bool:
        """Whether the line is mostly link text."""
        return self.linked > LINK_DENSITY_THRESHOLD * len(self.text)

    @property
    def is_prose(self) -> bool:
        """Whether the line has enough non-link text to count as prose."""
        return len(self.text) - self.linked >= MIN_PROSE_CHARACTERS


def extract_text_lines(html: str) -> list[Line]:
    """Extract text lines, dropping scripts, styles, forms, hidden elements, comments and boilerplate."""
    return _BoilerplateStripper().strip(html)


class _BoilerplateStripper:
    def __init__(self) -> None:
        self.top = self.block = Element("html")
        self.blocks: list[Element] = []
        self.open = Counter()
        self.comments_rank = ""
        self.pieces: list[tuple[str, Element]] = []
        self.lines: list[tuple[list[tuple[str, Element]], Element]] = []

    def strip(self, html: str) -> list[Line]:
        position = 0
        while tag := _TAG.search(html, position):
            if tag.start() > position:
                self.pieces.append((html[position : tag.start()], self.top))
            position = tag.end()
            closing, name, attributes = tag.groups()
            if name is None:
                continue
            if (name := name.lower()) in _BLOCK_TAGS:
                self._end_line()
            if closing:
                self._close(name)
            elif name in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[name].search(html, position).start()
            elif name not in VOID and (
                name in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                self._open(name, attributes)
        self.pieces.append((html[position:], self.top))
        self._end_line()
        visible_lines = (
            (*_visible_text(fragments), block) for fragments, block in self.lines
        )
        content_lines = [
            (text, n, block)
            for text, n, block in visible_lines
            if _is_content(text, block)
        ]
        for *_, block in content_lines:
            while block and block.lines < 2:
                block.lines += 1
                block = block.box
        return [
            Line(text, n, block.name, *_find_containers(block))
            for text, n, block in content_lines
        ]

    def _end_line(self) -> None:
        if self.pieces:
            self.lines.append((self.pieces, self.block))
            self.pieces = []

    def _open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS and self.block.name == "p":
            self._close("p")
        if name in _AUTO_CLOSING_TAGS and name in (self.block.name, self.top.name):
            self._close(name)
        if (
            self.top.name == COMMENTS_TAG
            and name in HEADING_TAGS
            and name <= self.comments_rank
        ):
            self._close(COMMENTS_TAG)
        parent = self.top
        style, style_without_id = (
            _parse_styles(name, attributes) if attributes else ("", "")
        )
        container = parent if parent.name in CONTAINER_TAGS else parent.box
        element = Element(
            name, style, parent, container, parent.article, parent.furniture
        )
        element.look = style_without_id
        if name == "section":
            element.section = container.section or element
        element.in_link = name == "a" and "href" in attributes.lower() or parent.in_link
        is_main = (
            name == "main" or "main" in style and bool(_MAIN_ROLE.search(attributes))
        )
        element.in_main = is_main or parent.in_main
        in_content = bool(parent.article or parent.in_main)
        is_content_header = in_content and (
            name == "header" or {"header"} in _semantic_word_sets(style)
        )
        element.in_own_header = is_content_header or parent.in_own_header
        if (
            _is_boilerplate(element, attributes)
            and not is_main
            and not is_content_header
        ):
            element.furniture = element
        if name == "article" or "articleBody" in attributes:
            element.article = element
        if is_main or name == "h1":
            _unmark_content_wrappers(element, in_content)
        if name in _BLOCK_TAGS:
            self.blocks.append(self.block)
            self.block = element
        self.open[name] += 1
        self.top = element

    def _close(self, name: str) -> None:
        """Close the innermost `name` element and its descendants. Inline end tags never close a block."""
        while self.open[name] and (name in _BLOCK_TAGS or self.top is not self.block):
            closed, self.top = self.top, self.top.parent
            self.open[closed.name] -= 1
            if closed is self.block:
                self.block = self.blocks.pop()
            if closed.name == name:
                if name in HEADING_TAGS:
                    self._follow_heading(closed)
                return

    def _follow_heading(self, heading: Element) -> None:
        """Open a comment section if `heading` introduces one.

        The section ends with the heading's parent, or at the next heading of equal or higher rank.
        """
        fragments, block = self.lines[-1] if self.lines else ([], None)
        if block is not heading or heading.name == "h1":
            return
        text, link_chars = _visible_text(fragments)
        if not link_chars and COMMENTS_HEADING.fullmatch(text):
            self.lines.pop()
            self.comments_rank = heading.name
            self._open(COMMENTS_TAG, "")


def _parse_styles(name: str, attributes: str) -> tuple[str, str]:
    """Return an element's `style` and `look`. Heading ids are ignored because they repeat the text."""
    name_attrs = _NAME_ATTRIBUTE.findall(attributes)
    without_id = " ".join(value for key, value in name_attrs if key.lower() != "id")
    return (
        without_id
        if name in HEADING_TAGS
        else " ".join(value for _, value in name_attrs)
    ), without_id


def _is_boilerplate(element: Element, attributes: str) -> bool:
    if (
        element.name in BOILERPLATE_TAGS
        or element.name in WIDGET_TAGS
        or element.name == "form"
    ):
        return True
    if not attributes or element.is_page or element.name == "h1":
        return False
    if _HIDDEN_STYLE.search(attributes):
        return True
    if (
        "hidden" in attributes
        and "hidden" in _QUOTED.sub("", attributes).replace("=", " ").split()
    ):
        return True
    if not element.style or element.name in _TABLE_PART_TAGS:
        return False
    keywords = BOILERPLATE_NAMES if element.name in _BLOCK_TAGS else ADVERT_NAMES
    if not element.article and element.name != "section":
        return not keywords.isdisjoint(_element_names(element))
    # In articles and on sections, a name such as "binary-search" is likely a topic, so only match
    # names whose non-layout words are all boilerplate keywords.
    return any(
        words and words <= keywords for words in _semantic_word_sets(element.style)
    )


def _element_names(element: Element) -> set[str]:
    return {element.name, *_tokenize_style(element.style)}


def _semantic_word_sets(style: str) -> list[set[str]]:
    """Return the non-layout words of each class, id or role name in `style`."""
    return [_tokenize_style(name) - LAYOUT_NAMES for name in style.split()]


def _tokenize_style(style: str) -> set[str]:
    parts = _NAME_PART.findall(_MODIFIER.sub("", style))
    return {part.lower().rstrip(string.digits) for part in parts} - {""}


def _is_content(text: str, block: Element) -> bool:
    """Whether to keep a line. In a content header, keep headings and sentences, not bylines or dates."""
    if not block.in_own_header or block.name in HEADING_TAGS:
        return bool(text)
    return len(text) >= MIN_PROSE_CHARACTERS or text.endswith(
        (".", "!", "?", "…", "。")
    )


def _unmark_content_wrappers(element: Element, in_content: bool) -> None:
    """Treat ancestors of the main element or an h1 as content, even if named like boilerplate.

    A header around an h1 remains boilerplate, but the h1 itself is kept if it is `in_content`.
    """
    while (wrapper := element.furniture) and not wrapper.wraps_content:
        is_header = element.name == "h1" and not HEADER_NAMES.isdisjoint(
            _element_names(wrapper)
        )
        if wrapper is element or wrapper.name in ("aside", "footer"):
            return
        if is_header and not in_content:
            return
        wrapper.wraps_content = not is_header
        element.furniture = wrapper.parent.furniture


def _visible_text(fragments: list[tuple[str, Element]]) -> tuple[str, int]:
    """Return a block's visible text and its link character count."""
    visible = [
        (unescape(_LONG_NUMBER.sub(r"&#\1", text)), element.in_link)
        for text, element in fragments
        if not element.furniture or element.furniture.wraps_content
    ]
    link_chars = sum(len(text.strip()) for text, in_link in visible if in_link)
    return " ".join("".join(text for text, _ in visible).split()), link_chars


def _find_containers(block: Element) -> tuple[Element, Element | None]:
    """Return the `box` and `wrapper` for a block's line."""
    if block.article:
        return block.article, None
    container = block if block.name in CONTAINER_TAGS else block.box
    wrapper = None
    while container.lines < 2 and not container.is_page:
        container, wrapper = container.box, container
    return container.section or container, wrapper
