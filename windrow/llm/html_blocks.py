"""Split an HTML page into flat text blocks in a single pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that do not interrupt the flow of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

# Keywords that indicate the main content region. An ``article`` tag is a stronger signal.
MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
UNMARKED, MAIN, ARTICLE = range(3)

# Each start tag implicitly closes the listed elements if one is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Every alternative can also stop at end of input, so malformed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """The text between two block boundaries, with features derived from its markup."""

    text: str
    words: int
    link_density: float
    heading: int
    furniture: bool
    region: int


class _Element(NamedTuple):
    """An open element and the properties its children inherit."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    link: bool = False
    heading: int = 0
    furniture: bool = False
    forgivable: bool = False
    region: int = UNMARKED


def split_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed.

    One ``<br>`` becomes a space and two in a row end a block. Unclosed elements end with their
    parent, and unmatched end tags close no element.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Track the stack of open elements and buffer the current block's text."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._context = self._stack[0]
        self._after_break = False

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if element.unseen:
            return
        # Truncate long character references to avoid Python's integer conversion limit.
        # Eight digits are still outside the Unicode range, so the result is the same.
        text = (
            html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self._parts.append(text)
        if element.link:
            self._linked.append(text)
        if text.strip():
            self._context, self._after_break = element, False

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(1.0, len(" ".join(self._linked).split()) / len(words))
            features = (
                self._context.heading,
                self._context.furniture,
                self._context.region,
            )
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *features)
            )
        self._parts, self._linked = [], []

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self.end_block()
            while self._stack[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._stack[-1].block)
        elif tag == "a":
            self.close(tag)
        if tag not in VOID and not (
            attributes.endswith("/") and "href" not in attributes
        ):
            self._stack.append(_open_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _break_line(self) -> None:
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    is_hidden, keywords = (
        _parse_attributes(attributes) if attributes else (False, set())
    )
    # Keywords on these tags describe the page or a section's topic, not the element's role.
    if tag in ("html", "body") or _heading_level(tag):
        keywords = set()
    skip_text = parent.unseen or is_hidden or tag in NON_TEXT_TAGS
    is_link = parent.link or (tag == "a" and "href" in attributes.lower())
    if tag in INLINE_TAGS:
        return _Element(tag, parent.block, skip_text, is_link, *parent[4:])

    heading = _heading_level(tag) or parent.heading
    boilerplate_hints = (keywords & BOILERPLATE_KEYWORDS) | (BOILERPLATE_TAGS & {tag})
    own_region = (
        ARTICLE
        if tag == "article"
        else MAIN * (tag == "main" or bool(keywords & MAIN_CONTENT_KEYWORDS))
    )
    # The inherited boilerplate flag can be overridden: a form may wrap the whole page, and an
    # article's own header contains its title.
    overrides_parent = parent.forgivable and (
        heading == 1 if parent.region else own_region > UNMARKED
    )
    inherits_boilerplate = parent.furniture and not (overrides_parent or tag == "main")
    is_wrapper = boilerplate_hints == ({"header"} if parent.region else {"form"})
    is_overridable = (
        parent.forgivable and not boilerplate_hints
        if inherits_boilerplate
        else is_wrapper
    )
    region = parent.region if boilerplate_hints else max(parent.region, own_region)
    return _Element(
        tag,
        tag,
        skip_text,
        is_link,
        heading,
        inherits_boilerplate or bool(boilerplate_hints),
        is_overridable,
        region,
    )


def _heading_level(tag: str) -> int:
    return int(tag[1]) if tag in ("h1", "h2", "h3", "h4", "h5", "h6") else 0


def _parse_attributes(attributes: str) -> tuple[bool, set[str]]:
    """Return whether the element is hidden, and the keywords in its class, id and role."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    return is_hidden, {part.lower() for part in _NAME_PART_PATTERN.findall(names)}
