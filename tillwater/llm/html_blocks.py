"""Split an HTML page into visible text blocks, dropping what its markup identifies as boilerplate."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones, in order of increasing confidence that a block is part of the main content.
ANYWHERE, IN_CONTENT, IN_MAIN, IN_ARTICLE = range(4)

# Reasons for omitting text. A frame (a layout container such as a form, or a wrapper with a
# sidebar class) may still contain the article; an aside never does.
_SHOWN, _HEADER, _FRAME, _ASIDE = range(4)

# HTML tags, grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in a class, id or role attribute that indicate an element's purpose.
_ASIDE_KEYWORDS = set(
    "comment comments complementary contentinfo disqus recommended related replies reply".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie "
    "cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
# No code point is this large, and Python refuses to convert thousands of digits to an int.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _extract_class_keywords(class_names: str) -> list[str]:
    """Extract keywords, ignoring compounds like "comments-open" if a class like "post" is present."""
    if _CONTENT_KEYWORDS.intersection(classes := class_names.split()):
        return [name for name in classes if name.isalpha()]
    return re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", class_names))


class Block(NamedTuple):
    """Text between two block boundaries. ``slot`` identifies its position in the site's layout."""

    text: str
    slot: int
    zone: int
    is_title: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    slot: int = 0
    zone: int = ANYWHERE
    omitted: int = _SHOWN
    in_link: bool = False
    in_code: bool = False

    def _names(self, tag: str, attributes: dict[str, str | None]) -> str:
        """Return the class, id and role values used to classify a child element.

        Ignores elements inside code, where classes are only for syntax highlighting, and the ids
        of content headings, which are generated from the heading text.
        """
        if self.in_code:
            return ""
        in_heading = tag in _HEADING_TAGS or self.block_tag in _HEADING_TAGS
        is_anchor = in_heading and self.zone > ANYWHERE
        attribute_names = ("class", "role") if is_anchor else ("class", "id", "role")
        return " ".join(attributes.get(name) or "" for name in attribute_names).lower()

    def child(self, tag: str, attributes: dict[str, str | None]) -> "_Element":
        """Create the child element for a start tag nested in this element."""
        _, block_tag, slot, zone, omitted, in_link, in_code = self
        use_attributes = attributes and tag not in ("html", "body")
        keywords = (
            _extract_class_keywords(self._names(tag, attributes))
            if use_attributes
            else []
        )
        role = attributes.get("role")
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )

        if tag in _NON_CONTENT_TAGS or hidden or _ASIDE_KEYWORDS.intersection(keywords):
            omitted = _ASIDE
        elif tag == "form" or _BOILERPLATE_KEYWORDS.intersection(keywords):
            omitted = max(omitted, _FRAME)
        elif tag == "header" or "header" in keywords:
            omitted = max(omitted, _HEADER if zone > ANYWHERE else _FRAME)
        elif {"article", "main"} & {tag, role}:
            zone = max(zone, IN_ARTICLE if "article" in (tag, role) else IN_MAIN)
            omitted = omitted if omitted == _ASIDE or zone == self.zone else _SHOWN
        elif _CONTENT_KEYWORDS.intersection(keywords) and tag in _BLOCK_TAGS:
            zone = max(zone, IN_CONTENT)
        if tag in _HEADING_TAGS and omitted == _HEADER:
            omitted = _SHOWN
        if tag in _BLOCK_TAGS:
            block_tag = tag
            slot = zlib.crc32(" ".join([tag, *keywords]).encode(), slot)
        in_link = in_link or tag == "a"
        in_code = in_code or tag in ("code", "pre")
        return _Element(tag, block_tag, slot, zone, omitted, in_link, in_code)


class _BlockParser(HTMLParser):
    """A lenient parser that, like a browser, ignores unmatched end tags and auto-closes elements."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open, self._n_open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._holder, self._linked = self._open[0], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._open[-1].block_tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._open[-1].block_tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.omitted == _SHOWN:
            self._pieces.append(data)
            self._holder = element
            self._linked += len(data.strip()) * element.in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse "<![...>" as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Don't emit an unterminated tag or comment at the end of the page as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder
            is_links = 3 * self._linked >= 2 * len(text)
            is_title = element.block_tag == "h1"
            self.blocks.append(
                Block(text, element.slot, element.zone, is_title, is_links)
            )
        self._pieces, self._linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks
