"""Extract the visible text of an HTML page as one line per block, labelled from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = set(
    "button canvas iframe noscript script select style svg template textarea title".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body br center details div dl fieldset figure hr html main ol section summary"
    " table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")


class Line(NamedTuple):
    """A text block labelled ``prose`` (main content), ``furniture`` (boilerplate) or ``unknown``."""

    text: str
    block: str
    label: str


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    region: str = ""
    is_unseen: bool = False
    is_furniture: bool = False
    in_byline: bool = False


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        .lower()
        .split()
    )
    non_layout_names = " ".join(
        name for name in names if not name.startswith(_LAYOUT_PREFIXES)
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", non_layout_names))


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Derive a child element's state. An article's header is boilerplate except for its heading."""
    is_main = tag == "main" or attributes.get("role") == "main"
    is_byline = tag == "header" and bool(parent.region)
    has_keyword = (
        tag in _BLOCK_TAGS - {"html", "body"}
        and attributes
        and _has_boilerplate_attributes(attributes)
    )
    is_boilerplate = (
        parent.is_furniture
        or has_keyword
        or (tag in _BOILERPLATE_TAGS and not is_byline)
    )
    style = (attributes.get("style") or "").replace(" ", "")
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        "article" if tag == "article" else parent.region or ("main" if is_main else ""),
        parent.is_unseen
        or tag in _IGNORED_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        bool(is_boilerplate) and not is_main,
        (parent.in_byline or is_byline) and tag not in _HEADING_TAGS,
    )


class _BlockParser(HTMLParser):
    """HTML parser that collects ``blocks`` as (text, starting element, links-only flag) tuples."""

    def __init__(self) -> None:
        super().__init__()
        self.path = [_Element()]
        self.open = Counter()
        self.in_unseen_element = 0
        self.blocks: list[tuple[str, _Element, bool]] = []
        self.parts = []
        self.home = None
        self.only_links = True

    def end_block(self) -> None:
        if self.home:
            self.blocks.append(
                (" ".join("".join(self.parts).split()), self.home, self.only_links)
            )
        self.parts, self.home, self.only_links = [], None, True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self.in_unseen_element:
            self.end_block()
            block = self.path[-1].block
            if (block == "p" and tag != "br") or (
                block == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            self.path.append(_create_child_element(self.path[-1], tag, dict(attrs)))
            self.open[tag] += 1
            self.in_unseen_element += tag in _IGNORED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.in_unseen_element:
            self.end_block()
        while self.open[tag]:
            closed_tag = self.path.pop().tag
            self.open[closed_tag] -= 1
            self.in_unseen_element -= closed_tag in _IGNORED_TAGS
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.path[-1].is_unseen:
            self.parts.append(data)
            if data.strip():
                self.home = self.home or self.path[-1]
                self.only_links &= self.open["a"] > 0


def extract_lines(html: str | None) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and on very long numeric character references.
    parser.feed(re.sub("&#[0-9]{99,}", "&#0", (html or "").replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    regions = {
        element.region for _, element, _ in parser.blocks if not element.is_furniture
    }
    content_region = next(
        (region for region in ("article", "main") if region in regions), None
    )

    def classify_block(element: _Element, only_links: bool) -> str:
        if element.is_furniture or element.in_byline:
            return "furniture"
        if element.region == content_region and element.block in _PROSE_TAGS:
            return "prose"
        is_outside_content = (
            content_region and not element.region and element.block != "h1"
        )
        return "furniture" if only_links or is_outside_content else "unknown"

    return [
        Line(text, element.block, classify_block(element, only_links))
        for text, element, only_links in parser.blocks
    ]
