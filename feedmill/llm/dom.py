"""Fault-tolerant HTML parser that builds a tree of regions containing text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches a comment, raw text element, declaration or tag. If unterminated, each extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    r"|[!?][^>]*+>?"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# Python refuses to parse integers with thousands of digits, and no valid code point needs that many.
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{1000,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by how they lay out text.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
LIST_AND_TABLE_TAGS = set("dl ol ul table tr td th".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = (
    set(
        "address blockquote caption dd dt figcaption figure hr legend li p pre summary".split()
    )
    | HEADING_TAGS
)
BLOCK_TAGS = CONTAINER_TAGS | LIST_AND_TABLE_TAGS | PARAGRAPH_TAGS
VOID_AND_ROOT_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}}

# Tags and class, id or role tokens that mark a region as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
ADVERT_NAMES = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | set(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog footer header login masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup related replies search share sharing sidebar signup social subscribe toolbar""".split()
)


@dataclass(eq=False, slots=True)
class Region:
    """A node in the page tree. ``key`` hashes its path from the root, so it is stable across a site's pages."""

    key: int
    parent: "Region | None" = None
    tag: str = ""
    # The nearest enclosing article or main element, which may be this region.
    article: "Region | None" = None
    furniture: bool = False
    children: Counter = field(default_factory=Counter)
    blocks: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    # These three fields are aggregated over the whole subtree.
    branch_chars: int = 0
    has_title: bool = False
    has_article: bool = False

    @property
    def style(self) -> int:
        """A hash of the region's layout: its child labels in order, with their counts."""
        return hash_text(repr(list(self.children.items())))


class Page(NamedTuple):
    regions: list[Region]
    blocks: list[tuple[Region, str]]


def hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str | None, site: str) -> Page:
    """Parse HTML into regions (parents first) and plain text blocks in document order."""
    parser = _PageParser(site)
    position = 0
    html = html or ""
    for match in MARKUP_PATTERN.finditer(html):
        if position < match.start():
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    _propagate_boilerplate(parser.page.regions)
    return parser.page


class _Element(NamedTuple):
    tag: str
    # Tag of the nearest enclosing block element, which may be this element.
    block: str
    region: Region
    hidden: bool


class _PageParser:
    def __init__(self, site: str) -> None:
        root = Region(hash_text(site))
        self.page = Page([root], [])
        self.stack = [_Element("", "", root, False)]
        self.depths: Counter = Counter()
        self.pieces: list[str] = []

    def text(self, raw: str) -> None:
        element = self.stack[-1]
        if not element.hidden:
            self.pieces.append(
                unescape(
                    OVERSIZED_CHAR_REF_PATTERN.sub("�", raw) if "&#" in raw else raw
                )
            )
            if self.depths["a"] and element.block != "h1":
                element.region.n_link_chars += len(" ".join(self.pieces[-1].split()))

    def end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            region = self.stack[-1].region
            region.blocks.append(block)
            region.n_chars += len(block)
            self.page.blocks.append((region, block))
        self.pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self.stack[-1].block
            ) == "p" or block in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(block)
        label, names, hidden = (
            _describe_element(tag, attributes) if attributes else (tag, set(), False)
        )
        parent = self.stack[-1]
        hidden = (
            hidden
            or parent.hidden
            or tag in NON_TEXT_TAGS
            or (tag not in BLOCK_TAGS and bool(names & ADVERT_NAMES))
        )
        region = parent.region
        if tag == "br":
            self.text(" ")
        elif tag in BLOCK_TAGS and not hidden:
            self.end_block()
            region = self._region_for(tag, label, names, region)
        if tag not in VOID_AND_ROOT_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self.stack.append(
                _Element(
                    tag, tag if tag in BLOCK_TAGS else parent.block, region, hidden
                )
            )
            self.depths[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants. Unmatched end tags are ignored."""
        depth = self.depths[tag]
        while depth and self.depths[tag] == depth:
            if self.stack[-1].tag in BLOCK_TAGS and not self.stack[-1].hidden:
                self.end_block()
            self.depths[self.stack.pop().tag] -= 1

    def _region_for(
        self, tag: str, label: str, names: set[str], parent: Region
    ) -> Region:
        """Return a new region for a container or named block, or the parent region for a plain paragraph."""
        parent.children[label] += 1
        region = parent
        if (
            tag in CONTAINER_TAGS
            or label != tag
            or (tag in LIST_AND_TABLE_TAGS and not parent.article)
        ):
            region = Region(
                hash_text(f"{label} {parent.children[label]}", parent.key),
                parent,
                tag,
                parent.article,
            )
            if tag in ("article", "main"):
                region.article = region
            boilerplate_markers = names & BOILERPLATE_NAMES | {tag} & (
                BOILERPLATE_TAGS | {"form"}
            )
            # A header inside an article contains the title, so it is not boilerplate.
            region.furniture = bool(
                boilerplate_markers - {"header"}
                if parent.article
                else boilerplate_markers
            )
            self.page.regions.append(region)
        region.has_title |= tag == "h1"
        return region


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's tree label, its id, class and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in values or (
        "style" in values and bool(HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    if not (
        raw_names := " ".join(
            values[name] for name in ("id", "class", "role") if name in values
        )
    ):
        return tag, set(), hidden
    parts = [
        part.lower()
        for part in NAME_PART_PATTERN.findall(MODIFIER_PATTERN.sub("", raw_names))
    ]
    # Article ids and classes are often topic-specific, which would stop nodes from matching across a site's pages.
    return tag if tag == "article" else " ".join([tag, *parts]), set(parts), hidden


def _propagate_boilerplate(regions: list[Region]) -> None:
    """Propagate the boilerplate flag (``furniture``) to descendants, regions outside the article, and link lists."""
    for region in reversed(regions):
        region.branch_chars += region.n_chars
        region.has_article |= region.tag == "main" or (
            region.tag == "article" and region.has_title
        )
        if parent := region.parent:
            parent.branch_chars += region.branch_chars
            parent.has_title |= region.has_title
            parent.has_article |= region.has_article

    for region in regions[1:]:
        # Exempt wrappers around the main content, which can have boilerplate names such as "sidebar-layout".
        has_main_content = (
            region.has_title and 2 * region.branch_chars > regions[0].branch_chars
        )
        is_wrapper = region.has_article or (
            has_main_content and region.tag not in BOILERPLATE_TAGS
        )
        region.furniture = region.parent.furniture or (
            region.furniture and not is_wrapper
        )

    candidates = [region for region in regions if not region.furniture]
    article_regions = [region for region in candidates if region.article]
    mostly_article = 2 * sum(region.n_chars for region in article_regions) > sum(
        region.n_chars for region in candidates
    )
    use_article_markup = mostly_article or any(
        region.has_title for region in article_regions
    )
    for region in candidates:
        mostly_links = (
            2 * region.n_link_chars > region.n_chars and region is not region.article
        )
        region.furniture = mostly_links or (use_article_markup and not region.article)
