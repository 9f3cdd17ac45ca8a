"""Split an HTML page into text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Page regions inferred from markup. An article nested in a `WRAPPER` is recognized; one in `CHROME` is not.
ARTICLE, MAIN, UNMARKED, WRAPPER, CHROME, HIDDEN = range(6)

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_PARAGRAPH_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())
_REFERENCE_TAGS = set("a area base form iframe img link meta script".split())

# Lookup tables for an element's region, by tag or ARIA role and by keyword in its class or id.
_REGION_BY_TAG_OR_ROLE = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys("banner form header search".split(), WRAPPER),
    **dict.fromkeys(
        "alert aside complementary contentinfo dialog footer menu nav navigation".split(),
        CHROME,
    ),
    **dict.fromkeys(
        "audio button canvas datalist object select svg template video".split(), HIDDEN
    ),
}
_REGION_BY_KEYWORD = {
    **dict.fromkeys(
        """ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies
        copyright footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
        popup promo share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split(),
        WRAPPER,
    ),
    **dict.fromkeys(
        "comment comments recommended related replies reply".split(), CHROME
    ),
}
# Words ignored when matching keywords. A keyword combined with any other word, as in `market-share`, is ambiguous.
_FILLER_WORDS = set(
    """area articles author bar block body bottom box button buttons col column container form global icons inner
    item items left links list main media outer page panel post posts primary reader right row secondary section
    site slot stories text thread top unit user wrap wrapper""".split()
)

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_REGION_ATTRIBUTE_PATTERN = re.compile(r"\s(?:class|id|role|hidden|style)\b", re.I)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Classes such as `has-sidebar` or `tag-cookies` do not describe the element itself.
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


class Block(NamedTuple):
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    place: int
    # ID of the nearest ancestor element that is not a paragraph or heading.
    container: int
    # Number of ambiguous ancestors (possible page chrome) within the block's region.
    doubts: int
    mostly_links: bool


class Page:
    """A parsed page: its `title`, its visible `blocks`, and the raw attributes of its `references`."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.references: list[tuple[str, str]] = []
        # Stack of open elements as (tag, region, container, ambiguous depth), and the nesting depth per tag.
        self._open = [("", UNMARKED, 0, 0)]
        self._depths: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_length = 0

        pos = 0
        while tag_match := _TAG_PATTERN.search(html, pos):
            if tag_match.start() > pos:
                self._add_text(html[pos : tag_match.start()])
            closing_slash, tag, attributes = tag_match.groups()
            pos = tag_match.end()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                pos = self._start(tag.lower(), attributes, html, pos)
        self._add_text(html[pos:])
        self._end_block()

    def _start(self, tag: str, attributes: str, html: str, pos: int) -> int:
        """Handle a start tag ending at `pos`, and return the offset at which to resume parsing."""
        if tag in _REFERENCE_TAGS:
            self.references.append((tag, attributes))
        if tag in _RAW_TEXT_TAGS and not attributes.endswith(('"/', "'/", " /")):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            if tag == "title" and not self.title:
                self.title = " ".join(unescape(html[pos : end_match.start()]).split())
            return end_match.end()

        is_block = tag not in _INLINE_TAGS
        if is_block and self._pieces:
            self._end_block()
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return pos
        if is_block and self._depths["p"] and _REGION_BY_TAG_OR_ROLE.get(tag) != HIDDEN:
            self._end("p")
        if self._depths[tag] and (
            tag == "a" or tag in _CLOSED_BY_SIBLING and self._open[-1][0] == tag
        ):
            self._end(tag)

        _, region, container, ambiguous_depth = self._open[-1]
        if (
            tag in _REGION_BY_TAG_OR_ROLE
            or attributes
            and _REGION_ATTRIBUTE_PATTERN.search(attributes)
        ):
            parent_region = region
            region, is_ambiguous = _classify_region(
                tag, parse_attributes(attributes), parent_region
            )
            ambiguous_depth = (
                ambiguous_depth + (is_ambiguous and is_block)
                if region == parent_region
                else 0
            )
            if region != parent_region:
                self._end_block()
        self._open.append(
            (
                tag,
                region,
                pos if is_block and tag not in _PARAGRAPH_TAGS else container,
                ambiguous_depth,
            )
        )
        self._depths[tag] += 1
        return pos

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        if self._pieces and tag not in _INLINE_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._depths[tag]:
            closed_tag, region, *_ = self._open[-1]
            if self._pieces and region != self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._depths[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._depths["a"]:
            self._link_length += len(text.strip())

    def _end_block(self) -> None:
        text, (_, region, container, ambiguous_depth) = (
            "".join(self._pieces).strip(),
            self._open[-1],
        )
        if text and region != HIDDEN:
            # Space is the only printable whitespace character, so this check lets most text skip the split.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            self.blocks.append(
                Block(
                    text,
                    region,
                    container,
                    ambiguous_depth,
                    2 * self._link_length > len(text),
                )
            )
        self._pieces, self._link_length = [], 0


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: int
) -> tuple[int, bool]:
    """Return the element's region and whether it is ambiguous, meaning it could still be page chrome."""
    if tag in ("html", "body"):
        return parent_region, False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return HIDDEN, False

    region_hints = {
        tag_or_role: _REGION_BY_TAG_OR_ROLE[tag_or_role]
        for tag_or_role in (tag, attributes.get("role"))
        if tag_or_role in _REGION_BY_TAG_OR_ROLE
    }
    # Some frameworks wrap the entire page in a single form.
    is_ambiguous = (
        parent_region != ARTICLE and region_hints.pop("form", None) is not None
    )
    names = (
        ""
        if tag == "main"
        else _IGNORED_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
    )
    for name in names.split():
        words = set(map(str.lower, _WORD_PATTERN.findall(name))) - _FILLER_WORDS
        if words <= _REGION_BY_KEYWORD.keys():
            region_hints |= {word: _REGION_BY_KEYWORD[word] for word in words}
        elif not words.isdisjoint(_REGION_BY_KEYWORD):
            is_ambiguous = True
    if parent_region <= MAIN:
        # A header inside an article contains the headline, so treat it as content.
        region_hints.pop("header", None)
        region_hints.pop("main", None)
    region = max(region_hints.values(), default=parent_region)
    return (
        region if parent_region <= WRAPPER else max(region, parent_region)
    ), is_ambiguous
