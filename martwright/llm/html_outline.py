"""Parse HTML into text blocks and the hashed subtrees containing them, dropping boilerplate identified by markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in a class, id or role that indicate boilerplate. Layout-only names such as "has-sidebar" are ignored.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)
LAYOUT_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
# Outside an article, a block with at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.8
# Minimum text length around an <h1> for it to count as an article headline rather than a site or widget title.
MIN_ARTICLE_CHARS = 500

# Content levels, ordered by how strongly the markup indicates main content.
PAGE, MAIN, ARTICLE = range(3)


class _TextBlock(NamedTuple):
    standing: int
    text: str
    is_headline: bool


@dataclass
class _Element:
    tag: str
    standing: int = PAGE
    furniture: bool = False
    silent: bool = False
    first_block: int = 0
    first_subtree: int = 0
    holds_main: bool = False
    holds_headline: bool = False
    characters: int = 0
    content: list[str] = field(default_factory=list)

    def wraps_main_text(self) -> bool:
        """Return whether this element just wraps the main content, such as a page-wide form or "sidebar-layout"."""
        has_article = (
            self.holds_headline
            and self.characters >= MIN_ARTICLE_CHARS
            and self.tag != "header"
        )
        return (self.holds_main or has_article) and (
            self.tag == "form" or self.tag not in BOILERPLATE_TAGS
        )


def parse_outline(html: str) -> dict:
    """Parse ``html`` into a dict of text ``blocks``, ``subtrees`` and an ``in_article`` flag.

    Each subtree is a ``(hash, first, stop)`` tuple giving its hash and range of blocks. ``in_article`` indicates
    whether all blocks are inside an article.
    """
    parser = _OutlineParser()
    # HTMLParser rejects some marked sections (which browsers treat as comments) and oversized character references.
    parser.feed(OVERSIZED_CHARREF_PATTERN.sub("&#xFFFD;", html.replace("<![", "<! [")))
    parser.close()
    min_level = _min_content_level(parser.blocks)
    blocks, offsets = [], [0]
    for block in parser.blocks:
        if block.standing >= min_level:
            blocks.append(block.text)
        offsets.append(len(blocks))
    spans = (
        (digest, offsets[first], offsets[stop])
        for digest, first, stop in parser.subtrees
    )
    return {
        "blocks": blocks,
        "subtrees": [span for span in spans if span[1] < span[2]],
        "in_article": min_level == ARTICLE,
    }


def _min_content_level(blocks: list[_TextBlock]) -> int:
    """Return the minimum content level to keep.

    This is the highest level present, unless that only marks a widget beside a longer article with the headline.
    """
    chars_by_level = Counter()
    for block in blocks:
        chars_by_level[block.standing] += len(block.text)
    max_level = max(chars_by_level, default=PAGE)
    headline_level = max(
        (block.standing for block in blocks if block.is_headline), default=max_level
    )
    return (
        headline_level
        if chars_by_level[headline_level]
        >= max(MIN_ARTICLE_CHARS, chars_by_level[max_level])
        else max_level
    )


def _is_boilerplate(tag: str, attributes: dict[str, str | None], level: int) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and level == PAGE:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return True
    names = LAYOUT_NAME_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    parts = {part.lower() for part in NAME_PART_PATTERN.findall(names)}
    return (
        not BOILERPLATE_NAMES.isdisjoint(parts) or "header" in parts and level == PAGE
    )


class _OutlineParser(HTMLParser):
    """Single-pass parser that tolerates malformed HTML. Subtree hashes cover tags and text, but not attributes."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_TextBlock] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._open = [_Element("")]
        self._open_blocks = self._open.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                (inner_tag := self._open_blocks[-1].tag) == "p"
                or tag in IMPLIED_END_TAGS
                and inner_tag in IMPLIED_END_TAGS[tag].split()
            ):
                self._close_from(self._depths[inner_tag][-1])
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_main = tag == "main" or attributes.get("role") == "main"
        level = max(
            parent.standing, ARTICLE if tag == "article" else MAIN if is_main else PAGE
        )
        is_boilerplate = _is_boilerplate(tag, attributes, level)
        skip_text = (
            parent.silent or tag in NON_CONTENT_TAGS or is_boilerplate and not is_block
        )
        has_main_content = is_main or tag == "h1" and level > PAGE
        element = _Element(
            tag,
            level,
            is_boilerplate,
            skip_text,
            len(self.blocks),
            len(self.subtrees),
            has_main_content,
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if is_block:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        inner_tag = self._open_blocks[-1].tag
        # Closing a formatting element does not close the block elements opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or self._open[depth].silent
            or not inner_tag
            or self._depths[inner_tag][-1] < depth
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._text.append(data)
            if self._depths["a"]:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        parent = self._open_blocks[-1]
        if text and (
            parent.standing == ARTICLE
            or self._linked < MENU_LINK_DENSITY * (len(text) - text.count(" "))
        ):
            self.blocks.append(_TextBlock(parent.standing, text, parent.tag == "h1"))
            parent.content.append(text)
            parent.characters += len(text)
        self._text, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag not in BLOCK_TAGS:
                continue
            self._end_block()
            self._open_blocks.pop()
            parent = self._open_blocks[-1]
            if element.furniture and not element.wraps_main_text():
                del (
                    self.blocks[element.first_block :],
                    self.subtrees[element.first_subtree :],
                )
            elif element.content:
                digest = (
                    xxhash.xxh3_64_intdigest(
                        "\n".join([element.tag, *element.content]).encode()
                    )
                    >> 1
                )
                self.subtrees.append((digest, element.first_block, len(self.blocks)))
                parent.content.append(f"\t{digest}")
                parent.holds_main |= element.holds_main
                parent.holds_headline |= element.holds_headline or element.tag == "h1"
                parent.characters += element.characters
