"""Parse a page's HTML into text blocks annotated with features from the markup."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption "
        "figure hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Maps each start tag to the elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
}

# Keywords in classes, ids and roles that usually indicate boilerplate or main content.
_BOILERPLATE_NAME = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|"
    r"complementary|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)"
    r"(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(article\w*|content|entry|main|post|story)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python rejects integers with thousands of digits; browsers render a replacement character.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

BLOCK_TYPE = "struct<text: string, link_chars: int, zone: int, heading: boolean, furniture: boolean>"


class _ElementContext(NamedTuple):
    """Parser state inside an element. A higher `zone` means more explicit article markup."""

    tag: str = ""
    block: str = ""
    zone: int = 0
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    heading: bool = False
    link: bool = False


@lru_cache(maxsize=4096)
def _build_child_context(
    outer: _ElementContext, tag: str, names: str, invisible: bool
) -> _ElementContext:
    is_block = tag in _BLOCK_TAGS
    names = "" if tag in ("html", "body", "main") else names.lower()
    has_boilerplate_name = bool(_BOILERPLATE_NAME.search(names))
    is_header = tag == "header" or (is_block and bool(_HEADER_NAME.search(names)))
    is_boilerplate = has_boilerplate_name or (
        tag in _BOILERPLATE_TAGS and not is_header
    )
    is_boilerplate |= is_header and not outer.zone and tag not in _HEADING_TAGS
    zone = {"article": 3, "main": 2}.get(
        tag, is_block and bool(_CONTENT_NAME.search(names))
    )
    return _ElementContext(
        tag=tag,
        block=tag if is_block or tag in _HIDDEN_TAGS else outer.block,
        zone=max(outer.zone, int(zone)),
        unseen=outer.unseen
        or invisible
        or tag in _HIDDEN_TAGS
        or (has_boilerplate_name and not is_block),
        furniture=is_boilerplate or (outer.furniture and tag != "main"),
        header=is_header or outer.header,
        heading=outer.heading or tag in _HEADING_TAGS,
        link=outer.link or tag == "a",
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple] = []
        self._stack = [_ElementContext()]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._titled = False

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            context = self._stack[-1]
            is_boilerplate = context.furniture or (
                context.header and not context.heading
            )
            self.blocks.append(
                (text, self._link_chars, context.zone, context.heading, is_boilerplate)
            )
        self._parts, self._link_chars = [], 0

    def _mark_edge(self, outer: _ElementContext, inner: _ElementContext) -> None:
        if inner.zone > outer.zone:
            self.blocks.append(("", 0, inner.zone, False, inner.furniture))

    def _free_article(self) -> None:
        """Treat the article with the page title as content, even inside a form or unclosed menu."""
        for depth in reversed(range(len(self._stack))):
            self._stack[depth] = self._stack[depth]._replace(furniture=False)
            if self._stack[depth].tag == "article":
                return

    def _leave_element(self) -> None:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        self._mark_edge(*self._stack[-2:])
        self._open[self._stack.pop().tag] -= 1

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._stack) > 1:
            self._leave_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, "").split()) if tag in _BLOCK_TAGS else ()
        )
        while self._stack[-1].block in tags_to_close:
            self.handle_endtag(self._stack[-1].block)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attr_map = dict(attrs)
        names = " ".join(
            filter(None, map(attr_map.get, ("class", "id", "role", "itemprop")))
        )
        invisible = "hidden" in attr_map or bool(
            _INVISIBLE_STYLE.search(attr_map.get("style") or "")
        )
        if tag == "a":
            self.handle_endtag("a")
        if tag == "h1" and not self._titled:
            if self._open["article"] and not self._open["aside"]:
                self._free_article()
            self._titled = not self._stack[-1].furniture
        self._stack.append(_build_child_context(self._stack[-1], tag, names, invisible))
        self._open[tag] += 1
        self._mark_edge(*self._stack[-2:])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = self._open[tag] - 1
        while self._open[tag] > max(target_open_count, 0):
            self._leave_element()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._stack[-1].link:
                self._link_chars += len(data.strip())


def page_blocks(html: str) -> list[tuple]:
    """Return the page's blocks in order as `BLOCK_TYPE` tuples. Empty blocks mark zone boundaries.

    Character references are decoded and whitespace is collapsed. A single `<br>` becomes a space,
    and two in a row end the block. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    # Browsers treat SGML marked sections as comments, but some Python versions fail to parse them.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html).replace("<![", "<!_["))
    parser.close()
    return parser.blocks
