"""Single-pass HTML parser that flattens a page into visible text blocks and tolerates malformed markup."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role.
_RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
_INVISIBLE_TAGS = {
    "template",
    "svg",
    "select",
    "datalist",
    "button",
    "object",
    "canvas",
    "audio",
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
    "hr",
    *_HEADING_TAGS,
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_CONTAINER_TAGS = {
    *"html body main article section div center header form fieldset legend address details summary".split(),
    *"table caption tr td th".split(),
    *_BOILERPLATE_TAGS,
}
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _PARAGRAPH_TAGS | _CONTAINER_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in classes, ids and roles that commonly identify boilerplate or main content.
_BOILERPLATE_WORDS = {
    *"nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead".split(),
    *"footer foot contentinfo copyright legal sidebar side aside complementary widget related recommended".split(),
    *"ad ads advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored".split(),
    *"cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search".split(),
    *"comment comments reply replies respond discussion share sharing social tags".split(),
}
_HEADER_WORDS = {"header", "head"}
_ARTICLE_WORDS = {"article", "post", "entry", "story"}
_MAIN_WORDS = {"main", "content"}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier names such as "has-sidebar" or "tag-social" describe an element but do not identify its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled|free)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``mark`` is 3 inside an article, else 2 inside the main element, else 1 inside a container named as main content.
    ``box`` is the index of the innermost container, in document order. ``is_furniture`` flags boilerplate.
    """

    tag: str = ""
    box: int = 0
    mark: int = 0
    heading: int = 0
    is_link: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    is_form: bool = False


@dataclass
class Container:
    """A container whose subtree ends at index ``last_inside``. Siblings with the same tag and class share ``kin``."""

    kin: tuple[int, str, str]
    last_inside: float = math.inf


class Block(NamedTuple):
    """A run of text between block-level tags, with the fraction of its characters that are inside links."""

    text: str
    link_density: float
    setting: ElementContext


class FlatPage:
    """A page parsed into text ``blocks`` and containers (``boxes``), in document order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.boxes = [Container((0, "", ""))]
        self._open = [ElementContext()]
        self._n_open = Counter()
        self._texts: list[str] = []
        self._link_chars = position = 0
        while match := _MARKUP.search(html, position):
            self._add(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                closing_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    html, position
                )
                position = closing_tag.start() if closing_tag else len(html)
            elif tag:
                self._start(tag, match[3])
        self._add(html[position:])
        self._end_block()

    def _add(self, raw: str) -> None:
        if raw and not self._open[-1].is_hidden:
            # Truncate numeric references: Python rejects thousands of digits, and code points have at most seven.
            text = unescape(
                re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw
            )
            self._texts.append(text)
            self._link_chars += (
                len("".join(text.split())) if self._open[-1].is_link else 0
            )

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / (len(text) - len(words) + 1),
                    self._open[-1],
                )
            )
        self._texts, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._end(self._open[-1].tag)
        if tag == "br":
            self._add(" ")
        # Ignore attributes in code blocks, where a class such as "comment" is only syntax highlighting.
        pairs = [] if self._n_open["pre"] else _ATTRIBUTE.findall(raw_attributes)
        parent = self._open[-1]
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        child = _child_context(parent, tag, attributes)
        is_block = (
            tag in _PARAGRAPH_TAGS
            or tag in _CONTAINER_TAGS
            or child.is_furniture > parent.is_furniture
        )
        if is_block:
            self._end_block()
        is_empty = tag in _VOID_TAGS or (
            tag in _INVISIBLE_TAGS and raw_attributes.endswith("/")
        )
        if not is_empty and (is_block or child != parent or self._n_open[tag]):
            if tag in _CONTAINER_TAGS:
                child = child._replace(box=len(self.boxes))
                self.boxes.append(
                    Container((parent.box, tag, attributes.get("class", "")))
                )
            self._open.append(child._replace(tag=tag))
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_count = self._n_open[tag] - 1
        while self._n_open[tag] > target_count >= 0:
            parent, child = self._open[-2:]
            if (
                child.tag in _PARAGRAPH_TAGS
                or child.tag in _CONTAINER_TAGS
                or child.is_furniture > parent.is_furniture
            ):
                self._end_block()
            if child.tag in _CONTAINER_TAGS:
                self.boxes[child.box].last_inside = len(self.boxes) - 1
            self._n_open[self._open.pop().tag] -= 1


def _child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str]
) -> ElementContext:
    keywords = {tag}
    style = attributes.get("style", "").replace(" ", "").lower()
    if attributes and tag not in ("html", "body", "main", "a"):
        attribute_keys = (
            ("class", "role", "itemprop")
            if tag in _HEADING_TAGS
            else ("class", "role", "itemprop", "id")
        )
        names = " ".join(attributes.get(key, "") for key in attribute_keys).split()
        semantic_names = " ".join(
            name for name in names if not _DESCRIPTIVE_NAME.search(name)
        )
        keywords.update(word.lower() for word in _NAME_WORD.findall(semantic_names))
    is_main = "main" in (tag, attributes.get("role"))
    content_level = (
        max(
            3 * bool(keywords & _ARTICLE_WORDS),
            2 * is_main,
            bool(keywords & _MAIN_WORDS),
        )
        if tag in _CONTAINER_TAGS
        else 0
    )
    is_page_header = (
        tag in _CONTAINER_TAGS
        and bool(keywords & _HEADER_WORDS)
        and max(parent.mark, content_level) < 2
    )
    return ElementContext(
        parent.tag,
        parent.box,
        max(parent.mark, content_level),
        int(tag[1]) if tag in _HEADING_TAGS else 0 if tag == "p" else parent.heading,
        parent.is_link or (tag == "a" and "href" in attributes),
        parent.is_hidden
        or tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        not is_main
        and (
            parent.is_furniture or is_page_header or bool(keywords & _BOILERPLATE_WORDS)
        ),
        # Some sites wrap the whole page in a form, so a content container resets the form flag.
        tag == "form" or (parent.is_form and not content_level),
    )
