"""A lenient HTML parser that builds a tree of only the content a browser would render."""

import html
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
PREFORMATTED_TAGS = _tag_set("listing plaintext pre textarea xmp")
SECTIONS = _tag_set("tbody tfoot thead")
CELLS = _tag_set("td th")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | PREFORMATTED_TAGS) - {"textarea"} | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main nav p search section summary table"
)
VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
UNRENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)

_TABLE_TAGS = SECTIONS | CELLS | {"caption", "table", "tr"}
_SCOPE_TAGS = CELLS | _tag_set("applet caption marquee object table template")
_TABLE_SCOPE_TAGS = _tag_set("table template")
_CONTAINER_TAGS = BLOCK_TAGS | UNRENDERED_TAGS | _SCOPE_TAGS | _TABLE_TAGS
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "table": ({"table"}, CELLS | {"caption", "template"}),
    "tr": (CELLS | {"caption", "colgroup", "tr"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        SECTIONS, (_TABLE_TAGS - {"table"} | {"colgroup"}, _TABLE_SCOPE_TAGS)
    ),
}

# Every alternative can match to the end of a truncated page, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NON_POSITIVE_PATTERN = re.compile(r"\+?(0++\.?0*+|\.0++)%?|-[0-9.]++%?")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{99,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    is_visible: bool = True
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str) -> Element:
    """Parse a page into a tree of its visible elements and text, inferring omitted tags."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, raw_attributes in _tokenize(page, builder.is_current):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attributes)
    return Element("body") if builder.is_page_hidden else builder.root


def _tokenize(
    page: str, is_current: Callable[[str], bool]
) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, raw attributes) for each tag.

    Comments and declarations have an empty tag name. Content is read as raw text only if the start
    tag left its element open, which excludes self-closing tags such as `<title/>` in SVG.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        yield _unescape(page[position : match.start()]), bool(
            slash
        ), tag, raw_attributes
        position = match.end()
        if tag in RAW_TEXT_TAGS and not slash and is_current(tag):
            end = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            content, position = page[position:end], end
            yield _unescape(content) if tag == "textarea" else content, False, "", ""
    yield _unescape(page[position:]), False, "", ""


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    """Builds the element tree. Hidden elements go on the stack but are never attached to a parent."""

    def __init__(self):
        self.root = Element("body")
        self.is_page_hidden = False
        # An element closed before its descendants leaves a None placeholder to preserve their depths.
        self._stack: list[Element | None] = [self.root]
        # Stack depths of the open elements by tag. Scanning the stack is slow on deeply nested pages.
        self._depths: dict[str, list[int]] = {}

    def is_current(self, tag: str) -> bool:
        return self._stack[-1].tag == tag

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_visible and not _is_collapsed(self._stack[-1]):
            self._stack[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in ("html", "body"):
            self.is_page_hidden |= _is_hidden(
                _create_element(tag, raw_attributes, self.root)
            )
        if tag in ("html", "head", "body") or self._is_stray(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and "p" in self._depths:
            self._close_outermost({"p"}, _SCOPE_TAGS)
        if tag in _TABLE_TAGS and tag != "table":
            # Close any non-table elements left open since the previous table element.
            self._close_from(self._innermost(_TABLE_SCOPE_TAGS | SECTIONS | {"tr"}) + 1)
        if tag in CELLS and self._stack[-1].tag != "tr":
            self.start("tr")
        parent = self._stack[-1]
        element = _create_element(tag, raw_attributes, parent)
        is_collapsed_content = _is_collapsed(parent) and (
            tag != "summary" or bool(parent.children)
        )
        if not is_collapsed_content and not _is_hidden(element):
            parent.children.append(element)
        in_foreign_content = (
            tag in ("svg", "math") or "svg" in self._depths or "math" in self._depths
        )
        if tag not in VOID_TAGS and not (
            raw_attributes.endswith("/") and in_foreign_content
        ):
            self._depths.setdefault(tag, []).append(len(self._stack))
            self._stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and "p" not in self._depths:
            self.start(tag)
        tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        scope = (
            _TABLE_SCOPE_TAGS
            if tag in _TABLE_TAGS
            else () if tag == "template" else _SCOPE_TAGS
        )
        if depth := self._innermost_in_scope(tags, scope):
            self._close(depth)

    def _close(self, depth: int) -> None:
        """Close the element at `depth`. Blocks nested inside an inline element stay open."""
        if self._stack[depth].tag in _CONTAINER_TAGS or not self._is_open_inside(
            depth, BLOCK_TAGS
        ):
            self._close_from(depth)
        else:
            self._forget(self._stack[depth].tag)
            self._stack[depth] = None

    def _is_stray(self, tag: str) -> bool:
        return tag in _TABLE_TAGS and tag != "table" and "table" not in self._depths

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is open."""
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _is_open_inside(self, depth: int, tags: Collection[str]) -> bool:
        return depth + 1 < len(self._stack) and self._innermost(tags) > depth

    def _innermost_in_scope(self, tags: Collection[str], scope: Collection[str]) -> int:
        depth = self._innermost(tags)
        return depth if depth and not self._is_open_inside(depth, scope) else 0

    def _close_outermost(self, tags: set[str], scope: set[str]) -> None:
        while depth := self._innermost_in_scope(tags, scope):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                self._forget(element.tag)

    def _forget(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]


def _create_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    element = Element(tag, is_visible=parent.is_visible)
    for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes):
        element.attributes.setdefault(name.lower(), "".join(values))
    if "style" in element.attributes:
        for declaration in element.attributes["style"].lower().split(";"):
            name, _, value = declaration.partition(":")
            element.style[name.strip()] = value.partition("!")[0].strip()
        if element.style.get("visibility") in ("visible", "hidden", "collapse"):
            element.is_visible = element.style["visibility"] == "visible"
    return element


def _is_collapsed(element: Element) -> bool:
    """Return whether the element is a closed `<details>`, which renders only its summary."""
    return element.tag == "details" and "open" not in element.attributes


def _is_hidden(element: Element) -> bool:
    return (
        element.tag in UNRENDERED_TAGS
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or bool(_NON_POSITIVE_PATTERN.fullmatch(element.style.get("opacity", "")))
        or (element.tag == "dialog" and "open" not in element.attributes)
    )
