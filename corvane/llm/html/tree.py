"""Parse HTML into an element tree, inferring the tags that the HTML standard makes optional."""

import re
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, from the parsing and rendering chapters of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing pre textarea xmp")
SPACED_BLOCKS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary"
)
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_FOREIGN = _tag_set("math svg")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | _tag_set("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCKS - _tag_set("address div p")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "li": (_tag_set("li"), _ITEM_SCOPE),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup option"), _SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUPS | _tag_set("caption colgroup"), (_TABLE_PARTS, _TABLE_SCOPE)
    ),
}
# End tag -> scope boundaries it cannot cross. Inline end tags also stop at block elements.
_END_TAG_SCOPES = {
    **dict.fromkeys(BLOCKS | _HIDDEN_TAGS | _tag_set("a button object"), _SCOPE),
    **dict.fromkeys(_TABLE_PARTS | _tag_set("table"), _TABLE_SCOPE),
    "li": _SCOPE | LISTS,
    "template": frozenset(),
}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Elements nested beyond this depth become siblings, as in browsers.
_MAX_DEPTH = 128

# Matches a comment, tag or declaration. Each may run to the end of input, to avoid rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z ) )
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z") for tag in _RAW_TEXT
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def style(self, name: str) -> str:
        """Return the last value of a CSS property in the inline style, or an empty string."""
        for declaration in reversed(
            self.attributes.get("style", "").lower().split(";")
        ):
            key, _, value = declaration.partition(":")
            if key.strip() == name:
                return value.partition("!")[0].strip()
        return ""

    @property
    def is_displayed(self) -> bool:
        if self.tag in _HIDDEN_TAGS or "hidden" in self.attributes:
            return False
        is_closed_dialog = self.tag == "dialog" and "open" not in self.attributes
        return not is_closed_dialog and self.style("display") != "none"


def parse(source: str) -> tuple[str | None, Element]:
    """Parse a page into (title, body). No head element is needed, as its content is never shown."""
    source = (
        re.sub(r"\r\n?", "\n", source)
        .removeprefix("\N{BYTE ORDER MARK}")
        .replace("\0", "")
    )
    builder, title, position = _TreeBuilder(), None, 0
    while match := _MARKUP_PATTERN.search(source, position):
        builder.text(unescape(source[position : match.start()]))
        is_end_tag, name, attributes = match.groups()
        position = match.end()
        if not name:
            continue
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT:
            content = source[
                position : _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            ]
            position += len(content)
            builder.text(unescape(content) if tag == "textarea" else content)
            if tag == "title" and title is None and not builder.is_inside(_FOREIGN):
                title = " ".join(unescape(content).split())
    builder.text(unescape(source[position:]))
    return title, builder.body


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def is_inside(self, tags: Set[str]) -> bool:
        return any(element.tag in tags for element in self._open)

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Handle a start tag and return whether its element remains open."""
        if (
            tag in ("body", "head", "html")
            or tag in _TABLE_PARTS
            and not self.is_inside({"table"})
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._open.pop()
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr")
        if len(self._open) > _MAX_DEPTH and self._open[_MAX_DEPTH].is_displayed:
            del self._open[_MAX_DEPTH:]
        del self._open[_MAX_DEPTH + 1 :]

        attr_matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attr_matches}
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        if tag in _VOID or attributes.endswith("/") and self.is_inside(_FOREIGN):
            self._open.pop()
        return self._open[-1] is element

    def end(self, tag: str) -> None:
        scope = _END_TAG_SCOPES.get(tag, _INLINE_SCOPE)
        if not self._close(HEADINGS if tag in HEADINGS else {tag}, scope) and tag in (
            "br",
            "p",
        ):
            self._open[-1].children.append(Element(tag))

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, if one is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return True
            if self._open[depth].tag in scope:
                break
        return False
