"""Parse an HTML page into text blocks, each linked to its element in the document tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a block.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements that contain body text.
TEXT_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not readable page text.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class and id tokens that identify ads.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored".split()
)
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 512

# Matches a comment, tag or declaration. Unclosed markup extends to the end of the page, as in
# browsers. The stdlib parser rescans the remaining input for each one, which takes quadratic time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'?)?)*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Split on punctuation and camelCase boundaries, dropping numeric suffixes. Modifiers such as
# "has-sidebar" are skipped because they describe what an element contains, not what it is.
_NAME_SEPARATOR = re.compile(
    r"\b(?:has|no|with)[-_]\S*|\d{0,2}(?:[\W_]|$)|(?<=[a-z])(?=[A-Z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the blocks from ``first`` to ``after`` (exclusive).

    ``names`` holds the tokens of its ``css_class``, id and role. ``is_text`` is true for body text
    elements, such as paragraphs, and false for layout containers.
    """

    tag: str
    names: frozenset[str]
    css_class: str
    parent: "Element | None"
    first: int
    after: int = 0
    is_text: bool = False

    def holds(self, block: "Block") -> bool:
        return self.first <= block.number < self.after

    def is_like(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or has the same tag and class.

        The class must be non-empty, except for sections.
        """
        same_kind = (self.tag, self.css_class) == (other.tag, other.css_class)
        return self is other or (
            same_kind and (self.css_class != "" or self.tag == "section")
        )

    def container(self) -> "Element":
        """Return the nearest non-text element among this element and its ancestors."""
        element = self
        while element.is_text:
            element = element.parent
        return element


@dataclass(eq=False)
class Block:
    """The text between two block-level tags. ``link_chars`` counts the characters inside links."""

    number: int
    text: str
    link_chars: int
    element: Element

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.link_chars

    def distance_to(self, other: "Block") -> int:
        """Return the number of blocks in the lowest common ancestor of the two blocks."""
        element = self.element
        while not element.holds(other):
            element = element.parent
        return element.after - element.first


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse any string into blocks and elements, listing parents before their children."""
    parser = _BlockParser()
    parser.read(html)
    _mark_implicit_paragraphs(parser.elements)
    return parser.blocks, parser.elements


def _mark_implicit_paragraphs(elements: list[Element]) -> None:
    """Set ``is_text`` on text elements and on leaf divs that act as paragraphs.

    A leaf div qualifies if its siblings include no paragraph but do include a heading or another
    leaf div of the same class.
    """
    parents = {element.parent for element in elements}
    paragraph_parents = {element.parent for element in elements if element.tag == "p"}
    heading_parents = {
        element.parent for element in elements if element.tag in HEADINGS
    }
    leaf_divs = [
        element
        for element in elements
        if element.tag == "div" and element not in parents
    ]
    div_counts = Counter((div.parent, div.css_class) for div in leaf_divs)
    for element in elements:
        element.is_text = element.tag in TEXT_TAGS
    for div in leaf_divs:
        has_text_sibling = (
            div.parent in heading_parents or div_counts[div.parent, div.css_class] > 1
        )
        div.is_text = has_text_sibling and div.parent not in paragraph_parents


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("html", frozenset(), "", None, 0)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_began_in: Element | None = None
        self._after_break = False
        # The root tag of the subtree being skipped, and counts of the tags open within it.
        self._silent_tag, self._silenced = "", Counter()

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._on_text(html[position : markup.start()])
            slash, tag, attributes = markup.groups("")
            position, tag = markup.end(), tag.lower()
            if slash:
                self._on_end_tag(tag)
            elif tag and not (tag in _IGNORED_TAGS and attributes.endswith("/")):
                self._on_start_tag(tag, attributes)
                if tag in _RAW_TEXT_ENDS:
                    position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        self._on_text(html[position:])
        self._end_block()
        while self._current.parent:
            self._leave()
        self._current.after = len(self.blocks)

    def _on_start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("'\"")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if self._silent_tag:
            self._silenced[tag] += 1
        elif tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._begin(tag, attributes)
        elif tag in _IGNORED_TAGS or (
            tag not in _VOID_TAGS and _is_hidden_or_advert(attributes)
        ):
            self._silent_tag, self._silenced = tag, Counter([tag])
        elif tag == "a":
            self._link_began_in = self._current if "href" in attributes else None

    def _on_end_tag(self, tag: str) -> None:
        if self._silent_tag and (self._silenced[tag] or not self._open_tags[tag]):
            self._silenced[tag] = max(self._silenced[tag] - 1, 0)
            if not self._silenced[self._silent_tag]:
                self._silent_tag = ""
        elif tag == "a":
            self._link_began_in = None
        elif tag in _BLOCK_TAGS:
            self._silent_tag = ""
            self._end_block()
            target_open_count = self._open_tags[tag] - 1
            while self._open_tags[tag] > target_open_count >= 0:
                self._leave()

    def _on_text(self, raw_text: str) -> None:
        if raw_text and not self._silent_tag:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._link_began_in:
                self._link_chars += len(" ".join(text.split()))

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        if tag in _VOID_TAGS:
            return
        if self._open_tags.total() >= _MAX_DEPTH:
            self._leave()
        css_class = attributes.get("class", "")
        self._current = Element(
            tag,
            _extract_name_tokens(attributes),
            css_class,
            self._current,
            len(self.blocks),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _leave(self) -> None:
        if self._link_began_in is self._current:
            self._link_began_in = None
        self._current.after = len(self.blocks)
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(len(self.blocks), text, self._link_chars, self._current)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    labels = [attributes.get(name, "") for name in ("class", "id", "role")]
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        labels.append("hidden")
    return frozenset(map(str.lower, _NAME_SEPARATOR.split(" ".join(labels))))


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    return bool(attributes) and not _extract_name_tokens(attributes).isdisjoint(
        {"hidden", *ADVERT_NAMES}
    )
