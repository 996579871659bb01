"""Main text extraction from web pages by two-pass, rule-based block classification, with no shuffle.

The passes follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

1. Each block is classified by its length, stop-word density and link density. Markup also counts:
   blocks marked as boilerplate are dropped, and blocks marked as article content get looser
   thresholds. On pages with prose, word lists with too few stop words are dropped even inside the
   article.
2. Blocks that are still undecided take the label of their nearest decided neighbour, by distance
   in the DOM tree.

Finally, prose outside the article body, such as an unlabelled comment, is dropped.
"""

import string
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

from tickengine.llm.batches import apply_text_udf, with_struct_fields
from tickengine.llm.html_blocks import (
    ADVERT_NAMES,
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    parse_blocks,
)

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on
    or she that the their there they this to was we were which will with would you
    als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in
    ist mit nach nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui se son sont sur un une vous
    a al como con de del el en es la las le lo los más no o para pero por que se su sus un una y
    """.split()
)
# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion foot footer gdpr header hidden masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    respond share side sidebar signup social subscribe toolbar topbar widget""".split()
)
_TABLE_CELLS = frozenset({"caption", "td", "th"})
# This many consecutive bad blocks count as a menu, which separates a headline from later blocks.
_MENU_BLOCKS = 3
# Weight multipliers used to select the body, for text after a headline and text in its container.
_AFTER_HEADLINE, _BESIDE_HEADLINE = 3, 10
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities range from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules | None = None, column: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, along with the counts ``n_blocks`` and ``n_kept_blocks``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in page order.

    A null or empty page, or one without an article, yields an empty string. Malformed or truncated
    markup is parsed on a best-effort basis. Each page is processed independently and in full, so
    duplicate rows are preserved and empty input yields no rows. If articles tie on size, the first
    is used. Input columns with the same names as the added columns are replaced.
    """
    schema = pa.schema(
        {"text": pa.string(), "n_blocks": pa.int64(), "n_kept_blocks": pa.int64()}
    )
    extract = partial(_extract, rules=rules or BlockRules())
    return with_struct_fields(pages, apply_text_udf(column, schema, extract))


def _extract(pages: pa.Array, rules: BlockRules) -> dict:
    columns: dict[str, list] = {"text": [], "n_blocks": [], "n_kept_blocks": []}
    for html in pages.to_pylist():
        blocks, elements = parse_blocks(html or "")
        main_blocks = _select_main_blocks(blocks, elements, rules)
        columns["text"].append("\n".join(block.text for block in main_blocks))
        columns["n_blocks"].append(len(blocks))
        columns["n_kept_blocks"].append(len(main_blocks))
    return columns


def _select_main_blocks(
    blocks: list[Block], elements: list[Element], rules: BlockRules
) -> list[Block]:
    boilerplate = _find_boilerplate(blocks, elements)
    blocks = [block for block in blocks if block.element not in boilerplate]
    if article := _find_largest_element("article", blocks, elements):
        blocks = list(filter(article.holds, blocks))
        return _select_good_blocks(blocks, set(blocks), rules)
    if main := _find_largest_element("main", blocks, elements):
        blocks = list(filter(main.holds, blocks))
    content_containers = {
        main,
        *(block.element.container() for block in blocks if block.element.tag == "h1"),
    }
    preferred = {
        block for block in blocks if block.element.container() in content_containers
    }
    return _trim_to_article_body(
        _select_good_blocks(blocks, preferred, rules), blocks, rules
    )


def _select_good_blocks(
    blocks: list[Block], preferred: set[Block], rules: BlockRules
) -> list[Block]:
    """Run both classification passes and return the good blocks.

    Near-good blocks are resolved first, so their labels propagate to short blocks.
    """
    labels = [_classify_block(block, block in preferred, rules) for block in blocks]
    classified = list(zip(blocks, labels, strict=True))
    # Drop word lists only if some prose confirms that the stop words cover the page's language.
    if any(
        label is Label.GOOD and block.element.tag != "h1" for block, label in classified
    ):
        classified = [pair for pair in classified if not _is_word_list(*pair, rules)]
        blocks, labels = map(list, zip(*classified, strict=True))
    if Label.GOOD not in labels:
        fallback_label = (
            Label.NEAR_GOOD
            if Label.NEAR_GOOD in labels or not preferred
            else Label.SHORT
        )
        labels = [Label.GOOD if label is fallback_label else label for label in labels]
    for undecided in (Label.NEAR_GOOD, Label.SHORT):
        labelled = list(zip(blocks, labels, strict=True))
        decided = [
            pair if pair[1] in (Label.GOOD, Label.BAD) else None for pair in labelled
        ]
        prev_decided = accumulate(decided, lambda last, current: current or last)
        next_decided = reversed(
            list(accumulate(reversed(decided), lambda last, current: current or last))
        )
        labels = [
            (
                _infer_label_from_neighbours(
                    block, label, neighbours, block in preferred
                )
                if label is undecided
                else label
            )
            for (block, label), *neighbours in zip(
                labelled, prev_decided, next_decided, strict=True
            )
        ]
    return [
        block
        for block, label in zip(blocks, labels, strict=True)
        if label is Label.GOOD
    ]


def _classify_block(block: Block, is_preferred: bool, rules: BlockRules) -> Label:
    length = len(block.text)
    max_link_density = (
        rules.max_link_density_in_article if is_preferred else rules.max_link_density
    )
    if block.link_chars > max_link_density * length:
        return Label.BAD
    if block.element.tag == "h1":
        return Label.GOOD
    if length < rules.short_length:
        return Label.SHORT
    stop_density = _stop_word_density(block, rules)
    is_body_text = is_preferred or block.element.tag in TEXT_TAGS
    if stop_density >= rules.high_stop_density and (
        is_body_text or length >= rules.long_length
    ):
        return Label.GOOD
    if is_body_text or stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return Label.BAD


def _stop_word_density(block: Block, rules: BlockRules) -> float:
    words = (
        block.text.lower().encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    )
    return sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)


def _is_word_list(block: Block, label: Label, rules: BlockRules) -> bool:
    """Return whether a block has few stop words and is near-good only for being in the article."""
    is_text = block.element.tag in TEXT_TAGS or block.element.tag in _TABLE_CELLS
    if is_text or label is not Label.NEAR_GOOD:
        return False
    return _stop_word_density(block, rules) < rules.low_stop_density


def _infer_label_from_neighbours(
    block: Block, label: Label, neighbours: list, is_preferred: bool
) -> Label:
    """Return the label of the nearest neighbour, breaking ties in favour of good.

    A short non-paragraph block needs two good neighbours, or one in the same container.
    """
    good_neighbours, bad_neighbours = (
        [
            other
            for other, other_label in filter(None, neighbours)
            if other_label is target_label
        ]
        for target_label in (Label.GOOD, Label.BAD)
    )
    is_text = block.element.tag in TEXT_TAGS or block.element.tag in _TABLE_CELLS
    if is_text or is_preferred or label is Label.NEAR_GOOD:
        min_bad_distance = min(map(block.distance_to, bad_neighbours), default=inf)
        is_good = any(
            block.distance_to(other) <= min_bad_distance for other in good_neighbours
        )
    else:
        containers = [other.element.container() for other in good_neighbours]
        is_good = len(good_neighbours) == 2 or block.element.container() in containers
    return Label.GOOD if is_good else Label.BAD


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements marked up as boilerplate, and their descendants.

    A nested article is treated as a comment. In an article's own header, only headings are kept.
    """
    stats = _ElementBlockStats(blocks, len(blocks))
    main = next((element for element in elements if element.tag == "main"), None)

    def wraps_article(element: Element) -> bool:
        """Detect article wrappers, which may have boilerplate names such as ``layout-sidebar``."""
        contains_main = (
            main and element.first <= main.first < main.after <= element.after
        )
        has_enough_text = 5 * stats.chars(element) >= stats.chars(elements[0])
        has_article = stats.has_headline(element) and element.after - element.first > 1
        is_header = element.tag == "header" or "header" in element.names
        return (
            element.tag == "body"
            or contains_main
            or (has_enough_text and has_article and not is_header)
        )

    boilerplate = set()
    in_article = set()
    in_header = set()
    for element in elements:
        markers = {
            *(element.names & _BOILERPLATE_NAMES),
            *({element.tag} & _BOILERPLATE_TAGS),
        }
        if element.parent in in_article:
            markers |= {element.tag} & {"article"}
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        is_in_content = element in in_article or (
            main and main.first <= element.first < main.after
        )
        if element.parent in in_header or (markers == {"header"} and is_in_content):
            in_header.add(element)
            markers.discard("header")
        if element.parent in boilerplate or (markers and not wraps_article(element)):
            boilerplate.add(element)
    return boilerplate | {
        element for element in in_header if element.tag not in HEADINGS
    }


class _ElementBlockStats:
    """Prefix sums over a subset of a page's ``size`` blocks, for O(1) per-element statistics."""

    def __init__(self, blocks: list[Block], size: int):
        chars, headlines = [0] * size, [0] * size
        for block in blocks:
            chars[block.number] = block.plain_chars
            headlines[block.number] = block.element.tag == "h1"
        self._chars_before = list(accumulate(chars, initial=0))
        self._headlines_before = list(accumulate(headlines, initial=0))

    def chars(self, element: Element) -> int:
        return self._chars_before[element.after] - self._chars_before[element.first]

    def has_headline(self, element: Element) -> bool:
        return (
            self._headlines_before[element.after]
            > self._headlines_before[element.first]
        )


def _find_largest_element(
    tag: str, blocks: list[Block], elements: list[Element]
) -> Element | None:
    """Return the ``tag`` element with the most text, preferring those with a headline.

    Return None if there is no match, or if the best match looks like a teaser.
    """
    stats = _ElementBlockStats(blocks, elements[0].after)
    candidates = [
        element for element in elements if element.tag == tag and stats.chars(element)
    ]
    best = max(
        candidates,
        key=lambda element: (stats.has_headline(element), stats.chars(element)),
        default=None,
    )
    if best and (
        stats.has_headline(best) or 5 * stats.chars(best) >= stats.chars(elements[0])
    ):
        return best
    return None


def _trim_to_article_body(
    good_blocks: list[Block], blocks: list[Block], rules: BlockRules
) -> list[Block]:
    """Return the ``good_blocks`` from the headline to the end of the article body.

    The body is the container whose good text has the highest weight, plus any similar containers.
    """
    headlines = _map_blocks_to_headlines(good_blocks, blocks)
    weights: Counter[Element] = Counter()
    for block in good_blocks:
        container = block.element.container()
        weight = block.plain_chars
        if (
            block in headlines
            and weight >= rules.short_length
            and headlines[block] is not block
        ):
            in_headline_container = headlines[block].element.container() is container
            weight *= _BESIDE_HEADLINE if in_headline_container else _AFTER_HEADLINE
        weights[container] += weight
    if not weights:
        return []

    best_container = max(weights, key=weights.__getitem__)
    body = [
        block
        for block in good_blocks
        if block.element.container().is_like(best_container)
        or (
            best_container.holds(block)
            and block.element.container().tag in {"section", *_TABLE_CELLS}
        )
    ]
    heading_indices = [
        block.number for block in good_blocks if block.element.tag in HEADINGS
    ]
    start = headlines.get(body[0], body[0]).number
    if start not in heading_indices and start - 1 in heading_indices:
        start -= 1
    return [block for block in good_blocks if start <= block.number <= body[-1].number]


def _map_blocks_to_headlines(
    good_blocks: list[Block], blocks: list[Block]
) -> dict[Block, Block]:
    """Map each good block to its preceding headline, unless a menu or titled section intervenes."""
    positions = {block: index for index, block in enumerate(blocks)}
    headlines: dict[Block, Block] = {}
    for previous, block in zip([None, *good_blocks], good_blocks, strict=False):
        if block.element.tag == "h1":
            headlines[block] = block
        elif (
            previous in headlines
            and positions[block] - positions[previous] <= _MENU_BLOCKS
        ):
            starts_section = (
                block.element.tag in HEADINGS
                and not block.element.parent.holds(previous)
            )
            if not starts_section or headlines[previous] is previous:
                headlines[block] = headlines[previous]
    return headlines
