"""Extract the main text of web pages with two-pass block classification.

The first pass classifies blocks by length, stop word density and link density. The second labels
each ambiguous block from its nearest good or bad neighbours (based on Pomikalek, "Removing
Boilerplate and Duplicate Content from Web Corpora", 2011). Markup that identifies boilerplate or
article content is used to narrow down the candidate blocks.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from seismolake.llm.batches import apply_arrow_udf

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have he her his i if in is it its not of
    on or she that the their there they this to was we were which will with would you
    als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nach
    nicht sich sie sind um und von war werden wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une à
    al como con del el esta ha las lo los más no o para pero por su sus una y
    """.split())

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
# Keywords in a class, id or role that indicate boilerplate, and names that indicate main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]?(body|content|text)"
)
# Names such as has-sidebar describe an element's context rather than the element itself.
_STATE_NAME_PATTERN = re.compile(r"((.*[-_])?(has|with|no)|is|tag|category)[-_]")
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Page regions, ordered from least to most likely to contain the main text.
_FURNITURE, _FORM, _UNMARKED, _MAIN, _ARTICLE = range(5)


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds: lengths in characters, densities as fractions of characters or words."""

    short: int = 70
    long: int = 200
    max_link_density: float = 0.5
    some_stop_words: float = 0.1
    many_stop_words: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: int
    in_link: bool


class _Block(NamedTuple):
    text: str
    tag: str
    region: int
    link_density: float


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full ``html`` page.

    Character references are decoded, whitespace is collapsed, and the retained blocks are joined
    with a space in document order. Null HTML, or a page with no main content, yields an empty
    string. Unclosed tags end with their parent. Rows are processed independently, with no shuffle.
    """
    return pages.withColumn(
        "text",
        apply_arrow_udf(partial(_extract_main_text_batch, rules), "string", "html"),
    )


def extract_main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    # Drop boilerplate before finding neighbours, so that an inline ad does not split an article.
    blocks = [block for block in _split_blocks(page) if block.region >= _UNMARKED]
    labels = [_classify_block(block, rules) for block in blocks]
    region = _select_main_region(blocks, labels)
    candidates = [
        (block, label) for block, label in zip(blocks, labels) if block.region >= region
    ]
    # The boundary of a marked-up content region counts as a good neighbour. The page boundary
    # does so only if no block on the page is labelled good.
    boundary_label = "good" if region > _UNMARKED or "good" not in labels else "bad"
    content_blocks = _select_blocks_by_context(
        [block for block, _ in candidates],
        [label for _, label in candidates],
        boundary_label,
    )
    return " ".join(block.text for block in content_blocks)


def _extract_main_text_batch(rules: BlockRules, pages: pa.Array) -> pa.Array:
    encoded = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [extract_main_text(page.decode(errors="replace"), rules) for page in encoded],
        "string",
    )


def _classify_block(block: _Block, rules: BlockRules) -> str:
    """Label a block "good" or "bad" or, if ambiguous, "short" or "likely" (probably prose)."""
    in_content_region = block.region > _UNMARKED
    if in_content_region and block.tag == "h1":
        return "good"
    if block.link_density > rules.max_link_density:
        return "bad"
    if len(block.text) < rules.short:
        return "short"
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_word_density >= rules.many_stop_words and (
        in_content_region or len(block.text) >= rules.long
    ):
        return "good"
    return (
        "likely"
        if in_content_region
        or block.tag == "p"
        or stop_word_density >= rules.some_stop_words
        else "bad"
    )


def _select_main_region(blocks: list[_Block], labels: list[str]) -> int:
    """Return the highest-ranked region with a good block, falling back to ambiguous blocks."""
    good_regions = [
        block.region for block, label in zip(blocks, labels) if label == "good"
    ]
    fallback_regions = [
        block.region for block, label in zip(blocks, labels) if label != "bad"
    ]
    return max(good_regions or fallback_regions, default=_UNMARKED)


def _select_blocks_by_context(
    blocks: list[_Block], labels: list[str], boundary_label: str
) -> list[_Block]:
    """Return the content blocks, resolving "likely" and then "short" labels from their neighbours."""
    no_good_blocks = "good" not in labels
    labels = [
        (
            ("good" if no_good_blocks or "good" in neighbours else "bad")
            if label == "likely"
            else label
        )
        for label, *neighbours in zip(
            labels, *_find_neighbour_labels(labels, boundary_label)
        )
    ]
    return [
        block
        for block, label, *neighbours in zip(
            blocks, labels, *_find_neighbour_labels(labels, boundary_label)
        )
        if label == "good"
        or label == "short"
        and _is_good_in_context(block, *neighbours)
    ]


def _find_neighbour_labels(
    labels: list[str], boundary_label: str
) -> tuple[list[str], list[str]]:
    """Return the nearest "good" or "bad" label before and after each block."""

    def forward_fill(nearest: str, label: str) -> str:
        return label if label in ("good", "bad") else nearest

    before = list(accumulate(labels, forward_fill, initial=boundary_label))[:-1]
    after = list(accumulate(reversed(labels), forward_fill, initial=boundary_label))[
        :-1
    ]
    return before, after[::-1]


def _is_good_in_context(block: _Block, before: str, after: str) -> bool:
    """Return whether to keep a short block, given its neighbours' labels.

    Headings need a good neighbour after them. Paragraphs and blocks in a content region need one
    on either side, and all other blocks need one on both sides.
    """
    if re.fullmatch(r"h\d", block.tag):
        return after == "good"
    if block.tag == "p" or block.region > _UNMARKED:
        return "good" in (before, after)
    return before == after == "good"


def _split_blocks(page: str) -> list[_Block]:
    """Split a page into text blocks at block-level tags, in document order."""
    page = _OVERLONG_CHAR_REF_PATTERN.sub("�", page)
    stack = [_Element("", "", _UNMARKED, False)]
    open_tags = Counter()
    blocks, fragments, position = [], [], 0

    def close_tag(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while 0 <= remaining < open_tags[tag]:
            open_tags[stack.pop().tag] -= 1

    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            fragments.append((page[position : markup.start()], stack[-1]))
        position = markup.end()
        if not markup["tag"]:
            continue
        tag, attributes = markup["tag"].lower(), markup["attributes"]
        if tag in _BLOCK_TAGS:
            blocks += _build_blocks(fragments)
            fragments = []
            close_tag("p")
        elif tag == "br":
            fragments.append((" ", stack[-1]))
        if (
            markup["closing"]
            or tag == "a"
            or tag == stack[-1].block_tag in _SIBLING_CLOSED_TAGS
        ):
            close_tag(tag)
        is_self_closing = tag in _VOID_TAGS or tag != "a" and attributes.endswith("/")
        if not markup["closing"] and not is_self_closing:
            parent = stack[-1]
            block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
            in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
            stack.append(
                _Element(
                    tag,
                    block_tag,
                    _classify_region(tag, attributes, parent.region),
                    in_link,
                )
            )
            open_tags[tag] += 1
    return blocks + _build_blocks([*fragments, (page[position:], stack[-1])])


def _build_blocks(fragments: list[tuple[str, _Element]]) -> list[_Block]:
    """Merge text fragments into one block, dropping inline boilerplate. Return [] if blank."""
    elements = [element for text, element in fragments if text.strip()]
    if not elements:
        return []
    region = max(element.region for element in elements)
    fragments = [
        fragment
        for fragment in fragments
        if fragment[1].region >= min(region, _UNMARKED)
    ]
    unescaped = "".join([html.unescape(text) for text, _ in fragments])
    n_link_chars = sum(
        len(text.strip()) for text, element in fragments if element.in_link
    )
    text = " ".join(unescaped.split())
    return (
        [_Block(text, elements[0].block_tag, region, n_link_chars / len(text))]
        if text
        else []
    )


def _classify_region(tag: str, attributes: str, parent_region: int) -> int:
    """Determine an element's region from its tag, attributes and parent region."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    joined_names = " ".join(
        [attrs[key] for key in ("class", "id", "role", "itemprop") if key in attrs]
    )
    names = [
        name for name in joined_names.split() if not _STATE_NAME_PATTERN.match(name)
    ]
    words = {word for name in names for word in re.findall("[a-z]+", name)}
    if tag in ("html", "body"):
        return _UNMARKED
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_region, _MAIN)
    if (
        parent_region == _FURNITURE
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or (tag == "header" or "header" in words)
        and parent_region < _MAIN
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return _FURNITURE
    if tag == "article" or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names)):
        return _ARTICLE
    return _FORM if tag == "form" else parent_region
