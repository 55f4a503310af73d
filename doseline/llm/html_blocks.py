"""Segment an HTML page into a flat list of text blocks and compute numeric features for each.

The features are the word count and link density of a block and its two neighbours (Kohlschütter et al., "Boilerplate
Detection Using Shallow Text Features", 2010), plus any hints from the surrounding markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_rank",
    "is_prose",
    "in_furniture",
    "in_article",
    "section_share",
    "section_has_headline",
)

# HTML tags grouped by how they affect text. All other tags are treated as inline.
_HEADING_RANKS = {"h1": 6, "h2": 5, "h3": 4, "h4": 3, "h5": 2, "h6": 1}
_PROSE_TAGS = frozenset(_HEADING_RANKS) | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html legend main ol section summary table "
    "tbody tfoot thead tr ul".split()
)
_SECTION_TAGS = frozenset("article div main section td".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role that commonly identify boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
_MODIFIERS = frozenset("category has is no tag with without".split())

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?>|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{1000,};?")


@dataclass(slots=True)
class _Element:
    """An HTML element, with its block range ``first:end`` and the parser state that applies to its text."""

    name: str
    hints: frozenset[str]
    first: int
    block_name: str
    in_link: bool
    unseen: bool
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_density: float
    element: str


class Page:
    """A page parsed into ordered ``blocks`` in linear time. Malformed markup is handled leniently, as in browsers."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self._closed: list[_Element] = []
        self._open = [_Element("", frozenset(), 0, "", False, False)]
        self._open_names = Counter()
        self._pieces = []
        self._linked = []
        after_break = False
        for text, is_end_tag, name, attributes in _tokens(source):
            if text and not self._open[-1].unseen:
                self._add_text(text)
            is_blank_line = name == "br" and after_break and not text.strip()
            after_break = name == "br"
            if name in _BLOCK_TAGS or is_blank_line:
                self._end_block()
            elif name == "br":
                self._pieces.append(" ")
            if is_end_tag:
                self._close(name)
            elif (
                name
                and name not in _VOID_TAGS
                and not (name == "svg" and attributes.endswith("/"))
            ):
                self._start(name, attributes)
        self._end_block()
        while self._open:
            self._pop()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in ``FEATURES`` order."""
        padded_stats = np.array(
            [
                (0, 0),
                *[(block.words, block.link_density) for block in self.blocks],
                (0, 0),
            ],
            float,
        )
        is_headline = np.array([block.element == "h1" for block in self.blocks], bool)
        heading_rank = [_HEADING_RANKS.get(block.element, 0) for block in self.blocks]
        is_prose = [block.element in _PROSE_TAGS for block in self.blocks]
        non_link_words = padded_stats[1:-1, 0] * (1 - padded_stats[1:-1, 1])
        word_cumsum = _prefix_sums(non_link_words)
        in_boilerplate = self._in_furniture(word_cumsum, is_headline)
        content_word_cumsum = _prefix_sums(non_link_words * ~in_boilerplate)
        in_article = self._in_article(content_word_cumsum)
        section_features = self._sections(
            word_cumsum,
            content_word_cumsum[-1],
            _prefix_sums(is_headline & ~in_boilerplate),
        )
        text_features = padded_stats[1:-1], padded_stats[:-2], padded_stats[2:]
        return np.column_stack(
            [
                *text_features,
                heading_rank,
                is_prose,
                in_boilerplate,
                in_article,
                section_features,
            ]
        )

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._open[-1].in_link:
            self._linked.append(text)

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            num_link_words = min(len(words), len(" ".join(self._linked).split()))
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    num_link_words / len(words),
                    self._open[-1].block_name,
                )
            )
        self._pieces, self._linked = [], []

    def _start(self, name: str, attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_name, ()):
            self._close(self._open[-1].block_name)
        if name == "a" and self._open[-1].name == "a":
            self._pop()
        parent = self._open[-1]
        parsed_attrs = (
            {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
            }
            if attributes
            else {}
        )
        is_hidden = (
            "hidden" in parsed_attrs
            or "display:none" in parsed_attrs.get("style", "").replace(" ", "").lower()
        )
        self._open.append(
            _Element(
                name,
                (
                    _extract_hints(name, parsed_attrs)
                    if name in _BLOCK_TAGS and name not in ("html", "body")
                    else frozenset()
                ),
                len(self.blocks),
                name if name in _BLOCK_TAGS else parent.block_name,
                parent.in_link or (name == "a" and "href" in parsed_attrs),
                parent.unseen or is_hidden or name in _IGNORED_TAGS,
            )
        )
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, and its descendants. Unmatched end tags are ignored."""
        while self._open_names[name] and self._pop() != name:
            pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        element.end = len(self.blocks)
        if element.end > element.first:
            self._closed.append(element)
        return element.name

    def _covered(self, elements: list[_Element]) -> np.ndarray:
        depth_deltas = np.zeros(len(self.blocks) + 1, np.int64)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return np.cumsum(depth_deltas[:-1]) > 0

    def _in_furniture(
        self, word_cumsum: list[float], is_headline: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the blocks inside elements marked up as boilerplate.

        An element containing a headline and most of the page's words is treated as a wrapper, not as boilerplate.
        A headline in an article's header is also exempt.
        """
        headline_cumsum = _prefix_sums(is_headline)
        boilerplate = [
            element
            for element in self._closed
            if (element.name in _BOILERPLATE_TAGS or element.hints & _BOILERPLATE_NAMES)
            and not (
                _sum_within_element(headline_cumsum, element)
                and 2 * _sum_within_element(word_cumsum, element) > word_cumsum[-1]
            )
        ]
        in_header = self._covered(
            [element for element in boilerplate if "header" in element.hints]
        )
        in_header &= ~(
            is_headline
            & self._covered(
                [element for element in self._closed if element.hints & _ARTICLE_NAMES]
            )
        )
        return in_header | self._covered(
            [element for element in boilerplate if "header" not in element.hints]
        )

    def _in_article(self, word_cumsum: list[float]) -> np.ndarray:
        """Return 1 for blocks inside the marked-up article and -1 for blocks outside it.

        Falls back to elements marked up as main content, and returns all zeros if the page has neither. An element
        with under a tenth of the page's words, or under a third of the largest candidate's, is treated as a teaser.
        """
        for keywords in (_ARTICLE_NAMES, _MAIN_NAMES):
            candidates = [
                (_sum_within_element(word_cumsum, element), element)
                for element in self._closed
                if element.hints & keywords
            ]
            max_words = max((num_words for num_words, _ in candidates), default=0)
            if max_words > 0 and 10 * max_words >= word_cumsum[-1]:
                return (
                    self._covered(
                        [
                            element
                            for num_words, element in candidates
                            if 3 * num_words >= max_words
                        ]
                    )
                    * 2
                    - 1
                )
        return np.zeros(len(self.blocks))

    def _sections(
        self, word_cumsum: list[float], total_words: float, headline_cumsum: list[float]
    ) -> np.ndarray:
        """Return (fraction of ``total_words``, has headline) for each block's innermost multi-block section."""
        features = np.zeros((len(self.blocks), 2))
        pending_blocks = []
        next_block = 0
        for element in self._closed:
            pending_blocks += range(next_block, element.end)
            next_block = element.end
            is_whole_page = not element.name and not features[:, 1].any()
            if is_whole_page or (
                element.name in _SECTION_TAGS and element.end - element.first > 1
            ):
                section_stats = (
                    min(
                        1,
                        _sum_within_element(word_cumsum, element) / max(total_words, 1),
                    ),
                    _sum_within_element(headline_cumsum, element) > 0,
                )
                while pending_blocks and pending_blocks[-1] >= element.first:
                    features[pending_blocks.pop()] = section_stats
        return features


def _prefix_sums(values: np.ndarray) -> list[float]:
    return [0, *np.cumsum(values).tolist()]


def _sum_within_element(prefix_sums: list[float], element: _Element) -> float:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _extract_hints(name: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the tag name and the words in the element's class, id, itemprop and role.

    Modifiers such as ``has-sidebar`` are skipped because they do not describe the element itself.
    """
    hints = {name}
    for key in attributes.keys() & {"class", "id", "itemprop", "role"}:
        for token in attributes[key].split():
            words = [word.lower() for word in _NAME_WORD.findall(token)]
            if _MODIFIERS.isdisjoint(words):
                hints.update(words)
    return frozenset(hints)


def _tokens(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tokenize HTML, yielding (preceding text, is end tag, tag name, attributes) for each tag.

    Comments, declarations and entire raw text elements, such as scripts, are yielded as tags with an empty name.
    """
    pos = 0
    while tag := _TAG.search(source, pos):
        text, (slash, name, attributes), pos = (
            source[pos : tag.start()],
            tag.groups(""),
            tag.end(),
        )
        name = name.lower()
        if name in _RAW_TEXT_END and not slash:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END[name].search(source, pos).end()
            )
            name = ""
        yield text, bool(slash), name, attributes
    yield source[pos:], False, "", ""
