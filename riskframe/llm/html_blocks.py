"""Parse a web page into a flat list of text blocks and compute features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from operator import attrgetter

import numpy as np

# HTML tags grouped by their role in text extraction.
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg iframe object textarea select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption".split()
)
_ROOT_TAGS = frozenset(("html", "body"))
_CONTAINER_TAGS = _ROOT_TAGS | frozenset("main article section div td center".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form dialog menu button label".split()
)
_BLOCK_TAGS = (_PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS) - {
    "button",
    "label",
} | frozenset(
    "address details dl fieldset figure hgroup hr legend ol summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "a": "a",
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords commonly used in class, id and role attributes to indicate boilerplate or main content.
# Stems are reliable even as substrings, as in "commentlist".
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle alert aside complementary consent contentinfo copyright dialog disclaimer "
    "discussion feedback foot gdpr legal login masthead modal nav navbar navigation notice overlay pager "
    "pagination paywall popup rail recommended related replies reply respond responses search share sharing "
    "side sidenav signup social subscribe tags toolbar topbar topnav trending widget".split()
)
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|promo|sidebar|sponsor"
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on oversized numeric character references and unknown marked sections.
_UNPARSABLE = re.compile(r"&#\d{100,};?|<!\[[^<>]*>?")
_sibling_key = attrgetter("container", "tag", "classes")
_HEADLINE_DISTANCE = 3
_ARTICLE_WORDS = 30
# Score multipliers for text inside content elements and text in the same container as the headline.
_CONTENT_WEIGHT = 5
_HEADLINE_WEIGHT = 4
# Fraction of a block's score propagated to each ancestor container, innermost first.
_PARAGRAPH_ANCESTOR_WEIGHTS = (1, 0.6, 0.35)
_BARE_TEXT_ANCESTOR_WEIGHTS = (1, 0.8, 0.45)

FEATURES = (
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "in_core",
    "core_is_named",
    "core_is_page",
    "is_headline",
    "is_prose",
    "is_usual_kind",
)


@lru_cache(maxsize=4096)
def _infer_class_roles(names: str) -> tuple[bool, bool, bool]:
    """Return (is_boilerplate, is_header, is_content) flags inferred from class names."""
    class_names = (
        name for name in names.split() if not name.startswith(_STATE_PREFIXES)
    )
    words = {
        word.lower()
        for class_name in class_names
        for word in _NAME_WORD.findall(class_name)
    }
    is_boilerplate = any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word) for word in words
    )
    return is_boilerplate, "header" in words, not words.isdisjoint(_CONTENT_WORDS)


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the range of text blocks it contains."""

    tag: str
    container: "_Element | None"
    first: int
    furniture: bool = False
    content: bool = False
    classes: str = ""
    stop: int | None = None

    @property
    def box(self) -> "_Element":
        """This element if it is a container, otherwise its nearest ancestor container."""
        return self if self.tag in _CONTAINER_TAGS else self.container


class _PageParser(HTMLParser):
    """Parses HTML, including malformed markup, into blocks of (text, link density, innermost block element)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[tuple[str, float, _Element]] = []
        self.elements = [_Element("html", None, 0)]
        self._open = [("", self.elements[0], False)]
        self._n_open = Counter()
        self._n_muting = 0
        self._n_content = 0
        self._pieces, self._linked = [], 0
        self.feed(_UNPARSABLE.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (
                    text,
                    min(self._linked / (len(text) - text.count(" ")), 1),
                    self._open[-1][1],
                )
            )
        self._pieces, self._linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self._n_muting:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._linked += sum(map(len, data.split()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._n_muting:
            self._end_block()
            if self._open[-1][1].tag == "p":
                self.handle_endtag("p")
        for end_tag in _IMPLIED_END_TAGS.get(tag, "").split():
            if end_tag in (self._open[-1][0], self._open[-1][1].tag):
                self.handle_endtag(end_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        element = self._open[-1][1]
        has_boilerplate_name, is_header, is_content = _infer_class_roles(
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        # On inline elements within prose, a class name such as "comment" does not indicate page layout.
        in_sentence = tag not in _BLOCK_TAGS and element.tag in _PROSE_TAGS
        is_boilerplate = (
            is_hidden
            or (has_boilerplate_name and not in_sentence)
            or (tag in _BOILERPLATE_TAGS and tag != "header")
        )
        skip_text = tag in _INVISIBLE_TAGS or (
            is_boilerplate and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS:
            # An article header contains the headline, whereas a page header is boilerplate.
            is_boilerplate |= (is_header or tag == "header") and not self._n_content
            is_content = tag in _CONTAINER_TAGS and (
                is_content or tag in ("article", "main")
            )
            roles = (
                (False, False) if tag in _ROOT_TAGS else (is_boilerplate, is_content)
            )
            element = _Element(
                tag, element.box, len(self.blocks), *roles, attrs.get("class", "")
            )
            self.elements.append(element)
            self._n_content += element.content
        self._open.append((tag, element, skip_text))
        self._n_open[tag] += 1
        self._n_muting += skip_text

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
                self._open[-1][1].stop = len(self.blocks)
                self._n_content -= self._open[-1][1].content
            closed_tag, _, skip_text = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_muting -= skip_text


def _block_mask(elements: list[_Element], n_blocks: int) -> np.ndarray:
    """Return a boolean mask of the blocks contained in any of ``elements``."""
    deltas = np.zeros(n_blocks + 1, np.int64)
    for element in elements:
        deltas[element.first] += 1
        deltas[-1 if element.stop is None else element.stop] -= 1
    return deltas[:-1].cumsum() > 0


def _boilerplate_mask(
    page: _PageParser, non_link_words: np.ndarray, is_h1: np.ndarray
) -> np.ndarray:
    """Return a mask of blocks in boilerplate elements, ignoring wrappers around the headline and article."""
    in_content = _block_mask(
        [element for element in page.elements if element.content], len(page.blocks)
    )
    block_stats = np.vstack([non_link_words, is_h1, in_content | ~in_content.any()])
    prefix_sums = np.hstack([np.zeros((3, 1)), block_stats.cumsum(axis=1)]).T.tolist()

    def is_page_wrapper(element: _Element) -> bool:
        stop = -1 if element.stop is None else element.stop
        n_words, n_h1, n_content = (
            end - start
            for start, end in zip(prefix_sums[element.first], prefix_sums[stop])
        )
        has_enough_words = 2 * n_words > prefix_sums[-1][0] or (
            element.content and n_words >= _ARTICLE_WORDS
        )
        return n_h1 > 0 and n_content > 1 and has_enough_words

    boilerplate_elements = [
        element
        for element in page.elements
        if element.furniture and not is_page_wrapper(element)
    ]
    return _block_mask(boilerplate_elements, len(page.blocks))


def _find_main_container(
    page: _PageParser, block_scores: np.ndarray, is_h1: np.ndarray
) -> _Element:
    """Return the highest-scoring container, expanded to its enclosing article or content element, if any."""
    container_scores = Counter({page.elements[0]: 0})
    headline_containers = {page.blocks[index][2].box for index in np.flatnonzero(is_h1)}
    for (_, _, element), score in zip(page.blocks, block_scores.tolist()):
        container = element.box
        if (
            container in headline_containers
            and container.tag not in _ROOT_TAGS
            and element.tag != "h1"
        ):
            score *= _HEADLINE_WEIGHT
        for weight in (
            _BARE_TEXT_ANCESTOR_WEIGHTS
            if container is element
            else _PARAGRAPH_ANCESTOR_WEIGHTS
        ):
            # Root elements contain every block, so score them only on the text directly inside them.
            if container and (
                container.tag not in _ROOT_TAGS
                or container in (element, element.container)
            ):
                container_scores[container] += score * weight
                container = container.container
    main = ancestor = max(container_scores, key=container_scores.get)
    while ancestor and main.tag != "article":
        if ancestor.tag == "article" or (ancestor.content and not main.content):
            main = ancestor
        ancestor = ancestor.container
    return main


def _dominant_style_mask(
    elements: tuple[_Element, ...], main_word_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of blocks with the (tag, class) pair that has the most words in the main container."""
    id_by_style = {}
    style_ids = [
        id_by_style.setdefault((element.tag, element.classes), len(id_by_style))
        for element in elements
    ]
    return np.equal(style_ids, np.bincount(style_ids, main_word_counts).argmax())


def extract_text_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """Return a page's visible text blocks in document order, and a row of ``FEATURES`` for each."""
    page = _PageParser(html or "")
    if not page.blocks:
        return [], np.zeros((0, len(FEATURES)))
    texts, link_ratios, elements = zip(*page.blocks)
    n_words = np.array([text.count(" ") + 1 for text in texts])
    link_density = np.array(link_ratios)
    non_link_words = n_words * (1 - link_density)
    is_h1 = np.array([element.tag == "h1" for element in elements])
    in_boilerplate = _boilerplate_mask(page, non_link_words, is_h1)

    in_content = _block_mask(
        [element for element in page.elements if element.content], len(texts)
    )
    main = _find_main_container(
        page,
        non_link_words * ~in_boilerplate * np.where(in_content, _CONTENT_WEIGHT, 1),
        is_h1,
    )
    # An article may be split across sibling containers with the same tag and class.
    siblings = [
        other for other in page.elements if _sibling_key(other) == _sibling_key(main)
    ]
    include_siblings = main.tag == "section" or (main.classes and main.tag != "article")
    in_main = _block_mask(siblings if include_siblings else [main], len(texts))
    distance = main.first - np.arange(len(texts))
    features = {
        "n_words": n_words,
        "link_density": link_density,
        "previous_words": np.append(0, n_words[:-1]),
        "previous_link_density": np.append(0, link_density[:-1]),
        "next_words": np.append(n_words[1:], 0),
        "next_link_density": np.append(link_density[1:], 0),
        "in_furniture": in_boilerplate,
        "in_core": in_main,
        "core_is_named": np.full(len(texts), main.content),
        "core_is_page": np.full(len(texts), main.tag in _ROOT_TAGS),
        "is_headline": is_h1
        & (in_main | ((distance > 0) & (distance <= _HEADLINE_DISTANCE))),
        "is_prose": [element.tag in _PROSE_TAGS for element in elements],
        "is_usual_kind": _dominant_style_mask(
            elements, non_link_words * (in_main & ~in_boilerplate)
        ),
    }
    return list(texts), np.array([features[name] for name in FEATURES], float).T
