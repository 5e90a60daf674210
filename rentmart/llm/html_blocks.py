"""Split HTML pages into leaf text blocks and compute a feature vector for each block.

A block is the text between two non-inline tags, including ``<br>``. Scripts, styles, comments,
form fields and hidden elements are treated as invisible and produce no text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np

# HTML tag names, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}
# Tag path features: these tags, plus keyword categories from class, id and role attributes.
PATH_TAGS = (
    "address article aside blockquote dialog div dl figure footer form h1 h2 h3 header li main menu"
    " nav p pre section td"
).split()
PATH_CUES = {
    "is_content": "article body content entry main post story text",
    "is_menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toolbar",
    "is_header": "banner brand hdr head header logo masthead top topbar",
    "is_footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "is_sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "is_notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "is_advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "is_form": "login newsletter search share sharing signup social subscribe",
    "is_comment": "comment commentlist comments discussion replies reply respond responses",
}
PATH_BITS = {name: 1 << index for index, name in enumerate([*PATH_TAGS, *PATH_CUES])}
WORD_BUCKETS = 32
_NUM_LAYOUT_FEATURES = 9
VECTOR_SIZE = len(PATH_BITS) + WORD_BUCKETS + _NUM_LAYOUT_FEATURES

_CUE_BITS = {
    word: PATH_BITS[cue] for cue, words in PATH_CUES.items() for word in words.split()
}
_TAG_ALIASES = {"h4": "h3", "h5": "h3", "h6": "h3", "th": "td"}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.I | re.S | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    depth: int = 0
    path: int = 0
    unseen: bool = False
    # Non-link character count and block count for this element's subtree.
    prose: int = 0
    blocks: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: _Element
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int

    @property
    def path(self) -> int:
        """The combined ``PATH_BITS`` of all enclosing elements."""
        return self.element.path


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return blocks in document order, decoding character references and collapsing whitespace."""
    builder = _BlockBuilder()
    for text, slash, name, attributes in _tokenize_html(page):
        builder.add_text(text)
        if name:
            builder.end(name) if slash else builder.start(name, attributes)
    return builder.finish()


def vectorize_blocks(pages: list[list[Block]]) -> np.ndarray:
    """Build one feature row per block: tag path, hashed bag of words and layout features."""
    blocks = list(chain.from_iterable(pages))
    paths = np.array([block.path for block in blocks], np.int64)
    words = [block.text.encode().lower().split() for block in blocks]
    num_words = np.array(list(map(len, words)), np.int64)
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % WORD_BUCKETS
    )
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, num_words) + buckets
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    feature_groups = (
        paths[:, None] >> np.arange(len(PATH_BITS)) & 1,
        bucket_counts / (num_words[:, None] + 1),
        np.reshape(
            [row for page in pages for row in _iter_layout_features(page)],
            (-1, _NUM_LAYOUT_FEATURES),
        ),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _iter_layout_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    non_link_chars = sum(len(block.text) * (1 - block.link_share) for block in page) + 1
    prev_depth = 0
    for block in page:
        container = block.element
        while container.blocks < 2 and container.parent:
            container = container.parent
        yield (
            min(len(block.text).bit_length(), 10) / 5,
            block.link_share,
            block.text[-1] in ".!?。",
            container.prose / non_link_chars,
            container.blocks / len(page),
            container.has_headline,
            min(prev_depth - block.shared_depth, 4) / 2,
            min(block.element.depth - block.shared_depth, 4) / 2,
            block is page[-1],
        )
        prev_depth = block.element.depth


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text run with the slash, name and attributes of the following tag, if any."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        slash, name, attributes = tag.groups("")
        name = name.lower()
        yield page[position : tag.start()], slash, (
            "" if name in _RAW_TEXT_END else name
        ), attributes
        position = tag.end()
        if name in _RAW_TEXT_END and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).end()
    yield page[position:], "", "", ""


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> tuple[int, bool]:
    """Return an element's path bits and whether its content is hidden."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    bits = PATH_BITS.get(_TAG_ALIASES.get(name, name), 0)
    if name not in ("html", "body"):
        cue_text = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        for word in _NAME_WORD_PATTERN.findall(cue_text):
            bits |= _CUE_BITS.get(word.lower(), 0)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return bits, is_hidden or name in _HIDDEN_TAGS


class _BlockBuilder:
    """Builds blocks by tracking open elements and closing any with omitted or missing end tags."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._inside = _Element("", None)
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self._inside.unseen:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            self._texts.append(text)
            self._link_chars += len(text) * self._in_link

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self._in_link = "href" in attributes.lower()
        if (
            name in _INLINE_TAGS
            and "hidden" not in attributes
            and "none" not in attributes
        ):
            return
        bits, hides_content = _classify_element(name, attributes)
        if name in _INLINE_TAGS and not hides_content:
            return
        if name not in _INLINE_TAGS and name not in _HIDDEN_TAGS:
            self._end_block()
            while name != "br" and self._inside.name in (
                "p",
                *_IMPLIED_END_TAGS.get(name, ()),
            ):
                self._leave()
        if name not in _VOID_TAGS and not (hides_content and attributes.endswith("/")):
            parent = self._inside
            path = parent.path | bits
            is_hidden = parent.unseen or hides_content
            self._inside = _Element(name, parent, parent.depth + 1, path, is_hidden)
            self._open[name] += 1

    def end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if name not in _INLINE_TAGS and name not in _HIDDEN_TAGS:
            self._end_block()
        while self._open[name] and self._leave() != name:
            pass

    def finish(self) -> list[Block]:
        while self._inside.parent:
            self._leave()
        self._end_block()
        return self._blocks

    def _leave(self) -> str:
        self._end_block()
        child, parent = self._inside, self._inside.parent
        parent.prose += child.prose
        parent.blocks += child.blocks
        parent.has_headline |= child.has_headline or child.name == "h1"
        self._open[child.name] -= 1
        self._inside = parent
        self._shared_depth = min(self._shared_depth, parent.depth)
        return child.name

    def _end_block(self) -> None:
        element = self._inside
        if not self._texts or element.unseen:
            return
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            link_density = self._link_chars / len(raw_text)
            self._blocks.append(Block(text, link_density, element, self._shared_depth))
            element.prose += len(text) * (1 - link_density)
            element.blocks += 1
            self._shared_depth = element.depth
        self._texts, self._link_chars = [], 0
