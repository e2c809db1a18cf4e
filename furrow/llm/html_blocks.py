"""Parse HTML pages into leaf text blocks and convert the blocks to feature vectors for the labeller."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from furrow.llm.ragged import offsets_to_segment_ids
from furrow.llm.text import hash_words

# Maps each page region to its indicators: (tag names, keywords in a class, id or role attribute).
REGIONS = {
    "content": ("article main", "article content entry main post story"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar",
    ),
    "header": ("header", "header masthead banner logo topbar"),
    "footer": ("footer", "footer copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar aside widget related recommended popular trending complementary",
    ),
    "notice": ("dialog", "cookie cookies consent gdpr notice alert popup modal dialog"),
    "advert": ("", "ad ads advert adverts advertisement sponsor sponsored promo"),
    "form": (
        "form button label select textarea",
        "form newsletter subscribe signup login search",
    ),
    "sharing": ("", "share sharing social tags"),
    "comments": ("", "comment comments reply replies discussion respond"),
}

# Tags that delimit text blocks, and tags whose contents are never rendered as text.
BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol option p pre section select summary table td textarea
    th tr ul
""".split()
_BREAK_TAGS = {"body", "head", "hr", "html"}
_NON_RENDERED_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TAGS_ALLOWED_IN_PARAGRAPH = {"button", "label", "select", "textarea"}

# A tag path is a bitmask: one bit per region, one per tag, and the rest are hash buckets for other class, id or role words.
REGION_BITS = {region: 1 << bit_index for bit_index, region in enumerate(REGIONS)}
TAG_BITS = {
    tag: 1 << bit_index for bit_index, tag in enumerate(BLOCK_TAGS, len(REGIONS))
}
_NAMED_SLOTS = len(REGION_BITS) + len(TAG_BITS)
_PATH_SLOTS = 64
_TAG_HINTS, _NAME_HINTS = (
    {
        word: REGION_BITS[region]
        for region, indicators in REGIONS.items()
        for word in indicators[i].split()
    }
    for i in (0, 1)
)

_NUM_NUMERIC_FEATURES = 6
WORD_SLOTS = 256
NUM_FEATURES = _PATH_SLOTS + len(REGIONS) + _NUM_NUMERIC_FEATURES + WORD_SLOTS


class Block(NamedTuple):
    """A span of text between block tags. ``hint`` is the region bitmask of the nearest ancestor that has one.

    ``rise`` and ``fall`` count the elements closed and opened, respectively, since the previous block.
    """

    text: str
    path: int
    hint: int
    link_share: float
    rise: int
    fall: int


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into ordered blocks, decoding character references and collapsing whitespace. Accepts any string."""
    parser = _BlockParser()
    # Truncate numeric references: int() rejects thousands of digits, and eight digits already exceed the Unicode range.
    parser.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorise_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: tag path, region hint, numeric features, then hashed word frequencies."""
    texts, paths, hints, link_densities, closed_counts, opened_counts = zip(*blocks)
    word_hashes, offsets = hash_words(pa.array(texts, pa.large_string()))
    slots = offsets_to_segment_ids(offsets) * WORD_SLOTS + (
        word_hashes % WORD_SLOTS
    ).astype(np.int64)
    counts = (
        np.bincount(slots, minlength=len(blocks) * WORD_SLOTS)
        .reshape(-1, WORD_SLOTS)
        .astype(np.float32)
    )
    lengths = np.diff(offsets).astype(np.float32)
    return np.column_stack(
        [
            _bits(paths, _PATH_SLOTS),
            _bits(hints, len(REGIONS)),
            np.array(link_densities, np.float32),
            np.log1p(lengths) / 3,
            np.log1p(np.array([len(text) for text in texts], np.float32)) / 5,
            [text[-1] in '.!?"”。' for text in texts],
            np.minimum(np.array([closed_counts, opened_counts], np.float32).T, 4) / 2,
            np.sqrt(counts / lengths[:, None]),
        ]
    )


def _bits(bitmasks: Sequence[int], num_bits: int) -> np.ndarray:
    return np.unpackbits(
        np.array(bitmasks, "<u8")[:, None].view(np.uint8),
        axis=1,
        count=num_bits,
        bitorder="little",
    )


class _Element(NamedTuple):
    """An open element. ``within`` is its own tag or, if it is inline, the tag of the ancestor that bounds its scope."""

    tag: str
    within: str
    path: int
    hint: int
    shown: bool


class _BlockParser(HTMLParser):
    """Split HTML into blocks. Visible inline elements are not tracked, so unclosed or misnested ones cannot corrupt tag paths."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", 0, 0, True)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self._last_depth = self._lowest_depth = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in TAG_BITS:
            is_visible = not _is_hidden(attrs)
            self.end_block()
            if self._stack[-1].within == "p" and tag not in _TAGS_ALLOWED_IN_PARAGRAPH:
                self._end("p")
            while self._stack[-1].within in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._stack[-1].within)
            names = " ".join(
                value
                for name, value in attrs
                if value and name in ("class", "id", "role")
            )
            self._push(tag, *_encode_path_element(tag, names), is_visible)
        elif (
            tag in _NON_RENDERED_TAGS
            or self._open[tag]
            or (tag not in _VOID_TAGS and _is_hidden(attrs))
        ):
            # Also track same-tag elements nested in a hidden element, or their end tags would close the outer one.
            self._push(tag, 0, 0, False)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == "br":
            self.handle_data(" ")
        elif tag in TAG_BITS or tag in _BREAK_TAGS:
            self.end_block()
            self._in_link = False
        if self._open[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._stack[-1].shown:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not (self._pieces and self._stack[-1].shown):
            return
        if text := " ".join("".join(self._pieces).split()):
            path = self._stack[-1].path
            hint = self._stack[-1].hint
            num_closed = self._last_depth - self._lowest_depth
            num_opened = len(self._stack) - self._lowest_depth
            self.blocks.append(
                Block(
                    text,
                    path,
                    hint,
                    min(1.0, self._linked / len(text)),
                    num_closed,
                    num_opened,
                )
            )
            self._last_depth = self._lowest_depth = len(self._stack)
        self._pieces, self._linked = [], 0

    def _push(self, tag: str, path: int, hint: int, is_visible: bool) -> None:
        parent = self._stack[-1]
        scope_tag = (
            tag if tag in TAG_BITS or tag in _NON_RENDERED_TAGS else parent.within
        )
        self._stack.append(
            _Element(
                tag,
                scope_tag,
                parent.path | path,
                hint or parent.hint,
                parent.shown and is_visible,
            )
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any open descendants."""
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        if self._stack[-1].tag in TAG_BITS:
            self.end_block()
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        self._lowest_depth = min(self._lowest_depth, len(self._stack))
        return tag


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (
            name == "style" and "display:none" in (value or "").replace(" ", "").lower()
        ):
            return True
    return False


@lru_cache(1 << 12)
def _encode_path_element(tag: str, names: str) -> tuple[int, int]:
    """Return the bits an element adds to the tag path, and its region hint bitmask."""
    path, hint = TAG_BITS[tag], _TAG_HINTS.get(tag, 0)
    for word in map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names)):
        if word in _NAME_HINTS:
            hint |= _NAME_HINTS[word]
        else:
            path |= 1 << (
                _NAMED_SLOTS + zlib.crc32(word.encode()) % (_PATH_SLOTS - _NAMED_SLOTS)
            )
    return path | hint, hint
