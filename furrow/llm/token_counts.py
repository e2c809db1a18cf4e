"""Count byte-level BPE tokens using vectorised merges over ragged arrays.

Each slice of texts is split into pre-tokens, which are deduplicated and flattened into one
array of symbols. Each iteration merges the lowest-ranked pair of every pre-token at once.
A pre-token with no mergeable pairs is finished, and its remaining symbols are counted.
No token id sequences are output, and nothing is shuffled.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from furrow.llm.ragged import (
    get_string_buffers,
    deduplicate_sequences,
    lengths_to_offsets,
    segment_sum,
)
from furrow.llm.tasks import with_arrow_columns, sanitise_text
from furrow.llm.text import NUM_CODE_POINTS, SPACE_CODE_POINT, to_ragged_code_points

_UNSEEN, _LETTER, _NUMBER, _BLANK, _OTHER = range(5)

# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, matching the ``tokenizers`` library for the given byte-level BPE JSON file.

    No tokens are added and texts are never truncated. A special token inside a text counts
    as one token. Null and empty texts have zero tokens. Rows are counted independently,
    so duplicate rows get the same count and an empty table stays empty. The tokenizer
    file only needs to exist on the driver.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))
    return with_arrow_columns(
        docs,
        sanitise_text(text_col),
        lambda texts: {"n_tokens": counter.value.count(texts)},
        "n_tokens long",
    )


class TokenCounter:
    """Counts tokens using the merge table of a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = [
            chr(256 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]

        self._specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._end = max(vocabulary.values()) + 1
        self._byte_symbols = np.array(
            [vocabulary[char] for char in byte_to_char], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        for left, right in merges:
            self._joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        self._classes = np.full(NUM_CODE_POINTS, _UNSEEN, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        segments, segment_offsets = self._between_specials(texts)
        data, _ = get_string_buffers(segments)
        code_points, code_point_offsets = to_ragged_code_points(segments)
        starts = self._pre_token_starts(code_points, code_point_offsets)
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80).take(starts)
        *distinct, inverse_indices = deduplicate_sequences(
            data, np.append(byte_starts, len(data))
        )
        counts = self._tokens_of(*distinct).take(inverse_indices)
        n_special_tokens = np.diff(segment_offsets) - 1
        return (
            segment_sum(
                counts, np.searchsorted(starts, code_point_offsets[segment_offsets])
            )
            + n_special_tokens
        )

    def _between_specials(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._specials:
            return texts, np.arange(len(texts) + 1)
        segments = pc.split_pattern_regex(
            texts, "|".join(rf"\Q{token}\E" for token in self._specials)
        )
        return segments.values, segments.offsets.to_numpy()

    def _pre_token_starts(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find pre-token start positions at character class changes, attaching one leading space to each word."""
        classes = self._classify(code_points)
        is_whitespace = classes == _BLANK
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != SPACE_CODE_POINT
        )
        is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + shift]]
                matches = matches[code_points[matches + shift] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_start[:-1])

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if not (unseen := np.unique(code_points[classes == _UNSEEN])).size:
            return classes
        self._classes[unseen] = [_classify_character(chr(code)) for code in unseen]
        return self._classes.take(code_points)

    def _tokens_of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each pre-token.

        Pre-tokens are split between bytes that no merge can join, so a very long one
        does not need an iteration per rank.
        """
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~self._joinable[data[:-1], data[1:]]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return segment_sum(
            self._surviving_symbols(data, boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols in each byte sequence after merging. End sentinels prevent merges across sequences."""
        no_merge_rank = len(self._merged)
        symbols = np.insert(self._byte_symbols.take(data), offsets[1:], self._end)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        lengths = np.diff(offsets) + 1
        counts = np.zeros_like(lengths)
        active_ids = np.arange(len(lengths))
        while active_ids.size:
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != no_merge_rank
            counts[active_ids] = lengths - 1

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[pair_starts] = self._merged.take(ranks[pair_starts])
            ranks[pair_starts] = -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pair_starts + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_ids = active_ids[can_merge]

            lengths = np.diff(np.flatnonzero(symbols == self._end), prepend=-1)
            merged_positions = np.flatnonzero(ranks < 0)
            for left in (merged_positions - 1, merged_positions):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = len(self._merged)
        return ranks


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]


def _classify_character(character: str) -> int:
    """Classify a character with the ``tokenizers`` pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normaliser, affixes or dropout can be counted"
        )
