"""Convert batches of texts to ragged arrays of characters, words or shingles."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from furrow.llm.ragged import get_string_buffers, lengths_to_offsets, spans_to_positions

SPACE_CODE_POINT = ord(" ")
NUM_CODE_POINTS = sys.maxunicode + 1


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_ragged_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts."""
    return to_code_points(
        str(get_string_buffers(texts)[0], "utf-8")
    ), lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def normalise_words(
    texts: pa.Array, word_character: str
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words, each preceded by one space, and return the code points and offsets.

    A word is a run of characters that match the pattern ``word_character``.
    """
    space, separator = (pa.scalar(text, texts.type) for text in (" ", ""))
    code_points, offsets = to_ragged_code_points(
        pc.binary_join_element_wise(space, texts, separator)
    )
    code_points = _build_case_folding_table(word_character).take(code_points)
    in_word = code_points != SPACE_CODE_POINT
    keep_indices = np.flatnonzero(in_word | np.append(in_word[1:], False))
    return code_points.take(keep_indices), np.searchsorted(keep_indices, offsets)


@cache
def _build_case_folding_table(word_character: str) -> np.ndarray:
    """Map each code point to its lowercase form if it matches the pattern, or to a space otherwise."""
    table = np.full(NUM_CODE_POINTS, SPACE_CODE_POINT, np.uint32)
    all_characters = (
        np.arange(NUM_CODE_POINTS, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{word_character}+", all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the 64-bit word hashes and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    non_empty = np.flatnonzero(pc.binary_length(word_lists.values).to_numpy())
    return hashes.take(words.indices.to_numpy().take(non_empty)), np.searchsorted(
        non_empty, word_lists.offsets.to_numpy()
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[spans_to_positions(padded_offsets[:-1], lengths)] = word_hashes
    shingles = padded[: padded_offsets[-1]]
    for shift in range(1, width):
        shingles = (
            splitmix64_hash(shingles) + padded[shift : padded_offsets[-1] + shift]
        )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(padded_offsets.tolist(), counts.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
