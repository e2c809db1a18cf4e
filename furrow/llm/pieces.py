"""SentencePiece encoding (via streaming Viterbi search) and decoding.

A unigram model scores a path by summing its pieces' log-probabilities. BPE scores are merge
ranks, which cannot meaningfully be summed. However, the BPE segmentation is the only one in
which every adjacent pair of pieces is reproduced by running BPE on their concatenated text.
Scoring those transitions 0 and all others -inf lets the same search produce the same ids as
the ``sentencepiece`` library, which is used only to load the model and normalise text.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from furrow.llm.frames import column
from furrow.llm.ragged import (
    to_binary_array,
    get_string_buffers,
    deduplicate_sequences,
    lengths_to_offsets,
)
from furrow.llm.tasks import SLICE_BYTES, with_arrow_columns, sanitise_text
from furrow.llm.text import NUM_CODE_POINTS, to_code_points, splitmix64_hash
from furrow.llm.viterbi import NO_PIECE, PieceTrie, find_best_segmentation

_PieceType = ModelProto.SentencePiece
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_NEIGHBOUR_BITS = 22
_CACHED_STEPS = 1 << 20
_PROBES = 3


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", check: bool = False
) -> DataFrame:
    """Add ``piece_ids``, the token ids of the full text without BOS or EOS tokens.

    With ``check``, the ids are decoded in the same pass and ``round_trip`` indicates whether
    the result matches the input. It is false if the model's normalisation changed the text,
    or if the text contains U+2581, which SentencePiece treats as a space.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates get the same
    ids and empty input gives empty output. The model file is only needed on the driver.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_batch(texts: pa.Array) -> dict:
        ids = model.value.encode(texts)
        return {"piece_ids": ids} | (
            {"round_trip": pc.equal(model.value.decode(ids), texts)} if check else {}
        )

    schema = "piece_ids array<int>" + (", round_trip boolean" if check else "")
    return with_arrow_columns(docs, sanitise_text(text_col), encode_batch, schema)


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a ``decoded`` text column.

    Null arrays, null ids and control pieces produce no text. Each byte piece that is not part of a
    valid UTF-8 sequence decodes to U+FFFD. Out-of-vocabulary ids map to the unknown piece.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    ids = F.coalesce(F.array_compact(column(ids_col)), F.array()).cast("array<long>")
    return with_arrow_columns(
        df,
        ids,
        lambda id_lists: {"decoded": model.value.decode(id_lists)},
        "decoded string",
        SLICE_BYTES // 4,
    )


class PieceModel:
    """A SentencePiece unigram or BPE model. User-defined pieces are not supported."""

    def __init__(self, path: str):
        self._serialised = Path(path).read_bytes()
        proto = ModelProto.FromString(self._serialised)
        normal_pieces = {
            piece_id: entry.piece
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == _PieceType.NORMAL
        }
        _validate_model(proto, set(normal_pieces.values()))

        self._trie = PieceTrie(
            {
                piece_id: list(map(ord, piece))
                for piece_id, piece in normal_pieces.items()
            }
        )
        self._known = np.zeros(NUM_CODE_POINTS, bool)
        self._known[to_code_points("".join(normal_pieces.values()))] = True
        bigrams = to_code_points(
            "".join(
                {a + b for piece in normal_pieces.values() for a, b in pairwise(piece)}
            )
        )
        self._spanned = np.zeros(1 << _NEIGHBOUR_BITS, bool)
        self._spanned[_hash_character_pairs(bigrams[::2], bigrams[1::2])] = True

        scores = [entry.score for entry in proto.pieces]
        is_unigram = proto.trainer_spec.model_type == TrainerSpec.UNIGRAM
        self._step_scores = (
            UnigramScorer(scores)
            if is_unigram
            else BpeMergeScorer(normal_pieces, scores)
        )

        self._unknown = next(
            piece_id
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == _PieceType.UNKNOWN
        )
        byte_pieces = sorted(
            (entry.piece, piece_id)
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == _PieceType.BYTE
        )
        self._byte_ids = np.array([piece_id for _, piece_id in byte_pieces], np.int32)
        self._surfaces = pa.array(
            [_piece_to_bytes(entry, proto) for entry in proto.pieces], pa.large_binary()
        )
        self._opens_word = np.array(
            [entry.piece.startswith(_WORD_START) for entry in proto.pieces]
        )
        self._trims_all = proto.normalizer_spec.remove_extra_whitespaces
        self._trims_one = proto.normalizer_spec.add_dummy_prefix or self._trims_all

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, splitting them into segments between characters that are never adjacent in any piece.

        All Viterbi paths converge at these boundaries, so segments are deduplicated and searched as one batch.
        """
        normalised = [self._normaliser.normalize(text) for text in texts.to_pylist()]
        code_points = to_code_points("".join(normalised))
        text_offsets = lengths_to_offsets(np.array([len(text) for text in normalised]))
        boundaries = np.ones(len(code_points) + 1, bool)
        boundaries[1:-1] = ~self._spanned.take(
            _hash_character_pairs(code_points[:-1], code_points[1:])
        )
        oov_positions = np.flatnonzero(~self._known.take(code_points))
        boundaries[np.concatenate([text_offsets, oov_positions, oov_positions + 1])] = (
            True
        )
        boundaries = np.flatnonzero(boundaries)

        *unique_segments, inverse_indices = deduplicate_sequences(
            code_points, boundaries
        )
        encoded_segments = self._encode_stretches(*unique_segments).take(
            inverse_indices
        )
        ids = encoded_segments.values.to_numpy()
        offsets = encoded_segments.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        if not self._byte_ids.size:
            ids, offsets = self._join_unknown_runs(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_stretches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Encode segments. Each unknown character is its own segment and uses byte fallback if available, else UNK."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        in_vocab = self._known[code_points[starts]]
        ids_by_end = find_best_segmentation(
            code_points,
            starts[in_vocab],
            lengths[in_vocab],
            self._trie,
            self._step_scores,
        )
        ids_by_end[starts[~in_vocab]] = self._unknown
        counts = (ids_by_end != NO_PIECE).astype(np.int64)
        fallback_bytes = (
            [chr(code_point).encode() for code_point in code_points[starts[~in_vocab]]]
            if self._byte_ids.size
            else []
        )
        counts[starts[~in_vocab]] = [
            len(char_bytes) for char_bytes in fallback_bytes
        ] or 1
        ids = np.repeat(ids_by_end, counts)
        if fallback_bytes:
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(fallback_bytes), np.uint8)
            ]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)

    def _join_unknown_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_repeat = np.zeros(len(ids) + 1, bool)
        is_repeat[1:-1] = (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)
        is_repeat[offsets] = False
        return ids[~is_repeat[:-1]], lengths_to_offsets(~is_repeat[:-1])[offsets]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = id_lists.flatten().to_numpy(), lengths_to_offsets(
            id_lists.value_lengths().to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = get_string_buffers(self._surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        prefix_lengths = (
            self._padding(ids[start:end]) for start, end in pairwise(offsets)
        )
        return pa.array(
            [
                _text(raw[prefix_length:])
                for raw, prefix_length in zip(texts, prefix_lengths)
            ],
            pa.string(),
        )

    def _padding(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip after decoding, which only mark the start of the text."""
        num_spaces = 0
        for piece_id in ids if self._trims_one else ():
            is_word_start = int(self._opens_word[piece_id])
            num_spaces += is_word_start
            if len(self._surfaces[piece_id].as_py()) > (
                is_word_start if self._trims_all else 0
            ):
                break
        return num_spaces


class UnigramScorer:
    def __init__(self, scores: Sequence[float]):
        self._scores = np.array(scores)

    def of_one(self, previous_id: int, piece_id: int) -> float:
        return self._scores.item(piece_id)

    def of_many(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class BpeMergeScorer:
    """Score a pair of pieces 0 if running BPE on their concatenated text reproduces the pair, and -inf otherwise."""

    def __init__(self, pieces: dict[int, str], scores: Sequence[float]):
        self._pieces = pieces | {NO_PIECE: ""}
        self._priority = {piece: scores[piece_id] for piece_id, piece in pieces.items()}

    @cached_property
    def of_one(self) -> Callable[[int, int], float]:
        return lru_cache(1 << 14)(
            lambda previous_id, piece_id: (
                0.0 if self._stay_apart(previous_id, piece_id) else -math.inf
            )
        )

    @cached_property
    def _met(self) -> np.ndarray:
        """Hash table of cached transitions, with each entry's validity stored in its lowest bit."""
        return np.zeros(_CACHED_STEPS + _PROBES, np.int64)

    def of_many(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        cache_keys = (previous_ids - np.int64(NO_PIECE - 1)) << 31 | piece_ids
        slots = splitmix64_hash(cache_keys.view(np.uint64)).view(np.int64) & (
            _CACHED_STEPS - 1
        )
        entries = self._met[slots]
        misses = np.flatnonzero(entries >> 1 != cache_keys)
        for _ in range(_PROBES):
            slots[misses] += entries[misses] != 0
            entries[misses] = self._met[slots[misses]]
            misses = misses[entries[misses] >> 1 != cache_keys[misses]]
        is_valid = [
            self.of_one(*transition) == 0
            for transition in zip(
                previous_ids[misses].tolist(), piece_ids[misses].tolist()
            )
        ]
        self._met[slots[misses]] = entries[misses] = cache_keys[misses] << 1 | np.array(
            is_valid, bool
        )
        return np.where(entries & 1, 0.0, -np.inf)

    def _stay_apart(self, previous_id: int, piece_id: int) -> bool:
        left = self._pieces[previous_id]
        right = self._pieces[piece_id]
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self._priority.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _hash_character_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash character pairs. Collisions are harmless: they only cause a segment split to be skipped."""
    return (left * np.uint32(2053) + right) & np.uint32((1 << _NEIGHBOUR_BITS) - 1)


def _piece_to_bytes(entry: _PieceType, proto: ModelProto) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
    special_surfaces = {
        _PieceType.CONTROL: "",
        _PieceType.UNKNOWN: proto.trainer_spec.unk_surface,
    }
    return special_surfaces.get(
        entry.type, entry.piece.replace(_WORD_START, " ")
    ).encode()


def _text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            raw.decode(errors="surrogateescape"),
        )


def _validate_model(proto: ModelProto, pieces: set[str]) -> None:
    if (
        proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or proto.trainer_spec.treat_whitespace_as_suffix
        or proto.denormalizer_spec.precompiled_charsmap
        or any(
            entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for entry in proto.pieces
        )
        or not pieces.issuperset("".join(pieces))
    ):
        raise ValueError(
            "only plain unigram and BPE models, in which every character is a piece, are supported"
        )
