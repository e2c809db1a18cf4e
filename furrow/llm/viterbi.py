"""Streaming Viterbi segmentation, vectorised across sequences.

Each sequence occupies one lane of a batch, and all lanes consume one symbol per step. A lane's
window holds the active paths whose next piece is partially matched, so its size is bounded by
the maximum piece length. Once all active paths share a boundary, later input cannot change
the pieces before it. Those pieces are committed and their backpointer slots are reused.

Vectorisation is only worthwhile while many lanes are active, so the rare long sequences
are decoded individually with the same algorithm.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd

NO_PIECE = -1

_MAX_LANES = 1 << 14
_MAX_LANE_LENGTH = 128


class TransitionScorer(Protocol):
    """Interface for scoring a piece given the previous piece, or ``NO_PIECE`` if there is none."""

    def of_one(self, previous: int, piece: int) -> float: ...

    def of_many(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray: ...


class PieceTrie:
    """Prefix trie over the symbol sequences of the pieces. Node 0 is the root."""

    def __init__(self, symbols_by_piece: Mapping[int, list[int]]):
        edges: dict[int, int] = {-1: 0}
        piece_by_node = {}
        for piece, symbols in symbols_by_piece.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node << 32 | symbol, len(edges))
            piece_by_node[node] = piece
        self._edges = pd.Index(list(edges))
        self.piece_at = np.full(len(edges), NO_PIECE, np.int32)
        self.piece_at[list(piece_by_node)] = list(piece_by_node.values())
        self.continues = np.isin(np.arange(len(edges)), self._edges.to_numpy() >> 32)
        self.lengths = np.zeros(max(symbols_by_piece) + 1, np.int64)
        self.lengths[list(symbols_by_piece)] = [
            len(symbols) for symbols in symbols_by_piece.values()
        ]

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the given symbol, or -1 if no piece has that prefix."""
        return self._edges.get_indexer(nodes << 32 | symbols)

    def step_one(self, node: int, symbol: int) -> int:
        return self._children.get(node << 32 | symbol, -1)

    @cached_property
    def _children(self) -> dict[int, int]:
        return {edge: child for child, edge in enumerate(self._edges)}


class _Paths(NamedTuple):
    """Best paths up to a boundary, each with the trie node reached since that boundary.

    Bit k of ``boundaries`` is set if the path has a boundary k symbols before the current position.
    """

    lane: np.ndarray
    node: np.ndarray
    last_piece: np.ndarray
    score: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def at_root(
        cls, last_piece: np.ndarray, score: np.ndarray, boundaries: np.ndarray
    ) -> "_Paths":
        return cls(
            np.arange(len(score)),
            np.zeros(len(score), np.int64),
            last_piece,
            score,
            boundaries | np.uint64(1),
        )

    def take(self, indices: np.ndarray | slice) -> "_Paths":
        return _Paths(*(field[indices] for field in self))


class Backpointers:
    """Per-lane ring buffer of the pieces ending at each boundary since the last commit."""

    def __init__(self, starts: np.ndarray, trie: PieceTrie, output: np.ndarray):
        self._starts = starts
        self._lengths = trie.lengths
        self._output = output
        self._ring = np.empty((2 * trie.lengths.max(), len(starts)), np.int32)
        self._committed = np.zeros(len(starts), np.int64)

    def record(self, position: int, pieces: np.ndarray) -> None:
        """Store backpointers. To stay exact, grow the buffer if paths fail to converge, as in periodic text."""
        if position - self._committed[: len(pieces)].min() > len(self._ring):
            self._ring = np.tile(self._ring[:, : len(pieces)], (2, 1))
        self._ring[position % len(self._ring), : len(pieces)] = pieces

    def commit(self, lanes: np.ndarray, boundaries: np.ndarray) -> None:
        """Backtrack from each lane's boundary, writing each piece at the position of its last symbol."""
        last_committed = self._committed[lanes]
        self._committed[lanes] = boundaries
        while (active := np.flatnonzero(boundaries > last_committed)).size:
            lanes = lanes[active]
            boundaries = boundaries[active]
            last_committed = last_committed[active]
            pieces = self._ring[boundaries % len(self._ring), lanes]
            self._output[self._starts[lanes] + boundaries - 1] = pieces
            boundaries = boundaries - self._lengths[pieces]


def find_best_segmentation(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    trie: PieceTrie,
    scorer: TransitionScorer,
) -> np.ndarray:
    """Return the piece ending at each position of ``symbols`` on its sequence's best path, or ``NO_PIECE``.

    ``starts`` and ``lengths`` define the sequences. Sequences must be non-empty, and every
    symbol must also be a piece on its own. Ties are broken in favour of the longer last piece.
    """
    output = np.full(len(symbols), NO_PIECE, np.int32)
    longest_first = np.argsort(-lengths)
    num_long = np.count_nonzero(lengths > _MAX_LANE_LENGTH)
    for start, length in zip(
        starts[longest_first[:num_long]], lengths[longest_first[:num_long]]
    ):
        for boundary, piece in stream_pieces(
            map(int, symbols[start : start + length]), trie, scorer
        ):
            output[start + boundary - 1] = piece
    for batch_start in range(num_long, len(starts), _MAX_LANES):
        lanes = longest_first[batch_start : batch_start + _MAX_LANES]
        _stream_lanes(symbols, starts[lanes], lengths[lanes], trie, scorer, output)
    return output


def stream_pieces(
    symbols: Iterable[int], trie: PieceTrie, scorer: TransitionScorer
) -> Iterator[tuple[int, int]]:
    """Yield the end position and id of each piece on one sequence's best path, as soon as it is final."""
    backpointers: dict[int, int] = {}
    committed = position = 0

    def commit(boundary: int) -> list[tuple[int, int]]:
        nonlocal committed
        path, end = [], boundary
        while end > committed:
            path.append((end, backpointers[end]))
            end -= trie.lengths.item(backpointers[end])
        for index in range(committed, boundary):
            del backpointers[index + 1]
        committed = boundary
        return path[::-1]

    window = [(0, NO_PIECE, 0.0, 1)]
    for position, symbol in enumerate(symbols, 1):
        active_paths, best = [], (0, NO_PIECE, -np.inf, 1)
        for node, last_piece, score, boundaries in window:
            if (node := trie.step_one(node, symbol)) < 0:
                continue
            boundaries = (boundaries << 1) % (1 << 64)
            piece = trie.piece_at.item(node)
            if (
                piece != NO_PIECE
                and (total := score + scorer.of_one(last_piece, piece)) > best[2]
            ):
                best = (0, piece, total, boundaries | 1)
            if trie.continues.item(node):
                active_paths.append((node, last_piece, score, boundaries))
        window, backpointers[position] = [*active_paths, best], best[1]
        if shared_boundaries := reduce(and_, (boundaries for *_, boundaries in window)):
            yield from commit(
                position - (shared_boundaries & -shared_boundaries).bit_length() + 1
            )
    yield from commit(position)


def _stream_lanes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    trie: PieceTrie,
    scorer: TransitionScorer,
    output: np.ndarray,
) -> None:
    backpointers = Backpointers(starts, trie, output)
    num_lanes = len(starts)
    window = _Paths.at_root(
        np.full(num_lanes, NO_PIECE, np.int32),
        np.zeros(num_lanes),
        np.zeros(num_lanes, np.uint64),
    )
    for position, num_remaining in enumerate(
        num_lanes - np.cumsum(np.bincount(lengths)[1:]), 1
    ):
        nodes = trie.step(window.node, symbols[starts[window.lane] + (position - 1)])
        window = window._replace(node=nodes, boundaries=window.boundaries << 1).take(
            np.flatnonzero(nodes >= 0)
        )
        best_paths = _select_best_incoming_paths(window, num_lanes, trie, scorer)
        backpointers.record(position, best_paths.last_piece)

        window = window.take(
            np.flatnonzero(trie.continues[window.node] & (window.lane < num_remaining))
        )
        shared_boundaries = best_paths.boundaries.copy()
        np.bitwise_and.at(shared_boundaries, window.lane, window.boundaries)
        converged = np.flatnonzero(shared_boundaries)
        steps_back = np.bitwise_count(
            ~shared_boundaries & (shared_boundaries - np.uint64(1))
        )[converged]
        backpointers.commit(converged, position - steps_back.astype(np.int64))

        num_lanes = num_remaining
        window = _Paths(
            *map(np.concatenate, zip(window, best_paths.take(slice(num_lanes))))
        )


def _select_best_incoming_paths(
    window: _Paths, num_lanes: int, trie: PieceTrie, scorer: TransitionScorer
) -> _Paths:
    """Return each lane's highest-scoring path that completes a piece at the current position."""
    completed = np.flatnonzero(trie.piece_at[window.node] != NO_PIECE)
    lane = window.lane[completed]
    pieces = trie.piece_at[window.node[completed]]
    scores = window.score[completed] + scorer.of_many(
        window.last_piece[completed], pieces
    )
    best_scores = np.full(num_lanes, -np.inf)
    np.maximum.at(best_scores, lane, scores)
    tied = np.flatnonzero(scores == best_scores[lane])
    best_indices = np.full(num_lanes, len(completed))
    np.minimum.at(best_indices, lane[tied], tied)
    return _Paths.at_root(
        pieces[best_indices], best_scores, window.boundaries[completed[best_indices]]
    )
