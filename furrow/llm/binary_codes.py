"""Binary codes from iterative quantisation (Gong and Lazebnik, CVPR 2011), with multi-index hashing.

Codes are the sign bits of vectors after a learned rotation that aligns them with the
vertices of a hypercube. Each hash table is keyed by a different substring of the code (Norouzi,
Punjani and Fleet, CVPR 2012), so codes within a small Hamming distance collide in at least one table.
"""

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256

_ITERATIONS = 30
_BUCKET_ROWS = 256
_MIN_KEY_BITS = 8
_PROBES = 4096

# Centring on a point close to the unit sphere would give the near-duplicates around it very different codes.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hash. ``substrings`` holds each table's bit positions; candidates differ by at most ``radius`` bits."""

    centre: np.ndarray
    projection: np.ndarray
    substrings: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls, vectors: np.ndarray, rows: int, cosine: float, recall: float, seed: int
    ) -> "HammingIndex":
        """Fit an index for ``rows`` unit vectors from a sample, targeting ``recall`` at similarity ``cosine``.

        Key length grows logarithmically with ``rows`` to keep bucket sizes stable. The
        radius and the number of tables are then calibrated on synthetic neighbours of the sample.
        """
        rng = np.random.default_rng(seed)
        centre = vectors.mean(axis=0)
        centre *= _MAX_CENTROID_NORM / max(np.linalg.norm(centre), _MAX_CENTROID_NORM)
        projection = fit_projection(vectors - centre, rng)

        probes = vectors[rng.integers(len(vectors), size=_PROBES)]
        neighbours = _perturb_to_cosine(probes, cosine, rng)
        bit_flips = ((probes - centre) @ projection > 0) != (
            (neighbours - centre) @ projection > 0
        )
        radius = int(
            np.quantile(bit_flips.sum(axis=1), 1 - (1 - recall) / 8, method="higher")
        )
        key_bits = max(_MIN_KEY_BITS, math.ceil(math.log2(rows / _BUCKET_ROWS)))
        return cls(
            centre,
            projection,
            _select_substrings_for_recall(bit_flips, radius, key_bits, recall, rng),
            radius,
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's packed code and its bucket id in each table."""
        bits = (vectors - self.centre) @ self.projection > 0
        powers = 1 << np.arange(self.substrings.shape[1])
        return np.packbits(bits, axis=1), np.column_stack(
            [bits[:, positions] @ powers for positions in self.substrings]
        )

    def mask(self, table_index: int) -> np.ndarray:
        """Return a packed bitmask of the bit positions used by a table."""
        return np.packbits(
            np.bincount(self.substrings[table_index], minlength=CODE_BITS)
        ).view(np.uint64)


def fit_projection(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a PCA projection and ITQ rotation. Vectors with fewer than ``CODE_BITS`` dimensions use several rotations."""
    components = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    reduced = centred @ components
    dim = components.shape[1]
    rotations = []
    for _ in range(math.ceil(CODE_BITS / dim)):
        rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        for _ in range(_ITERATIONS):
            u, _, vt = np.linalg.svd(
                reduced.T @ np.where(reduced @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vt
        rotations.append(rotation)
    return components @ np.hstack(rotations)[:, :CODE_BITS]


def to_unit_vectors(vectors: list[np.ndarray], dim: int) -> np.ndarray:
    """Resize vectors to ``dim`` by zero-padding or summing components by index modulo ``dim``, then L2-normalise."""
    resized = [
        v if len(v) == dim else np.bincount(np.arange(len(v)) % dim, v, dim)
        for v in vectors
    ]
    return _l2_normalise(rescale_rows(np.array(resized, np.float64).reshape(-1, dim)))


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to similarity ``cosine`` along a direction of variance in the data, or a random one if none."""
    directions = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
    directions += 1e-3 * rng.standard_normal(vectors.shape)
    orthogonal = _l2_normalise(
        directions - np.sum(directions * vectors, axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _select_substrings_for_recall(
    bit_flips: np.ndarray,
    radius: int,
    key_bits: int,
    recall: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Add substrings from successive random partitions of the code until enough neighbours collide to meet ``recall``."""
    substrings, unused_substrings = [], []
    within_radius = bit_flips.sum(axis=1) <= radius
    has_collision = np.zeros(len(bit_flips), bool)
    while np.mean(within_radius & has_collision) < recall:
        if len(substrings) >> key_bits:
            raise ValueError(
                "the threshold is too low for an index to beat comparing all pairs"
            )
        unused_substrings = unused_substrings or list(
            rng.permutation(CODE_BITS)[CODE_BITS % key_bits :].reshape(-1, key_bits)
        )
        substrings.append(unused_substrings.pop())
        has_collision |= ~bit_flips[:, substrings[-1]].any(axis=1)
    return np.array(substrings)
