"""Binary codes from iterative quantisation (Gong and Lazebnik, CVPR 2011) and their hash tables.

The tables use multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012): each code is split into
substrings, and two codes are a candidate pair if any substring matches and the full codes are
within the Hamming radius.
"""

import math
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_ROTATION_STEPS = 30
_ROWS_PER_BUCKET = 64
_MAX_TABLES = 256
_TRIAL_PAIRS = 4000

# Fraction of trial pairs that must fall within the Hamming radius.
_RADIUS_QUANTILE = 0.999


class Codebook(NamedTuple):
    """Parameters for encoding vectors as binary codes (one word per rotation) and indexing them."""

    mean: np.ndarray
    projections: tuple[np.ndarray, ...]
    table_bits: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        centred = resize_vectors(vectors, len(self.mean)) - self.mean
        bits = np.zeros((len(vectors), len(self.projections), _WORD_BITS), bool)
        for word, projection in enumerate(self.projections):
            bits[:, word, : projection.shape[1]] = centred @ projection > 0
        return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one key per hash table."""
        keys_per_word = (
            self.projections[0].shape[1] // self.table_bits if self.table_bits else 1
        )
        shifts = np.arange(keys_per_word, dtype=np.uint64) * self.table_bits
        keys = codes[:, :, None] >> shifts & (1 << self.table_bits) - 1
        return keys.reshape(len(codes), codes.shape[1] * keys_per_word).astype(
            np.uint32
        )


def fit_codebook(
    sample: np.ndarray, n_rows: int, min_cosine: float, recall: float
) -> Codebook:
    """Fit rotations on unit vectors until the tables reach `recall` for pairs at `min_cosine`.

    Recall is estimated on trial pairs, each a sample vector and a copy rotated by the maximum
    allowed angle. Substring length grows logarithmically with `n_rows` to keep buckets small.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    pca_axes = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][:, -_WORD_BITS:]
    reduced = (sample - mean) @ pca_axes
    anchors, positives = _make_trial_pairs(sample, min_cosine, rng)

    table_bits = min(
        max(round(math.log2(n_rows / _ROWS_PER_BUCKET)), 4), pca_axes.shape[1], 32
    )
    projections, n_words = [], 1
    while True:
        if n_words > len(projections):
            projections.append(pca_axes @ fit_quantising_rotation(reduced, rng))
        codebook = Codebook(mean, tuple(projections[:n_words]), table_bits, 0)
        diff_bits = codebook.encode(anchors) ^ codebook.encode(positives)
        distances = np.bitwise_count(diff_bits).sum(axis=1)
        radius = math.ceil(np.quantile(distances, max(_RADIUS_QUANTILE, recall)))
        matches = codebook.substrings(diff_bits) == 0
        if (matches.any(axis=1) & (distances <= radius)).mean() >= recall:
            return codebook._replace(radius=radius)
        n_words += 1
        if matches.shape[1] >= _MAX_TABLES:
            table_bits, n_words = table_bits - 1, 1


def fit_quantising_rotation(
    centred: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit a rotation that aligns vectors with hypercube vertices, which balances their bits."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(centred.T @ np.copysign(1.0, centred @ rotation))
        rotation = u @ vt
    return rotation


def resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """Resize vectors to `width` dimensions by zero-padding and summing `width`-sized chunks."""
    if vectors.shape[1] == width:
        return vectors
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return padded.reshape(len(vectors), -1, width).sum(axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors in double precision. Vectors must be finite and non-zero."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _make_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, sample_a, sample_b = (rng.choice(sample, _TRIAL_PAIRS) for _ in range(3))
    tangents = sample_a - sample_b + rng.normal(scale=1e-3, size=anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents
