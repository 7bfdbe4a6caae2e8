"""Shingle sets, their MinHash signatures, and the LSH band keys and odd sketches derived from those signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from covey.llm.batches import (
    Columns,
    unflatten_lists,
    expand_runs,
    sizes_to_offsets,
    run_sums,
)
from covey.llm.words import (
    distinct_per_run,
    mix64,
    hash_ngrams,
    random_numbers,
    hash_whitespace_words,
)

SKETCH_SCHEMA = "n_shingles bigint, set_high bigint, set_low bigint, sketch binary, bands array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. The LSH bands and the sketch filter are each sized for a false negative rate of at most
    ``miss_chance`` for pairs exactly at that threshold; the rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6
    n_samples: int = 512
    sketch_bits: int = 1024
    max_bands: int = 48
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Shingles need a word, percent lies in 1..100, and a sketch has a multiple of 64 bits."
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band for the most selective LSH layout that satisfies ``miss_chance``."""
        for n_rows in range(16, 0, -1):
            band_miss_prob = 1 - (self.percent / 100) ** n_rows
            for n_bands in range(1, min(self.max_bands, self.n_samples // n_rows) + 1):
                if band_miss_prob**n_bands <= self.miss_chance:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_bands} bands cannot find pairs of {self.percent}% similarity reliably enough."
        )

    @cached_property
    def max_odd_bits(self) -> int:
        """The Hamming distance that sketches of near duplicates exceed with probability at most ``miss_chance``.

        The number of mismatched MinHash values is binomial, and each flips two random bits of the sketches' XOR.
        """
        n, match_prob = self.n_samples, self.percent / 100
        density = np.arange(self.sketch_bits + 1) / self.sketch_bits
        conditional_pmf = (density == 0).astype(float)
        distance_pmf = np.zeros(len(density))
        mismatch_pmf = np.polynomial.polynomial.polypow([match_prob, 1 - match_prob], n)
        for weight in mismatch_pmf:
            distance_pmf += weight * conditional_pmf
            for _ in range(2):
                conditional_pmf = np.roll(conditional_pmf * (1 - density), 1) + np.roll(
                    conditional_pmf * density, -1
                )
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss_chance))

    def estimate(self, hamming_distance: int) -> float:
        """Estimate Jaccard similarity from the sketches' Hamming distance (Mitzenmacher, Pagh and Pham, 2014)."""
        parity_bias = 1 - 2 * hamming_distance / self.sketch_bits
        if parity_bias <= 0:
            return 0.0
        return max(
            0.0, 1 + self.sketch_bits / (4 * self.n_samples) * math.log(parity_bias)
        )

    def holds(
        self, n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        """Return whether the intersection and set sizes meet the Jaccard threshold, using integer arithmetic."""
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        word_hashes, offsets = hash_whitespace_words(texts)
        padding = self.shingle_words - 1
        n_words = np.diff(offsets)
        shingles = hash_ngrams(
            np.insert(word_hashes, np.repeat(offsets[1:], padding), 0),
            self.shingle_words,
        )
        counts = np.maximum(n_words - padding, n_words > 0)
        text_idx, position = expand_runs(counts)
        return distinct_per_run(
            shingles[offsets[text_idx] + padding * text_idx + position],
            sizes_to_offsets(counts),
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. ``set_high`` and ``set_low`` form the shingle set's 128-bit digest."""
        shingles, offsets = self.shingle_sets(texts)
        signatures = self._samples(shingles, offsets)
        n_bands, n_rows = self.banding
        band_keys = (
            signatures[:, : n_bands * n_rows]
            .reshape(len(texts), n_bands, n_rows)
            .sum(axis=2)
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_high": run_sums(shingles, offsets, np.uint64).view(np.int64),
            "set_low": run_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
            "sketch": [row.tobytes() for row in self._fold(signatures)],
            "bands": unflatten_lists(
                band_keys.ravel().view(np.int64), np.arange(len(texts) + 1) * n_bands
            ),
        }

    def _samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures over ``n_samples`` permutations, rehashed with each permutation's salt."""
        salts = random_numbers(self.n_samples, self.seed)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes = shingles.astype(np.uint32) | 1
        factors = salts.astype(np.uint32) | 1
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in factors
        ]
        signatures = np.zeros((len(is_nonempty), self.n_samples), np.uint64)
        signatures[is_nonempty] = np.stack(min_hashes, axis=1)
        return mix64(signatures + salts)

    def _fold(self, hashes: np.ndarray) -> np.ndarray:
        """Build odd sketches: packed bitmaps where a bit is set if an odd number of the row's hashes map to it."""
        bit_idx = (hashes % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(hashes))[:, None]
        parity = (
            np.bincount(
                bit_idx.ravel(), minlength=len(hashes) * self.sketch_bits
            ).astype(np.uint8)
            & 1
        )
        return np.packbits(parity.reshape(len(hashes), -1), axis=1)
