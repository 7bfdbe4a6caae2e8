"""Tokenize a batch of texts and compute 64-bit token hashes without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from covey.llm.batches import expand_runs, flatten_bytes, sizes_to_offsets

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_IS_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom uint64 values, each determined only by the seed and its index."""
    return mix64(
        mix64(np.array([seed], np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, extended by ``padding`` zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    windows = uint64_windows(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(sizes > 8)
    if len(long_ranges):
        n_extra_chunks = (sizes[long_ranges] - 1) // 8
        range_idx, chunk_idx = expand_runs(n_extra_chunks)
        range_idx = long_ranges[range_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = (
            windows[starts[range_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - byte_offsets, 8)]
        )
        chunks = mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_ranges] += np.add.reduceat(
            chunks, sizes_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes)


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the token hashes and per-text offsets into them."""
    data, offsets = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(_IS_NOT_SPACE), bool)
    return _hash_words(np.frombuffer(lowered, np.uint8), in_word, offsets, offsets)


def hash_alphanumeric_words(
    texts: pa.Array, prefix_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of alphanumeric tokens and per-text offsets into them.

    Each kana and Han character is a separate token, since those scripts use no spaces. With ``prefix_lengths``
    (in bytes), each token produces a row: its full hash followed by the hash of each prefix.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    casefolded = data.tobytes().replace("ß".encode(), b"ss")
    data = np.frombuffer(casefolded, np.uint8)
    in_word = np.frombuffer(casefolded.translate(_IS_LETTER_OR_DIGIT), bool).copy()

    # UTF-8 leading bytes: C2 for Latin-1 symbols, E2 80 and E3 80 for punctuation, E3 to E9 for kana and Han.
    symbols = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    punctuation = three_byte_starts[
        (data[three_byte_starts] <= 0xE3) & (data[three_byte_starts + 1] == 0x80)
    ]
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    cjk_starts = three_byte_starts[data[three_byte_starts] >= 0xE3]
    return _hash_words(
        data,
        in_word,
        offsets,
        np.concatenate([offsets, cjk_starts, cjk_starts + 3]),
        prefix_lengths,
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, zero-padding past the end of the array."""
    hashes = word_hashes.copy()
    for step in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)


def distinct_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment defined by ``offsets``, returning the values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, offsets)


def _hash_words(
    data: np.ndarray,
    in_word: np.ndarray,
    offsets: np.ndarray,
    breaks: np.ndarray,
    prefix_lengths: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[breaks] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    sizes = inclusive_ends + 1 - starts
    hashes = hash_ranges(data, starts, sizes)
    if prefix_lengths:
        hashes = np.column_stack(
            [
                hashes,
                *(
                    hash_ranges(data, starts, np.minimum(sizes, n))
                    for n in prefix_lengths
                ),
            ]
        )
    return hashes, np.searchsorted(starts, offsets)
