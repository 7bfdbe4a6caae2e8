"""Find approximate matches of benchmark passages in texts by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, then advances if a hash bit of the step and word is set. Walks misaligned by an edit tend to realign, so
a small edit distance maps to a small Hamming distance. Repeatedly sampling a few coordinates gives a locality-sensitive
hashing (LSH) scheme (Zhang and Zhang, 2017). Every collision is verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from covey.llm.batches import expand_runs, group_offsets, sizes_to_offsets
from covey.llm.words import hash_ngrams, hash_alphanumeric_words, random_numbers

MATCHES_TYPE = "array<struct<item_id: bigint, n_words: int, n_edits: int, end_word: int, is_short: boolean>>"
_MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        **dict.fromkeys(["n_words", "n_edits", "end_word"], pa.int32()),
        "is_short": pa.bool_(),
    }
)

_GRAM_WORDS, _ANCHOR_WORDS = 3, 16
_TABLES_PER_WALK = 8
_COORDINATES = 3
_MAX_WALKS = 256
_TRIALS, _WINDOWS_AT_ONCE = 2000, 500


@dataclass(frozen=True)
class LeakConfig:
    """Matching thresholds and target recall for benchmark contamination detection.

    Words are case-insensitive alphanumeric runs. A passage matches if inserting, deleting or substituting at most
    ``edit_percent`` of its words yields a contiguous word sequence in the text. Exact matches are always found, and
    matches at the maximum edit distance are found with recall ``target_recall``. Items longer than ``max_words`` are
    split into equal-length passages, any of which can match. These overlap enough that an exact excerpt of the passage
    length minus the allowed edits is always found, wherever it starts in the item. Items shorter than ``min_words``
    can occur in clean text by chance, so their exact matches are reported separately and do not count as leaks.
    """

    edit_percent: int = 20
    target_recall: float = 0.99
    min_words: int = 8
    max_words: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50
            and 0 < self.target_recall < 1
            and 0 < self.min_words <= self.max_words
        ):
            raise ValueError(
                "edit_percent lies in 0..49, target_recall in (0, 1), and min_words in 1..max_words."
            )

    def max_edits(self, n_words):
        """Return the maximum edit distance allowed for a passage of ``n_words`` words."""
        return n_words * self.edit_percent // 100


def window_size(n_words: np.ndarray) -> np.ndarray:
    """Round ``n_words`` down to three significant bits. Passages with the same window size share hash tables."""
    shift = np.maximum(np.frexp(n_words)[1] - 3, 0)
    return n_words >> shift << shift


def split_into_passages(
    n_words: np.ndarray, config: LeakConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's item index, start and end. The stride is at most the allowed edit distance plus one."""
    n_parts = np.maximum(-(-n_words // config.max_words), 1)
    n_steps = -(-n_words // (n_parts * (config.max_edits(n_words // n_parts) + 1)))
    item_idx, step = expand_runs(
        np.where(n_words >= config.min_words, (n_parts - 1) * n_steps + 1, 0)
    )
    starts, ends = (
        n_words[item_idx] * bound // (n_parts * n_steps)[item_idx]
        for bound in (step, step + n_steps[item_idx])
    )
    return item_idx, starts, ends


def compute_signatures(windows: np.ndarray, n_walks: int, seed: int) -> np.ndarray:
    """Compute one LSH key per table for each row of word hashes, by hashing sampled coordinates of a CGK walk."""
    n_windows, size = windows.shape
    n_steps = 2 * size
    n_samples = _TABLES_PER_WALK * _COORDINATES
    random_values = random_numbers(
        n_walks * (n_steps + n_samples), seed + size
    ).reshape(n_walks, -1)
    step_multipliers = random_values[:, :n_steps].astype(np.uint32) | 1
    sample_seeds = random_values[:, n_steps:]

    # Pad each window with a zero sentinel, which stops the walk from advancing past the end.
    symbols = np.pad(windows.astype(np.uint32), ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(n_windows) * (size + 1), (n_walks, 1))
    embedded = np.empty((n_steps, n_walks, n_windows), np.uint32)
    for step in range(n_steps):
        embedded[step] = symbols[positions]
        positions += embedded[step] * step_multipliers[:, step, None] >> 31

    sampled = embedded[(sample_seeds >> 32) % n_steps, np.arange(n_walks)[:, None]]
    sampled ^= (sample_seeds >> 16).astype(np.uint32)[..., None]
    sampled *= (sample_seeds.astype(np.uint32) | 1)[..., None]
    return sampled.reshape(-1, _COORDINATES, n_windows).sum(axis=1, dtype=np.uint32).T


def estimate_required_walks(n_words: int, config: LeakConfig) -> int:
    """Estimate the fewest walks needed to reach the target recall on randomly edited passages of this length."""
    rng = np.random.default_rng(config.seed)
    size = int(window_size(np.int64(n_words)))
    originals = rng.integers(1, 1 << 32, (_TRIALS, 2 * n_words))
    edited = np.array(
        [
            _apply_random_edits(row, n_words, config.max_edits(n_words), rng)[:size]
            for row in originals.tolist()
        ]
    )
    first_hits, n_walks = np.full(_TRIALS, np.inf), 8
    while n_walks <= _MAX_WALKS:
        missed = np.flatnonzero(np.isinf(first_hits))
        hits = np.equal(
            *(
                compute_signatures(rows[missed, :size], n_walks, config.seed)
                for rows in (originals, edited)
            )
        )
        first_hits[missed] = np.where(
            hits.any(axis=1), hits.argmax(axis=1) // _TABLES_PER_WALK + 1, np.inf
        )
        required_walks = np.quantile(first_hits, config.target_recall, method="higher")
        if np.isfinite(required_walks):
            return int(required_walks)
        n_walks *= 2
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {config.target_recall} on {n_words} words."
    )


def _apply_random_edits(
    words: list[int], n_words: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    for pos, edit_type, word in rng.integers(
        (0, 0, 1), (n_words, 3, 1 << 32), (n_edits, 3)
    ).tolist():
        words[pos : pos + (edit_type > 0)] = [word] * (edit_type < 2)
    return words


def find_best_match(passage: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the closest match of ``passage`` in ``words`` (Myers, 1999)."""
    match_masks = {}
    for pos, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(passage)) - 1
    high_bit = 1 << len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    best = (len(passage), 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _BloomFilter:
    """Single-hash Bloom filter with a false positive rate of at most about 1 in 30."""

    def __init__(self, keys: np.ndarray):
        self.mask = (1 << min(max(len(keys).bit_length() + 5, 22), 32)) - 1
        self.flags = np.zeros((self.mask >> 3) + 1, np.uint8)
        np.bitwise_or.at(
            self.flags, (keys & self.mask) >> 3, (1 << (keys & 7)).astype(np.uint8)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys & self.mask).astype(np.int64)
        return (self.flags[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(bool)


class _LshTables:
    """LSH tables for passages with the same window size."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        passages: np.ndarray,
        config: LeakConfig,
    ):
        starts, lengths = starts[passages], lengths[passages]
        self.size = int(window_size(lengths[0]))
        self.seed = config.seed
        self.n_walks = estimate_required_walks(
            int(lengths[np.argmax(config.max_edits(lengths) / lengths)]), config
        )
        # q-gram lemma (Ukkonen, 1992): an edit changes at most three trigrams, so a match retains at least this many.
        self.min_grams = int(
            (lengths - _GRAM_WORDS + 1 - _GRAM_WORDS * config.max_edits(lengths)).min()
        )
        self.reach = int((lengths + config.max_edits(lengths)).max())
        keys = np.concatenate(
            [keys for _, keys in self._keys(words, starts, starts + lengths)]
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.passages = passages[order // keys.shape[1]].astype(np.int32)
        self.known = _BloomFilter(self.keys)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of ``passage * 2**32 + start`` for the windows that share an LSH key with a passage."""
        for batch_starts, keys in self._keys(words, starts, ends):
            window_idx, table_idx = np.nonzero(self.known.may_hold(keys))
            low, high = (
                np.searchsorted(self.keys, keys[window_idx, table_idx], side)
                for side in ("left", "right")
            )
            hit_idx, bucket_pos = expand_runs(high - low)
            yield np.unique(
                self.passages[low[hit_idx] + bucket_pos].astype(np.int64) << 32
                | batch_starts[window_idx[hit_idx]]
            )

    def _keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(offset, offset + _WINDOWS_AT_ONCE)
            positions = starts[batch, None] + np.arange(self.size)
            windows = words.take(positions, mode="clip") * (
                positions < ends[batch, None]
            )
            yield starts[batch], compute_signatures(windows, self.n_walks, self.seed)


class _ExactMatchIndex:
    """Exact-match index from fixed-length word n-grams to the item or passage they come from."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, source_idx: np.ndarray, size: int
    ):
        keys = hash_ngrams(words, size)[starts[source_idx]]
        order = np.argsort(keys)
        self.size = size
        self.keys = keys[order]
        self.owners = source_idx[order]
        self.known = _BloomFilter(keys)

    def find(
        self, words: np.ndarray, offsets: np.ndarray, once_per_text: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the item or passage index, text index and start offset of each match."""
        keys = hash_ngrams(words, self.size)
        starts = np.flatnonzero(self.known.may_hold(keys))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        low, high = (
            np.searchsorted(self.keys, keys[starts], side) for side in ("left", "right")
        )
        hits = np.flatnonzero(
            (low < high) & (starts + self.size <= offsets[text_indices + 1])
        )
        if once_per_text:
            hits = hits[
                np.unique(text_indices[hits] << 32 | low[hits], return_index=True)[1]
            ]
        hit_idx, bucket_pos = expand_runs((high - low)[hits])
        hits = hits[hit_idx]
        return self.owners[low[hits] + bucket_pos], text_indices[hits], starts[hits]


class PassageIndex:
    """Search index for matching one block of benchmark items against slices of texts."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, config: LeakConfig
    ):
        self.leak, self.item_ids = config, list(item_ids)
        self.words, offsets = hash_alphanumeric_words(texts)
        n_words = np.diff(offsets)
        self.items, starts, ends = split_into_passages(n_words, config)
        self.starts, self.ends = (
            offsets[self.items] + starts,
            offsets[self.items] + ends,
        )
        self.grams = _BloomFilter(hash_ngrams(self.words, _GRAM_WORDS))
        lengths = self.ends - self.starts
        sizes = window_size(lengths)
        self.tables = [
            _LshTables(
                self.words, self.starts, lengths, np.flatnonzero(sizes == size), config
            )
            for size in np.unique(sizes)
        ]
        short_sizes = np.unique(
            n_words[(n_words > 0) & (n_words < config.min_words)]
        ).tolist()
        self.short_items = [
            _ExactMatchIndex(self.words, offsets, np.flatnonzero(n_words == size), size)
            for size in short_sizes
        ]

        # LSH can miss excerpts that lack either end of a passage. They always contain the middle, so match it exactly.
        self.anchors, partial_idx, max_edits = (
            None,
            np.flatnonzero(lengths < n_words[self.items]),
            config.max_edits(lengths),
        )
        if len(partial_idx):
            size = min(int((lengths - 2 * max_edits)[partial_idx].min()), _ANCHOR_WORDS)
            self.anchors = _ExactMatchIndex(
                self.words, self.starts + max_edits, partial_idx, size
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a ``MATCHES_TYPE`` list per text, with the closest match of each item it contains.

        A window starts at every word. Windows with too few benchmark trigrams to match are pruned before embedding.
        """
        words, offsets = hash_alphanumeric_words(texts)
        cumulative_hits = sizes_to_offsets(
            self.grams.may_hold(hash_ngrams(words, _GRAM_WORDS))
        ).astype(np.int32)
        cumulative_hits = np.pad(cumulative_hits, (0, 2 * self.leak.max_words), "edge")
        collisions = [np.zeros(0, np.int64)]
        for tables in self.tables:
            window_hits = (
                cumulative_hits[tables.reach : tables.reach + len(words)]
                - cumulative_hits[: len(words)]
            )
            starts = np.flatnonzero(window_hits >= tables.min_grams)
            collisions.extend(
                tables.collisions(
                    words, starts, offsets[np.searchsorted(offsets, starts, "right")]
                )
            )
        if self.anchors:
            passages, _, starts = self.anchors.find(words, offsets)
            collisions.append(passages << 32 | starts)

        matches = [{} for _ in range(len(texts))]
        for text_idx, item, n_edits, end, length in sorted(
            self._verified(np.concatenate(collisions), words, offsets)
        ):
            matches[text_idx].setdefault(
                item, (self.item_ids[item], length, n_edits, end, False)
            )
        for exact_index in self.short_items:
            items, text_indices, starts = exact_index.find(
                words, offsets, once_per_text=True
            )
            ends = starts + exact_index.size - offsets[text_indices]
            for item, text_idx, end in zip(
                items.tolist(), text_indices.tolist(), ends.tolist()
            ):
                matches[text_idx][item] = (
                    self.item_ids[item],
                    exact_index.size,
                    0,
                    end,
                    True,
                )
        return pa.array(
            [list(text_matches.values()) for text_matches in matches], pa.list_(_MATCH)
        )

    def _verified(
        self, collisions: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Compare each passage with its candidate text regions and yield matches within the allowed edit distance."""
        passages, starts = np.divmod(np.sort(collisions), 1 << 32)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        region_ids = np.cumsum(np.diff(starts, prepend=0) > self.leak.max_words)
        for group_start, group_end in pairwise(
            group_offsets(passages, text_indices, region_ids).tolist()
        ):
            passage = passages[group_start]
            text_idx = int(text_indices[group_start])
            pattern = self.words[self.starts[passage] : self.ends[passage]].tolist()
            max_edits = self.leak.max_edits(len(pattern))
            text = words[offsets[text_idx] : offsets[text_idx + 1]]
            region_start = max(
                int(starts[group_start] - offsets[text_idx]) - 2 * max_edits, 0
            )
            region = text[
                region_start : starts[group_end - 1]
                - offsets[text_idx]
                + len(pattern)
                + 2 * max_edits
            ].tolist()
            if len(set(pattern).difference(region)) <= max_edits:
                n_edits, end = find_best_match(pattern, region)
                if n_edits <= max_edits:
                    yield text_idx, int(
                        self.items[passage]
                    ), n_edits, region_start + end, len(pattern)
