"""Encode documents to token ids and decode them, matching SentencePiece's output. Neither step needs a shuffle."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from covey.llm.batches import (
    SLICE_BYTES,
    Columns,
    unflatten_lists,
    split_by_budget,
    flatten_bytes,
    flatten_lists,
    map_batches,
    map_texts,
    pick,
    run_sums,
)
from covey.llm.pieces import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PrefixTable,
    Vocabulary,
)
from covey.llm.rows import select_texts

_REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 64
_UNKNOWN_TEXT = " ⁇ "
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``.model`` file. Only the driver needs the file; the vocabulary is shipped to executors with the job."""
    return Vocabulary.parse(Path(path).read_bytes())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_bos_eos: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Encode each document as ``(doc_id, ids)``, adding BOS and EOS tokens if ``add_bos_eos`` is set.

    ``ids`` is an array or, if ``packed``, binary with four little-endian bytes per id, as training loaders expect.
    Null or empty text produces no content tokens. Control strings such as ``<s>`` are encoded as ordinary text.
    """
    encoder = _Encoder(vocabulary, add_bos_eos, packed)
    return map_texts(
        select_texts(docs), encoder.encode, "ids binary" if packed else "ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, ids, text)``. ``ids`` may be an array or packed binary.

    Control ids, null ids and null or empty lists produce no text. Each fallback byte that is not part of a valid
    UTF-8 sequence becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    id_type = "binary" if dict(encoded_df.dtypes)["ids"] == "binary" else "array<int>"
    ids_df = encoded_df.select(col("doc_id").cast("long"), col("ids").cast(id_type))
    return map_batches(
        ids_df,
        partial(_decode, vocabulary=vocabulary),
        f"doc_id bigint, ids {id_type}, text string",
    )


class _Encoder:
    """Splits batches of texts into words and encodes each distinct word once. Pieces never cross word boundaries."""

    def __init__(self, vocabulary: Vocabulary, add_bos_eos: bool, packed: bool):
        self.vocabulary = vocabulary
        self.mark_ends = add_bos_eos
        self.packed = packed
        self.known_words = {}

    @cached_property
    def table(self) -> PrefixTable:
        return PrefixTable(self.vocabulary)

    def encode(self, texts: pa.Array) -> Columns:
        data, offsets = flatten_bytes(
            pc.replace_substring(texts.cast(pa.large_binary()), SPACE_MARK, " ")
        )
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, text_starts, ord(" "))
        offsets = offsets + np.searchsorted(text_starts, offsets)

        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _binary_array(data, boundaries).dictionary_encode()
        get_cached = self.known_words.get
        encodings = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]

        ids, word_offsets = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        ids = ids.view(np.int32)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
        if self.mark_ends:
            bos_eos = np.tile(
                [self.vocabulary.begin_id, self.vocabulary.end_id], len(texts)
            )
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos)
            offsets = offsets + 2 * np.arange(len(offsets))
        return {
            "ids": (
                _binary_array(ids.astype("<u4"), 4 * offsets)
                if self.packed
                else unflatten_lists(ids, offsets)
            )
        }

    def _learn(self, word: bytes) -> bytes:
        ids = array("i", self.table.encode(_decode_utf8(word))).tobytes()
        if len(self.known_words) >= _REMEMBERED_WORDS:
            self.known_words.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self.known_words[word] = ids
        return ids


def _decode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    decoder = _Decoder(vocabulary)
    for batch in batches:
        ids, offsets = _flatten_ids(batch["ids"], null_id=vocabulary.end_id)
        for start, end in split_by_budget(np.diff(offsets), SLICE_BYTES // 4):
            texts = decoder.decode(
                ids[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            yield {
                **pick(batch.slice(start, end - start), ["doc_id", "ids"]),
                "text": texts,
            }


def _flatten_ids(column: pa.Array, null_id: int) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        return column.flatten().fill_null(null_id).to_numpy(), flatten_lists(column)[1]
    data, offsets = flatten_bytes(column.fill_null(b""))
    return data.view("<i4"), offsets // 4


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.byte_values = vocabulary.byte_values()
        special = {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        self.surfaces = [
            special.get(kind, piece).encode()
            for piece, kind in zip(vocabulary.pieces, vocabulary.types)
        ]
        for token_id, value in self.byte_values.items():
            self.surfaces[token_id] = bytes([value])
        self.surface_array = pa.array(self.surfaces, pa.large_binary())
        self.types = np.array(vocabulary.types, np.int8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, token_offsets = flatten_bytes(self.surface_array.take(ids))
        raw_texts = _binary_array(data, token_offsets[offsets]).to_pylist()

        # A control token terminates a run of fallback bytes; concatenating the surface forms would lose that boundary.
        is_control = self.types[ids] == CONTROL
        is_inner_control = is_control.copy()
        is_inner_control[
            np.concatenate([offsets[offsets < len(ids)], offsets[offsets > 0] - 1])
        ] = False
        needs_split = run_sums(is_inner_control, offsets) > 0
        content_positions = np.flatnonzero(~is_control)
        first_content_idx = np.searchsorted(content_positions, offsets[:-1])

        texts = []
        for i, raw in enumerate(raw_texts):
            text = (
                self._by_runs(ids[offsets[i] : offsets[i + 1]].tolist())
                if needs_split[i]
                else _decode_utf8(raw)
            )
            has_dummy_prefix = (
                bool(raw)
                and self.types[ids[content_positions[first_content_idx[i]]]] == NORMAL
            )
            texts.append(text.removeprefix(" ") if has_dummy_prefix else text)
        return texts

    def _by_runs(self, ids: list[int]) -> str:
        runs = groupby(ids, self.byte_values.__contains__)
        return "".join(
            _decode_utf8(b"".join(self.surfaces[token_id] for token_id in run))
            for _, run in runs
        )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", raw.decode(errors="surrogateescape"))
