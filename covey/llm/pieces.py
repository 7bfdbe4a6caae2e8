"""Parse a SentencePiece BPE vocabulary and encode text using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if the same is true of every adjacent pair (van Antwerpen
and Neubeck, 2024). Each prefix therefore has a unique last token: the Aho-Corasick match ending there that is
compatible with the last token of the prefix preceding the match. Token ids are then recovered by backtracking.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick

SPACE_MARK = "▁"

# Piece types, and the field numbers and defaults of the relevant settings, from the model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_BEGIN_ID, _END_ID = 41, 42
_REQUIRED_MODEL_SETTINGS = {
    "be of the merge type": (_TRAINER, 3, 1, 2),
    "put spaces in front of words": (_TRAINER, 24, 0, 0),
    "fall back on bytes": (_TRAINER, 35, 0, 1),
    "have no character mapping": (_NORMALIZER, 2, b"", b""),
    "add a leading space": (_NORMALIZER, 3, 1, 1),
    "keep extra white space": (_NORMALIZER, 4, 1, 0),
    "mark spaces": (_NORMALIZER, 5, 1, 1),
}

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by token id, with space markers replaced by spaces. Higher-scoring pieces are merged first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    begin_id: int
    end_id: int

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """Parse the bytes of a ``.model`` file. Raise ``ValueError`` if this encoder cannot reproduce its encoding."""
        entries = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(model):
            if field_number == _PIECE:
                entry = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", entry.get(2, bytes(4)))
                entries.append(
                    (
                        entry[1].decode().replace(SPACE_MARK, " "),
                        score,
                        entry.get(3, NORMAL),
                    )
                )
            elif field_number in settings:
                settings[field_number].update(_iter_protobuf_fields(value))

        normal_pieces = {piece for piece, _, kind in entries if kind == NORMAL}
        checks = {
            rule: settings[spec].get(key, default) == expected
            for rule, (spec, key, default, expected) in _REQUIRED_MODEL_SETTINGS.items()
        }
        checks["have no reserved pieces"] = {kind for _, _, kind in entries} <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }
        checks["have no piece that spans words"] = not any(
            " " in piece.lstrip(" ") for piece in normal_pieces
        )
        checks["have a piece for every character in its pieces"] = (
            normal_pieces.issuperset("".join(normal_pieces))
        )
        if failed := [rule for rule, passed in checks.items() if not passed]:
            raise ValueError(f"The SentencePiece model must {', '.join(failed)}.")
        return cls(
            *zip(*entries),
            settings[_TRAINER].get(_BEGIN_ID, 1),
            settings[_TRAINER].get(_END_ID, 2),
        )

    def byte_values(self) -> dict[int, int]:
        """Map the id of each byte-fallback token, such as ``<0x0A>``, to its byte value."""
        return {
            token: int(self.pieces[token][1:-1], 16)
            for token, kind in enumerate(self.types)
            if kind == BYTE
        }


class PrefixTable:
    """A BPE encoder that runs in time linear in the word length."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = vocabulary.pieces
        self.automaton = ahocorasick.Automaton()
        self.scores = {}
        self.histories = {}
        self.verdicts = {}
        for token, (piece, score, kind) in enumerate(
            zip(vocabulary.pieces, vocabulary.scores, vocabulary.types)
        ):
            if kind == NORMAL:
                self.automaton.add_word(piece, (token, len(piece)))
                self.scores[piece] = score
        self.automaton.make_automaton()
        self.alphabet = frozenset(piece for piece in self.scores if len(piece) == 1)
        self.byte_ids = {
            value: token for token, value in vocabulary.byte_values().items()
        }

    def encode(self, word: str) -> list[int]:
        """Return the token ids of ``word``. Out-of-vocabulary characters use byte fallback and are never merged."""
        if self.alphabet.issuperset(word):
            return self._encode_known(word)
        ids = []
        for is_known, characters in groupby(word, self.alphabet.__contains__):
            run = "".join(characters)
            ids += (
                self._encode_known(run)
                if is_known
                else [self.byte_ids[byte] for byte in run.encode()]
            )
        return ids

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenated text of two tokens yields the same two tokens.

        Each token's merges are replayed in score order, with ties going to the left token. The pair is incompatible
        if, at any step, a merge across the token boundary would take priority over the next replayed merge.
        """
        right_history = self._history(right)
        if left == _NO_TOKEN or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self.scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _encode_known(self, word: str) -> list[int]:
        pair_cache = self.verdicts
        vocab_size = len(self.pieces)
        last_tokens, prefix_length = [_NO_TOKEN], 0
        for end_index, (token, length) in self.automaton.iter(word):
            if end_index == prefix_length:
                previous = last_tokens[-length]
                pair_key = previous * vocab_size + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self.are_compatible(
                        previous, token
                    )
                if is_compatible:
                    last_tokens.append(token)
                    prefix_length += 1
        ids = []
        while prefix_length:
            ids.append(last_tokens[prefix_length])
            prefix_length -= len(self.pieces[ids[-1]])
        return ids[::-1]

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, next score)`` per merge step, or ``[]`` if BPE cannot produce the token."""
        if token not in self.histories:
            parts, steps = list(self.pieces[token]), []
            while True:
                scores = [
                    self.scores.get(left + right, -math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((parts[0], parts[-1], best_score))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self.histories[token] = steps if len(parts) == 1 else []
        return self.histories[token]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        key, position = _read_varint(message, position)
        if key & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if key & 7 == 2
                else (8 if key & 7 == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield key >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[position]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        position = position + 1
        if byte < 0x80:
            return value, position
