"""WARC 1.1 records and their framing in a Zstandard archive (``.warc.zst``).

An archive may start with a skippable frame containing an optionally compressed dictionary. Each record is stored in
its own Zstandard frame, which allows random access by offset. Other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878, plus the one that the WARC Zstandard proposal reserves for the dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D

MAX_RECORD_BYTES = 1 << 28

_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_FIELD = re.compile(r"([!-9;-~]+):(.*)")
_DICTIONARY_BYTES = 1 << 15
_SAMPLES = 256
_SAMPLE_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. ``error`` is set if the record is corrupt."""

    offset: int
    headers: dict[str, str]
    http_head: bytes | None
    payload: bytes | None
    error: str | None = None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def pack_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress the records into an archive, using a dictionary if there is enough data to train one."""
    samples = [
        record[:_SAMPLE_BYTES] for record in records[:: len(records) // _SAMPLES + 1]
    ]
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(
            dict_size, samples, k=256, d=8, level=level
        )
        dict_frame = skippable_frame(
            zstandard.compress(dictionary.as_bytes()), _DICTIONARY
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def skippable_frame(content: bytes, magic: int = _SKIPPABLE) -> bytes:
    """Wrap ``content`` in a Zstandard skippable frame."""
    return struct.pack("<II", magic, len(content)) + content


def unpack_archive(stream: BinaryIO) -> Iterator[Record]:
    """Stream the archive's records, holding one in memory at a time.

    A corrupt record is yielded with ``error`` set. Corrupt framing or a corrupt dictionary yields a final error
    record, because subsequent records cannot be located or decoded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME:
                yield _decode_record(
                    offset, _read_frame(magic_bytes, stream), decompressor
                )
            elif magic & ~0xF == _SKIPPABLE:
                content = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little")
                )
                if magic == _DICTIONARY:
                    decompressor = _build_decompressor(content)
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, {}, None, None, str(error))


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a Base32 or hex digest such as ``sha1:3I42H3S6...`` into its algorithm and raw bytes."""
    algorithm, _, value = digest.partition(":")
    try:
        algorithm = algorithm.lower().replace("-", "")
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except (TypeError, ValueError) as error:
        raise CorruptArchiveError(f"unreadable digest {digest!r}") from error


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if size > MAX_RECORD_BYTES or len(data := stream.read(size)) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return data


def _read_frame(magic_bytes: bytes, stream: BinaryIO) -> bytes:
    """Read a complete frame using the sizes in its block headers, without decompressing it."""
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    has_checksum = frame[4] & 4
    frame += _read_exact(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        is_rle = block_header >> 1 & 3 == 1
        frame += _read_exact(stream, 1 if is_rle else block_header >> 3)
        if len(frame) > MAX_RECORD_BYTES:
            raise CorruptArchiveError(
                f"a frame is longer than {MAX_RECORD_BYTES} bytes"
            )
    return bytes(frame + _read_exact(stream, 4 if has_checksum else 0))


def _decompress(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise CorruptArchiveError(f"a frame holds more than {MAX_RECORD_BYTES} bytes")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = _decompress(dict_bytes, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record:
    headers = {}
    try:
        raw_headers, _, body = _decompress(frame, decompressor).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        block = body.removesuffix(_BLANK_LINE)
        if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
            len(block)
        ).lstrip("0"):
            raise CorruptArchiveError(
                f"Content-Length is {headers['content-length']}, but the record does not end there"
            )
        http_head, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(_BLANK_LINE)
        _verify_digest(headers, "warc-block-digest", block)
        has_full_payload = (
            headers["warc-type"] != "revisit" and "warc-truncated" not in headers
        )
        _verify_digest(
            headers, "warc-payload-digest", payload if has_full_payload else None
        )
        return Record(
            offset,
            headers,
            http_head,
            None if headers["warc-type"] == "revisit" else payload,
        )
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        return Record(offset, headers, None, None, str(error))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the frame does not start with a WARC version")
    fields = [_HEADER_FIELD.fullmatch(line) for line in lines]
    if not all(fields):
        raise CorruptArchiveError("a header line is not a named field")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    return headers


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes | None
) -> None:
    """Check that the digest header, if present, is well formed and matches ``content`` when that is provided."""
    if header_name in headers:
        algorithm, expected = parse_digest(headers[header_name])
        if content is not None and hashlib.new(algorithm, content).digest() != expected:
            raise CorruptArchiveError(f"{header_name} does not match")
