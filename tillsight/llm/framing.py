"""The binary format of token records. All numbers are little-endian.

    record  = u64 payload length | u32 length checksum | payload | u32 payload checksum
    payload = i64 doc_id | u8 has_id flag | u8 bytes per token (2 or 4) | tokens

Checksums are masked CRC-32 values (rotated, then offset). Masking keeps them effective on data that
itself contains checksums.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
# The conventional offset in record formats that use masked CRCs.
_MASK_OFFSET = 0xA282EAD8


class DamagedRecord(OSError):
    """Raised when a record is truncated or fails checksum verification."""


def encode_record(doc_id: int | None, tokens: np.ndarray) -> bytes:
    """Serialize a document's id and tokens as one record."""
    token_width = 2 if tokens.max(initial=0) < 2**16 else 4
    payload = struct.pack(
        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_width
    )
    payload += tokens.astype(f"<u{token_width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def records(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the id and tokens of each remaining record in the stream, verifying checksums."""
    while header := stream.read(_LENGTH_BYTES + _CHECKSUM_BYTES):
        length = int.from_bytes(_verify_block(header, _LENGTH_BYTES), "little")
        payload = _verify_block(stream.read(length + _CHECKSUM_BYTES), length)
        doc_id, has_id, token_width = struct.unpack_from(
            _PAYLOAD_HEADER_FORMAT, payload
        )
        tokens = np.frombuffer(
            payload, f"<u{token_width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        )
        yield doc_id if has_id else None, tokens


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _verify_block(block: bytes, size: int) -> bytes:
    data = block[:size]
    if block[size:] != _checksum(data):
        raise DamagedRecord("A token record is cut short or fails its checksum")
    return data
