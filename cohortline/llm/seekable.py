"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a trailing skippable frame, so any Zstandard decoder can read the file
as a single stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard
from xxhash import xxh64_intdigest

# Magic numbers, checksum flag and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<III"
_TABLE_FOOTER = "<IBI"


class SeekableWriter:
    """Writes records to a stream, flushing each frame once it reaches ``frame_bytes``."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return (frame index, offset in frame). Records never span frames."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._close_frame()
        footer = struct.pack(
            _TABLE_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _close_frame(self) -> None:
        content, self._frame = self._frame, bytearray()
        compressed = self._compressor.compress(content)
        self._stream.write(compressed)
        entry = struct.pack(
            _TABLE_ENTRY, len(compressed), len(content), _checksum(content)
        )
        self._entries.append(entry)


class SeekableReader:
    """Reads individual frames via the seek table. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_TABLE_FOOTER)
        table_end = file.seek(0, os.SEEK_END) - footer_size
        num_frames, flags, magic = struct.unpack(
            _TABLE_FOOTER, self._read(table_end, footer_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_size = num_frames * struct.calcsize(_TABLE_ENTRY)
        table = self._read(table_end - table_size, table_size)
        self._entries = list(struct.iter_unpack(_TABLE_ENTRY, table))
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame without reading any others."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[index], compressed_size)
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise ValueError(f"frame {index} does not match the seek table")
        return content

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
