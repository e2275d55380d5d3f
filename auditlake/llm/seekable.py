"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_WITH_CHECKSUM = "<II", "<II4x"
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or contains invalid data."""


class SeekableWriter:
    """Writes compressed frames to `file`. Call `finish` to complete it with the seek table."""

    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Write `content` as the next frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Provides random access to individual frames of `file`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, os.SEEK_END) - _FOOTER_BYTES
        frame_count, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if magic != SEEKABLE_MAGIC:
            raise CorruptBundleError("The file does not end in a seek table.")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        table_offset = footer_offset - frame_count * struct.calcsize(entry_format)
        sizes = struct.iter_unpack(
            entry_format, self._read(table_offset, footer_offset - table_offset)
        )
        self._starts = list(
            accumulate((compressed for compressed, _ in sizes), initial=0)
        )
        if self._starts[-1] + _HEADER_BYTES != table_offset:
            raise CorruptBundleError("The seek table does not match the file's size.")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        try:
            return self._decompressor.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"Frame {index} is damaged: {error}") from error

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise CorruptBundleError("The file is too short for its seek table.")
        self._file.seek(start)
        return self._file.read(length)
