"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums."""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from kickstand.llm.arrays import lengths_to_bounds

# Magic numbers and struct layouts for the format.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class DamagedFile(ValueError):
    """Raised when a file is corrupt or truncated."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to a stream. Any Zstandard tool can decompress the complete output."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` in a skippable frame, followed by the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._write(
            _SKIPPABLE_HEADER.pack(_METADATA_MAGIC, len(compressed)) + compressed, b""
        )
        num_frames = len(self._table) // _SEEK_TABLE_ENTRY.size
        table = self._table + _FOOTER.pack(num_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(table)) + table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Provides random access to individual frames in a file written by `FrameWriter`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise DamagedFile("The file does not end in a seek table.")
        table = self._read(
            footer_offset - num_frames * _SEEK_TABLE_ENTRY.size,
            num_frames * _SEEK_TABLE_ENTRY.size,
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._positions = lengths_to_bounds(compressed_sizes).tolist()
        self.content_bounds = lengths_to_bounds(content_sizes[:-1])

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after verifying its checksum."""
        content = self._unpack(self._positions[index], self._positions[index + 1])
        if _checksum(content) != self._checksums[index]:
            raise DamagedFile(f"Frame {index} does not match its checksum.")
        return content

    def note(self) -> bytes:
        """Return the metadata passed to `FrameWriter.finish`."""
        return self._unpack(
            self._positions[-2] + _SKIPPABLE_HEADER.size, self._positions[-1]
        )

    def _unpack(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise DamagedFile(
                f"The frame at byte {start} cannot be unpacked."
            ) from error

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedFile("The file is too short.")
        self._file.seek(offset)
        return self._file.read(size)
