"""Token files in Zstandard's seekable format, with one independent frame per document.

    document frames | catalogue frame | seek table

The catalogue frame stores the token ID width and the document IDs. The seek table is a skippable
frame that lists each frame's compressed size, decompressed size and checksum (the low 32 bits of
its XXH64). A reader starts from the end of the file and decompresses only the frames it needs.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts defined by the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"

_CATALOGUE_ENTRY_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8")])


class CorruptTokenFileError(OSError):
    """Raised when a token file is truncated or a frame fails decompression or validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a stream as little-endian token IDs of ``id_bytes`` bytes each."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Write one document."""
        self._write_frame(token_ids)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids) // self._id_bytes

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        entries = [(doc_id is not None, doc_id or 0) for doc_id in self.doc_ids]
        self._write_frame(
            bytes([self._id_bytes])
            + np.array(entries, _CATALOGUE_ENTRY_DTYPE).tobytes()
        )
        footer = struct.pack(_FOOTER, len(entries) + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = bytes(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, data: bytes) -> None:
        frame = self._compressor.compress(data)
        self._stream.write(frame)
        self._entries += struct.pack(_ENTRY, len(frame), len(data), _checksum(data))


class TokenFileReader:
    """Provides random access by index to the documents in a seekable stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._table = self._read_seek_table()
        self._offsets = np.cumsum(self._table[:, 0]) - self._table[:, 0]
        catalogue = self._read_frame(-1)
        self._id_type = np.dtype(f"<u{catalogue[0]}")
        entries = np.frombuffer(catalogue, _CATALOGUE_ENTRY_DTYPE, offset=1).tolist()
        self.doc_ids = [doc_id if has_id else None for has_id, doc_id in entries]
        self.n_tokens = self._table[:-1, 1] // self._id_type.itemsize

    def read(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at ``index``."""
        return np.frombuffer(self._read_frame(index), self._id_type)

    def _read_tail(self, n_bytes: int) -> bytes:
        file_size = self._stream.seek(0, 2)
        if n_bytes > file_size:
            raise CorruptTokenFileError("The file is too short for its seek table")
        self._stream.seek(file_size - n_bytes)
        return self._stream.read(n_bytes)

    def _read_seek_table(self) -> np.ndarray:
        footer_bytes = struct.calcsize(_FOOTER)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read_tail(footer_bytes)
        )
        if magic != _SEEKABLE_MAGIC or descriptor != _HAS_CHECKSUMS or not n_frames:
            raise CorruptTokenFileError(
                "The file does not end in a seek table with checksums"
            )
        entries = self._read_tail(n_frames * struct.calcsize(_ENTRY) + footer_bytes)
        return (
            np.frombuffer(entries, "<u4", 3 * n_frames).reshape(-1, 3).astype(np.int64)
        )

    def _read_frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._table[index].tolist()
        self._stream.seek(int(self._offsets[index]))
        try:
            data = self._decompressor.decompress(self._stream.read(compressed_size))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Frame {index} cannot be decompressed"
            ) from error
        if len(data) != decompressed_size or _checksum(data) != checksum:
            raise CorruptTokenFileError(f"Frame {index} does not match its checksum")
        return data
