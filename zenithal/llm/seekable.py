"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file; the seek table allows random access to frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from zenithal.llm.tasks import offsets_of

# The format's magic numbers, and the flag indicating that seek table entries end in a checksum.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# Number of frames, flags, magic number.
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._entries = []
        self.frames = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        """Flush buffered records and return the complete file, including the seek table."""
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [
                self.frames,
                struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack("<II", len(frame), len(self._open_frame)))
        self.frames += frame
        self._open_frame = bytearray()


class SeekableReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER_BYTES)
        )
        self.n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != SEEKABLE_MAGIC:
            raise ValueError("The file is cut off, or has no Zstandard seek table.")
        n_fields = 3 if flags & CHECKSUM_FLAG else 2
        table_bytes = 4 * n_fields * self.n_frames
        entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        )
        self._offsets = offsets_of(entries[::n_fields]).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
