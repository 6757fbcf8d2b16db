"""Files in the Zstandard seekable format, on any store that Arrow can reach from a task.

Such a file is a series of independent frames and then a skippable frame with their sizes. Any
Zstandard tool decompresses it whole, and a reader that knows the table can fetch a single frame.
"""

import struct

import numpy as np
import zstandard

from sievefold.llm.words import lengths_to_bounds
from sievefold.sources.folders import resolve_arrow_path

# The format's magic numbers, its skippable frame header, and its footer: frames, flags, magic.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_HEADER_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes frames to a new file, and the seek table on `close`."""

    def __init__(self, path: str, level: int) -> None:
        files, location = resolve_arrow_path(path)
        files.create_dir(location.rpartition("/")[0])
        self.stream = files.open_output_stream(location, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.sizes: list[tuple[int, int]] = []

    def write_frame(self, content: bytes) -> int:
        """Append one frame and return its number."""
        self.sizes.append(
            (self.stream.write(self.compressor.compress(content)), len(content))
        )
        return len(self.sizes) - 1

    def close(self) -> None:
        """Finish the file."""
        table = np.array(self.sizes, "<u4").tobytes() + struct.pack(
            FOOTER_FORMAT, len(self.sizes), 0, SEEKABLE_MAGIC
        )
        self.stream.write(
            struct.pack(FRAME_HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table
        )
        self.stream.close()


class SeekableReader:
    """Reads single frames of a file by its seek table."""

    def __init__(self, path: str) -> None:
        files, location = resolve_arrow_path(path)
        self.file = files.open_input_file(location)
        table_end = self.file.size() - FOOTER_BYTES
        frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self.file.read_at(FOOTER_BYTES, table_end)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} does not end in a seek table")
        fields = 3 if flags & CHECKSUM_FLAG else 2
        table = self.file.read_at(4 * fields * frames, table_end - 4 * fields * frames)
        self.bounds = lengths_to_bounds(np.frombuffer(table, "<u4")[::fields]).tolist()

    def read_frame(self, number: int) -> bytes:
        """The content of one frame, checked against its checksum."""
        start, stop = self.bounds[number : number + 2]
        return zstandard.decompress(self.file.read_at(stop - start, start))

    def close(self) -> None:
        """Release the file."""
        self.file.close()
