"""Binary files that tasks write and read by URI, on any store that Arrow knows."""

from __future__ import annotations

import os
from typing import IO

from pyarrow import fs


def _found(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), os.path.abspath(uri))


def create(uri: str) -> IO[bytes]:
    """Open a new file for writing, with its folder."""
    store, path = _found(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def read_ranges(uri: str, ranges: list[tuple[int, int]], gap: int = 64 << 10, most: int = 8 << 20):
    """The bytes of each ``(offset, length)``, which must come sorted.

    Ranges that lie within ``gap`` bytes of each other are read in one go, up
    to ``most`` bytes at a time or one longer range.
    """
    store, path = _found(uri)
    with store.open_input_file(path) as file:
        at = 0
        while at < len(ranges):
            low, high, stop = ranges[at][0], sum(ranges[at]), at + 1
            while stop < len(ranges) and ranges[stop][0] <= high + gap and sum(ranges[stop]) <= low + most:
                high, stop = max(high, sum(ranges[stop])), stop + 1
            data = file.read_at(high - low, low)
            for offset, length in ranges[at:stop]:
                yield data[offset - low : offset - low + length]
            at = stop
