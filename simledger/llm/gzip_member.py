"""Seekable reader for a single gzip member of any size, including corrupt or truncated ones."""

import io
import zlib
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
PAGE_BYTES = 2**23

_READ_BYTES = 2**14


class GzipMember(io.RawIOBase):
    """File-like view of the ``size`` decompressed bytes of the gzip member at offset ``start``.

    A valid member ends at file offset ``end``. For an invalid one, ``damage`` describes the error
    and the content is whatever was decompressed before it. At most three pages are cached; any
    other page is decompressed again from the decompressor state saved at its start.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._position = 0
        self._pages = {}
        self._states = {0: (zlib.decompressobj(GZIP_WINDOW), start)}
        self.size, self.damage = 0, None
        while True:
            page_number = len(self._states) - 1
            self.size += len(self._page(page_number))
            decompressor, self.end = self._states[page_number + 1]
            if decompressor.eof or self.damage:
                return

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self.size:
            return 0
        page_number, offset = divmod(self._position, PAGE_BYTES)
        data = self._page(page_number)[offset : offset + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _page(self, number: int) -> bytearray:
        if number not in self._pages:
            self._pages = {
                n: page for n, page in self._pages.items() if abs(n - number) == 1
            }
            self._pages[number] = self._inflate(number)
        return self._pages[number]

    def _inflate(self, number: int) -> bytearray:
        saved_state, position = self._states[number]
        decompressor = saved_state.copy()
        page = bytearray()
        while len(page) < PAGE_BYTES and not decompressor.eof:
            self._file.seek(position)
            compressed = self._file.read(_READ_BYTES)
            try:
                decompressed = decompressor.decompress(
                    compressed, PAGE_BYTES - len(page)
                )
            except zlib.error:
                self.damage = "corrupt gzip member"
                break
            if not (compressed or decompressed or decompressor.eof):
                self.damage = "truncated gzip member"
                break
            page += decompressed
            position += len(compressed) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
        self._states[number + 1] = decompressor, position
        return page
