"""Reading parts of one text file, inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyarrow.fs import FileSystem

BLOCK_BYTES = 1 << 20
# The first bytes of gzip and Zstandard files. No UTF-8 text begins with either.
_CODECS = {b"\x1f\x8b": "gzip", b"\x28\xb5\x2f\xfd": "zstd"}


class TextFile:
    """A file that was listed with ``size`` bytes. Offsets count bytes after decompression."""

    def __init__(self, file_system: FileSystem, path: str, size: int) -> None:
        self._file_system = file_system
        self._path = path
        self._size = size

    @cached_property
    def codec(self) -> str | None:
        """How the file is compressed, going by its content and not its name."""
        with self._file_system.open_input_stream(
            self._path, compression=None
        ) as stream:
            head = stream.read(4)
        return next(
            (name for magic, name in _CODECS.items() if head.startswith(magic)), None
        )

    def blocks(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """The bytes ``[start, stop)``, as far as the file has them, in pieces of bounded size."""
        with self._open() as stream:
            position = 0 if self.codec else stream.seek(min(start, self._size))
            while stop is None or position < stop:
                size = (
                    BLOCK_BYTES if stop is None else min(BLOCK_BYTES, stop - position)
                )
                try:
                    block = stream.read(size)
                except OSError as error:
                    raise OSError(f"cannot read {self._path}: {error}") from error
                if not block:
                    return
                if wanted := block[max(start - position, 0) :]:
                    yield wanted
                position += len(block)

    def read(self, start: int = 0, stop: int | None = None) -> bytes:
        """`blocks` in one piece."""
        return b"".join(self.blocks(start, stop))

    def line_blocks(self, start: int, stop: int) -> Iterator[bytes]:
        """`blocks`, cut so that all but the last end with a line feed."""
        unfinished = []
        for block in self.blocks(start, stop):
            if end := block.rfind(b"\n") + 1:
                yield b"".join([*unfinished, block[:end]])
                unfinished.clear()
            unfinished.append(block[end:])
        if rest := b"".join(unfinished):
            yield rest

    def cuts(self, start: int, every: int, finished_only: bool) -> list[int]:
        """``start``, a line start about ``every`` so many bytes, and the end of the text.

        With ``finished_only``, the text ends with its last line feed. A compressed file can only be
        read from its beginning, so it gets no cuts in between.
        """
        stop = max(start, self._end(start, finished_only))
        cuts = [start]
        while not self.codec and cuts[-1] + every < stop:
            block = next(self.line_blocks(cuts[-1] + every, stop))
            cuts.append(cuts[-1] + every + (block.find(b"\n") + 1 or len(block)))
        return cuts if cuts[-1] == stop else [*cuts, stop]

    def _end(self, start: int, finished_only: bool) -> int:
        if self.codec:
            pieces = self.line_blocks(start, None)
            return start + sum(
                len(p) for p in pieces if p.endswith(b"\n") or not finished_only
            )
        if not finished_only:
            return self._size
        for stop in range(self._size, start, -BLOCK_BYTES):
            begin = max(start, stop - BLOCK_BYTES)
            if end := self.read(begin, stop).rfind(b"\n") + 1:
                return begin + end
        return start

    def _open(self):
        if self.codec:
            return self._file_system.open_input_stream(
                self._path, compression=self.codec
            )
        return self._file_system.open_input_file(self._path)
