"""Executor-side file I/O: open a raw file or archive member and split it into blocks of complete lines.

Spark's built-in readers skip names that start with '_' or '.', assume all text is UTF-8 and cannot resume from
an offset. Tasks therefore open files with PyArrow, which supports local and mounted directories, HDFS, S3, Google
Cloud Storage and Azure. Memory use is limited to one small archive, one block and one line.
"""

import codecs
import lzma
import re
import sys
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, suppress
from io import BytesIO
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

ENCODINGS = {
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF8: "utf-8",
    b"": "utf-8",
}
FALLBACK_ENCODING = "windows-1252"
COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
# Storage errors, plus those raised for corrupt, truncated or encrypted archives.
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
)
LINE_SEARCH_BYTES = 1 << 16
# Archives up to this size are fetched in one read, avoiding separate reads for the central directory and each member.
SMALL_ARCHIVE_BYTES = 1 << 20

# Pickle this module by value so that executors need PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextBlock(NamedTuple):
    """Bytes ``start:end`` decoded as ``n_lines`` complete lines of ``text``, or an unterminated last line (``unended``)."""

    start: int
    end: int
    n_lines: int
    text: str
    unended: str | None


class FileOpener(AbstractContextManager):
    """Opens files under a root directory, keeping the most recently used archive open."""

    def __init__(self, store: fs.FileSystem, root: str):
        self.store, self.top = store, root
        self._held, self._archives = ExitStack(), {}

    def __exit__(self, *_) -> None:
        self._held.close()

    def archive(self, relative_path: str) -> ZipFile:
        """Open a zip archive, or reuse it if it is already open."""
        if relative_path not in self._archives:
            self._archives.clear()
            self._held.close()
            file = self._held.enter_context(
                self.store.open_input_file(self.top + relative_path)
            )
            file = BytesIO(file.read()) if file.size() <= SMALL_ARCHIVE_BYTES else file
            self._archives[relative_path] = self._held.enter_context(ZipFile(file))
        return self._archives[relative_path]

    def open(self, relative_path: str, member_index: int | None = None) -> BinaryIO:
        """Return a decompressed stream for a file, or for the archive member at ``member_index``."""
        if member_index is None:
            name = relative_path
            stream = self.store.open_input_file(self.top + relative_path)
        else:
            entry = self.archive(relative_path).infolist()[member_index]
            name = entry.filename
            stream = self.archive(relative_path).open(entry)
        return (
            pa.CompressedInputStream(stream, codec)
            if (codec := detect_compression(name))
            else stream
        )


def detect_compression(filename: str) -> str | None:
    """Return the compression codec implied by the file extension, if any."""
    return next(
        (
            codec
            for extension, codec in COMPRESSIONS.items()
            if filename.endswith(extension)
        ),
        None,
    )


class TextReader:
    """Reads a text file, detecting its encoding from the leading bytes ``head``.

    With a byte order mark (BOM), invalid bytes become U+FFFD. Without one, each line is decoded as UTF-8, falling
    back to Windows-1252. If ``may_grow`` is set, the file may end partway through a character or line terminator.
    """

    def __init__(self, head: bytes, may_grow: bool):
        self.mark = next(bom for bom in ENCODINGS if head.startswith(bom))
        self._encoding = ENCODINGS[self.mark]
        self._may_grow = may_grow
        self._line_feed = "\n".encode(self._encoding)

    def line_start(self, file: pa.NativeFile, position: int, size: int) -> int:
        """Return the first offset at or after ``position`` that follows a line feed, or ``size`` if none comes first."""
        width = len(self._line_feed)
        line_pattern = re.compile(
            b"(?s)(?:.{%d})*?%s" % (width, re.escape(self._line_feed))
        )
        for offset in range(position - width, size, LINE_SEARCH_BYTES):
            if match := line_pattern.match(file.read_at(LINE_SEARCH_BYTES, offset)):
                return min(offset + match.end(), size)
        return size

    def blocks(
        self, stream: BinaryIO, start: int, end: int, block_bytes: int
    ) -> Iterator[TextBlock]:
        """Yield text blocks from a newly opened stream, from the line boundary ``start`` to ``end`` or EOF."""
        if stream.seekable():
            stream.seek(start)
        else:
            for skipped in range(0, start, block_bytes):
                stream.read(min(block_bytes, start - skipped))
        buffer = bytearray()
        while chunk := stream.read(min(block_bytes, end - start - len(buffer))):
            buffer += chunk
            if length := self._whole_lines(buffer):
                text = self._decoded(buffer[:length])
                yield TextBlock(start, start + length, text.count("\n"), text, None)
                start += length
                del buffer[:length]
        if buffer:
            yield TextBlock(
                start,
                start,
                0,
                "",
                self._half_written(buffer) if self._may_grow else self._decoded(buffer),
            )

    def _whole_lines(self, content: bytearray) -> int:
        """Return the byte length through the last line feed, skipping unaligned matches in other UTF-16 characters."""
        width = len(self._line_feed)
        index = content.rfind(self._line_feed)
        while index > 0 and index % width:
            index = content.rfind(self._line_feed, 0, index + width - 1)
        return index + width if index >= 0 else 0

    def _decoded(self, content: bytearray) -> str:
        with suppress(UnicodeDecodeError):
            return content.decode(self._encoding, "replace" if self.mark else "strict")
        if b"\n" in content:
            return "\n".join(map(self._decoded, content.split(b"\n")))
        return content.decode(FALLBACK_ENCODING, "replace")

    def _half_written(self, content: bytearray) -> str:
        decoder = codecs.getincrementaldecoder(self._encoding)()
        try:
            text = decoder.decode(content) + "\N{REPLACEMENT CHARACTER}" * bool(
                decoder.getstate()[0]
            )
        except UnicodeDecodeError:
            text = self._decoded(content)
        return re.sub("\r\N{REPLACEMENT CHARACTER}?\\Z", "", text)
