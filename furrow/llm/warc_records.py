"""Encode and parse WARC records (ISO 28500), stored uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

_PLAIN_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")

Record = tuple[dict[str, str], bytes]


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(file_path)}"
    )


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block without any HTTP headers. Transfer and content encodings are not decoded."""
    return (
        block.partition(_BLANK_LINE)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )


class WarcFile:
    """Random-access WARC file reader. Compression is detected from the file's magic bytes."""

    def __init__(self, path: str):
        file_system, file_path = resolve_filesystem(path)
        raw = file_system.open_input_file(file_path)
        self._size = raw.size()
        self._file = io.BufferedReader(raw, 1 << 20)
        self._compressed = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def close(self) -> None:
        self._file.close()

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield each offset in ``[start, end)`` that parses as a record, along with that record's end offset."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        self._file.seek(start)
        for match in re.finditer(magic, self._file.read(end - start + len(magic) - 1)):
            self._file.seek(start + match.start())
            if successor := (
                self._member_end() if self._compressed else self._record_end()
            ):
                yield start + match.start(), successor

    def records_at(self, offset: int) -> Iterator[Record]:
        """Yield the record at a verified offset, or every record in the gzip member at that offset."""
        self._file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMemberReader(self._file))
            if self._compressed
            else self._file
        )
        while stream.peek(1):
            headers = _read_headers(stream)
            block = headers and stream.read(int(headers["content-length"]))
            if not headers or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"the gzip member at offset {offset} holds something other than whole records"
                )
            yield headers, block
            if not self._compressed:
                return

    def _record_end(self) -> int | None:
        if not (headers := _read_headers(self._file)):
            return None
        self._file.seek(
            min(self._file.tell() + int(headers["content-length"]), self._size)
        )
        return (
            self._file.tell()
            if self._file.read(len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _member_end(self) -> int | None:
        member = io.BufferedReader(_GzipMemberReader(self._file))
        try:
            if member.read(len(_PLAIN_MAGIC)) != _PLAIN_MAGIC:
                return None
            while member.read1(1 << 16):
                pass
        except (zlib.error, EOFError):
            return None
        return self._file.tell()


class _GzipMemberReader(io.RawIOBase):
    """Reader for the gzip member at the current file position. A full read leaves the file at the member's end."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            if not (
                compressed := self._inflater.unconsumed_tail or self._file.read(1 << 13)
            ):
                raise EOFError("the file ends inside a gzip member")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse WARC headers into a dict keyed by lower-case name, or return None if they are missing or malformed."""
    if not _VERSION_LINE.fullmatch(stream.readline(16)):
        return None
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line[:1] in (" ", "\t"):
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        headers[name := name.lower()] = value.strip(" \t\r\n")
    return (
        headers
        if re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )
