"""Write pages to WARC files, deduplicating payloads with revisit records."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import column, text_or_empty
from furrow.llm.shortlists import KeyedLookup
from furrow.llm.tasks import map_batches
from furrow.llm.warc_records import encode_record, resolve_filesystem
from furrow.sources.files import FileSystem, materialize

# Standard WARC profile for a revisit whose payload digest matches that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    compress: bool = True,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new ``folder`` and return each file's ``path`` and ``records`` count.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the row with the smallest id is written as a response and the others as
    revisits that refer to it. Rows tied for that id are all responses. A revisit never refers to a row
    with a null id. The id is stored in the ``Page-ID`` header. Headers for a null id or URL are omitted,
    and whitespace and control characters in URLs are percent-encoded. Empty input produces no files.

    Each partition writes one hidden temporary file and renames it on completion,
    so a retried task overwrites its own output and readers never see a partial file.
    """
    file_system = FileSystem(pages.sparkSession, folder)
    if file_system.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    file_system.make_folder(folder)

    payload = text_or_empty(html_col).cast("binary")
    rows = pages.select(
        column(id_col).cast("long"),
        F.make_valid_utf8(column(url_col)),
        payload,
        F.sha2(payload, 256),
    )
    rows = rows.toDF("id", "url", "payload", "digest")
    eligible = rows.filter(F.length("payload") >= min_revisit_bytes)
    original = F.min(F.when(F.isnotnull("id"), F.struct("id", "url"))).alias("original")
    duplicates = (
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .filter("n > 1")
    )
    originals = duplicates.selectExpr(
        "digest", "original.id AS original_id", "original.url AS original_url"
    )
    records = KeyedLookup(originals, "digest").attach(rows, "left")

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, file_system.qualified(folder), timestamp, compress
    )
    return materialize(
        map_batches(records, write_partition, "path string, records long")
    )


class _Page(NamedTuple):
    digest: str
    id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        yield from map(_Page, *(batch[name].tolist() for name in _Page._fields))


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_pages(batches)
    if (first_page := next(pages, None)) is None:
        return
    file_system, output_dir = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc" + (
        ".gz" if compress else ""
    )
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_build_record(page, date), compress))
            record_count += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _build_record(page: _Page, date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page.id, page.url, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page.original_id in (None, page.id):
        return headers, _HTTP_HEADER_TEMPLATE % len(page.payload) + page.payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(
            page.original_id, page.original_url, page.digest
        ),
        "WARC-Refers-To-Target-URI": _escape_url(page.original_url),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(page.payload)


def _derive_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Derive a deterministic record id, so a revisit can refer to its response without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
