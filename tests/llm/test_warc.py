import gzip
from datetime import UTC, datetime

import pytest

from furrow.llm.queries import archived_pages
from furrow.llm.warc_reader import read_warc
from furrow.llm.warc_records import encode_record
from furrow.llm.warc_writer import write_warc
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import create_df_with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# A well-formed synthetic record to embed in payloads as a false record boundary.
DECOY_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)


def resource(page_id: int, payload: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "Page-ID": page_id}, payload, compress=False
    )


def test_archived_pages_matches_reference_sql(spark, sample_data):
    assert_matches_sql(archived_pages(spark, sample_data), archived_pages, sample_data)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark_as_if_huge, tmp_path
):
    payloads = ["é" * 50, "x" * 99, None, "", "hot page " * 20, "hot page " * 20]
    rows = [(60 - i, f"http://example.org/{i}", payloads[i % 6]) for i in range(60)]
    spark_as_if_huge.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = archived_pages(spark_as_if_huge, str(tmp_path))
    assert_matches_sql(result_df, archived_pages, str(tmp_path))
    assert_same_rows(
        result_df.groupBy("refers_to").count(), [(None, 32), (6, 9), (1, 19)]
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_handles_edge_cases(spark, tmp_path, compress):
    duplicate_html = "s" * 100
    long_html = "long page " * 400_000
    output_dir = str(tmp_path / "odd name")
    # The URL of page 2 simulates CRLF header injection.
    rows = [
        (1, None, None),
        (2, "a\r\nWARC-Type: x", DECOY_RECORD.decode()),
        (3, "b", duplicate_html),
        (3, "b", duplicate_html),
        (None, "c", duplicate_html),
    ]
    manifest_df = write_warc(
        create_df_with_conflicting_columns(
            spark, [*rows, (4, "é", long_html)], PAGE_SCHEMA
        ),
        output_dir,
        compress=compress,
    )
    assert sum(file.records for file in manifest_df.collect()) == 6
    expected = [
        (1, None, "response", b""),
        (2, "a%0D%0AWARC-Type:%20x", "response", DECOY_RECORD),
        (None, "c", "revisit", b""),
    ]
    expected += [(3, "b", "response", duplicate_html.encode())] * 2 + [
        (4, "é", "response", long_html.encode())
    ]
    assert_same_rows(
        read_warc(spark, output_dir).select("page_id", "url", "record_type", "payload"),
        expected,
    )


def test_writes_valid_warc_record_and_does_not_overwrite_existing_directory(
    spark, tmp_path
):
    pages_df = spark.createDataFrame([(7, "http://example.org/", "hi")], PAGE_SCHEMA)
    output_dir = tmp_path / "archives"
    write_warc(pages_df, str(output_dir), date=datetime(2025, 4, 1, tzinfo=UTC))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))
    [file] = output_dir.iterdir()
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-04-01T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        b"\r\n\r\nhi\r\n\r\n"
    )


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_ignores_records_embedded_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path
):
    # The third payload is a decoy that shares the enclosing record's terminator, so a real record follows it.
    payloads = [
        b"WARC/1.1\r\n",
        DECOY_RECORD * 9,
        DECOY_RECORD[:-4],
        gzip.compress(DECOY_RECORD) * 5,
        b"",
        b"\x1f\x8b\x08" * 90,
    ] * 4
    records = [resource(page_id, payload) for page_id, payload in enumerate(payloads)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), range_bytes=211).select(
        "page_id", "payload"
    )
    assert_same_rows(result_df, list(enumerate(payloads)) * 3)


def test_truncated_record_raises_unless_allow_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        resource(1, b"whole") + resource(2, DECOY_RECORD * 3)[:-20]
    )
    with pytest.raises(ValueError, match=f"offset {len(resource(1, b'whole'))}"):
        read_warc(spark, str(tmp_path))
    assert_same_rows(
        read_warc(spark, str(tmp_path), allow_damage=True).select("page_id"), [(1,)]
    )
