"""Tests that WARC archives round-trip regardless of split boundaries. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from meterlake.llm import warc
from meterlake.llm.warc_records import DAMAGED, WarcReader, encode_page_record
from meterlake.sources.tables import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, generate_text, with_clashing_columns


def create_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def member(payload):
    digest = hashlib.sha256(payload).hexdigest()
    return encode_page_record(
        "<urn:test>", None, None, digest, payload, datetime.now(UTC)
    )


def read_in_splits(data, split_size):
    splits = ((start, start + split_size) for start in range(0, len(data), split_size))
    return [
        record
        for split in splits
        for record in WarcReader(pa.BufferReader(data)).records(*split)
    ]


def select_record_fields(records_df):
    headers = col("headers")
    return records_df.select(
        warc.extract_page_id(headers["warc-record-id"]).cast("long"),
        headers["warc-target-uri"],
        col("payload").cast("string"),
        warc.extract_page_id(headers["warc-refers-to"]).cast("long"),
    )


@pytest.mark.parametrize("size", [1, 2, 97, 10**6])
def test_each_record_belongs_to_exactly_one_split(size):
    payloads = [generate_text(i, i * 300).encode() for i in range(5)]
    records = read_in_splits(b"".join(map(member, payloads)), size)
    assert [record.payload for record in records] == payloads


@pytest.mark.parametrize("size", [3001, 50_000])
def test_gzip_magic_and_nested_archives_in_payload_are_not_parsed_as_records(size):
    rng = random.Random(1)
    nested_members = [member(rng.randbytes(3000)) for _ in range(60)]
    noise = rng.randbytes(70_000) + b"\x1f\x8b\x08" + gzip.compress(b"no record")
    payloads = [
        b"first",
        b"".join(nested_members),
        noise,
        *(rng.randbytes(900) for _ in range(200)),
    ]
    data = b"".join(
        gzip.compress(gzip.decompress(member(payload)), 0) for payload in payloads
    )
    assert sum(record in data for record in nested_members) > 30
    assert [record.payload for record in read_in_splits(data, size)] == payloads


@pytest.mark.parametrize("size", [1500, 10**6])
def test_corrupt_records_are_reported_once_and_reading_continues(size):
    # Deliberately corrupted: one gzip member has a flipped bit, and the last is truncated.
    members = [
        bytearray(member(random.Random(seed).randbytes(900))) for seed in range(150)
    ]
    members[70][300] ^= 1
    records = read_in_splits(b"".join(members)[:-9], size)
    assert [n for n, record in enumerate(records) if record.record_type == DAMAGED] == [
        70,
        149,
    ]
    assert sum(record.length for record in records) == sum(map(len, members)) - 9


def test_reads_records_from_third_party_writers(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: two\r\n lines\r\nContent-Length: 2"
    )
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(record + b"\r\n\r\nhi\r\n\r\n")
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_records(spark, str(tmp_path)).select(
        "record_type", "headers.note", "payload"
    )
    assert_rows_equal(records_df, [("warcinfo", "two lines", b"hi")])


def test_gzip_member_with_multiple_records_is_reported_as_damaged():
    data = gzip.compress(gzip.decompress(member(b"one") + member(b"two")))
    assert [record.record_type for record in read_in_splits(data, 100)] == [DAMAGED]


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "s" * 99
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\0😀"
    unchanged_rows = [
        *[(1, "u", large_html)] * 2,
        (None, "u", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
    ]
    unchanged_rows += [
        (6, "u", ""),
        (7, "u", LONG_TEXT),
        (8, "u", adversarial_html),
        (2, "u", "shares an id"),
    ]
    changed_rows = [(2, "http://a/ b\r\nX: é", large_html), (3, None, None)]
    output_dir = str(tmp_path / "with space%20")
    warc.write_pages(
        with_clashing_columns(create_pages_df(spark, unchanged_rows + changed_rows)),
        output_dir,
    )

    expected = [(*row, None) for row in unchanged_rows]
    expected += [
        (2, "http://a/%20b%0D%0AX:%20%C3%A9", "", 1),
        (3, "about:blank", "", None),
    ]
    assert_rows_equal(
        select_record_fields(warc.read_records(spark, output_dir, split_bytes=40_000)),
        expected,
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(create_pages_df(spark, []), output_dir)


def test_failed_task_attempt_leaves_no_records(spark, tmp_path, monkeypatch):
    original_write = warc._write_file

    def write_then_fail_once(batches, **kwargs):
        file_names = list(original_write(batches, **kwargs))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        yield from file_names

    monkeypatch.setattr(warc, "_write_file", write_then_fail_once)
    rows = [(page_id, "u", generate_text(page_id)) for page_id in range(20)]
    warc.write_pages(create_pages_df(spark, rows), str(tmp_path / "archives"))
    records_df = select_record_fields(
        warc.read_records(spark, str(tmp_path / "archives"))
    )
    assert_rows_equal(records_df, [(*row, None) for row in rows])


def test_handles_empty_input(spark, tmp_path):
    warc.write_pages(create_pages_df(spark, []), str(tmp_path / "archives"))
    assert warc.read_records(spark, str(tmp_path / "archives")).isEmpty()
