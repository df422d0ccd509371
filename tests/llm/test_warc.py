"""Tests for WARC reading, writing and recovery, using synthetic pages and corruption."""

import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simledger.llm.warc import list_archives, read_archives, write_archives
from simledger.llm.warc_format import Gap, Record, serialize_record, recover_records
from tests.llm.corpora import (
    make_df,
    sort_nulls_last,
    collect_sorted_tuples,
    with_clashing_columns,
)

BLOCKS = [b"block %d " % i * (i + 20) for i in range(5)]
NESTED_RECORD = serialize_record(
    {"WARC-Type": "resource"}, b"inner", compress=False
).decode()
PAGES = [
    (5, "http://a.example/copy", "é" * 50),
    (2, "http://a.example/first", "é" * 50),
    (2, "http://a.example/first", "é" * 50),
    (None, None, "é" * 50),
    (3, "http://a.example/ü x\r\nWARC/1.1", "x" * 99),
    (4, "", "x" * 99),
    (6, "http://b.example", None),
    (7, "http://b.example", ""),
    (8, "http://b.example", f"\r\n\r\n{NESTED_RECORD}"),
    (9, "http://b.example", "long " * 1_000_000),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def build_warc_archive(compress):
    records = [
        serialize_record({"WARC-Type": "resource"}, block, compress) for block in BLOCKS
    ]
    return b"".join(records), list(accumulate(map(len, records), initial=0))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisits(spark, tmp_path, compress):
    manifest_df = write_archives(
        create_pages_df(spark, PAGES), str(tmp_path), compress=compress, file_bytes=900
    )
    assert collect_sorted_tuples(
        list_archives(spark, str(tmp_path))
    ) == collect_sorted_tuples(manifest_df, "path")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 2, None)
            if page_id in (5, None)
            else ("response", None, payload)
        )
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected.append((page_id, len(payload), digest, *record_fields))
    records_df = read_archives(manifest_df)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_tuples(records_df, *columns) == sort_nulls_last(expected)
    urls = dict(collect_sorted_tuples(records_df, "page_id", "url"))
    assert (
        urls[None] == "about:blank"
        and urls[3] == "http://a.example/%C3%BC%20x%0D%0AWARC/1%2E1"
    )


@settings(max_examples=500)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 150), st.binary(max_size=30))
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    compress, offset_fraction, n_deleted, inserted_bytes
):
    archive, offsets = build_warc_archive(compress)
    start = int(offset_fraction * len(archive))
    corrupted = archive[:start] + inserted_bytes + archive[start + n_deleted :]
    entries = list(recover_records(io.BytesIO(corrupted)))
    record_spans = zip(BLOCKS, offsets, offsets[1:])
    intact_blocks = [
        block
        for block, record_start, record_end in record_spans
        if record_end <= start or record_start >= start + n_deleted
    ]
    recovered_blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    assert set(intact_blocks) <= set(recovered_blocks) <= set(BLOCKS)
    assert [0, *(entry.end for entry in entries)] == [
        *(e.start for e in entries),
        len(corrupted),
    ]


def test_reads_archive_compressed_as_single_gzip_member():
    entries = recover_records(
        io.BytesIO(gzip.compress(build_warc_archive(compress=False)[0]))
    )
    assert [entry.block for entry in entries] == BLOCKS


def test_modified_payload_fails_digest_validation():
    archive, offsets = build_warc_archive(compress=False)
    entries = list(
        recover_records(io.BytesIO(archive.replace(b"block 1", b"black 1", 1)))
    )
    assert (
        entries[1] == Gap(offsets[1], offsets[2], "wrong block digest")
        and len(entries) == 5
    )


def test_reports_quarantined_ranges_alongside_valid_records(spark, tmp_path):
    archive, offsets = build_warc_archive(compress=True)
    corrupted = archive[: offsets[2] - 8] + bytes(8) + archive[offsets[2] : -5]
    (tmp_path / "a b.warc.gz").write_bytes(corrupted)
    entries_df = read_archives(list_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        entries_df, "start", "end", "record_type", "reason"
    ) == [
        (0, offsets[1], "resource", None),
        (offsets[1], offsets[2], "quarantined", "corrupt gzip member"),
        (offsets[2], offsets[3], "resource", None),
        (offsets[3], offsets[4], "resource", None),
        (offsets[4], offsets[5] - 5, "quarantined", "truncated gzip member"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert read_archives(
        write_archives(create_pages_df(spark, []), str(tmp_path))
    ).isEmpty()
