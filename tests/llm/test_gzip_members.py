"""Tests for WARC archives compressed as a single gzip member, using synthetic records and corruption."""

import gzip
import io
import random
import tracemalloc

import pytest

from simledger.llm import gzip_member, warc
from simledger.llm.gzip_member import GzipMember
from simledger.llm.warc_format import Gap, Record, serialize_record, recover_records
from tests.llm.corpora import make_df, random_text, collect_sorted_tuples

BLOCKS = [random_text(seed, 400).encode() for seed in range(200)]
UNCOMPRESSED_RECORDS = b"".join(
    serialize_record({"WARC-Type": "resource"}, block, False) for block in BLOCKS
)
TRAILING_RECORD = serialize_record({"WARC-Type": "resource"}, b"later", True)


@pytest.fixture(autouse=True)
def small_pages(monkeypatch):
    monkeypatch.setattr(gzip_member, "PAGE_BYTES", 50_000)


def read(archive):
    entries = list(recover_records(io.BytesIO(archive)))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("size", [0, 1, 50_000, 100_000, 333_333])
def test_member_supports_random_access_reads(size):
    compressed = gzip.compress(UNCOMPRESSED_RECORDS[:size])
    rng = random.Random(size)
    member = GzipMember(io.BytesIO(b"before" + compressed + b"after"), 6)
    assert (member.size, member.end, member.damage) == (size, 6 + len(compressed), None)
    reader = io.BufferedReader(member)
    for _ in range(30):
        start = rng.randrange(size + 2)
        length = rng.randrange(120_000)
        reader.seek(start)
        assert (
            reader.read(length) == UNCOMPRESSED_RECORDS[:size][start : start + length]
        )


def test_reads_all_records_from_valid_member():
    assert read(gzip.compress(UNCOMPRESSED_RECORDS) + TRAILING_RECORD) == (
        [*BLOCKS, b"later"],
        [],
    )


def test_streams_large_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(gzip_member, "PAGE_BYTES", 2**20)
    record = serialize_record({"WARC-Type": "resource"}, bytes(2**17), False)
    archive = io.BytesIO(gzip.compress(record * 512, 1))
    tracemalloc.start()
    try:
        assert sum(len(entry.block) for entry in recover_records(archive)) == 2**26
        assert tracemalloc.get_traced_memory()[1] < 2**24
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "following", [b"", TRAILING_RECORD], ids=["at_the_end", "before_a_member"]
)
def test_recovers_records_before_truncation(following):
    compressed = gzip.compress(UNCOMPRESSED_RECORDS)
    truncated_size = len(compressed) * 3 // 4
    blocks, gaps = read(compressed[:truncated_size] + following)
    if following:
        assert blocks.pop() == b"later"
    assert len(blocks) > 130 and blocks == BLOCKS[: len(blocks)]
    assert [gap[:2] for gap in gaps] == [(0, truncated_size)]


def test_recovers_records_from_uncompressed_member_without_duplicates():
    blocks, gaps = read(gzip.compress(UNCOMPRESSED_RECORDS, 0)[:-100])
    assert blocks == BLOCKS[:-1] and [gap.reason for gap in gaps] == [
        "truncated gzip member"
    ]


def test_does_not_recover_records_without_digest():
    records_without_digest = UNCOMPRESSED_RECORDS.replace(
        b"WARC-Block-Digest", b"Remark"
    )
    assert read(gzip.compress(records_without_digest))[0] == BLOCKS
    assert read(gzip.compress(records_without_digest)[:-100])[0] == []


def test_id_overflowing_int64_is_read_as_null(spark, tmp_path):
    ids = [2**63 - 1, 2**63, -(2**63)]
    records = (
        serialize_record({"WARC-Type": "resource", "Page-ID": page_id}, b"", False)
        for page_id in ids
    )
    (path := tmp_path / "ids.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    records_df = warc.read_archives(make_df(spark, [(f"file:{path}",)], "path string"))
    assert collect_sorted_tuples(records_df, "page_id") == [
        (-(2**63),),
        (2**63 - 1,),
        (None,),
    ]
