"""Write pages to WARC files with revisit records, and read them with corruption recovery.

Tasks stream the files through Arrow's file systems, so the folder must be accessible through Arrow
from every executor: a shared mount, HDFS or an object store.
"""

import io
import logging
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    resolve_filesystem,
    map_batches,
    prepare_output_folder,
    published,
)
from simledger.llm.warc_format import Gap, Record, serialize_record, recover_records
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import shuffle_partitions
from simledger.sources import files
from simledger.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
FILE_BYTES = 2**30
QUARANTINED = "quarantined"

_log = logging.getLogger(__name__)
_HTTP_LENGTH = re.compile(
    rb"^content-length: *([0-9]{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_ENTRY_FIELDS = {
    "path": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "refers_to": "long",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "headers": "map<string, string>",
    "reason": "string",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_time: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the lowest id
    become response records and the rest become revisit records that refer to them. Null html is
    written as an empty payload, a null URL as ``about:blank``, and a null id is omitted. Spaces,
    control and non-ASCII characters in a URL are percent-encoded. Records are timestamped with
    ``capture_time``, which must be in UTC and defaults to now.

    Returns the ``path``, ``n_records`` and ``n_bytes`` of each file.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        date=f"{capture_time or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compress=compress,
        file_bytes=file_bytes,
    )
    # Sort so that a retried task writes identical files.
    sorted_pages = lookup_join(
        hashed_pages, originals, ["digest"], "left"
    ).sortWithinPartitions("page_id", "digest")
    return materialize(
        map_batches(
            sorted_pages, write_partition, "path string, n_records long, n_bytes long"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every WARC file under a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archives = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(
        files.literal_path(folder)
    )
    return archives.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files at ``path`` into one row per valid record and one per corrupt byte range.

    Every row has the ``path`` and the ``start`` and ``end`` byte offsets. A corrupt range has the
    ``record_type`` 'quarantined' and a ``reason``, and is logged as a warning. A record has its
    ``headers``, ``url``, and the ``page_id`` and ``refers_to`` that ``write_archives`` adds. Its
    ``payload`` is the raw bytes after any HTTP header. A revisit record has a null payload; its
    ``payload_bytes`` and ``payload_digest`` describe the original payload.
    """
    paths = archives.select("path").dropna().repartition(shuffle_partitions(archives))
    return map_batches(
        paths,
        _read_files,
        ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_FIELDS.items()),
    )


def _write_files(
    batches: Batches, folder: str, date: str, compress: bool, file_bytes: int
) -> Iterator[dict]:
    pages = (page for batch in batches for page in batch.to_struct_array())
    records = (
        serialize_record(*_build_page_record(page.as_py(), date), compress)
        for page in pages
    )
    partition_id = TaskContext.get().partitionId()
    file_counter = count()
    while record := next(records, None):
        path = f"{folder}/part-{partition_id:06d}-{next(file_counter):04d}.warc{'.gz' * compress}"
        with published(path) as file:
            n_records, n_bytes = 1, file.write(record)
            while n_bytes < file_bytes and (record := next(records, None)):
                n_records += 1
                n_bytes += file.write(record)
        yield {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_id} ' + page['digest']).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = build_record_id(page["original"])
        headers["Refers-To-Page-ID"] = page["original"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    return headers, http_header if is_revisit else http_header + page["payload"]


def _escape_url(url: str) -> str:
    """Percent-encode a URL so it can't break its header line or be parsed as a record start."""
    return re.sub(r"WARC/1\.([01])$", r"WARC/1%2E\1", quote(url, safe=punctuation))


def _read_files(batches: Batches) -> Iterator[dict]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = resolve_filesystem(path)
        with io.BufferedReader(file_system.open_input_file(fs_path), 2**20) as file:
            for entry in recover_records(file):
                rows.append({"path": path, "start": entry.start, "end": entry.end})
                if isinstance(entry, Gap):
                    _log.warning("quarantined bytes %d to %d (%s) of %s", *entry, path)
                    rows[-1] |= {"record_type": QUARANTINED, "reason": entry.reason}
                    continue
                rows[-1] |= _extract_record_fields(entry)
                n_bytes += len(entry.block) + sum(map(len, entry.headers.values()))
                if n_bytes >= CHUNK_BYTES:
                    yield _columns(rows)
                    rows, n_bytes = [], 0
    yield _columns(rows)


def _columns(rows: list[dict]) -> dict:
    return {name: [row.get(name) for row in rows] for name in _ENTRY_FIELDS}


def _extract_record_fields(record: Record) -> dict:
    def parse_long_header(name: str) -> int | None:
        value = record.headers.get(name, "")
        is_long = (
            re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_long else None

    http_header, payload = b"", record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    payload_bytes = len(payload)
    if record.headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        payload = None
        payload_bytes = length_match and int(length_match[1])
    return {
        "record_type": record.headers["warc-type"],
        "page_id": parse_long_header("page-id"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": parse_long_header("refers-to-page-id"),
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": record.headers.get("warc-payload-digest"),
        "headers": list(record.headers.items()),
    }
