"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Output is byte-for-byte deterministic regardless of input partitioning: shard boundaries come from exact running
totals rather than sampling, and record ids, dates and gzip headers do not depend on the current time.

Each record is a separate gzip member. Three extension fields store metadata that has no standard WARC field:
``Page-ID``, ``Payload-Length`` and ``Refers-To-Page-ID``.
"""

import gzip
import hashlib
import itertools
import string
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.values import integer_divide
from tidecast.llm.corpus import map_batches, deduplicate_by_id
from tidecast.llm.shard_files import (
    AtomicShardWriter,
    open_shard,
    read_manifest,
    write_manifest,
)
from tidecast.llm.texts import CHUNK_BYTES, iter_chunks
from tidecast.operators.ordered import SUM, SeriesOrder, with_running_aggregates
from tidecast.operators.skew import detect_hot_keys, salted_join, estimate_task_count
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.workspace import Location

# Caps the broadcast, which holds one boundary per shard. The shard size is increased if needed to meet this limit.
MAX_SHARDS = 1 << 16
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_HEADER_BYTES = 600
_RECORD_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "file": "string",
    "payload": "binary",
}


def _target_uri(url: str, page_id: int) -> str:
    """Percent-encode whitespace and other header-unsafe bytes in the URL. An empty URL falls back to a page URN."""
    return quote(url, safe=string.punctuation) or f"urn:page:{page_id}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _build_gzip_member(fields: dict[str, Any], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        wbits=16 + zlib.MAX_WBITS,
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tidecast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(f"{date}/{page['page_id']}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": len(payload),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(f"{date}/{original['page_id']}/{digest}"),
            "WARC-Refers-To-Target-URI": _target_uri(
                original["url"], original["page_id"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _build_gzip_member(
        fields, http_header.encode() + (b"" if original else payload)
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str, file_bytes: int, date: str
) -> Iterator[list]:
    """Write a shard's sorted pages, rolling over when the next record would take the file past ``file_bytes``."""
    pages = (
        page for chunk in iter_chunks(batches, "payload") for page in chunk.to_pylist()
    )
    records = ((page, _build_page_record(page, date)) for page in pages)
    page, record = next(records, (None, None))
    file_counter = itertools.count()
    while page:
        first_url, n_records = page["url"], 0
        with AtomicShardWriter(
            folder_uri, f"pages-{page['shard']:05d}-{next(file_counter):05d}.warc.gz"
        ) as file:
            file.write(_build_warcinfo_record(file.name, date))
            while page and (not n_records or file.n_bytes + len(record) <= file_bytes):
                file.write(record)
                last_url, n_records = page["url"], n_records + 1
                page, record = next(records, (None, None))
        yield [
            [file.name],
            [n_records],
            [file.n_bytes],
            [file.sha256.hexdigest()],
            [first_url],
            [last_url],
        ]


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with its ``original``: the lowest-id page with that payload."""
    eligible = index.filter(F.col("n_bytes") >= min_bytes)
    groups = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        eligible,
        groups.filter(F.col("n") > 1),
        ["digest"],
        detect_hot_keys(eligible, ["digest"]),
        ["page_id"],
    )
    return duplicates.filter(F.col("page_id") != F.col("original.page_id")).select(
        "url", "page_id", "original"
    )


def _assign_shards(index: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """Range-partition pages by URL and id into evenly sized shards. Return the shard id column and shard count."""
    size = F.col("n_bytes") + _HEADER_BYTES
    shard_bytes = max(
        shard_bytes, -(-(index.select(F.sum(size)).first()[0] or 0) // MAX_SHARDS)
    )
    offsets = with_running_aggregates(
        index.drop("digest"), SeriesOrder([], ["url", "page_id"]), {"end": (SUM, size)}
    )
    boundary_rows = offsets.filter(
        integer_divide(F.col("end") - size, shard_bytes)
        < integer_divide("end", shard_bytes)
    )
    sort_keys = [F.col("url").cast("binary"), F.col("page_id")]
    bounds = sorted(
        (bytes(url), page_id)
        for url, page_id in boundary_rows.select(sort_keys).collect()
    )
    broadcast_bounds = index.sparkSession.sparkContext.broadcast(bounds)

    @F.arrow_udf("int")
    def get_shard_ids(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        page_keys = zip(urls.to_pylist(), page_ids.to_pylist())
        return pa.array(
            [bisect_right(broadcast_bounds.value, key) for key in page_keys], pa.int32()
        )

    return get_shard_ids(*sort_keys), len(bounds) + 1


def write_warc(
    pages: DataFrame,
    output: Location,
    captured_at: datetime = UNKNOWN_DATE,
    file_bytes: int = 1 << 30,
    shard_bytes: int = 16 << 20,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Publish pages (``page_id``, ``url``, ``html``) as archives sorted by URL and id, and return their manifest.

    Each task writes about ``shard_bytes`` of pages and rolls over at ``file_bytes`` of compressed output. Records are
    never split, so an oversized record gets its own file. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the lowest id is a ``response`` record and the rest are ``revisit`` records. Pages are shuffled once.

    NULL html becomes an empty payload, and a NULL or empty URL becomes ``urn:page:<id>``. Empty input produces no
    archives. NULL and duplicate ids are handled by ``deduplicate_by_id``.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    metadata_cols = {
        "n_bytes": F.length("payload").cast("bigint"),
        "digest": F.unhex(F.sha2("payload", 256)),
    }
    index = checkpoint_to_shared_folder(
        pages.withColumns(metadata_cols).drop("payload")
    )
    shard_id, n_shards = _assign_shards(index, shard_bytes)

    # Attach revisit markers to their pages with a union and a window; a join would shuffle the payloads again.
    combined = pages.unionByName(
        _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
    ).withColumn("shard", shard_id)
    sort_keys = ["shard", "url", "page_id"]
    original = F.first("original", ignorenulls=True).over(Window.partitionBy(sort_keys))
    records = (
        combined.repartitionById(n_shards, "shard")
        .withColumn("original", original)
        .filter(F.isnotnull("payload"))
    )

    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = "file string, n_records bigint, n_bytes bigint, sha256 string, first_url string, last_url string"
    with output.new_version() as folder:
        write_fn = partial(
            _write_shard, folder_uri=folder.uri(), file_bytes=file_bytes, date=date
        )
        write_manifest(
            folder,
            map_batches(records.sortWithinPartitions(sort_keys), write_fn, schema),
        )
    return read_manifest(folder)


def _parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block after verifying the block digest."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A WARC record does not start where it should.")
        fields = dict(
            line.decode().split(": ", 1)
            for line in iter(lambda: archive.readline().rstrip(), b"")
        )
        block = archive.read(int(fields["Content-Length"]))
        if (
            archive.read(4) != b"\r\n\r\n"
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"WARC record {fields['WARC-Record-ID']} is damaged.")
        yield fields, block


def _read_file(folder_uri: str, name: str) -> Iterator[tuple]:
    with open_shard(folder_uri, name) as file, gzip.open(file) as archive:
        for fields, block in _parse_records(archive):
            if fields["WARC-Type"] == "warcinfo":
                continue
            page = (
                int(fields["Page-ID"]),
                fields["WARC-Target-URI"],
                fields["WARC-Type"],
            )
            if fields["WARC-Type"] == "revisit":
                original_id, n_bytes = int(fields["Refers-To-Page-ID"]), int(
                    fields["Payload-Length"]
                )
                yield *page, original_id, n_bytes, fields[
                    "WARC-Payload-Digest"
                ].removeprefix("sha256:"), name, None
            else:
                payload = block.partition(b"\r\n\r\n")[2]
                yield *page, None, len(payload), hashlib.sha256(
                    payload
                ).hexdigest(), name, payload


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, columns: Sequence[str]
) -> Iterator[list]:
    column_indices = [list(_RECORD_COLUMNS).index(name) for name in columns]
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, n_bytes, n_records = [], 0, 0
        for n_records, record in enumerate(_read_file(folder_uri, entry["file"]), 1):
            if n_bytes > CHUNK_BYTES:
                yield list(zip(*buffer))
                buffer, n_bytes = [], 0
            buffer.append([record[i] for i in column_indices])
            n_bytes += _HEADER_BYTES + len(record[-1] or b"")
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} records where the manifest lists {entry['n_records']}."
            )
        yield list(zip(*buffer))


def read_warc(
    output: Location, columns: Sequence[str] = tuple(_RECORD_COLUMNS)
) -> DataFrame:
    """Read page records from the latest archives that ``write_warc`` published to ``output``, streaming each file.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, the SHA-256 ``payload_digest`` and ``file``, plus
    ``payload`` for responses and ``refers_to`` for revisits. Corrupt or truncated files raise an error.

    Spark cannot push column pruning into Python, so pass only the ``columns`` you need. Every record is still verified.
    """
    if not columns or not set(columns) <= _RECORD_COLUMNS.keys():
        raise ValueError(
            f"The columns must be some of {', '.join(_RECORD_COLUMNS)}, not {list(columns)}."
        )
    schema = ", ".join(f"{name} {_RECORD_COLUMNS[name]}" for name in columns)
    folder = output.current()
    files = read_manifest(folder).select("file", "n_records")
    repartitioned = files.repartition(estimate_task_count(files, files.count(), 1))
    return map_batches(
        repartitioned,
        partial(_read_files, folder_uri=folder.uri(), columns=columns),
        schema,
    )
