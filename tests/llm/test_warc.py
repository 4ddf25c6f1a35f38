"""Tests for WARC archive contents, manifests and write/read round trips."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text
from tests.support import make_df
from tidecast.llm.corpus import SCHEMAS
from tidecast.llm.shard_files import AtomicShardWriter
from tidecast.llm.warc import read_warc, write_warc

# Synthetic pages. The last entry mimics WARC record boundaries and headers.
PAGES = [
    *(
        (i, f"http://example.org/{i * 37 % 60}", f"<p>{generate_text(i % 40, 200)}</p>")
        for i in range(90)
    ),
    (90, "http://example.org/long", generate_text(1, 30_000)),
    (91, None, None),
    (92, "", ""),
    (93, "http://example.org/short", "x" * 99),
    (94, "http://example.org/short", "x" * 99),
    (95, "http://example.org/z", "é" * 50),
    (96, "http://example.org/a", "é" * 50),
    (
        97,
        "http://example.org/ä b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]


def archives(location) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(location.current().path).glob("*.warc.gz*"))
    }


def test_archives_are_sorted_rolled_by_size_deterministic_and_complete(
    spark, workspace, as_if_large
):
    size_limits = {"file_bytes": 6000, "shard_bytes": 50_000}
    pages_df = make_df(
        spark,
        [*PAGES, PAGES[3], (None, "http://example.org/no-id", "lost")],
        SCHEMAS["pages"],
    )
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["shard", "payload", "digest", "original"], F.lit(1))
    )
    manifest = write_warc(conflicting_columns_df, workspace, **size_limits).collect()
    files = archives(workspace)

    assert {row.file: row.sha256 for row in manifest} == {
        k: hashlib.sha256(v).hexdigest() for k, v in files.items()
    }
    assert all(row.n_bytes <= 6000 or row.n_records == 1 for row in manifest)
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    content = b"".join(map(gzip.decompress, files.values()))
    ids_sorted_by_url = [
        page_id
        for _, page_id in sorted((url or "", page_id) for page_id, url, _ in PAGES)
    ]
    assert (
        list(map(int, re.findall(rb"\nPage-ID: (\d+)", content))) == ids_sorted_by_url
    )
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", content)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", content)
    )

    first_id_by_payload = {}
    for record, (page_id, _, html) in zip(
        sorted(read_warc(workspace).collect()), PAGES, strict=True
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        expected = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    write_warc(
        make_df(spark, PAGES[::-1], SCHEMAS["pages"]).repartition(3),
        workspace,
        **size_limits,
    )
    assert archives(workspace) == files


def test_corrupt_record_raises(spark, workspace):
    write_warc(make_df(spark, PAGES[:1], SCHEMAS["pages"]), workspace / "with space")
    (path,) = Path(workspace.path).rglob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(workspace / "with space").collect()
    with pytest.raises(PythonException, match="damaged"):
        read_warc(workspace / "with space", ["page_id"]).collect()


def test_reads_only_requested_columns(spark, workspace):
    write_warc(make_df(spark, PAGES[95:97], SCHEMAS["pages"]), workspace)
    assert sorted(read_warc(workspace, ["record_type", "page_id"]).collect()) == [
        ("response", 95),
        ("revisit", 96),
    ]
    with pytest.raises(ValueError, match="html"):
        read_warc(workspace, ["html"])


def test_shard_write_is_atomic_under_failed_and_speculative_attempts(tmp_path):
    with pytest.raises(OSError), AtomicShardWriter(
        tmp_path.as_uri(), "shard"
    ) as failing:
        failing.write(b"half")
        raise OSError
    assert not list(tmp_path.iterdir())
    with AtomicShardWriter(tmp_path.as_uri(), "shard") as straggler, AtomicShardWriter(
        tmp_path.as_uri(), "shard"
    ) as speculative:
        straggler.write(b"whole")
        speculative.write(b"whole")
        assert not (tmp_path / "shard").exists()
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("shard", b"whole")
    ]
