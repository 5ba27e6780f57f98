"""Tests for ingesting paths with special characters, multipart files, and stores that tasks cannot access directly."""

import hashlib
import io
import os
import random
from email.message import Message
from unittest.mock import Mock
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce

from plumbline.errors import ArtifactError
from plumbline.sources import fetching, files, hadoop_stores, stores
from plumbline.sources.fetching import download
from plumbline.sources.landing import FileStore
from plumbline.sources.large_files import LargeFileStore
from plumbline.sources.offers import source_files_from_urls, list_source_files
from tests.support import collect_by_key, only, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("bare_workers")

FILE_NAMES = [
    "a.csv",
    "_b.csv",
    ".c.csv",
    "d-10:30.csv",
    "e%41.csv",
    "eA.csv",
    "f [1]*.csv",
    "g+h#2",
    "i?j\\k\n",
    "é",
]
LARGE_CONTENT = random.Random(1).randbytes(10_500)


def write(base_dir, contents: dict[str, bytes]) -> None:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)


def collect_outcomes(
    store: FileStore, source_files_df, fetch=download
) -> dict[str, tuple]:
    report_df = store.ingest(source_files_df, fetch).join(source_files_df, "file_name")
    rows = collect_sorted_tuples(
        report_df.select("relative_path", "status", coalesce("sha256", "reason"))
    )
    return {path: (status, outcome) for path, status, outcome in rows}


def expected_outcomes(status: str, contents: dict[str, bytes]) -> dict[str, tuple]:
    return {
        path: (status, hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    }


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(fetching, "PART_BYTES", 1_000)


def test_executors_ingest_recursively_and_report_status_per_file(
    spark, tmp_path, monkeypatch
):
    for driver_function in ("walk", "readable"):
        monkeypatch.delattr(files, driver_function)
    source_dir = tmp_path / "feed [50%41]"
    contents = {
        prefix + name: name.encode()
        for prefix in ("", "_x/.y/z=1:2/")
        for name in FILE_NAMES
    }
    non_utf8_files = {os.fsdecode(name): name for name in (b"\xfe", b"\xff")}
    write(
        source_dir,
        contents
        | non_utf8_files
        | {"none.csv": b"", "_SUCCESS": b"", "_x/.a.csv.crc": b"crc"},
    )
    (source_dir / "loop").symlink_to(source_dir)
    os.mkfifo(source_dir / "pipe")

    contents |= {"\\xfe": b"\xfe", "\\xff": b"\xff"}
    expected_failures = {
        "none.csv": ("failed", "empty"),
        "loop": ("failed", "unreadable"),
        "pipe": ("failed", "unreadable"),
    }
    store = FileStore(spark, str(tmp_path / "store"))
    source_files_df = list_source_files(spark, str(source_dir), "feed")
    assert (
        collect_outcomes(store, source_files_df)
        == expected_outcomes("downloaded", contents) | expected_failures
    )

    paths_and_uris = [
        location
        for name in FILE_NAMES
        for location in (str(source_dir / name), (source_dir / name).as_uri())
    ]
    rerun_report_df = store.ingest(
        source_files_from_urls(spark, paths_and_uris, "feed"), download
    )
    assert collect_sorted_tuples(rerun_report_df.select("status", "sha256")) == sorted(
        expected_outcomes("already_available", contents)[name] for name in FILE_NAMES
    )


def test_source_directory_may_be_empty_but_must_exist(spark, tmp_path):
    source_files_df = list_source_files(spark, str(tmp_path), "feed")
    assert (
        collect_outcomes(FileStore(spark, str(tmp_path / "store")), source_files_df)
        == {}
    )
    with pytest.raises(ArtifactError, match="No folder"):
        list_source_files(spark, str(tmp_path / "nowhere"), "feed")


def test_large_files_are_stored_in_parts_and_checksummed_on_every_run(
    spark, tmp_path, small_parts
):
    contents = {
        "large": LARGE_CONTENT,
        "two parts": LARGE_CONTENT[:2_000],
        "one value": LARGE_CONTENT[:1_000],
    }
    write(tmp_path / "feed", contents)
    store = FileStore(spark, str(tmp_path / "my store"))
    source_files_df = list_source_files(spark, str(tmp_path / "feed"), "feed")
    assert collect_outcomes(store, source_files_df) == expected_outcomes(
        "downloaded", contents
    )

    write(tmp_path / "feed", {"two parts": b"changed", "one value": b"changed"})
    parts = {
        path: pq.ParquetFile(path).read()
        for path in (tmp_path / "my store" / "parts").rglob("*.parquet")
    }
    corrupt_path = next(
        path for path, part in parts.items() if part["part_no"].to_pylist() == [5]
    )
    corrupt_path.write_bytes(b"")
    report_df = store.ingest(source_files_df, download)
    assert collect_sorted_tuples(report_df.select("size_bytes", "status")) == [
        (1_000, "already_available"),
        (2_000, "already_available"),
        (10_500, "downloaded"),
    ]
    assert collect_sorted_tuples(
        store.landed(report_df).selectExpr("binary(content)")
    ) == sorted((content,) for content in contents.values())
    sorted_parts = collect_sorted_tuples(
        store.parts(report_df)
        .filter("file_name LIKE '%large'")
        .select("part_no", "content")
    )
    assert (
        len(sorted_parts) == 11
        and b"".join(content for _, content in sorted_parts) == LARGE_CONTENT
    )
    assert (
        collect_by_key(store.manifest(), "size_bytes")[10_500]["sha256"]
        == hashlib.sha256(LARGE_CONTENT).hexdigest()
    )


def test_file_modified_during_download_leaves_no_orphaned_parts(
    spark, tmp_path, small_parts
):
    write(tmp_path / "feed", {"moving": LARGE_CONTENT, "still": LARGE_CONTENT[:1_500]})

    def download_and_modify_source(pending_df):
        fetched = download(pending_df)
        write(tmp_path / "feed", {"moving": LARGE_CONTENT[:5_000]})
        return fetched

    store = FileStore(spark, str(tmp_path / "store"))
    source_files_df = list_source_files(spark, str(tmp_path / "feed"), "feed")
    expected = expected_outcomes("downloaded", {"still": LARGE_CONTENT[:1_500]}) | {
        "moving": ("failed", "unreadable")
    }
    assert (
        collect_outcomes(store, source_files_df, download_and_modify_source) == expected
    )
    assert "changed while it was read" in only(store.failures())["error"]
    assert spark.read.parquet(str(tmp_path / "store" / "parts")).count() == 2


def test_parts_are_discarded_if_run_is_interrupted_before_manifest_write(
    spark, tmp_path, small_parts, monkeypatch
):
    write(tmp_path / "feed", {"large": LARGE_CONTENT})
    store = FileStore(spark, str(tmp_path / "store"))
    source_files_df = list_source_files(spark, str(tmp_path / "feed"), "feed")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LargeFileStore, "measured", Mock(side_effect=InterruptedError))
        store.ingest(source_files_df, download)
    assert store.files().count() == 0

    write(tmp_path / "feed", {"large": LARGE_CONTENT[:2_500]})
    assert collect_outcomes(store, source_files_df) == expected_outcomes(
        "downloaded", {"large": LARGE_CONTENT[:2_500]}
    )
    assert spark.read.parquet(str(tmp_path / "store" / "parts")).count() == 3


def test_hadoop_only_filesystem_works_as_source_and_target(
    spark, tmp_path, small_parts, monkeypatch
):
    monkeypatch.setattr(hadoop_stores, "NAMES_PER_BATCH", 3)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.fetching.link./top", tmp_path.as_uri()
    )
    contents = {
        "e%41.csv": b"1",
        "deep/f [1]*.csv": b"2",
        "_hidden.csv": b"3",
        "large": LARGE_CONTENT[:2_500],
    }
    write(tmp_path / "feed", contents | {"none.csv": b""})
    source_files_df = list_source_files(spark, "viewfs://fetching/top/feed", "feed")
    outcomes = collect_outcomes(
        FileStore(spark, "viewfs://fetching/top/store"), source_files_df
    )
    assert outcomes == expected_outcomes("downloaded", contents) | {
        "none.csv": ("failed", "empty")
    }


@pytest.mark.parametrize("announced", [None, 10, 11])
def test_http_response_is_streamed_in_parts_and_validated_against_content_length(
    monkeypatch, announced
):
    headers = Message()
    if announced:
        headers["Content-Length"] = str(announced)
    monkeypatch.setattr(
        stores,
        "urlopen",
        lambda url, timeout: addinfourl(io.BytesIO(b"0123456789"), headers, url),
    )
    parts = stores.iter_http_parts("https://feed.example/sales.csv", 4)
    if announced == 11:
        with pytest.raises(OSError, match="10 of 11 bytes"):
            list(parts)
    else:
        assert list(parts) == [(b"0123", False), (b"4567", False), (b"89", True)]
