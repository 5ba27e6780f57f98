import hashlib

import pytest
from pyspark.sql.functions import expr, sha2, substring_index

from plumbline.errors import DataError
from plumbline.queries import files_sql
from plumbline.runtime import create_small_dataframe
from plumbline.sources.fetching import download
from plumbline.sources.landing import FileStore
from plumbline.sources.offers import source_files_from_urls, list_source_files
from plumbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    only,
    run_sql,
    collect_sorted_tuples,
)


def make_source_files(spark, **contents):
    rows = [
        (name, "feed", f"https://feed.example/{name}", content)
        for name, content in contents.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "file_name string, source_name string, source_url string, content string",
    )


def copies(store: FileStore) -> dict[str, str]:
    return dict(
        collect_sorted_tuples(store.files().filter("file_path NOT LIKE 'manifests/%'"))
    )


def test_ingest_lands_downloaded_and_cached_files_and_replaces_empty_copies(
    spark, tmp_path
):
    existing_files = {
        "landed/stale": "old",
        "cache/cached": "kept",
        "landed/emptied": "",
    }
    existing_df = create_small_dataframe(
        spark, list(existing_files.items()), "file_path string, content string"
    )
    store = FileStore(spark, str(tmp_path), existing_df)
    store.ingest(
        make_source_files(
            spark,
            stale="new",
            cached="new",
            emptied="refilled",
            fresh="a\r\n",
            absent=None,
            empty="",
        )
    )
    assert copies(store) == existing_files | {
        **{
            "landed/cached": "kept",
            "landed/emptied": "refilled",
            "cache/emptied": "refilled",
        },
        **{"landed/fresh": "a\r\n", "cache/fresh": "a\r\n"},
    }
    manifest = collect_by_key(store.manifest(), "file_name")
    assert manifest.keys() == {"stale", "cached", "emptied", "fresh"}
    assert manifest["stale"]["sha256"] == hashlib.sha256(b"old").hexdigest()
    assert manifest["fresh"]["downloaded_at"].endswith("+00:00")


def test_rerun_skips_downloads_and_returns_same_hashes(
    spark, tmp_path, odd_tables, either_size
):
    source_df, existing_df = (
        read_table(spark, odd_tables, name) for name in ("source_files", "stored_files")
    )
    first_report = FileStore(spark, str(tmp_path), existing_df).ingest(source_df)
    assert_tables_equal(
        first_report.drop("reason", "load_no"),
        run_sql(odd_tables, files_sql.INGEST_STATUSES),
    )
    store = FileStore(spark, str(tmp_path), existing_df)
    second_report = store.ingest(source_df)
    assert_tables_equal(
        second_report, first_report.replace("downloaded", "already_available", "status")
    )
    assert (
        store.manifest().count() == second_report.filter("status != 'failed'").count()
    )
    stored_df = second_report.join(store.files(), "file_path", "left")
    hashes_df = stored_df.select("file_name", sha2("content", 256).alias("sha256"))
    assert_tables_equal(hashes_df, second_report.select("file_name", "sha256"))


def test_failed_ingest_leaves_no_partial_files(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    store.ingest(make_source_files(spark, a="1"))

    def failing_download(pending_df):
        return pending_df.withColumn(
            "content",
            expr("IF(file_name = 'c', raise_error('connection lost'), 'half')"),
        )

    with pytest.raises(Exception, match="connection lost"):
        store.ingest(make_source_files(spark, a="", b="", c=""), failing_download)
    assert copies(store) == {"landed/a": "1", "cache/a": "1"}
    statuses = store.ingest(make_source_files(spark, a="9", b="2")).select(
        "file_name", "status"
    )
    assert collect_sorted_tuples(statuses) == [
        ("a", "already_available"),
        ("b", "downloaded"),
    ]
    assert copies(store)["landed/b"] == "2"


def test_local_files_are_downloaded_once_with_bytes_unchanged(spark, tmp_path):
    content = b"price,rooms\r\n100,\xff\x00"
    source = tmp_path / "feed" / "two words 100%.csv"
    source.parent.mkdir()
    source.write_bytes(content)
    store = FileStore(spark, str(tmp_path / "store"))
    first_result = only(
        store.ingest(list_source_files(spark, str(source.parent), "feed"), download)
    )
    assert (
        first_result["file_name"].endswith(source.name)
        and first_result["file_path"] == f"landed/{first_result['file_name']}"
    )
    expected = ("downloaded", len(content), hashlib.sha256(content).hexdigest(), 1)
    assert (
        first_result["status"],
        first_result["size_bytes"],
        first_result["sha256"],
        first_result["load_no"],
    ) == expected

    source.write_bytes(b"changed")
    second_report = store.ingest(
        source_files_from_urls(spark, [source.as_uri()], "feed"), download
    )
    assert only(second_report) == first_result | {"status": "already_available"}


def test_ingests_files_with_same_name_from_different_urls(spark, tmp_path):
    sources = [tmp_path / month / "sales.csv" for month in ("jan", "feb", "mar[1]")]
    for source in sources:
        source.parent.mkdir()
        source.write_text(source.parent.name)
    store = FileStore(spark, str(tmp_path / "store"))
    store.ingest(source_files_from_urls(spark, [sources[0].as_uri()], "feed"), download)
    report = store.ingest(
        source_files_from_urls(spark, [source.as_uri() for source in sources], "feed"),
        download,
    )
    assert collect_sorted_tuples(report.select("status")) == [
        ("already_available",),
        ("downloaded",),
        ("downloaded",),
    ]
    assert collect_sorted_tuples(store.landed(report).select("content")) == [
        ("feb",),
        ("jan",),
        ("mar[1]",),
    ]
    assert collect_by_key(store.manifest(), "source_url").keys() == {
        source.as_uri() for source in sources
    }


def test_ingest_rejects_duplicate_file_names(spark, tmp_path):
    with pytest.raises(DataError, match="a is on offer 2 times"):
        FileStore(spark, str(tmp_path)).ingest(
            make_source_files(spark, a="1", b="2").union(
                make_source_files(spark, a="3")
            )
        )


def test_ingest_records_failure_reasons_without_affecting_other_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "empty.csv").touch()
    (feed_dir / "good.csv").write_text("a")
    bad_urls = [
        (feed_dir / "absent.csv").as_uri(),
        "nosuchscheme://bucket/far.csv",
        "http:///hostless.csv",
    ]
    listed_df = list_source_files(spark, str(feed_dir), "feed").drop("relative_path")
    source_df = listed_df.union(source_files_from_urls(spark, bad_urls, "feed"))
    store = FileStore(spark, str(tmp_path / "store"))
    base_name = substring_index("file_name", "-", -1)
    expected_failures = {
        "absent.csv": "not_found",
        "empty.csv": "empty",
        "far.csv": "unreadable",
        "hostless.csv": "unreadable",
    }
    assert dict(
        collect_sorted_tuples(
            store.ingest(source_df, download).select(base_name, "reason")
        )
    ) == expected_failures | {"good.csv": None}
    assert (
        dict(collect_sorted_tuples(store.failures().select(base_name, "reason")))
        == expected_failures
    )
    assert (
        "nosuchscheme"
        in collect_by_key(store.failures(), "source_url")[bad_urls[1]]["error"]
    )
    assert list(copies(store).values()) == ["a", "a"]
