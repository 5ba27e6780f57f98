"""Incremental landing of source files: fetch only files that are not yet stored, and keep a manifest of hashes.

Files are stored byte for byte as rows (`file_path`, `content`) of a Parquet table. This avoids creating millions
of small files in the file system namespace, and lets a single Spark write atomically commit the landed copies,
cache copies, manifests and failures. A large file's rows have null content; both of its copies refer to the same
parts, which are written first and only become valid with that commit.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from plumbline.errors import DataError
from plumbline.functions.json_text import INTEGER, STRING_TYPE
from plumbline.operators.columns import with_columns_evaluated_once, with_json_fields
from plumbline.operators.csv_files import LARGEST_FILE_BYTES
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import latest_per_key
from plumbline.runtime import checkpoint
from plumbline.sources.large_files import COPY_KEY_COLUMNS, LargeFileStore
from plumbline.sources.loads import LOAD_NO, AppendTable

LANDED = "landed"
CACHE = "cache"
MANIFESTS = "manifests"
FAILURES = "failures"
ALREADY_AVAILABLE = "already_available"
DOWNLOADED = "downloaded"
FAILED = "failed"
NOT_FOUND = "not_found"
EMPTY = "empty"
UNREADABLE = "unreadable"
SOURCE_FILE_COLUMNS = ["file_name", "source_name", "source_url"]

_STORED_FILE_SCHEMA = "file_path string, content string, size_bytes bigint, sha256 string, reason string, area string"
_REPORT_COLUMNS = [
    "file_name",
    "status",
    "file_path",
    "size_bytes",
    "sha256",
    "reason",
    LOAD_NO,
]
_PART_COLUMNS = ["file_name", "part_no", "is_last", "content"]
_MANIFEST_FIELDS = dict.fromkeys(
    [*SOURCE_FILE_COLUMNS, "file_path", "cached_file_path", "sha256", "downloaded_at"],
    STRING_TYPE,
)

# Adds `content` to a DataFrame of source files. Where `content` is null, it may set a `reason` and an `error` message.
# A large file may be returned as multiple rows, with a zero-based `part_no` and an `is_last` flag.
FetchFunction = Callable[[DataFrame], DataFrame]


class FileStore:
    """Store for the landed files, cache copies and manifests under `path`, layered over any `inherited` files."""

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ) -> None:
        self._table = AppendTable(spark, path, StructType.fromDDL(_STORED_FILE_SCHEMA))
        self._large = LargeFileStore(spark, f"{path}/parts")
        self._inherited = inherited

    def ingest(
        self, source_files: DataFrame, fetch: FetchFunction | None = None
    ) -> DataFrame:
        """Ingest source files and report each one's `status` and the path, size, hash and load number of its copy.

        Failed files have a `reason` instead: 'not_found', 'empty' or 'unreadable'. File names must be unique.

        The stored copy is resolved in priority order: the landed copy, the cached copy, then the copy referenced by
        the file's manifest for the same URL. If there is none or it is empty, the file is fetched with `fetch`, or
        else taken from the input's `content` column. Hashes are computed from the bytes, never read from a manifest.
        """
        if (
            duplicate := source_files.groupBy("file_name")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DataError(
                f"The name {duplicate.file_name} is on offer {duplicate['count']} times."
            )
        load_no = self._table.next_load()
        if self._inherited is None and not self._table.loads():
            self.land(fetch(source_files) if fetch else source_files, load_no)
            return self._report_downloads(source_files, load_no)

        resolved_df = checkpoint(self._locate(source_files.select(SOURCE_FILE_COLUMNS)))
        missing_df = resolved_df.filter("size_bytes = 0").select(SOURCE_FILE_COLUMNS)
        fetched_df = (
            fetch(missing_df)
            if fetch
            else join_lookup(
                source_files, missing_df.select("file_name"), ["file_name"], how="semi"
            )
        )
        available_df = resolved_df.filter("size_bytes > 0")
        in_cache = col("file_path") == _build_area_path(CACHE)
        restored_df = join_lookup(
            self._versions(CACHE), available_df.filter(in_cache), ["file_path", LOAD_NO]
        )
        reused_df = available_df.withColumns(
            {
                "status": lit(ALREADY_AVAILABLE),
                "reason": lit(None).cast("string"),
                "file_path": when(in_cache, _build_area_path(LANDED)).otherwise(
                    col("file_path")
                ),
                LOAD_NO: when(in_cache, load_no).otherwise(col(LOAD_NO)),
            }
        )
        new_files_df = (
            self._arrivals(fetched_df, load_no)
            .union(_files(restored_df, LANDED))
            .union(_files(reused_df, MANIFESTS))
        )
        self._table.write(new_files_df, load_no, folders=["area"])
        return reused_df.select(_REPORT_COLUMNS).union(
            self._report_downloads(missing_df, load_no)
        )

    def land(self, source_files: DataFrame, load_no: int) -> None:
        """Write the non-empty source files, their cache copies and manifests, and any failures as a single load."""
        self._table.write(
            self._arrivals(source_files, load_no), load_no, folders=["area"]
        )

    def landed(self, report: DataFrame) -> DataFrame:
        """Return `file_name` and `content` for all files in an ingest report's loads, excluding inherited files.

        This is a plain scan, so file contents never go through a join. It includes files from those loads that are no
        longer in the source; join derived results with the report to filter them out. The report's large files are
        reassembled from their parts, subject to the 2 GB limit on a single value.
        """
        small_files_df = self._landed_whole(report).select(
            _area_relative_path().alias("file_name"), "content"
        )
        if not self._large.exist():
            return small_files_df
        if oversized := report.filter(col("size_bytes") >= LARGEST_FILE_BYTES).first():
            raise DataError(
                f"{oversized.file_name} has landed, but is too large for one value; read it as a CSV table."
            )
        sorted_parts = sort_array(
            collect_list(struct("part_no", col("content").cast("string").alias("text")))
        )
        return small_files_df.union(
            self._large.parts(report)
            .groupBy("file_name")
            .agg(concat_ws("", sorted_parts["text"]))
        )

    def parts(self, report: DataFrame) -> DataFrame:
        """Return a report's landed files of any size as `file_name`, `part_no`, `is_last` and binary `content`."""
        small_files_df = join_lookup(
            self._landed_whole(report),
            report.select(COPY_KEY_COLUMNS),
            COPY_KEY_COLUMNS,
            how="semi",
        )
        parts_df = small_files_df.select(
            _area_relative_path(), lit(0), lit(True), col("content").cast("binary")
        ).toDF(*_PART_COLUMNS)
        return (
            parts_df.union(self._large.parts(report).select(_PART_COLUMNS))
            if self._large.exist()
            else parts_df
        )

    def failures(self) -> DataFrame:
        """Return every failed fetch attempt with its source file, `reason`, any `error`, timestamp and load number."""
        entries_df = (
            self._table.read()
            .filter(col("area") == FAILURES)
            .select("content", LOAD_NO)
        )
        fields = dict.fromkeys(
            [*SOURCE_FILE_COLUMNS, "reason", "error", "failed_at"], STRING_TYPE
        )
        return with_json_fields(entries_df, "content", fields).drop("readable")

    def files(self) -> DataFrame:
        """Return the latest `content` for each stored `file_path`. It is null for large files; see `parts`."""
        return latest_per_key(self._versions(), ["file_path"], col(LOAD_NO)).drop(
            LOAD_NO
        )

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for each file that this store has landed or reused."""
        entries_df = (
            self._table.read()
            .filter(col("area") == MANIFESTS)
            .select("file_path", "content", LOAD_NO)
        )
        latest_df = latest_per_key(entries_df, ["file_path"], col(LOAD_NO)).select(
            "content"
        )
        return with_json_fields(
            latest_df, "content", _MANIFEST_FIELDS | {"size_bytes": INTEGER}
        ).drop("readable")

    def _arrivals(self, fetched_df: DataFrame, load_no: int) -> DataFrame:
        """Build the storage rows for fetched files. Parts are written eagerly, then sized and hashed from storage."""
        missing_columns = {
            name: lit(None).cast("string")
            for name in ("reason", "error")
            if name not in fetched_df.columns
        }
        files_df = fetched_df.withColumns(
            missing_columns | {"file_path": _build_area_path(LANDED)}
        )
        if "part_no" not in files_df.columns:
            return _build_storage_rows(_add_size_and_hash(files_df))
        large_files_df = self._large.write(
            files_df.filter("part_no IS NOT NULL"), load_no
        )
        reason = when(isnull("sha256"), coalesce("reason", lit(UNREADABLE)))
        pointers_df = large_files_df.withColumns(
            {"content": lit(None).cast("string"), "reason": reason}
        )
        return _build_storage_rows(
            _add_size_and_hash(files_df.filter("part_no IS NULL"))
        ).union(_build_storage_rows(pointers_df))

    def _landed_whole(self, report: DataFrame) -> DataFrame:
        loads = [
            load_no
            for (load_no,) in report.filter(col(LOAD_NO) >= 0)
            .select(LOAD_NO)
            .distinct()
            .collect()
        ]
        return self._table.read(loads).filter(
            (col("area") == LANDED) & isnotnull("content")
        )

    def _versions(self, area: str | None = None) -> DataFrame:
        """Return all versions of the stored files, optionally for one area. Inherited files sort before all loads."""
        stored_df = self._table.read().filter(
            col("area") == area if area else col("area") != FAILURES
        )
        versions_df = stored_df.select("file_path", "content", LOAD_NO)
        if self._inherited is None:
            return versions_df
        inherited = self._inherited.filter(
            col("file_path").startswith(f"{area}/" if area else "")
        )
        return versions_df.union(inherited.select("file_path", "content", lit(-1)))

    def _locate(self, source_files: DataFrame) -> DataFrame:
        """Add `file_path`, `load_no`, `size_bytes` and `sha256` of each file's stored copy. The size is 0 if none."""
        area = regexp_extract("file_path", "^([^/]*)/", 1)
        relative_path = _area_relative_path()
        is_manifest = (area == MANIFESTS) & relative_path.endswith(".json")
        metadata_columns = _size_and_hash_columns() | {
            "manifest": when(is_manifest, col("content"))
        }
        versions_df = self._versions().withColumns(metadata_columns)
        # Hash the contents during the scan so that only the metadata is shuffled.
        listing_df = checkpoint(
            latest_per_key(versions_df.drop("content"), ["file_path"], col(LOAD_NO))
        )
        copies_df = listing_df.drop("manifest")

        direct_matches_df = copies_df.filter(area.isin(LANDED, CACHE)).withColumns(
            {
                "file_name": relative_path,
                "preference": when(area == LANDED, 1).otherwise(2),
            }
        )
        source_file_name = left(
            relative_path, length(relative_path) - len(".json")
        ).alias("file_name")
        manifests_df = listing_df.filter(is_manifest).select(
            source_file_name, "manifest"
        )
        manifest_matches_df = (
            with_json_fields(
                manifests_df,
                "manifest",
                {"source_url": STRING_TYPE, "file_path": STRING_TYPE},
            )
            .join(source_files, ["file_name", "source_url"], "semi")
            .select("file_name", "file_path", lit(3).alias("preference"))
        )
        candidates_df = direct_matches_df.unionByName(
            join_lookup(
                manifest_matches_df, copies_df, ["file_path"], spread_by=["file_name"]
            )
        )
        preferred_df = latest_per_key(
            candidates_df, ["file_name"], -col("preference")
        ).drop("preference")
        if self._large.exist():
            preferred_df = checkpoint(
                preferred_df.join(source_files, "file_name", "semi")
            )
            large_files_df = preferred_df.filter("sha256 IS NULL").select(
                "file_name", *COPY_KEY_COLUMNS
            )
            hashed_df = large_files_df.join(
                self._large.measured(large_files_df), COPY_KEY_COLUMNS
            )
            preferred_df = preferred_df.filter("sha256 IS NOT NULL").unionByName(
                hashed_df
            )
        return source_files.join(preferred_df, "file_name", "left").fillna(
            0, ["size_bytes"]
        )

    def _report_downloads(self, requested_df: DataFrame, load_no: int) -> DataFrame:
        """Report each requested file's status. A file with no row in the load failed mid-read and is unreadable."""
        results_df = self._table.read([load_no]).filter(
            col("area").isin(LANDED, FAILURES)
        )
        joined_df = requested_df.select("file_name").join(
            results_df.withColumn("file_name", _area_relative_path()),
            "file_name",
            "left",
        )
        is_failed = isnull("sha256")
        status_columns = {
            "status": when(is_failed, FAILED).otherwise(DOWNLOADED),
            **{name: when(~is_failed, col(name)) for name in ("file_path", LOAD_NO)},
            "reason": when(is_failed, coalesce("reason", lit(UNREADABLE))),
        }
        return joined_df.withColumns(status_columns).select(_REPORT_COLUMNS)


def _area_relative_path() -> Column:
    return expr("substring(file_path, instr(file_path, '/') + 1)")


def _build_area_path(area: str) -> Column:
    return concat(
        lit(f"{area}/"), "file_name", lit(".json" if area == MANIFESTS else "")
    )


def _size_and_hash_columns() -> dict[str, Column]:
    return {
        "size_bytes": octet_length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }


def _add_size_and_hash(fetched_df: DataFrame) -> DataFrame:
    """Add the size and hash of each single-part file, and a failure `reason` if its content is null or empty."""
    reason = when(isnull("content"), coalesce("reason", lit(NOT_FOUND))).when(
        col("content") == "", EMPTY
    )
    string_df = fetched_df.withColumn("content", col("content").cast("string"))
    return with_columns_evaluated_once(
        string_df.withColumn("reason", reason), _size_and_hash_columns()
    )


def _build_storage_rows(hashed_df: DataFrame) -> DataFrame:
    """Explode each fetched file, in a single pass, into its landed, cache and manifest rows, or its failure row."""
    failure_row = struct(
        _build_area_path(FAILURES).alias("file_path"),
        to_json(
            struct(
                *SOURCE_FILE_COLUMNS,
                "reason",
                "error",
                _current_timestamp_iso().alias("failed_at"),
            )
        ).alias("content"),
        lit(None).cast("bigint").alias("size_bytes"),
        lit(None).cast("string").alias("sha256"),
        "reason",
        lit(FAILURES).alias("area"),
    )
    success_rows = array(*map(_build_area_row, (LANDED, CACHE, MANIFESTS)))
    storage_rows = when(isnull("reason"), success_rows).otherwise(array(failure_row))
    return hashed_df.select(inline(storage_rows))


def _files(available_df: DataFrame, area: str) -> DataFrame:
    return available_df.select(_build_area_row(area).alias("stored")).select("stored.*")


def _build_area_row(area: str) -> Column:
    """Build the storage row for an available file: its copy in `area`, or its manifest."""
    cache_path = _build_area_path(CACHE).alias("cached_file_path")
    timestamp = _current_timestamp_iso().alias("downloaded_at")
    manifest = to_json(
        struct(
            *SOURCE_FILE_COLUMNS,
            "file_path",
            cache_path,
            "size_bytes",
            "sha256",
            timestamp,
        )
    )
    return struct(
        _build_area_path(area).alias("file_path"),
        (manifest if area == MANIFESTS else col("content")).alias("content"),
        "size_bytes",
        "sha256",
        lit(None).cast("string").alias("reason"),
        lit(area).alias("area"),
    )


def _current_timestamp_iso() -> Column:
    return lit(datetime.now(UTC).isoformat())
