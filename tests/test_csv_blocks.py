"""Tests for reading one CSV file across multiple tasks, using the standard library's reader as the reference."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from plumbline.errors import DataError
from plumbline.operators.csv_blocks import parts_to_blocks, parse_csv_blocks
from plumbline.plans import data_stages, end_to_end
from plumbline.plans.run import Run
from plumbline.runtime import create_small_dataframe
from plumbline.sources import csv_tables, fetching
from plumbline.sources.csv_tables import read_line_blocks, read_csv, read_numbered_csv
from tests.odd_data import to_csv_text, make_listing
from tests.support import assert_tables_equal, collect_sorted_tuples

HEADER = '\n\na,"b\n""b""",c.d\r\n'


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def parse_numbered_records(text: str) -> list[tuple]:
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        (line_no, *[*fields, None, None][:3])
        for line_no, fields in enumerate(records, 1)
    ][1:]


def generate_malformed_csv(seed: int, length: int) -> str:
    """Generate synthetic, deliberately malformed CSV with quotes at arbitrary positions."""
    fragments = [
        '"',
        '"',
        '""',
        ',"',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "a",
        "\\",
        " ",
        "é",
        "\N{HOUSE BUILDING}",
    ]
    return HEADER + "".join(random.Random(seed).choices(fragments, k=length)) + "\n"


@pytest.mark.parametrize("block_bytes", [1, 40])
def test_files_can_be_split_at_any_line(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(csv_tables, "BLOCK_BYTES", block_bytes)
    texts = {
        "one.csv": generate_malformed_csv(1, 4_000),
        "two.csv": HEADER + '1,"' + "2,3,4\n" * 500 + '",5\n6',
        "three.csv": HEADER,
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    blocks_df = read_line_blocks(session_with_split_size(spark, 1_000), str(tmp_path))
    assert (
        blocks_df.filter("file_name LIKE '%one.csv'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )

    parsed_df = parse_csv_blocks(blocks_df, numbered=True).withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    assert parsed_df.columns == ["file_name", "line_no", "a", 'b\n"b"', "c.d"]
    assert collect_sorted_tuples(parsed_df) == [
        (name, *record)
        for name in sorted(texts)
        for record in parse_numbered_records(texts[name])
    ]


def test_parts_can_be_split_at_any_byte(spark, either_size):
    content = generate_malformed_csv(2, 4_000).encode()
    parts = [
        ("f", offset // 97, offset + 97 >= len(content), content[offset : offset + 97])
        for offset in range(0, len(content), 97)
    ]
    schema = "file_name string, part_no int, is_last boolean, content binary"
    blocks_df = parts_to_blocks(create_small_dataframe(spark, parts, schema))
    assert collect_sorted_tuples(
        parse_csv_blocks(blocks_df, numbered=True).drop("file_name")
    ) == parse_numbered_records(content.decode())


def test_splits_on_carriage_returns_and_reads_gzip_files(spark, tmp_path):
    text = "a,b,c\r" + '1,"2\r3",\r' * 300
    (tmp_path / "old [mac].csv").write_text(text, newline="")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    blocks_df = read_line_blocks(
        session_with_split_size(spark, 1_000), str(tmp_path / "old [mac].csv")
    )
    assert blocks_df.count() == 3
    assert collect_sorted_tuples(
        parse_csv_blocks(blocks_df, numbered=True).drop("file_name")
    ) == parse_numbered_records(text)
    assert collect_sorted_tuples(
        read_numbered_csv(spark, str(tmp_path / "packed.csv.gz")).rows.drop("file_name")
    ) == parse_numbered_records(text)


def test_rejects_missing_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n")
    with pytest.raises(DataError, match="no header"):
        read_csv(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text("x,y\n1,2\n")
    (tmp_path / "c.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header differs from the others in .*c.csv"):
        read_csv(spark, str(tmp_path)).rows.collect()


def test_parallel_ingestion_matches_single_task_read(run, tmp_path, monkeypatch):
    monkeypatch.setattr(fetching, "PART_BYTES", 2_000)
    rng = random.Random(3)
    path = tmp_path / "sales.csv"
    rows = [make_listing(rng) | {"street": f'{i} "Côte"\n' * 20} for i in range(40)]
    path.write_text(to_csv_text(rows), encoding="utf-8", newline="")
    single_task_df = run.spark.read.csv(
        str(path), header=True, escape='"', multiLine=True
    )

    end_to_end.run_from_address(run, path.as_uri(), "feed")
    assert_tables_equal(
        run.open(data_stages.RAW_TABLE).rows.drop(data_stages.CONTENT_KEY),
        single_task_df,
    )
    assert run.read_record(run.of_model("metrics"))["evaluated_row_count"] == 8
    split_run = Run(
        session_with_split_size(run.spark, 2_000), str(tmp_path / "split"), run.settings
    )
    assert_tables_equal(
        data_stages.load_csv_table(split_run, str(path)).rows,
        run.open(data_stages.RAW_TABLE).rows,
    )


def test_replaces_invalid_utf8_on_workers_without_package_installed(
    spark, tmp_path, bare_workers
):
    (tmp_path / "old.csv").write_bytes(b'a,\xe9,c\n1,"C\xf4te\n",\n')
    parsed_df = read_numbered_csv(spark, str(tmp_path / "old.csv")).rows.drop(
        "file_name"
    )
    assert parsed_df.columns[2] == "\ufffd" and collect_sorted_tuples(parsed_df) == [
        (2, "1", "C\ufffdte\n", "")
    ]


def test_cleans_up_temporary_copies_after_writing_raw_table(run, own_session, tmp_path):
    (tmp_path / "sales.csv").write_text(
        to_csv_text([make_listing(random.Random(4))]), encoding="utf-8", newline=""
    )
    for load in (data_stages.load_csv_table, data_stages.load_numbered_csv):
        raw_table = load(
            Run(own_session, str(tmp_path / "own"), run.settings),
            str(tmp_path / "sales.csv"),
        )
        assert raw_table.rows.count() == 1 and not list((tmp_path / "shared").iterdir())
