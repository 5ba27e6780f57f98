import csv
import io
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from plumbline.errors import ArtifactError
from plumbline.functions import csv_text
from plumbline.operators.csv_files import parse_records_with_shape, skipped_files
from plumbline.operators.type_inference import column_types, with_types
from plumbline.runtime import create_small_dataframe
from plumbline.sources.csv_tables import read_csv, write_csv
from tests.odd_data import EDGE_CASE_TEXTS
from tests.support import collect_sorted_tuples


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('ab""",,\r\n\\ ', max_size=14), min_size=100, max_size=150))
@example(['"' + 'x""' * 40_000 + '",' + "a," * 50_000 + "\nb"])
def test_parsing_matches_stdlib_csv_reader(spark, contents):
    files_df = create_small_dataframe(
        spark, [(content,) for content in contents], "content string"
    )
    parsed = files_df.select(
        transform(csv_text.records(col("content")), csv_text.cells)
    ).toArrow()[0]
    assert parsed.to_pylist() == [
        list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for text in contents
    ]


def test_parses_each_file_with_its_own_header(spark):
    contents = {
        "plain": "a,b\n1,2\n\n3\n4,5,6",
        "turned": 'b,a,x,a\r"7\r",0,0,',
        "upper": "A,b\n1,2",
        "absent": None,
    }
    files_df = create_small_dataframe(
        spark, list(contents.items()), "file_name string, content string"
    )
    assert collect_sorted_tuples(parse_records_with_shape(files_df, ["a", "b"])) == [
        ("plain", 2, "ok", "1", "2"),
        ("plain", 3, "short", "3", None),
        ("plain", 4, "long", "4", "5"),
        ("turned", 2, "ok", "", "7\r"),
    ]
    assert collect_sorted_tuples(skipped_files(files_df, ["b", "a"])) == [
        ("absent", ["a", "b"]),
        ("upper", ["a"]),
    ]


def test_write_csv_round_trips_edge_case_text(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        None,
        "\r",
        "\n",
        '""',
        '\\"',
        '",',
        "#note",
        "null",
        " ",
        "\x00a",
        "\N{HOUSE BUILDING}",
    ]
    df = create_small_dataframe(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        "first string, no int, last string",
    )
    exported_df = write_csv(df, str(tmp_path / "export")).rows
    assert collect_sorted_tuples(exported_df) == sorted(
        (text or "", str(i), text or "") for i, text in enumerate(texts)
    )


def test_write_csv_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(spark.range(50).repartition(3), path)
    write_csv(
        create_small_dataframe(
            spark, [(1e7, ' a"', None)], "price double, city string, year int"
        ),
        path,
    )
    assert [part.read_text() for part in Path(path).glob("*.csv")] == [
        'price,city,year\n10000000," a""",\n'
    ]


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ArtifactError, match="will not be replaced"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reads_columns_as_strings_and_infers_types_from_all_rows(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        'whole,gappy,real,word,none\n 1,2,1_0,"say ""hi""\nagain",\n-3,,.5,4,\n'
    )
    raw_df = read_csv(spark, str(path), line_breaks=True).rows
    assert collect_sorted_tuples(raw_df) == [
        (" 1", "2", "1_0", 'say "hi"\nagain', None),
        ("-3", None, ".5", "4", None),
    ]
    typed_df = with_types(raw_df, column_types(raw_df, raw_df.columns))
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted_tuples(typed_df) == [
        (-3, None, 0.5, "4", None),
        (1, 2.0, 10.0, 'say "hi"\nagain', None),
    ]


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(ArtifactError, match="nowhere.csv"):
        read_csv(spark, str(tmp_path / "nowhere.csv"))
