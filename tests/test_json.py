import math

import pytest

from plumbline.errors import ArtifactError
from plumbline.functions.json_text import (
    INTEGER,
    DOUBLE_TYPE,
    STRING_TYPE,
    STRING_ARRAY_TYPE,
)
from plumbline.operators.columns import with_json_fields
from plumbline.runtime import create_small_dataframe
from plumbline.sources import files


def parse(spark, bodies, **fields) -> list[tuple]:
    df = create_small_dataframe(spark, [(body,) for body in bodies], "body string")
    return [tuple(row) for row in with_json_fields(df, "body", fields).collect()]


def test_parsing_requires_exactly_one_valid_json_object(spark):
    # Synthetic test payloads that are intentionally invalid.
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid_bodies += [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}, {"_end": 0}]',
        '{"b": "\t", "a": 1}',
    ]
    assert parse(spark, invalid_bodies, a=INTEGER) == [(False, None)] * len(
        invalid_bodies
    )
    valid_bodies = ["{}", ' {"a": 1}\r\n', '{"a": 1, "a": 2}', '{"A": 1}']
    assert parse(spark, valid_bodies, a=INTEGER) == [
        (True, None),
        (True, 1),
        (True, 2),
        (True, None),
    ]


@pytest.mark.parametrize(
    ("kind", "accepted"),
    [
        (INTEGER, {"3": 3}),
        (DOUBLE_TYPE, {"3": 3.0, "3.0": 3.0, "1e2": 100.0, "9" * 20: 1e20}),
        (STRING_TYPE, {'"3"': "3"}),
        (STRING_ARRAY_TYPE, {"[]": [], '["x"]': ["x"]}),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, kind, accepted):
    values = [
        "3",
        "3.0",
        "1e2",
        "9" * 20,
        '"3"',
        "true",
        "null",
        "[]",
        '["x"]',
        '["x", 1]',
        '["x", null]',
        "{}",
    ]
    bodies = [f'{{"a": {value}, "b": 5}}' for value in values]
    assert parse(spark, bodies, a=kind, b=INTEGER) == [
        (True, accepted.get(value), 5) for value in values
    ]


def test_write_json_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "records" / "stage.json")
    files.write_json(spark, path, {"rows": 1, "names": ["long", "list"]})
    files.write_json(spark, path, {"rows": 2, "r2": math.nan})
    assert files.read_json(spark, path, "record") == {"rows": 2, "r2": None}
    assert len(files.find(spark, str(tmp_path), "records/*")) == 1


@pytest.mark.parametrize(
    ("text", "message"),
    [(None, "not found"), ('{"rows"', "unreadable"), ("[]", "no JSON object")],
)
def test_read_json_raises_on_missing_or_invalid_file(spark, tmp_path, text, message):
    path = tmp_path / "stage.json"
    if text is not None:
        path.write_text(text)
    with pytest.raises(ArtifactError, match=message):
        files.read_json(spark, str(path), "record")
