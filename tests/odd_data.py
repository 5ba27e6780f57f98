"""Small test tables of edge-case rows. All names, addresses and corrupted text are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.housing import (
    ATTRIBUTE_COLUMNS,
    FEATURES,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
)

CITIES = [
    "Alder",
    "Birch",
    "Cedar, Upper",
    "D'Elm",
    "F\u00e9rn",
    "Fe\u0301rn",
    "alder",
    "\U0001f3e0",
    "\uff21sh",
]
BLANKS = [None, "", " ", "\t", "\u00a0\u2003", "\x1c"]
EDGE_CASE_NUMBERS = [
    *(
        "1e3",
        "+.5",
        "3.",
        "1_000",
        " 7 ",
        "\u30002.25\n",
        "0.1234567",
        "007",
        "1E+2",
        "0",
        "-0.0",
        "-4",
    ),
    *(
        "nan",
        "-NaN",
        "inf",
        "-Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1,250",
        "1__0",
        "_7",
        "1e",
        ".",
        "\u0663",
        "4\x00",
    ),
]
EDGE_CASE_DATES = [
    *(
        "2021-5-9 0:0:0",
        " 2020-02-29 \t 23:59:59\u00a0",
        "2021-03-14 02:30:00",
        "0001-01-01 00:00:00",
    ),
    *(
        "2021-02-29 00:00:00",
        "2021-05-09",
        "2021-05-09T00:00:00",
        "0000-01-01 00:00:00",
        "2021-05-09 00:00:60",
    ),
    *(
        "2021-05-09 00:00:00.5",
        "21-05-09 00:00:00",
        "2021-05-09 00:00:00Z",
        "2021-13-01 00:00:00",
    ),
]
EDGE_CASE_TEXTS = [
    'say "hi"',
    "two\nlines",
    "back\\slash\\",
    " padded ",
    "a,b",
    "cr\rlf\r\nend",
    '"',
    "QV  012 x",
    "QV",
]
EDGE_CASE_JSON_BODIES = [
    None,
    "",
    "[]",
    "null",
    '{"mae": 1',
    '{"mae": 1} x',
    "{'mae': 1}",
    "{}",
    '[{"mae": 1}]',
    "7",
]
START_TIME = datetime(2020, 1, 1)


def make_home(rng: random.Random, **overrides) -> dict:
    """Generate a model-ready sale priced by size and city. To add skew, about a third of sales share one city."""
    city_idx = 0 if rng.random() < 1 / 3 else rng.randrange(len(CITIES))
    row = {name: float(rng.randint(1, 5)) for name in ATTRIBUTE_COLUMNS}
    row |= {
        "sqft_above": 10.0 * rng.randint(60, 300),
        "sqft_basement": 250.0 * rng.randint(0, 3),
    }
    row |= {"sqft_living": row["sqft_above"] + row["sqft_basement"], "waterfront": 0.0}
    row |= {
        "sqft_lot": round(rng.uniform(1e3, 2e4), 3),
        "yr_built": float(rng.randint(1900, 2019)),
    }
    row |= {
        "city": CITIES[city_idx],
        "state": "QV" if city_idx < 4 else "XL",
        "zipcode": f"0{rng.randrange(40):04}",
    }
    row |= {"sale_year": rng.randint(2019, 2023), "sale_month": rng.randint(1, 12)}
    price = 200 * row["sqft_living"] + 30_000 * city_idx + 500 * rng.randint(0, 150)
    return row | {"sale_day": rng.randint(1, 28), "price": price} | overrides


def make_listing(rng: random.Random, **overrides) -> dict:
    """Generate a valid sale as a raw record of string fields."""
    sale = make_home(rng)
    row = {"date": "{sale_year}-{sale_month:02}-{sale_day:02} 00:00:00".format(**sale)}
    row |= {name: str(sale[name]) for name in RAW_NUMERIC_COLUMNS}
    row |= {"street": f"{rng.randrange(900)} Test Way", "city": sale["city"]}
    return (
        row
        | {"statezip": f"{sale['state']} {sale['zipcode']}", "country": "USA"}
        | overrides
    )


def to_csv_text(rows: list[dict], header=RAW_COLUMNS, **writer_options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **writer_options).writerows(
        [header, *([row.get(name) for name in header] for row in rows)]
    )
    return buffer.getvalue()


def make_source_file(
    name: str, content: str | None, published_at: datetime | None = START_TIME
) -> dict:
    url = f"https://feed.example/{name}"
    return dict(
        file_name=name,
        source_name="feed",
        source_url=url,
        published_at=published_at,
        content=content,
    )


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    files = _generate_source_files(rng)
    return {
        "listings_raw": _generate_listings(rng),
        "source_files": files,
        "stored_files": _generate_stored_files(files),
        "sold_homes": _generate_homes(rng, 360, first_id=-50),
        "holdout_homes": [
            *_generate_homes(rng, 90, 10**12),
            {"home_id": 5, **make_home(rng, city="New", state="ZZ")},
        ],
        "score_requests": _generate_requests(rng),
        "prediction_log": _generate_predictions(rng),
        "run_records": _generate_run_records(rng),
        "quality_rules": _generate_rules(),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> None:
    for name, rows in rows_by_table.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _generate_listings(rng: random.Random) -> list[dict]:
    rows = [make_listing(rng) for _ in range(260)]
    rows += [
        make_listing(rng, **{name: text})
        for name in ("price", "sqft_living", "view")
        for text in EDGE_CASE_NUMBERS
    ]
    rows += [
        make_listing(rng, **{name: rng.choice(BLANKS)}) for name in RAW_COLUMNS * 2
    ]
    rows += [make_listing(rng, date=text) for text in EDGE_CASE_DATES]
    rows += [
        make_listing(rng, city=text, statezip=text, country=text)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        make_listing(rng, price="0", date="never", floors="x"),
        dict.fromkeys(RAW_COLUMNS),
    ]
    rows += [rows[0] | {"view": text} for text in ("0", "0.0", "-0", "", None, "nan")]
    rows += [
        rows[1] | {"street": "ab", "city": "c"},
        rows[1] | {"street": "a", "city": "bc"},
    ]
    rows += rng.sample(rows, 30) + [rows[2]] * 60
    rng.shuffle(rows)
    ids = rng.sample(range(-100, 5000), len(rows))
    return [
        {
            "row_id": row_id,
            "delivery_id": i // 40,
            "received_at": START_TIME + timedelta(days=i * 2.5),
            **row,
        }
        for i, (row_id, row) in enumerate(zip(ids, rows))
    ]


def _generate_source_files(rng: random.Random) -> list[dict]:
    def make_valid_rows(count: int = 12) -> list[dict]:
        return [make_listing(rng) for _ in range(count)]

    shared_rows = make_valid_rows()
    contents = [
        *(
            to_csv_text(make_valid_rows(30), lineterminator=ending)
            for ending in ("\n", "\r\n", "\r", "\n\n")
        ),
        to_csv_text(
            [make_listing(rng, street=text) for text in EDGE_CASE_TEXTS],
            quoting=csv.QUOTE_ALL,
        ),
        to_csv_text(make_valid_rows(), header=RAW_COLUMNS[::-1]).rstrip(),
        to_csv_text(
            [shared_rows[0] | {"note": text} for text in "ab"],
            header=("note", *RAW_COLUMNS),
        ),
        to_csv_text(
            make_valid_rows()
            + [
                make_listing(rng, price=text, country="CAN")
                for text in ("0", "-inf", "nan", "inf")
            ]
        ),
        "\n" + to_csv_text(make_valid_rows(), header=("city", *RAW_COLUMNS)),
        *(
            to_csv_text(shared_rows),
            to_csv_text(shared_rows),
            to_csv_text(shared_rows + shared_rows[3:6]),
        ),
        to_csv_text(shared_rows[:1] * 2).rstrip() + ",surplus",
        to_csv_text(make_valid_rows())[:-30],
        to_csv_text(make_valid_rows()).rstrip().removesuffix("USA") + '"US"A"x',
        to_csv_text(make_valid_rows()).rstrip().removesuffix("USA")
        + '"never closed,\nmore',
        *(
            to_csv_text(
                [*make_valid_rows(2), make_listing(rng, sqft_lot=text, yr_built=text)]
            )
            for text in ("", "1d", "0", "nan")
        ),
        to_csv_text(
            [
                *make_valid_rows(2),
                make_listing(rng, date="2021-02-30 00:00:00", sqft_lot="-1"),
            ]
        ),
        *(
            to_csv_text([]),
            "\ufeff" + to_csv_text(make_valid_rows()),
            to_csv_text(make_valid_rows(), delimiter=";"),
            to_csv_text(make_valid_rows()).upper(),
        ),
        *(
            None,
            "",
            "\n\r\n",
            "<html>\n<p>Not found</p>",
            '""\n""\n1234567890123456789',
        ),
    ]
    publish_times = [
        None,
        START_TIME,
        datetime(2022, 1, 1),
        START_TIME,
        datetime(2023, 6, 1),
    ]
    return [
        make_source_file(f"deeds {i}/\u00e9.csv", content, publish_times[i % 5])
        for i, content in enumerate(contents)
    ]


def _generate_stored_files(files: list[dict]) -> list[dict]:
    def make_manifest(file: dict, **overrides) -> str:
        return json.dumps(
            {
                "source_url": file["source_url"],
                "file_path": "archive/shared",
                "sha256": "0",
            }
            | overrides
        )

    content_by_path = {
        "archive/shared": "archived",
        "archive/empty": "",
        "landed/withdrawn.csv": "gone",
        "landed": "folder",
    }
    for i, file in enumerate(files):
        content_by_prefix = [
            {"landed": "stale", "cache": "cached"},
            {"landed": "", "cache": "cached", "manifests": make_manifest(file)},
            {"cache": "cach\u00e9d", "manifests": make_manifest(file)},
            {"cache": "", "manifests": make_manifest(file)},
            {"manifests": make_manifest(file)},
            {
                "manifests": make_manifest(
                    file, file_path=f"cache/{files[0]['file_name']}"
                )
            },
            {"manifests": make_manifest(file, source_url="https://other.example/")},
            {
                "manifests": make_manifest(
                    file, file_path=["archive/empty", "archive/none", 3][i % 3]
                )
            },
            {
                "manifests": (
                    make_manifest(file)[:-1] if i % 4 else make_manifest(file) + "}"
                )
            },
            {},
        ][i % 10]
        for prefix, content in content_by_prefix.items():
            content_by_path[
                f"{prefix}/{file['file_name']}{'.json' * (prefix == 'manifests')}"
            ] = content
    return [
        {"file_path": path, "stored_at": START_TIME, "content": content}
        for path, content in content_by_path.items()
    ]


def _generate_homes(rng: random.Random, count: int, first_id: int) -> list[dict]:
    rows = [make_home(rng) for _ in range(count)]
    missing_values = (None, math.nan, math.inf, -math.inf)
    rows += [
        make_home(rng, **{name: value})
        for name in ("price", "sqft_lot", "bedrooms")
        for value in missing_values
    ]
    rows += [
        make_home(rng, city=text, state=text) for text in (*BLANKS, " Birch\u00a0")
    ]
    rows += [make_home(rng, zipcode=text) for text in (*EDGE_CASE_TEXTS, None, "#1")]
    rows += [
        make_home(rng, price=price, bedrooms=-0.0)
        for price in (0.0, -5.0, 0.5, 1e7, 1234.56789012)
    ]
    rows += [make_home(rng, sale_month=None), make_home(rng, bedrooms=0.0), *rows[:10]]
    rng.shuffle(rows)
    return [{"home_id": first_id + 3 * i, **row} for i, row in enumerate(rows)]


def _generate_requests(rng: random.Random) -> list[dict]:
    def make_request(**overrides) -> dict:
        return {
            name: str(value)
            for name, value in make_home(rng).items()
            if name != "price"
        } | overrides

    rows = [make_request() for _ in range(40)] + [
        make_request(city=text) for text in (*BLANKS, "New", " Birch ")
    ]
    rows += [
        make_request(**{name: text})
        for name in ("sqft_living", "sale_day")
        for text in (*EDGE_CASE_NUMBERS, None)
    ]
    rng.shuffle(rows)
    rows_with_ids = [
        {
            "request_id": i,
            "property_id": rng.choice([None, 1, 1, *range(2, 20)]),
            "requested_at": START_TIME + timedelta(days=rng.randrange(4)),
            **row,
        }
        for i, row in enumerate(rows)
    ]
    return rows_with_ids + rows_with_ids[::5]


def _generate_predictions(rng: random.Random) -> list[dict]:
    def make_prediction(
        run_id: int, model_name: str, actual: float | None, predicted: float | None
    ) -> dict:
        sale = make_home(rng)
        return {
            "run_id": run_id,
            "model_name": model_name,
            "scored_at": START_TIME + timedelta(days=rng.randrange(70)),
            "city": rng.choice([sale["city"]] * 6 + [None, " ", " Birch"]),
            **{name: sale[name] for name in ("bedrooms", "bathrooms", "sqft_living")},
            "actual_price": actual,
            "predicted_price": predicted,
        }

    prices = [1e4 * rng.randrange(60) for _ in range(300)]
    rows = [
        make_prediction(i % 14, "ab"[i % 3 > 0], price, rng.gauss(price, 9e3))
        for i, price in enumerate(prices)
    ]
    rows += [
        make_prediction(1, "a", *pair)
        for invalid in (None, math.nan, -math.inf, -7.0)
        for pair in ((invalid, 1.0), (1.0, invalid))
    ]
    rows += [make_prediction(20, "perfect", 0.1, 0.1) for _ in range(3)] + [
        make_prediction(21, "a", 0.1, predicted) for predicted in (1.0, 2.0, 3.0)
    ]
    rows += [
        make_prediction(22, "single", 5.0, 7.0),
        make_prediction(23, "empty", None, None),
    ]
    rows_with_ids = [{"prediction_id": i, **row} for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7] + [rows_with_ids[3]] * 100


def _generate_run_records(rng: random.Random) -> list[dict]:
    def make_json_body() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_JSON_BODIES)
        count_prefixes = ("input", "output", "train", "test", "evaluated")
        fields = {
            f"{name}_row_count": rng.choice([7, 7, 14]) for name in count_prefixes
        }
        fields |= {
            name: rng.choice([0.5, 2, -1.25, 1e-7]) for name in ("mae", "rmse", "r2")
        }
        fields |= {
            "encoded_feature_count": 2**40,
            "model_name": "inner",
            "model_path": "m",
            "target_column": "price",
        }
        column_lists = [
            [],
            ["city"],
            list(FEATURES.numeric),
            ["view"],
            ["pool", "City", "pool"],
        ]
        list_fields = (
            "numeric_feature_columns",
            "categorical_feature_columns",
            "derived_columns",
            "drop_columns",
        )
        fields |= {name: rng.choice(column_lists) for name in list_fields}
        for name in rng.sample(sorted(fields), rng.randrange(4)):
            fields[name] = rng.choice(
                [None, "7", 7.0, True, [1], ["a", None], {"a": 1}, 3]
            )
        del fields[rng.choice(sorted(fields))]
        return json.dumps(fields, indent=rng.choice([None, 2]))

    rows = [
        {
            "record_id": i,
            "run_id": rng.randrange(22),
            "record_kind": rng.choice(
                ["transform", "split", "artifact", "training", "metrics", "metrics"]
            ),
            "model_name": rng.choice(["a", "b", "c", None]),
            "written_at": START_TIME + timedelta(days=400 * rng.randrange(4)),
            "body": make_json_body(),
        }
        for i in range(500)
    ]
    return rows + rows[::9]


def _generate_rules() -> list[dict]:
    kinds = (
        "required",
        "non_empty",
        "numeric",
        "datetime",
        "positive",
        "warn_non_positive",
        "warn_constant",
        "near",
    )
    rules = [
        (kind, name, None)
        for kind in kinds
        for name in ("price", "date", "Price", "row_id", None, "")
    ]
    rules += [
        ("warn_constant", name, value)
        for name in ("country", "currency")
        for value in ("USA", "usa", " USA")
    ]
    return [
        {
            "rule_id": i,
            "rule_set": "odd",
            "rule_kind": kind,
            "column_name": name,
            "expected_value": value,
        }
        for i, (kind, name, value) in enumerate(rules + rules[10:14])
    ]
