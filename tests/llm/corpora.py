"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plumbline.runtime import create_small_dataframe

# Names that collide with the operators' internal columns, using different types and casing.
CONFLICTING_COLUMNS = (
    "row",
    "Score",
    "size",
    "hash",
    "salt",
    "count",
    "found",
    "position",
    "spans",
    "shard",
    "a.b `c`",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!?",
    "\x00",
    "one",
    "ONE two",
    "É é \U0001f3e0 İ x",
    "x" * 70_000,
]


def corpus(spark, texts, ids=None, **columns) -> DataFrame:
    """Create a multi-partition DataFrame of documents from `texts`, numbered from 0 unless `ids` is given."""
    rows = list(
        zip(range(len(texts)) if ids is None else ids, texts, *columns.values())
    )
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in columns)]
    )
    return create_small_dataframe(spark, rows, schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(["own"]).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and the conflicting columns are unchanged, except for `replaced_columns`."""
    row = result_df.first()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(
        row[name] == ["own"]
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_columns
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `num_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input with fewer than `n` words yields a single, shorter n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
