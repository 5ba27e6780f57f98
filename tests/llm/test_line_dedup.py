import random
import string

import pytest

from plumbline.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    corpus,
    lowercase_ascii,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    ("keep", "first", "last"),
    [
        ("smallest", "own\nMenü x\nmenü X", ""),
        ("largest", "own", "MENü x"),
        ("none", "own", ""),
    ],
)
def test_drops_common_lines_and_preserves_line_order(
    spark, hot_keys_everywhere, keep, first, last
):
    unchanged_text = "MENÜ x\nrare\nrare\nrare\nok\n\nmenü x"
    texts = [
        "own\nMenü x\nmenü X",
        "ok\n \tmenü x\r\nrare\n",
        unchanged_text,
        "ok",
        "MENü x",
    ]
    cleaned_df = drop_common_lines(
        corpus(spark, texts), min_documents=3, min_length=3, keep=keep
    )
    assert collect_sorted_tuples(cleaned_df.select("doc_id", "kept_text")) == [
        *enumerate([first, "ok\nrare\n", unchanged_text, "ok", last])
    ]
    assert collect_sorted_tuples(
        cleaned_df.filter("doc_id = 1").select("n_lines", "n_dropped")
    ) == [(4, 1)]


def test_matches_python_reference_on_random_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAbÉé \t\r\n\n", k=80)) for _ in range(120)]
    line_keys = [
        [lowercase_ascii(line.strip(string.whitespace)) for line in text.split("\n")]
        for text in texts
    ]

    def should_keep(doc_id: int, key: str) -> bool:
        matching_ids = [
            other_id for other_id, doc_keys in enumerate(line_keys) if key in doc_keys
        ]
        return len(key) < 2 or len(matching_ids) < 4 or doc_id == matching_ids[-1]

    expected_lines = [
        [
            line
            for line, key in zip(text.split("\n"), line_keys[doc_id])
            if should_keep(doc_id, key)
        ]
        for doc_id, text in enumerate(texts)
    ]
    cleaned_df = drop_common_lines(
        corpus(spark, texts), min_documents=4, min_length=2, keep="largest"
    )
    assert (
        [
            text
            for _, text in collect_sorted_tuples(
                cleaned_df.select("doc_id", "kept_text")
            )
        ]
        == list(map("\n".join, expected_lines))
        != texts
    )


def test_document_frequency_counts_distinct_ids(spark):
    docs = corpus(
        spark,
        ["twice", "twice", "a\nshared", "shared\nb", "shared", "shared"],
        ids=[1, 1, 5, 5, 2, None],
    )
    cleaned_df = drop_common_lines(docs, min_documents=2, min_length=2).select(
        "doc_id", "kept_text"
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (None, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "shared"),
        (5, "a"),
        (5, "b"),
    ]


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark):
    long_text = "\n".join(f"line {i:040}" for i in range(30_000))
    cleaned_df = drop_common_lines(
        add_conflicting_columns(
            corpus(spark, [*EDGE_CASE_TEXTS, long_text, long_text])
        ),
        min_documents=2,
    )
    assert_columns_preserved(cleaned_df)
    expected = [
        ((text or "").count("\n") + 1, 0, text or "")
        for text in [*EDGE_CASE_TEXTS, long_text]
    ]
    actual = collect_sorted_tuples(
        cleaned_df.select("doc_id", "n_lines", "n_dropped", "kept_text")
    )
    assert [row[1:] for row in actual] == [*expected, (30_000, 30_000, "")]
    assert drop_common_lines(corpus(spark, [])).count() == 0
