import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumbline.llm.exact_dedup import find_exact_duplicates, fold_case_and_space
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, add_conflicting_columns
from tests.support import physical_plan, collect_sorted_tuples


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "colliding", [False, True], ids=["sound hashes", "colliding hashes"]
)
def test_groups_only_byte_identical_texts(
    spark, hot_keys_everywhere, monkeypatch, keep, pick, colliding
):
    if colliding:
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda col_name: F.hash(col_name) % (2 if col_name == "content" else 99),
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *["many"] * 40,
        *("x" * 70_000 + suffix for suffix in "aabbb"),
        "one ",
        "One",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        group_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, pick(group_ids), len(group_ids), doc_id == pick(group_ids), digest)
        )
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(
                add_conflicting_columns(corpus(spark, texts)), keep=keep
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(
    spark, hot_keys_everywhere
):
    docs = corpus(
        spark,
        ["A  b", "a b", " a b", " a b", "c", "C"],
        ids=[None, 2, 1, 1, None, None],
    )
    actual = Counter(
        collect_sorted_tuples(
            find_exact_duplicates(docs, fold_case_and_space).drop("text_sha256")
        )
    )
    first_group = [
        (None, 1, 4, False),
        (2, 1, 4, False),
        (1, 1, 4, True),
        (1, 1, 4, False),
    ]
    assert actual == Counter(
        [*first_group, (None, None, 2, True), (None, None, 2, False)]
    )


def test_empty_input_yields_no_groups_and_plan_has_no_python_udfs(spark):
    result_df = find_exact_duplicates(corpus(spark, []))
    assert (
        not re.search("Python|Arrow", physical_plan(result_df))
        and result_df.count() == 0
    )
