import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from plumbline.llm.importance_resampling import HashedNgrams, ImportanceWeights, draw
from plumbline.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    assert_columns_preserved,
    corpus,
    random_words,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_tuples

NUM_BUCKETS = 97


def hash_feature_buckets(text: str | None) -> list[int]:
    words = tokenize_alphanumeric(text)
    features = [
        " ".join(words[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(feature.encode()) % NUM_BUCKETS for feature in features]


def test_scores_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(random_words(rng, length, 40)) for length in (2, 3, 30, 250_000)],
        "a b",
        "a b",
        "c",
    ]
    ids = [*range(len(texts) - 3), -7, -7, None]
    target_texts = [None, "W1 w2, w3", "É w4"]
    docs = add_conflicting_columns(corpus(spark, texts, ids))
    scored_df = ImportanceWeights.fit(
        docs, corpus(spark, target_texts), HashedNgrams(1, 3, NUM_BUCKETS)
    ).score(docs, seed=5)
    assert_columns_preserved(scored_df, "score")
    assert "Exchange" not in physical_plan(scored_df)

    source_counts, target_counts = (
        Counter(bucket for text in dataset for bucket in hash_feature_buckets(text))
        for dataset in (texts, target_texts)
    )
    ratios = [
        (target_counts[b] + 1)
        * (source_counts.total() + NUM_BUCKETS)
        / ((source_counts[b] + 1) * (target_counts.total() + NUM_BUCKETS))
        for b in range(NUM_BUCKETS)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        id_hash = int(
            hashlib.sha256(
                f"5:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise, doc_buckets = math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        ), hash_feature_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        expected[
            doc_id,
            len(tokenize_alphanumeric(text)),
            len(doc_buckets),
            weight,
            weight + gumbel_noise,
        ] += 1
    assert (
        Counter(
            collect_sorted_tuples(
                scored_df.select("doc_id", "n_words", "n_features", "weight", "score")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "percent, scores", [(30, 10**6), (30, 3), (50, 1), (100, 3), (0, 3)]
)
def test_draw_matches_top_k_of_full_sort_with_ties_and_duplicate_rows(
    spark, percent, scores
):
    rng = random.Random(scores)
    rows = [
        (doc_id, rng.randrange(scores), rng.randrange(9)) for doc_id in range(-100, 100)
    ]
    rows += [(3, 0, 8)] * 100 + [
        (None, 0, 8),
        (500, None, 8),
        (501, 1, None),
        (502, -(2**63), 8),
        (503, 2**63 - 1, 8),
    ]
    scored_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, given long, n_words long")
    ).drop("Score")
    ranked_df = draw(
        scored_df.withColumnRenamed("given", "score"), percent, min_words=2
    )

    eligible_rows = [row for row in rows if row[1] is not None and (row[2] or 0) >= 2]
    sorted_rows = sorted(
        eligible_rows, key=lambda row: (-row[1], row[0] is None, row[0])
    )
    top_rows = sorted_rows[: len(sorted_rows) * percent // 100]
    expected = Counter((*row, rank) for rank, row in enumerate(top_rows, 1))
    expected += Counter(
        (*row, None) for row in (Counter(rows) - Counter(top_rows)).elements()
    )
    assert (
        Counter(
            collect_sorted_tuples(
                ranked_df.select("doc_id", "score", "n_words", "rank")
            )
        )
        == expected
    )
    assert_columns_preserved(ranked_df, "score")


def test_sampled_documents_resemble_target(spark):
    rng = random.Random(2)
    texts = [
        " ".join(random_words(rng, 40, 30 if doc_id % 10 == 0 else 3_000))
        for doc_id in range(200)
    ]
    docs = corpus(spark, texts)
    target_df = corpus(spark, [" ".join(random_words(rng, 50_000, 30))])
    sampled_df = draw(
        ImportanceWeights.fit(docs, target_df).score(docs, seed=1), percent=10
    ).filter("rank IS NOT NULL")
    assert (
        collect_sorted_tuples(sampled_df.select("doc_id", "text"))
        == list(enumerate(texts))[::10]
    )


def test_handles_empty_input(spark):
    empty_df = corpus(spark, [])
    weights = ImportanceWeights.fit(empty_df, empty_df)
    assert not weights.gains.any()
    assert draw(weights.score(empty_df, seed=1), percent=10).count() == 0
