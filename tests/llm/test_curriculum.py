import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from plumbline.llm import queries
from plumbline.llm.curriculum import (
    plan_curriculum,
    build_ramp_schedule,
    build_training_order,
    with_training_rank,
)
from plumbline.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    corpus,
    tokenize_whitespace,
    add_conflicting_columns,
)
from tests.support import (
    collect_dicts,
    collect_by_key,
    physical_plan,
    collect_sorted_tuples,
)


def make_schedule(spark, *knots):
    return create_small_dataframe(
        spark, knots, "source string, progress double, weight double"
    )


def redistribute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, redistributing the excess until no target exceeds three times its source's size."""
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * size_per_weight)
                for source in sizes
            }
        capped |= newly_capped


def test_source_mix_approximates_capped_and_redistributed_targets(
    spark, tmp_path, either_size
):
    rng = random.Random(1)
    sources = [
        *"a" * 300,
        *"B" * 3,
        *"c" * 30,
        *"é" * 45,
        *[None] * 60,
        "wordless",
        *"a" * len(EDGE_CASE_TEXTS),
    ]
    texts = [*("word " * rng.randint(1, 30) for _ in range(438)), "", *EDGE_CASE_TEXTS]
    corpus(spark, texts, source=sources).write.parquet(f"{tmp_path}/documents.parquet")
    mix_df = queries.source_mix(spark, str(tmp_path))
    assert "Python" not in physical_plan(mix_df)
    rows_by_id = collect_by_key(mix_df, "doc_id")
    sizes = defaultdict(int)
    sampled_tokens = defaultdict(int)
    for doc_id, (text, source) in enumerate(zip(texts, sources)):
        sizes[source] += len(tokenize_whitespace(text))
        sampled_tokens[source] += rows_by_id[doc_id]["taken"]
        assert rows_by_id[doc_id]["taken"] in [
            copies * len(tokenize_whitespace(text)) for copies in range(4)
        ]
    targets = redistribute_capped_targets(
        sizes, {"B": 1, "a": 2, "c": 3, "wordless": 1, "é": 2, None: 3}
    )
    assert targets["c"] == sampled_tokens["c"] == 3 * sizes[
        "c"
    ] and sampled_tokens == pytest.approx(targets, abs=15)
    for doc_id, source in enumerate(sources):
        assert (
            rows_by_id[doc_id]["source_size"],
            rows_by_id[doc_id]["target"],
        ) == pytest.approx((sizes[source], targets[source]))


def test_positions_follow_schedule_regardless_of_partitioning(spark):
    docs = corpus(spark, ["token"] * 900, source=["falling", "rising", "late"] * 300)
    knots = [("falling", 0, 2), ("falling", 1, 0), ("rising", 0, 0), ("rising", 1, 2)]
    knots += [("late", 0.5, 0), ("late", 0.5, 2)]
    ordered_rows = collect_dicts(
        build_training_order(plan_curriculum(docs, make_schedule(spark, *knots)))
    )
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    cdf_by_source = {
        "falling": lambda t: 2 * t - t * t,
        "rising": lambda t: t * t,
        "late": lambda t: 2 * t - 1,
    }
    for source, cdf in cdf_by_source.items():
        cumulative_tokens = [
            300 * cdf(row["position"])
            for row in ordered_rows
            if row["source"] == source
        ]
        assert cumulative_tokens == pytest.approx([i + 0.5 for i in range(300)])
    assert (
        collect_dicts(
            build_training_order(
                plan_curriculum(docs.repartition(7), make_schedule(spark, *knots))
            )
        )
        == ordered_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus(
        spark,
        ["3", "3", "3", None, "-1", "9"],
        ids=[1, 1, None, 2, 3, 4],
        source=[*"aaaaa", "unplanned"],
    )
    plan_df = plan_curriculum(
        add_conflicting_columns(docs),
        make_schedule(spark, ("a", 0.3, 1), ("absent", 0, 9)),
        size=col("text"),
    )
    assert collect_sorted_tuples(plan_df.select("doc_id", "taken")) == [
        (None, 6),
        (1, 6),
        (1, 6),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert_columns_preserved(build_training_order(plan_df), "size", "position")
    assert [row["epoch"] for row in collect_dicts(build_training_order(plan_df))] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_empty_corpus_yields_empty_mix(spark):
    docs = corpus(spark, [], source=[])
    assert (
        build_training_order(plan_curriculum(docs, build_ramp_schedule(docs))).count()
        == 0
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="finite weight of zero or more"):
        plan_curriculum(
            corpus(spark, ["a"], source=["a"]), make_schedule(spark, ("a", 0, -1))
        )


def test_training_rank_follows_write_order_regardless_of_file_read_order(
    spark, tmp_path, either_size
):
    path = str(tmp_path / "ordered")
    # Later files are larger, and Spark reads the largest first.
    ordered_df = spark.range(0, 120, numPartitions=12).selectExpr(
        "id AS doc_id", "repeat(uuid(), id * id) AS text"
    )
    ordered_df.withColumns(
        {"_metadata": lit("own"), "training_rank": lit(-1)}
    ).write.parquet(path)
    reloaded_df = spark.read.parquet(path)
    assert reloaded_df.first().doc_id > 0
    ranked_df = with_training_rank(reloaded_df).select(
        "doc_id", "_metadata", "training_rank"
    )
    assert collect_sorted_tuples(ranked_df) == [
        (rank, "own", rank) for rank in range(120)
    ]


def test_training_rank_follows_row_order_for_in_memory_dataframe(spark):
    reversed_df = corpus(spark, ["word", None, ""]).orderBy("doc_id", ascending=False)
    assert collect_sorted_tuples(with_training_rank(reversed_df)) == [
        (0, "word", 2),
        (1, None, 1),
        (2, "", 0),
    ]
