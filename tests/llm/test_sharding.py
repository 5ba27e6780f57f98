import hashlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from plumbline.errors import SettingsError
from plumbline.llm.sharding import (
    assign_shards,
    shard_names,
    build_slot_table,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    corpus,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_tuples


def test_slot_table_is_balanced_and_independent_of_shard_order():
    table = build_slot_table(shard_names(64))
    assert sorted(set(Counter(table).values())) == [
        1024,
        1025,
    ] and table == build_slot_table(shard_names(64)[::-1])
    assert sorted(build_slot_table(["a", "b"], slots=2)) == ["a", "b"]


def test_slot_table_matches_round_robin_over_full_preference_lists():
    names, preferences, shard_by_slot = shard_names(7), {}, {}
    for name in names:
        name_hash = int(hashlib.sha256(name.encode()).hexdigest(), 16)
        preferences[name] = [
            (name_hash + i * (name_hash // 101 % 100 + 1)) % 101 for i in range(101)
        ]
        assert sorted(preferences[name]) == list(range(101))
    for i in range(101):
        shard_by_slot[preferences[names[i % 7]][0]] = names[i % 7]
        preferences = {
            name: [slot for slot in slots if slot not in shard_by_slot]
            for name, slots in preferences.items()
        }
    assert build_slot_table(names, 101) == [shard_by_slot[slot] for slot in range(101)]


def test_adding_shard_moves_few_slots_between_existing_shards():
    moved = Counter(
        new
        for old, new in zip(
            build_slot_table(shard_names(20)), build_slot_table(shard_names(21))
        )
        if old != new
    )
    assert moved.pop("shard-00020") == 65_537 // 21 and moved.total() < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abc"), 2)],
)
def test_rejects_invalid_slot_table_settings(shards, slots):
    with pytest.raises(SettingsError):
        build_slot_table(shards, slots)


def test_assigns_shards_without_shuffle_and_partitions_output_by_shard(spark, tmp_path):
    names = shard_names(5)
    assigned_df = assign_shards(spark.range(10_000).toDF("doc_id"), names, slots=503)
    table = build_slot_table(names, 503)
    assert "Exchange hashpartitioning" not in physical_plan(assigned_df)
    assert all(
        shard == table[slot] for _, slot, shard in collect_sorted_tuples(assigned_df)
    )
    assert all(
        1_850 < count < 2_150
        for _, count in collect_sorted_tuples(assigned_df.groupBy("shard").count())
    )
    path = str(tmp_path / "shards")
    write_shards(assigned_df, path, order=["doc_id"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assigned_df.limit(1), path)
    assert collect_sorted_tuples(spark.read.parquet(path)) == collect_sorted_tuples(
        assigned_df
    )
    written_ids = (
        spark.read.parquet(f"{path}/shard={names[0]}").toArrow()["doc_id"].to_pylist()
    )
    assert written_ids == sorted(written_ids)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assigned_df = assign_shards(
        add_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS, ids=[None, 1, -1] * 3)),
        shard_names(9),
    )
    assert_columns_preserved(assigned_df, "shard")
    assert [
        count
        for *_, count in collect_sorted_tuples(
            assigned_df.groupBy("doc_id", "shard").count()
        )
    ] == [3, 3, 3]
    assert assign_shards(corpus(spark, []), ["only"]).count() == 0
