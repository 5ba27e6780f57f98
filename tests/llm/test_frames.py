import random

from pyspark.sql.functions import spark_partition_id

from plumbline.llm import frames
from plumbline.llm.components import connected_components
from plumbline.runtime import create_small_dataframe
from tests.support import collect_sorted_tuples


def test_salted_join_spreads_hot_key_across_tasks_without_losing_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_KEYS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
    )
    lookup_df = session.range(-1, 500).selectExpr("id AS key", "2 * id AS value")
    joined_df = frames.salted_join(
        skewed_df, lookup_df, "key", "id", "left"
    ).withColumn("task", spark_partition_id())
    assert collect_sorted_tuples(
        joined_df.select("id", "value")
    ) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left").select("id", "value")
    )
    assert (
        max(count for _, count in joined_df.groupBy("task").count().collect())
        < 60_000 / 8
    )


def test_connected_components_handles_long_path_hub_and_duplicate_edges(
    spark, hot_keys_everywhere
):
    path = random.Random(1).sample(range(-5, 35), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (None, 1),
        (100, 200),
    ]
    expected = {node: -5 for node in path if node != -5} | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert collect_sorted_tuples(
        connected_components(create_small_dataframe(spark, edges, "a long, b long"))
    ) == sorted(expected.items())


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 256)
    df = spark.range(-10_000, 10_000).toDF("doc_id")
    ids_df = df.filter("doc_id % 20 = 0").selectExpr("int(doc_id) AS doc_id")
    passed_counts = dict(
        collect_sorted_tuples(
            frames.prefilter_by_ids(df, ids_df)
            .selectExpr("doc_id % 20 = 0 AS own")
            .groupBy("own")
            .count()
        )
    )
    assert passed_counts[True] == 1_000 and passed_counts[False] < 600


def test_lookup_texts_returns_only_requested_ids_when_filter_is_saturated(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    docs = spark.range(600).selectExpr("nullif(id, 0) AS doc_id", "string(id) AS text")
    texts_df = frames.lookup_texts(docs, docs.selectExpr("2 * doc_id"))
    assert collect_sorted_tuples(texts_df) == [
        (doc_id, str(doc_id)) for doc_id in range(2, 600, 2)
    ]
