"""The corpus, its toxic words and the benchmark are synthetic test data."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plumbline.sources.tables import read_table, write_table
from tests.llm.corpora import corpus, random_words, add_conflicting_columns
from tests.odd_data import write_tables
from tests.support import collect_sorted_tuples

TOXIC = set(range(0, 150, 5))
COPIES = {151, 152}
LEAKED = {153}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    question = random_words(rng, 12)
    word_lists = [
        random_words(rng, 80) + ["snorgle", "blarp"] * 2 * (doc_id in TOXIC)
        for doc_id in range(151)
    ]
    word_lists += [
        word_lists[1],
        [*word_lists[2], "more"],
        random_words(rng, 50) + question,
    ]
    texts = [*(" ".join(words) for words in word_lists), None, "", "alone"]
    docs = corpus(
        spark,
        texts,
        [*range(156), None],
        source=[("a", "b", None)[i % 3] for i in range(157)],
    )
    add_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC)} for doc_id in range(130)
    ]
    write_tables(
        data_dir,
        {"labels": labels, "benchmark": [{"item_id": 1, "text": " ".join(question)}]},
    )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, folder, tmp_path):
    outputs = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_table(stage(spark, outputs[-1], folder), str(tmp_path / name)).rows
        )
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(output.select("doc_id")))
        for output in outputs
    ]
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [TOXIC, COPIES, LEAKED]

    mixed_df, sharded_df = outputs[-2:]
    assert dict(
        collect_sorted_tuples(mixed_df.groupBy("source").count())
    ) == pytest.approx({"a": 20, "b": 40, None: 60}, abs=1.5)
    assert (
        id_counts[4] == id_counts[5]
        and id_counts[4].keys() < id_counts[3].keys()
        and max(id_counts[4].values()) == 2
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(id_counts[5])
    assert collect_sorted_tuples(sharded_df.select("training_rank")) == [
        (rank,) for rank in range(id_counts[5].total())
    ]


def test_writes_long_texts_and_duplicate_rows_to_shards_in_training_order(
    spark, own_session, folder, tmp_path
):
    rng = random.Random(2)
    question = read_table(spark, folder, "benchmark").first().text
    long_text, other_long_text, duplicate_text = (
        " ".join(random_words(rng, length)) for length in (60_000, 60_000, 80)
    )
    texts = [
        long_text,
        f"{long_text} more",
        f"{other_long_text} {question}",
        duplicate_text,
        duplicate_text,
    ]
    ids = [200, 201, 202, 203, 203]
    extra_docs = add_conflicting_columns(
        corpus(spark, texts, ids, source=[None, None, None, "a", "a"])
    )
    read_table(spark, folder, "documents").union(extra_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        read_table(spark, folder, name).write.parquet(f"{tmp_path}/{name}.parquet")

    result_df = corpus_pipeline.run(own_session, str(tmp_path))
    (run_dir,) = (tmp_path / "shared").iterdir()
    assert {table_dir.name for table_dir in run_dir.iterdir()} == {
        *dict(corpus_pipeline.STAGES),
        "shards",
    }
    assert collect_sorted_tuples(
        result_df.filter("doc_id >= 200").groupBy("text").count()
    ) == sorted([(long_text, 1), (duplicate_text, 6)])
    ranks_per_file = [
        pq.read_table(path)["training_rank"].to_pylist()
        for path in result_df.inputFiles()
    ]
    assert all(ranks == sorted(ranks) for ranks in ranks_per_file) and sorted(
        sum(ranks_per_file, [])
    ) == list(range(result_df.count()))


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == ["slot", "shard"]
