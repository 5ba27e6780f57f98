"""Build a sharded training mix from raw documents in five stages, writing each stage's output to Parquet.

Each stage takes the session, the current documents and the directory containing the `labels` and `benchmark` tables.
All but the last preserve the input columns, regardless of their names. Empty input produces empty output, and no
stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.llm.curriculum import (
    plan_curriculum,
    build_ramp_schedule,
    build_training_order,
    with_training_rank,
    word_count,
)
from plumbline.llm.decontamination import decontaminate
from plumbline.llm.frames import packed
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.queries import SHARDS, held_out
from plumbline.llm.sharding import assign_shards, write_shards
from plumbline.llm.toxicity import ToxicityModel
from plumbline.operators.lookup import join_lookup
from plumbline.runtime import new_work_dir, scratch_space
from plumbline.sources.tables import read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.7. Null text is scored as an empty string."""
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        model.score(_pack_row_with_columns(docs, "text"))
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (5-word shingles, Jaccard >= 0.8).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    components = JaccardJoin(docs, n=5, percent=80).components()
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return join_lookup(
        _pack_row_with_columns(docs, "doc_id"),
        duplicate_ids,
        ["doc_id"],
        how="left_anti",
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since the text around a question may leak its answer.

    Each row is checked independently of its id. Rows with null or empty text are kept.
    """
    checked_docs = decontaminate(
        _pack_row_with_columns(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return checked_docs.filter(col("n_hit") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document zero to three times according to the curriculum, in training order.

    Null or empty texts are never sampled. A null source counts as its own source, and duplicate rows count as
    separate documents.
    """
    sized_docs = packed(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count()
    )
    return build_training_order(
        plan_curriculum(sized_docs, build_ramp_schedule(docs), size=col("size"))
    ).select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `training_rank`, `slot` and `shard` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(with_training_rank(docs), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the rows of the shard files, each sorted in training order.

    Shards and stage outputs are written to the shared directory; use `inputFiles()` to locate them. Any other
    intermediate data is released before the next stage starts.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark)
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}").rows
    write_shards(docs, f"{work_dir}/shards", order=["training_rank"])
    return spark.read.schema(docs.schema).parquet(f"{work_dir}/shards")


def _pack_row_with_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns plus a `row` struct, so operator output cannot overwrite the original columns."""
    return packed(docs, **{name: col(name) for name in required_columns})
