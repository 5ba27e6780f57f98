"""Predefined jobs on the `documents`, `labels`, `benchmark` and `embeddings` tables. Long output values are hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from plumbline.llm import curriculum, sharding
from plumbline.llm.decontamination import decontaminate
from plumbline.llm.exact_dedup import find_exact_duplicates
from plumbline.llm.frames import stored
from plumbline.llm.importance_resampling import HashedNgrams, ImportanceWeights, draw
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.language_id import LanguageModel
from plumbline.llm.line_dedup import drop_common_lines
from plumbline.llm.lm_scoring import TextScorer
from plumbline.llm.substring_dedup import PassageSearch, remove_passages
from plumbline.llm.toxicity import ToxicityModel
from plumbline.llm.whitening import Whitening, is_finite_vector
from plumbline.sources.tables import read_table

SHARDS = sharding.shard_names(64)


def held_out(num_folds: int = 3) -> Column:
    """Return a boolean column marking the holdout set, about one in `num_folds` documents."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    contamination_df = decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels of two thirds of the documents, then score all documents."""
    docs = _read_texts(spark, folder)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    return model.score(docs, threshold=0.7).select(
        "doc_id", held_out(), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources with average weights of 1, 2, 3, 1, ..., and order the documents by their first position."""
    docs = read_table(spark, folder, "documents")
    sizes_df = docs.select("doc_id", "source", curriculum.word_count().alias("size"))
    plan_df = curriculum.plan_curriculum(
        sizes_df, curriculum.build_ramp_schedule(docs), size=col("size")
    )
    first = array_min("positions").alias("first_position")
    last = array_max("positions").alias("last_position")
    result_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", first, last
    )
    return result_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(_read_texts(spark, folder), n=3, percent=90).components()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, then predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.fit(docs.filter(~held_out()))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur, exactly or nearly, in a document with a smaller id."""
    docs = _read_texts(spark, folder)
    cleaned_df = remove_passages(docs, PassageSearch().find(docs))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        (col("n_removed") > 0).alias("has_repeat"),
        "source_ids",
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates by text and mark the document with the largest id as the one to keep."""
    return find_exact_duplicates(_read_texts(spark, folder), keep="largest")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 64 shards and report its text size in bytes."""
    assigned_df = sharding.assign_shards(_read_texts(spark, folder), SHARDS)
    return assigned_df.select(
        "doc_id", "slot", "shard", octet_length("text").cast("long").alias("n_bytes")
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 40 or more characters found in at least five documents, except from the one with the largest id."""
    cleaned_df = drop_common_lines(
        _read_texts(spark, folder), min_documents=5, min_length=40, keep="largest"
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on four fifths of the documents, then compute every document's log10 probability."""
    docs = _read_texts(spark, folder)
    scorer = TextScorer.fit(docs.filter(~held_out(5)))
    train_tokens = lit(scorer.vocabulary.total).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scorer.score(docs).select(
        "doc_id", held_out(5), *count_cols, "base_score", "score", "perplexity"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector and component.

    Values are quantized to integers with a step size of 1/64 and an offset of one million. `deviation` is the exact
    squared distance from the mean, multiplied by the square of the vector count `n`; it is null on 64-bit overflow.
    `identity_error` is measured on the whitened vectors.
    """
    vector = col("embedding").cast("array<double>")
    quantized = transform(vector, lambda x: try_add(floor(64 * x), lit(1_000_000)))
    finite_df = read_table(spark, folder, "embeddings").filter(is_finite_vector(vector))
    df = stored(finite_df.select("vec_id", quantized.alias("steps")))
    whitening = Whitening.fit(df, "steps", components=32)

    valid_df = df.filter(
        (size("steps") == len(whitening.mean))
        & is_finite_vector(col("steps").cast("array<double>"))
    )
    dimension_sums = sorted(
        valid_df.select(posexplode("steps")).groupBy("pos").sum("col").collect()
    )
    n = lit(whitening.rows).cast("long")
    totals = lit([total for _, total in dimension_sums]).cast("array<long>")
    scaled_diffs = zip_with(
        "steps", totals, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = whitening.apply(valid_df.withColumn("deviation", deviation), "steps")
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error(valid_df, "steps")).alias("identity_error"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark, then sample 10% of those with at least 20 words."""
    docs = _read_texts(spark, folder)
    weights = ImportanceWeights.fit(
        docs, read_table(spark, folder, "benchmark"), HashedNgrams(1, 1, buckets=10_000)
    )
    ranked_df = draw(
        weights.score(docs, seed=2024).drop("text"), percent=10, min_words=20
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
