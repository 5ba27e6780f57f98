from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest

from plumbline.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_alphanumeric, runs
from tests.odd_data import write_tables
from tests.support import assert_tables_equal, collect_by_key, read_rows, run_sql

pytestmark = pytest.mark.usefixtures("bare_workers")

REFERENCE_SQL_BY_JOB = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.near_duplicate_groups: queries_sql.SHINGLE_COMPONENTS,
    queries.identical_documents: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.common_line_removal: queries_sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.benchmark_like_sample: queries_sql.IMPORTANCE_RANKS,
}


@pytest.fixture(scope="module")
def with_odd_texts(medium_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs, benchmark_items = (
        read_rows(medium_tables, name) for name in ("documents", "benchmark")
    )
    docs += [
        docs[0] | {"doc_id": -i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    benchmark_items += [
        {"item_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_tables(data_dir, {"documents": docs, "benchmark": benchmark_items})
    return str(data_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, with_odd_texts, job):
    assert_tables_equal(
        job(spark, with_odd_texts), run_sql(with_odd_texts, REFERENCE_SQL_BY_JOB[job])
    )


def test_passage_removal_drops_all_exact_repeats_and_otherwise_only_near_duplicates(
    spark, with_odd_texts
):
    rows_by_id = collect_by_key(
        queries.repeated_passage_removal(spark, with_odd_texts), "doc_id"
    )
    seen_hashes = set()
    words_by_id = {
        row["doc_id"]: tokenize_alphanumeric(row["text"])
        for row in read_rows(with_odd_texts, "documents")
    }
    assert rows_by_id.keys() == words_by_id.keys()
    for doc_id, words in sorted(words_by_id.items()):
        ngram_hashes, row = [
            hash(ngram) for ngram in runs(words, 50) if len(ngram) == 50
        ], rows_by_id[doc_id]
        repeated_positions = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
            for offset in range(50)
        }
        seen_hashes.update(ngram_hashes)
        assert row["n_removed"] >= len(repeated_positions)
        if row["has_repeat"] and not repeated_positions:
            matchers = (
                SequenceMatcher(None, words, words_by_id[source_id], autojunk=False)
                for source_id in row["source_ids"]
            )
            assert (
                sum(
                    size
                    for matcher in matchers
                    for *_, size in matcher.get_matching_blocks()
                )
                >= 0.8 * row["n_removed"]
            )


def test_sharding_assigns_each_document_exactly_once(spark, with_odd_texts):
    ids = pq.read_table(f"{with_odd_texts}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(
        queries.document_shards(spark, with_odd_texts).toArrow()["doc_id"].to_pylist()
    ) == sorted(ids)


def test_language_model_beats_sql_unigram_baseline_on_held_out_documents(
    spark, with_odd_texts
):
    scores_df = queries.language_model_scores(spark, with_odd_texts)
    assert_tables_equal(
        scores_df.drop("score", "perplexity"),
        run_sql(with_odd_texts, queries_sql.UNIGRAM_SCORES),
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.3
    )
