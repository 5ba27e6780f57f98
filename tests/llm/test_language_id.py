import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from plumbline.llm import queries
from plumbline.llm.language_id import LanguageModel
from plumbline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    corpus,
    add_conflicting_columns,
)
from tests.support import collect_by_key, physical_plan, collect_sorted_tuples


def ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def test_posteriors_match_naive_bayes_on_unhashed_counts(spark):
    examples = [
        ("abba baa", "x"),
        *[("Abc", "x")] * 2,
        ("çab cc", "y"),
        ("zzz", None),
        ("123", "z"),
        (None, "z"),
    ]
    texts, languages = zip(*examples)
    model = LanguageModel.fit(
        corpus(spark, texts, lang=languages), bucket_bits=20, smoothing=0.5
    )
    counts = {
        lang: Counter(
            ngram for text, label in examples if label == lang for ngram in ngrams(text)
        )
        for lang in "xy"
    }
    for row in collect_by_key(
        model.predict(corpus(spark, ["ab", "Ç", "cc q", "b"])), "doc_id"
    ).values():
        known_ngrams = [
            ngram for ngram in ngrams(row["text"]) if ngram in counts["x"] + counts["y"]
        ]
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.5) / (counts[lang].total() + 2**19)
                for ngram in known_ngrams
            )
            for lang, prior in (("x", 3), ("y", 1))
        }
        best_lang = max(joint_probs, key=joint_probs.get)
        assert (row["lang_pred"], row["score"]) == (
            best_lang,
            pytest.approx(joint_probs[best_lang] / sum(joint_probs.values()), rel=1e-4),
        )


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    model = LanguageModel.fit(
        add_conflicting_columns(corpus(spark, ["one", "one"], lang=["b", "a"]))
    )
    predictions_df = model.predict(
        add_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 18))
    )
    assert_columns_preserved(predictions_df, "score")
    assert collect_sorted_tuples(
        predictions_df.groupBy("lang_pred", "score").count()
    ) == [("a", 0.5, 8), ("und", 0.0, 10)]
    assert (
        "Exchange" not in physical_plan(predictions_df)
        and model.predict(corpus(spark, [])).count() == 0
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    predictions_df = LanguageModel.fit(corpus(spark, [], lang=[])).predict(
        corpus(spark, ["word"])
    )
    assert collect_sorted_tuples(predictions_df) == [(0, "word", "und", 0.0)]


@pytest.mark.parametrize(
    "texts",
    [["the house", "das Haus", "la maison"], []],
    ids=["three languages", "none"],
)
def test_save_and_load_preserve_predictions(spark, tmp_path, texts):
    model = LanguageModel.fit(corpus(spark, texts, lang=texts), 2, 10)
    docs = corpus(spark, [*texts, *EDGE_CASE_TEXTS])
    model.save(spark, str(tmp_path))
    assert collect_sorted_tuples(
        LanguageModel.load(spark, str(tmp_path)).predict(docs)
    ) == collect_sorted_tuples(model.predict(docs))


def test_learns_600_languages_within_matrix_size_limit(spark):
    texts = [chr(0x4E00 + i) * 9 for i in range(600)]
    docs = corpus(spark, texts, lang=texts).coalesce(1)
    model = LanguageModel.fit(docs)
    assert model.log_likelihoods.shape == (600, 2**16)
    assert model.predict(docs).filter("lang = lang_pred").count() == 600


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    predictions_df = queries.document_languages(spark, medium_tables).join(
        docs, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.98
    )
