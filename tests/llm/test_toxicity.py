"""Tests for toxicity scoring. The insults are nonsense words made up for these tests."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from plumbline.errors import ArtifactError, DataError
from plumbline.llm import queries, toxicity_features
from plumbline.llm.toxicity import ToxicityModel
from plumbline.runtime import create_small_dataframe
from plumbline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    assert_columns_preserved,
    corpus,
    add_conflicting_columns,
)
from tests.support import collect_by_key, physical_plan, collect_sorted_tuples


def labels(spark, *rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def make_comment(rng: random.Random, num_insults: int) -> str:
    words = ["".join(rng.choices("bcdfg", k=3)) for _ in range(60)]
    for _ in range(num_insults):
        words.insert(
            rng.randrange(60), "snorgle" + rng.choice(["", "s", "face", "head"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = corpus(
        spark,
        [*(make_comment(rng, 3 * (i % 4 == 0)) for i in range(200)), *EDGE_CASE_TEXTS],
    )
    labels_df = labels(
        spark,
        *((i, int(i % 4 == 0 and i < 200)) for i in range(209)),
        (0, 1),
        (1, None),
        (None, 1),
    )
    return ToxicityModel.fit(
        add_conflicting_columns(docs_df),
        add_conflicting_columns(labels_df),
        ["blarp"],
        max_examples=180,
        rounds=5,
    )


def test_features_match_hand_computed_values():
    terms = np.sort(toxicity_features.hash_word_terms(["snorgle", "blarp"]))
    texts = [b"You SN0RGLE! a b snorgle, blarp", b"blarp", b""]
    rows = toxicity_features.extract_dense_features(
        texts, terms, np.array([[0.7, 0.7]]), np.zeros(3, int)
    )
    first, second, empty = (
        dict(zip(toxicity_features.FEATURES, row, strict=True)) for row in rows
    )
    assert [first[f"strong_{name}"] for name in ("density", "variety", "peak")] == [
        3 / 6,
        2,
        3,
    ]
    assert (first["severe_density"], first["second_person_rate"]) == (0, 1 / 6)
    assert first["second_person_proximity"] == (2**-1 + 2**-4 + 2**-5) / 6
    rates = [
        first[f"{name}_rate"]
        for name in ("capital", "punctuation", "exclamation", "obfuscation")
    ]
    assert rates == [7 / 23, 2 / 23, 1 / 23, 1 / 23]
    assert second["second_person_proximity"] == 0 and not any(empty.values())


def compute_reference_features(text: str, weights: dict[str, float]) -> list[float]:
    words = tokenize_alphanumeric(text.translate(str.maketrans("013457@$", "oieastas")))
    num_words = max(len(words), 1)
    num_letters = max(len(re.findall("[A-Za-z]", text)), 1)
    features = []
    hits_by_tier = [
        [pos for pos, w in enumerate(words) if weights.get(w, 0) >= threshold]
        for threshold in (0.5, 0.65, 0.8)
    ]
    for hits in hits_by_tier:
        peak = max(
            (sum(pos <= other < pos + 200 for other in hits) for pos in hits), default=0
        )
        features += [len(hits) / num_words, len({words[pos] for pos in hits}), peak]
    pronoun_positions = [
        pos
        for pos, word in enumerate(words)
        if word in toxicity_features.SECOND_PERSON_WORDS
    ]
    proximity = sum(
        max((0.5 ** abs(pos - other) for other in pronoun_positions), default=0)
        for pos in hits_by_tier[0]
    )
    patterns = [
        "[A-Z]",
        f"[{re.escape(string.punctuation)}]",
        "[!?]",
        "(?<=[A-Za-z])[013457@$*!#](?=[A-Za-z])",
    ]
    return [
        *features,
        len(pronoun_positions) / num_words,
        proximity / num_words,
        *(len(re.findall(p, text)) / num_letters for p in patterns),
    ]


def test_features_match_python_reference():
    rng = random.Random(5)
    weights = {"snorgle": 0.9, "blarp": 0.7, "frum": 0.55}
    tokens = [*weights, "Bl@rp", "SN0RGLE!", "you", "tú", "f*m?", "é,", *["plain"] * 9]
    texts = [
        *(" ".join(rng.choices(tokens, k=length)) for length in range(0, 600, 25)),
        *EDGE_CASE_TEXTS[1:],
    ]
    terms, values = zip(
        *sorted(zip(toxicity_features.hash_word_terms(list(weights)), weights.values()))
    )
    lexicon = np.array(terms), np.array([values]), np.zeros(len(texts), int)
    actual = toxicity_features.extract_dense_features(
        [text.encode() for text in texts], *lexicon
    )
    assert actual == pytest.approx(
        np.array([compute_reference_features(text, weights) for text in texts])
    )


def test_calibration_pools_adjacent_violators_and_lexicon_overflow_raises(
    spark, monkeypatch
):
    rng = random.Random(6)
    fit_inputs = []
    original_fit = IsotonicRegression.fit
    monkeypatch.setattr(
        IsotonicRegression,
        "fit",
        lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
    )
    docs_df = corpus(spark, [make_comment(rng, i % 4) for i in range(300)])
    labels_df = labels(spark, *((i, int(rng.random() < i % 4 / 4)) for i in range(300)))
    calibrator = ToxicityModel.fit(docs_df, labels_df, rounds=3).classifier.stages[1]

    points = collect_sorted_tuples(
        fit_inputs[0].groupBy("raw").agg(F.sum("toxic"), count("*"))
    )
    pools = []
    for raw_score, num_toxic, num_rows in sorted(points):
        pools.append(([raw_score], num_toxic, num_rows))
        while (
            len(pools) > 1 and pools[-2][1] / pools[-2][2] > pools[-1][1] / pools[-1][2]
        ):
            pools[-2:] = [tuple(left + right for left, right in zip(*pools[-2:]))]
    assert 1 < len(pools) < len(points)
    assert all(
        calibrator.predict(raw_score) == pytest.approx(num_toxic / num_rows)
        for raw_scores, num_toxic, num_rows in pools
        for raw_score in raw_scores
    )
    with pytest.raises(DataError, match="raise lexicon_size"):
        ToxicityModel.fit(docs_df, labels_df, lexicon_size=1)


def test_detects_unseen_variants_obfuscations_and_listed_words(spark, model):
    rng = random.Random(2)
    suffixes = ["", "snorglepot snorgled snorgling", "$n0rgl3 Sn0rgles blarp"]
    texts = [f"{make_comment(rng, 0)} {suffix}" for suffix in suffixes]
    scored_by_id = collect_by_key(model.score(corpus(spark, texts)), "doc_id")
    assert [scored_by_id[i]["predicted"] for i in range(3)] == [0, 1, 1]


def test_scores_edge_case_rows_without_shuffle(spark, model):
    docs_df = corpus(
        spark, [*EDGE_CASE_TEXTS, ""], ids=[*range(len(EDGE_CASE_TEXTS)), None]
    )
    scored_df = model.score(add_conflicting_columns(docs_df))
    assert_columns_preserved(scored_df, "score")
    scores = dict(collect_sorted_tuples(scored_df.select("doc_id", "score")))
    assert len(scores) == docs_df.count() and all(
        0 <= score < 0.7 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[None] and "Exchange" not in physical_plan(
        scored_df
    )
    assert (
        model.score(docs_df.union(docs_df)).count() == 2 * docs_df.count()
        and model.score(corpus(spark, [])).count() == 0
    )


def test_saved_model_round_trips_and_rejects_feature_mismatch(
    spark, model, tmp_path, monkeypatch
):
    rng = random.Random(3)
    docs_df = corpus(
        spark,
        [
            *(make_comment(rng, num_insults) for num_insults in range(5)),
            *EDGE_CASE_TEXTS,
        ],
    )
    model.save(spark, str(tmp_path))
    assert collect_sorted_tuples(
        ToxicityModel.load(spark, str(tmp_path)).score(docs_df)
    ) == collect_sorted_tuples(model.score(docs_df))
    monkeypatch.setattr(toxicity_features, "FEATURES", toxicity_features.FEATURES[1:])
    with pytest.raises(ArtifactError, match="other features"):
        ToxicityModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "known", [[], [(i, 0) for i in range(20)]], ids=["no labels", "no toxic ones"]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, known, tmp_path):
    docs_df = corpus(spark, [f"text {i}" for i in range(20)])
    ToxicityModel.fit(docs_df, labels(spark, *known), rounds=1).save(
        spark, str(tmp_path)
    )
    scored_df = ToxicityModel.load(spark, str(tmp_path)).score(docs_df)
    assert collect_sorted_tuples(scored_df.groupBy("predicted").count()) == [(0, 20)]


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_sorted_tuples(
            scored_df.filter("held_out").groupBy("toxic").agg(avg("predicted"))
        )
    )
    assert positive_rate_by_label[1] >= 0.75 and positive_rate_by_label[0] <= 0.02
