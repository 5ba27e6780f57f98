import math
import random
from collections import Counter

import numpy as np
import pytest

from plumbline.llm import lm_scoring
from plumbline.llm.lm_scoring import TextScorer, Training
from plumbline.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    corpus,
    random_words,
    tokenize_whitespace,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_dicts, collect_by_key, only


def generate_markov_words(rng: random.Random, length: int) -> list[str]:
    """Generate words from a 40-state Markov chain in which each word has two possible successors."""
    states = [rng.randrange(40)]
    while len(states) < length:
        states.append((7 * states[-1] + rng.randrange(2)) % 40)
    return [f"w{state}" for state in states]


def test_probabilities_match_formula_and_sum_to_one():
    frequencies = 1 / np.arange(1.0, 61)
    model = LogBilinear(frequencies / frequencies.sum(), context=2, width=6, seed=0)
    weights = model.weights = model.weights.filled(
        np.random.default_rng(1).standard_normal(len(model.weights.flat()))
    )
    units = np.arange(60)
    probabilities = np.exp(model.log_probabilities(units, np.tile([7, 60], (60, 1))))

    hidden = (
        weights.contexts[7] @ weights.positions[:6]
        + weights.contexts[60] @ weights.positions[6:]
    )
    hidden[0] = 1
    class_scores = model.class_shares * np.exp(weights.classes @ hidden)
    unit_scores = model.shares * np.exp(weights.units @ hidden)
    within_class_probs = [
        unit_scores[unit] / unit_scores[model.class_of == model.class_of[unit]].sum()
        for unit in units
    ]
    assert probabilities == pytest.approx(
        class_scores[model.class_of] / class_scores.sum() * within_class_probs, rel=1e-4
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_histories_do_not_cross_document_boundaries():
    model = LogBilinear(np.full(9, 1 / 9), context=2, width=2, seed=0)
    assert model.histories(np.arange(6), np.array([3, 1, 2])).T.tolist() == [
        [9, 0, 1, 9, 9, 4],
        [9, 9, 0, 9, 9, 9],
    ]


def test_learns_word_order_regardless_of_partitioning_and_survives_save_and_load(
    spark, tmp_path
):
    rng = random.Random(1)
    docs = corpus(
        spark, [" ".join(generate_markov_words(rng, 1_000)) for _ in range(1_000)]
    )
    scorer = TextScorer.fit(docs, Training(rounds=2))
    held_out_words = generate_markov_words(rng, 500)
    repartitioned_scorer = TextScorer.fit(docs.repartition(3), Training(rounds=2))
    assert (
        repartitioned_scorer.model.weights.flat() == scorer.model.weights.flat()
    ).all()

    scorer.save(str(tmp_path / "scorer"))
    held_out_df = corpus(
        spark,
        [
            " ".join(held_out_words),
            " ".join(rng.sample(held_out_words, len(held_out_words))),
        ],
    )
    scores_df = TextScorer.load(spark, str(tmp_path / "scorer")).score(held_out_df)
    assert_tables_equal(scores_df, scorer.score(held_out_df))
    ordered_row, shuffled_row = (
        row for _, row in sorted(collect_by_key(scores_df, "doc_id").items())
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert 1.95 < ordered_row["perplexity"] < 3 and shuffled_row["perplexity"] > 40


@pytest.mark.parametrize("broadcast", [0, 50, 10**6])
def test_counts_match_python_reference_for_any_broadcast_limit(
    spark, monkeypatch, hot_keys_everywhere, broadcast
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_TOKENS", broadcast)
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "one one",
        "one one",
        " ".join(random_words(rng, 250_000, 300)),
    ]
    texts = [*train_texts, *["unseen ONE w1"] * 9]
    scorer = TextScorer.fit(
        corpus(spark, train_texts, [None] * len(train_texts)),
        Training(own_units=0, rounds=1),
    )
    scores_df = scorer.score(
        add_conflicting_columns(
            corpus(spark, texts, [1] * len(texts), place=map(str, range(len(texts))))
        )
    )
    assert_columns_preserved(scores_df, "score")

    counts = Counter(
        token for text in train_texts for token in [*tokenize_whitespace(text), None]
    )
    assert (scorer.vocabulary.total, scorer.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    rows = sorted(collect_dicts(scores_df), key=lambda row: int(row["place"]))
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*tokenize_whitespace(text), None]]
        expected_base_score = sum(
            math.log10(
                (count + 0.5) / (scorer.vocabulary.total + 0.5 * (len(counts) + 1))
            )
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (
            row["base_score"] == pytest.approx(expected_base_score, rel=1e-9)
            and -math.inf < row["score"] < 0
        )


def test_handles_empty_input(spark):
    scorer = TextScorer.fit(corpus(spark, []), Training(rounds=1))
    assert scorer.score(corpus(spark, [])).count() == 0
    row = only(scorer.score(corpus(spark, ["never seen"])))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        3,
        0,
        pytest.approx(0),
    )
    assert row["perplexity"] == pytest.approx(512, rel=1e-4)
