"""Tests for which tables the operators retain in the shared directory. All texts are synthetic test data."""

import random
from pathlib import Path

from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.lm_scoring import TextScorer, Training
from plumbline.llm.substring_dedup import PassageSearch
from tests.llm.corpora import corpus, random_words
from tests.support import collect_sorted_tuples

WORDS = random_words(random.Random(1), 80)
TEXTS = [" ".join(WORDS), " ".join([*WORDS, "more"]), "alone"]


def count_tables(directory: Path) -> int:
    return len(list(directory.rglob("_SUCCESS")))


def test_jaccard_join_retains_only_set_class_and_component_tables(
    own_session, tmp_path
):
    components_df = JaccardJoin(corpus(own_session, TEXTS)).components()
    assert count_tables(tmp_path / "shared") == 3
    assert collect_sorted_tuples(components_df.drop("n_shingles")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_passage_search_retains_only_passages_table(own_session, tmp_path):
    passages_df = PassageSearch().find(corpus(own_session, TEXTS))
    assert count_tables(tmp_path / "shared") == 1
    assert collect_sorted_tuples(
        passages_df.select("doc_id", "source_id", "start", "end")
    ) == [(1, 0, 0, 80)]


def test_text_scorer_retains_only_counts_table(own_session, tmp_path):
    scorer = TextScorer.fit(corpus(own_session, TEXTS), Training(rounds=1))
    assert count_tables(tmp_path / "shared") == 1
    assert collect_sorted_tuples(
        scorer.score(corpus(own_session, TEXTS)).select("doc_id", "n_known")
    ) == [(0, 81), (1, 82), (2, 2)]
