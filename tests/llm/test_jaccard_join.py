import random
from itertools import combinations

import pytest

from plumbline.errors import SettingsError
from plumbline.llm import jaccard_join
from plumbline.llm.jaccard_join import SUBSET_COST, JaccardJoin, cheapest_boundary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_words,
    runs,
    tokenize_whitespace,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return short and long near-duplicates around the similarity threshold, a chain of small edits, and texts sharing a footer."""
    rng, word_lists = random.Random(1), []
    footer = random_words(rng, 30)
    for length in (4, 9, 25, 60, 60, 200):
        base_words = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base_words, rng.randint(0, 1 + length // 20))
            for _ in range(12)
        ]
    for _ in range(12):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 3))
    word_lists += [
        random_words(rng, length) + footer for length in (0, 1, 1, 2, 3, 5, 8, 30)
    ]
    all_texts = [
        *(" ".join(words) for words in word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one\tTWO",
        "é é \U0001f3e0 İ x",
    ]
    return rng.sample(all_texts, len(all_texts))


def brute_force_jaccard_join(
    texts: list, n: int, percent: int
) -> tuple[list[set], list[tuple]]:
    shingle_sets = [set(runs(tokenize_whitespace(text), n)) for text in texts]
    pairs = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    ]
    return shingle_sets, [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]
    ]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, texts, hot_keys_everywhere, n, percent):
    shingle_sets, edges = brute_force_jaccard_join(texts, n, percent)
    component_ids = list(range(len(texts)))
    for left_id, right_id, _, _ in edges:
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    components_df = JaccardJoin(
        add_conflicting_columns(corpus(spark, texts)), n, percent
    ).components()
    assert collect_sorted_tuples(components_df) == list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids)
    )


@pytest.mark.parametrize(
    "boundary", [0, 5, 1000], ids=["all heavy", "mixed", "all light"]
)
def test_finds_all_edges_between_equivalence_classes_for_any_boundary(
    spark, texts, hot_keys_everywhere, boundary
):
    shingle_sets, edges = brute_force_jaccard_join(texts, 2, 70)
    join = JaccardJoin(corpus(spark, texts), 2, 70, boundary)
    assert collect_sorted_tuples(join.membership()) == [
        (doc_id, shingle_sets.index(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    ]
    assert collect_sorted_tuples(join.links()) == [
        edge
        for edge in edges
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in edge[:2]
        )
    ]


def test_cheapest_boundary_minimises_total_cost():
    # Sets of 2, 3, 4 and 9 shingles have 1, 3, 6 and 36 subsets. The saving at length 4 outweighs the extra cost at length 3.
    scan_cost_by_length = {9: 30, 2: 5, 3: 2, 4: 8}
    assert (
        cheapest_boundary(
            (length, 1, scan_cost * SUBSET_COST)
            for length, scan_cost in scan_cost_by_length.items()
        )
        == 4
    )
    assert cheapest_boundary([(2, 10, 10)]) == cheapest_boundary([]) == 0


def test_cost_model_classifies_small_sets_of_common_words_as_light(spark, monkeypatch):
    rng, boundaries = random.Random(3), []
    texts = [" ".join(rng.sample("abcdefghijklmnopqrst", 5)) for _ in range(1_500)]
    monkeypatch.setattr(
        jaccard_join,
        "cheapest_boundary",
        lambda length_stats: boundaries.append(cheapest_boundary(length_stats))
        or boundaries[0],
    )
    texts += [f"{text} z" for text in texts[:20]]
    shingle_sets, edges = brute_force_jaccard_join(texts, 1, 82)
    actual = collect_sorted_tuples(JaccardJoin(corpus(spark, texts), 1, 82).links())
    assert boundaries[0] > 0 and actual == [
        edge
        for edge in edges
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in edge[:2]
        )
    ]


def test_texts_from_same_template_are_verified_in_one_tile(spark, monkeypatch):
    rng = random.Random(4)
    stored_dfs = []
    original_stored = jaccard_join.stored
    template = random_words(rng, 200)
    choices = [
        "abc" if position % 34 == 9 else [word]
        for position, word in enumerate(template)
    ]
    texts = [" ".join(map(rng.choice, choices)) for _ in range(99)]
    monkeypatch.setattr(
        jaccard_join,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    shingle_sets, edges = brute_force_jaccard_join(texts, 3, 90)
    actual = collect_sorted_tuples(JaccardJoin(corpus(spark, texts), 3, 90).links())
    assert actual == [
        edge
        for edge in edges
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in edge[:2]
        )
    ]
    ((_, num_candidates),) = collect_sorted_tuples(
        stored_dfs[-1].groupBy("tile").count()
    )
    assert num_candidates > 10 * len(texts) and not any(
        "text" in df.columns for df in stored_dfs
    )


def test_verification_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    base_words = random_words(random.Random(2), 100)
    candidate_counts = []
    original_verified = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, df: candidate_counts.append(df.count())
        or original_verified(join, df),
    )
    join = JaccardJoin(
        corpus(
            spark, [" ".join([*base_words, f"own{doc_id}"]) for doc_id in range(1_500)]
        ),
        n=3,
        percent=90,
    )
    assert collect_sorted_tuples(join.components().groupBy("component_id").count()) == [
        (0, 1_500)
    ]
    assert sum(candidate_counts) == 1_499


def test_duplicate_ids_form_one_node_and_null_ids_have_no_edges(spark):
    docs = corpus(spark, ["a", "a", "a", "b", "b", "b"], ids=[5, 7, 7, 7, 9, None])
    assert collect_sorted_tuples(JaccardJoin(docs).components().drop("n_shingles")) == [
        (None, None),
        (5, 5),
        *[(7, 5)] * 3,
        (9, 5),
    ]


def test_empty_input_yields_no_components_and_low_threshold_is_rejected(spark):
    assert JaccardJoin(corpus(spark, [])).components().count() == 0
    with pytest.raises(SettingsError, match="above 50"):
        JaccardJoin(corpus(spark, []), percent=50)
