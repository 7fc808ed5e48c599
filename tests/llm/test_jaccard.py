"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from cellmill.llm.jaccard import JaccardJoin
from tests.compare import rows as sorted_rows
from tests.llm.corpora import (
    texts_by_id,
    apply_random_edits,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)


def brute_force(rows, width=5, min_percent=80):
    """Return each document's shingle count and connected component, and the links between similar shingle sets.

    Each distinct shingle set is represented by its smallest document id.
    """
    shingle_sets = {}
    for doc_id, text in texts_by_id(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n_shingles = max(len(words) - width + 1, bool(words))
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + width]) for start in range(n_shingles)
        )
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    labels, links = {
        doc_id: min_id_by_set.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }, []
    for a, b in combinations(sorted(min_id_by_set.values()), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        n_union = len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        if 100 * n_common >= min_percent * n_union:
            links.append((a, b, n_common, n_union))
            low, high = sorted([labels[a], labels[b]])
            if low != high:
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return {
        doc_id: (len(shingles), labels[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }, links


def components(join):
    return collect_by_doc_id(join.components(), "n_shingles", "component_id")


def test_near_duplicate_clusters_transitive_chains_and_threshold_ties(spark):
    rng, texts = random.Random(1), []
    for n_words in (12, 40, 150, 400):
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 25))
            for _ in range(20)
        ]
    chain = [f"w{number}" for number in range(400)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    texts += ["Few Words", "few\twords", "few"]
    rng.shuffle(texts)
    rows = with_edge_case_rows([*texts, "Élan vital", "élan vital", None, ""])

    join, (expected, links) = JaccardJoin(
        create_documents_df(spark, rows)
    ), brute_force(rows)
    assert (4, 5) in [link[2:] for link in links]
    assert components(join) == expected
    assert sorted_rows(join.links()) == links


@pytest.mark.parametrize(("min_percent", "n_counters"), [(60, 1), (80, 64)])
def test_high_frequency_tokens_and_groups_with_dissimilar_members(
    spark_at_scale, min_percent, n_counters
):
    rng = random.Random(min_percent)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789"[: 36 if min_percent < 80 else 18]
    rows = [
        (doc_id, " ".join(rng.sample(alphabet, rng.randint(6, 10))))
        for doc_id in range(700)
    ]
    expected, links = brute_force(rows, 1, min_percent)
    assert 100 < len({component for _, component in expected.values()}) < 690

    join = JaccardJoin(
        create_documents_df(spark_at_scale, rows), 1, min_percent, n_counters
    )
    assert components(join) == expected
    assert sorted_rows(join.links()) == links


@pytest.fixture
def n_candidates(monkeypatch):
    """Return a list that records the number of candidate pairs in each verification round."""
    counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, candidates):
        counts.append(candidates.filter("a != b").select("a", "b").distinct().count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    return counts


def test_large_cluster_is_connected_without_enumerating_all_pairs(spark, n_candidates):
    rng = random.Random(3)
    original = random_text(rng, 200)
    rows = [
        (doc_id, f"{apply_random_edits(rng, original, 1)} copy{doc_id}")
        for doc_id in range(2000)
    ]
    assert {
        component
        for _, component in components(
            JaccardJoin(create_documents_df(spark, rows))
        ).values()
    } == {0}
    assert sum(n_candidates) < 10 * len(rows)


def test_shared_boilerplate_yields_no_candidates_despite_counter_collisions(
    spark, n_candidates
):
    rng = random.Random(4)
    boilerplate = random_text(rng, 30)
    rows = [(doc_id, f"{boilerplate} {random_text(rng, 500)}") for doc_id in range(300)]
    result = components(JaccardJoin(create_documents_df(spark, rows), n_counters=1))
    assert all(component == doc_id for doc_id, (_, component) in result.items())
    assert sum(n_candidates) == 0


def test_templated_document_pairs_are_pruned_before_verification(spark, n_candidates):
    rng = random.Random(5)
    template = [random_text(rng, 9) for _ in range(20)]
    slot_values = [rng.choices("abcd", k=len(template)) for _ in range(400)]
    slot_values += [["e", *values[1:]] for values in slot_values[:10]]
    texts = (
        " ".join(f"{part} {value}" for part, value in zip(template, values))
        for values in slot_values
    )
    rows = list(enumerate(texts))

    join, (expected, links) = JaccardJoin(
        create_documents_df(spark, rows)
    ), brute_force(rows)
    assert components(join) == expected
    assert sorted_rows(join.links()) == links
    _, n_cross_component_candidates, n_link_candidates = n_candidates
    assert (
        n_cross_component_candidates
        <= n_link_candidates
        < 0.01 * len(rows) * (len(rows) - 1) / 2
    )
