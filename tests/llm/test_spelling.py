"""Test spelling variant grouping against a brute-force search over all single-character edits."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmill.llm.kd_tree import KDTree, to_code_points
from cellmill.llm.spelling import (
    count_words,
    group_variants,
    find_near_word_pairs,
    extract_words,
)
from tests.compare import rows
from tests.llm.corpora import texts_by_id, create_documents_df, with_edge_case_rows


def reference_neighbours(words):
    neighbours = {word: set() for word in words}
    wildcard_index = {}
    for word in neighbours:
        for pos in range(len(word)):
            bucket = wildcard_index.setdefault((word[:pos], word[pos + 1 :]), [])
            for other in [*bucket, word[:pos] + word[pos + 1 :]]:
                if other in neighbours:
                    neighbours[word].add(other)
                    neighbours[other].add(word)
            bucket.append(word)
    return neighbours


def reference_variants(counts):
    neighbours = reference_neighbours(counts)
    forms = {}
    for word, n in counts.items():
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return sorted(
        (w, forms[w], find_root(w), n, len(neighbours[w]), counts.get(forms[w]))
        for w, n in counts.items()
    )


def random_words(rng, alphabet, lengths, n_words):
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n_words)}
    )


def create_vocabulary_df(spark, counts):
    return spark.createDataFrame(
        pa.table({"word": list(counts), "n": list(counts.values())})
    )


@pytest.mark.parametrize(
    ("length", "max_surplus", "max_lack"), [(6, 1, 1), (7, 1, 0), (6, 0, 0)]
)
def test_kd_tree_range_search_matches_brute_force(length, max_surplus, max_lack):
    rng = random.Random(length)
    words = random_words(rng, "abcdefgé", [6], 600)
    queries = random_words(rng, "abcdefgé", [length], 60)
    tree = KDTree(to_code_points(pa.array(words)))
    matches = zip(
        *tree.search(to_code_points(pa.array(queries)), max_surplus, max_lack)
    )
    assert sorted(
        (queries[query_idx], words[word_idx])
        for query_idx, leaf in matches
        for word_idx in np.flatnonzero(tree.leaves == leaf)
    ) == [
        (query, word)
        for query in queries
        for word in words
        if (Counter(query) - Counter(word)).total() <= max_surplus
        if (Counter(word) - Counter(query)).total() <= max_lack
    ]


def test_kd_tree_built_from_sample_maps_every_word_to_one_leaf():
    rng = random.Random(1)
    tree = KDTree(
        to_code_points(pa.array(random_words(rng, "abcdef", [5], 300))),
        leaf_size=20,
        covers_space=True,
    )
    queries = random_words(rng, "abcdefxyz", [5], 500)
    assert sorted(tree.search(to_code_points(pa.array(queries)), 0, 0)[0]) == list(
        range(len(queries))
    )
    assert np.bincount(tree.leaves).max() <= 20


@pytest.mark.parametrize("letters_per_cell", [2**19, 3000, 60])
def test_finds_each_near_pair_once_regardless_of_partitioning(spark, letters_per_cell):
    rng = random.Random(2)
    words = {
        *random_words(rng, "abcdé", range(1, 9), 4000),
        *random_words(
            rng, [chr(0x4E00 + n) for n in range(90)] + ["😀", "\0"], [1, 2, 3], 600
        ),
        *map("".join, permutations("abcdef")),
        *("ab" * 400 + suffix for suffix in ("", "a", "b", "ab", "ba")),
    }
    pairs_df = find_near_word_pairs(
        create_vocabulary_df(spark, dict.fromkeys(words, 1)), letters_per_cell
    )
    expected = sorted(
        (word, other)
        for word, neighbours in reference_neighbours(words).items()
        for other in neighbours
        if word < other
    )
    assert rows(pairs_df.select(F.least("a", "b"), F.greatest("a", "b"))) == expected


def test_forms_and_roots_match_hand_computed_example(spark):
    counts = [
        ("house", 40),
        ("horse", 40),
        ("hose", 19),
        ("hose", 1),
        ("hos", 10),
        ("hoses", 11),
        ("shore", 3),
    ]
    invalid_rows = [(None, 5), ("", 5), ("mouse", None), ("louse", 0)]
    vocabulary_df = spark.createDataFrame(
        counts + invalid_rows, "word string, n int"
    ).withColumn("form", F.lit("extra"))
    assert rows(group_variants(vocabulary_df)) == [
        ("horse", None, "horse", 40, 2, None),
        ("hos", "hose", "horse", 10, 1, 20),
        ("hose", "horse", "horse", 20, 4, 40),
        ("hoses", None, "hoses", 11, 1, None),
        ("house", None, "house", 40, 2, None),
        ("shore", None, "shore", 3, 0, None),
    ]


def test_variants_match_reference(spark_at_scale):
    rng = random.Random(3)
    counts = {
        word: 2 ** rng.randint(0, 9)
        for word in random_words(rng, "abÉß", range(4, 9), 2500)
    }
    assert rows(
        group_variants(
            create_vocabulary_df(spark_at_scale, counts), letters_per_cell=500
        )
    ) == reference_variants(counts)


def test_counts_words_in_edge_case_rows(spark):
    corpus = with_edge_case_rows(
        ["ÉCOLE École école, éCOLE×2 Straße_STRAßE1straße"] * 3
    )
    tokens = (
        token
        for text in texts_by_id(corpus).values()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    expected = sorted(
        (word, n) for word, n in counts.items() if len(word) >= 5 and n >= 3
    )
    assert (
        rows(count_words(extract_words(create_documents_df(spark, corpus)))) == expected
    )
    assert {("École", 6), ("école×", 3), ("straße", 9)} <= set(expected)


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_no_rows(spark, corpus):
    variants_df = group_variants(
        count_words(extract_words(create_documents_df(spark, corpus)))
    )
    assert (variants_df.columns, variants_df.count()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        0,
    )
