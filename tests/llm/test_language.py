"""Test the segmentation lattice against brute-force enumeration, and language identification on unseen text."""

import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmill.llm import language as language_module
from cellmill.llm.language import (
    LanguageModel,
    Lattice,
    add_expected_counts,
    build_trie,
    fit_language_model,
    score_words,
)
from cellmill.llm.texts import TextBuffer
from tests.llm.corpora import create_documents_df, with_edge_case_rows

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"bab", b"aaaa"]

# Synthetic languages. Two share an alphabet and differ only in their letter combinations.
SYLLABLES = {
    "ka": ["ka", "to", "ri", "ne"],
    "ak": ["akt", "orn", "ie", "ekr"],
    "zh": ["水", "火", "山", "人"],
}


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def reference_forward(word, pieces, log_probabilities):
    text = f" {word}".encode()
    log_alphas = [np.zeros(log_probabilities.shape[1])]
    for stop in range(1, len(text) + 1):
        suffixes = [
            (piece_id, len(piece))
            for piece_id, piece in enumerate(pieces)
            if text.endswith(piece, 0, stop)
        ]
        log_alphas.append(
            reduce(
                np.logaddexp,
                (
                    log_alphas[-length] + log_probabilities[piece_id]
                    for piece_id, length in suffixes
                ),
            )
        )
    return log_alphas[-1]


def random_sentence(rng, language, n_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "baaaaab", "ababab"]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(TextBuffer.of(pa.array(words)), build_trie(PIECES))

    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                probabilities[path, 1].prod() / likelihoods[-1][1],
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    _, posteriors = lattice.expected_uses(
        np.log(probabilities), np.ones(len(words), int)
    )
    assert np.bincount(lattice.pieces, posteriors) == pytest.approx(expected_counts)


def test_100_kb_word_score_matches_reference_forward_algorithm():
    rng = random.Random(2)
    characters = SYLLABLES["zh"]
    char_ngrams = [*characters, "水火", "火山", "山人水"]
    pieces = sorted(
        {
            b" ",
            *(piece.encode() for piece in char_ngrams),
            *(bytes([byte]) for byte in "".join(char_ngrams).encode()),
        }
    )
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T)
    word = "".join(rng.choices(characters, k=34_000))
    scores = score_words(pa.array([word.encode()]), build_trie(pieces), log_probs)
    assert scores[0] == pytest.approx(
        reference_forward(word, pieces, log_probs), rel=1e-12
    )


@pytest.mark.parametrize(
    "word",
    [b"a" * 3000, bytes(random.Random(3).choices(b"aab", k=4000))],
    ids=["run", "mixed"],
)
def test_chunked_counts_and_scores_match_single_lattice(word):
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES)), 2).T)
    trie = build_trie(PIECES)
    lattice = Lattice(TextBuffer.of(pa.array([word])), trie)
    counts = np.zeros(log_probs.shape)
    add_expected_counts(
        counts,
        pa.record_batch({"word": [word], "language": [1], "count": [3]}),
        trie,
        log_probs,
    )
    _, posteriors = lattice.expected_uses(log_probs, np.ones(1, int))
    assert counts[:, 1] == pytest.approx(
        3 * np.bincount(lattice.pieces, posteriors, len(PIECES))
    )
    assert score_words(pa.array([word]), trie, log_probs) == pytest.approx(
        lattice.log_likelihoods(log_probs), rel=1e-12
    )


def test_predictions_match_reference_with_small_word_score_limit(spark, monkeypatch):
    monkeypatch.setattr(language_module, "_WORD_SCORES", 20)
    rng = random.Random(4)
    log_priors = np.log([3, 1, 2])
    log_probs = np.log(np.random.default_rng(3).dirichlet(np.ones(len(PIECES)), 3).T)
    texts = [
        "".join(rng.choices("abB \n", k=rng.randint(1, 40))) + "a" for _ in range(40)
    ]
    joint_probs = np.exp(
        [
            log_priors
            + sum(
                reference_forward(word, PIECES, log_probs)
                for word in text.lower().split()
            )
            for text in texts
        ]
    )

    model = LanguageModel(["x", "y", "z"], log_priors, log_probs, build_trie(PIECES))
    predictions = (
        model.identify(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "xyz"[best] for best in joint_probs.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        joint_probs.max(axis=1) / joint_probs.sum(axis=1)
    )


def test_identifies_unseen_texts_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    train_rows = [
        (random_sentence(rng, language), language) for language in [*SYLLABLES] * 90
    ] + [(None, "xx"), ("ka", None)]
    train_df = spark.createDataFrame(train_rows, "text string, lang string").withColumn(
        "lot", F.lit("extra")
    )
    model = fit_language_model(train_df, docs_per_language=25)
    assert model.languages == ["ak", "ka", "zh"]
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-3
    )

    cases = [
        (random_sentence(rng, language), language) for language in [*SYLLABLES] * 20
    ]
    cases += [
        (random_sentence(rng, "ak").upper(), "ak"),
        ("kato" * 50_000, "ka"),
        ("12 + 3.4 = ½ 😀", "und"),
    ]
    cases += [
        (f"{random_sentence(rng, 'ka', 3000)} {random_sentence(rng, 'ak', 9000)}", "ak")
    ]
    rows = with_edge_case_rows(text for text, _ in cases)
    predictions = (
        model.identify(create_documents_df(spark, rows))
        .select("doc_id", "lang_pred", "score", "label")
        .collect()
    )
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_id[doc_id] for doc_id in range(len(cases))] == [
        language for _, language in cases
    ]
    assert len(predictions) == len(rows) and {
        lang_by_id[-1],
        lang_by_id[-2],
        lang_by_id[-3],
    } == {"und"}
    assert all(
        row.label == "extra" and 0 <= row.score <= (row.lang_pred != "und")
        for row in predictions
    )


def test_predicts_undetermined_without_training_data(spark):
    docs_df = spark.createDataFrame([("word", None)], "text string, lang string")
    assert fit_language_model(docs_df).identify(docs_df).collect() == [
        ("word", None, "und", 0.0)
    ]
