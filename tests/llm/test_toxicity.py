"""Test the toxicity classifier against a string-based reference and on held-out texts. The insults are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellmill.llm import char_grams
from cellmill.llm.char_grams import CharNGrams
from cellmill.llm.toxicity import fit_toxicity_model
from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    with_edge_case_rows,
    words,
)

INSULTS = ("grobnik", "zwurf", "plöckhead")
LABELS_SCHEMA = "doc_id long, toxic int, text string"


def plain_grams(text):
    grams = set()
    for word in re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower()):
        padded = f" {word} "
        grams |= {
            (word,),
            *(padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)),
        }
    return grams


def reference_scores(examples, texts):
    """Select n-grams by chi-squared, scale by log-count ratio, and score with Newton-fitted logistic regression."""
    example_grams = list(map(plain_grams, examples))
    labels = np.array(list(examples.values()))
    clean, toxic = (
        Counter(
            g
            for grams, label in zip(example_grams, labels)
            if label == y
            for g in grams
        )
        for y in (0, 1)
    )
    n, n_toxic, ratios = len(labels), labels.sum(), {}
    for gram, doc_freq in (clean + toxic).items():
        excess = toxic[gram] - doc_freq * n_toxic / n
        if doc_freq < n and excess**2 * n**3 >= 25 * doc_freq * (
            n - doc_freq
        ) * n_toxic * (n - n_toxic):
            ratios[gram] = np.log(
                (toxic[gram] / n_toxic + 2 / n) / (clean[gram] / (n - n_toxic) + 2 / n)
            )

    def build_design_matrix(gram_sets):
        return np.array(
            [
                [1, *(ratio * (gram in grams) for gram, ratio in ratios.items())]
                for grams in gram_sets
            ]
        )

    x = build_design_matrix(example_grams)
    penalty = np.diag([0] + [2] * len(ratios))
    weights = np.zeros(len(ratios) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        inverse_hessian = np.linalg.pinv(
            (x.T * p * (1 - p)) @ x + penalty, hermitian=True
        )
        weights -= inverse_hessian @ (x.T @ (p - labels) + penalty @ weights)
    return 1 / (1 + np.exp(-build_design_matrix(map(plain_grams, texts)) @ weights))


def generate_toxic_text(rng, insult, n_words=30):
    text = words(rng, n_words)
    text.insert(
        rng.randrange(n_words + 1), rng.choice([str, str.upper, "{}!".format])(insult)
    )
    return " ".join(text)


def collect_scores(spark, model, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    return np.array(
        [score for _, score in rows(docs.select("doc_id", model.probability(docs)))]
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return {generate_toxic_text(rng, rng.choice(INSULTS)): 1 for _ in range(45)} | {
        random_text(rng, 30): 0 for _ in range(255)
    }


@pytest.fixture(scope="module")
def model(spark, examples):
    """Fit a model on data that includes edge-case rows, 50 duplicates of one text, tied labels and invalid labels."""
    texts = [*examples, *[next(iter(examples))] * 50]
    label_values = [*examples.values(), *[1] * 50]
    labels = [
        *enumerate(label_values),
        (1, 0),
        (2, 1),
        (None, 1),
        (-4, None),
        (-5, 7),
        (10**6, 1),
    ]
    labels_df = spark.createDataFrame(
        [(*label, "extra") for label in labels], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        create_documents_df(spark, with_edge_case_rows(texts)), labels_df
    )


@pytest.mark.parametrize("step", [4, 2**19])
def test_hash_bucket_overlap_matches_ngram_overlap(monkeypatch, step):
    monkeypatch.setattr(char_grams, "_CHARACTERS_PER_STEP", step)
    texts = [
        None,
        "",
        "?!",
        "a",
        "A b, ab",
        "Größe größer ÖL",
        "漢字と仮名 😀",
        "x" * 50,
        random_text(random.Random(2), 80),
    ]
    buckets, offsets = CharNGrams(bucket_bits=40).present(pa.array(texts))
    actual = [set(text_buckets) for text_buckets in np.split(buckets, offsets[1:-1])]
    expected = list(map(plain_grams, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_scores_match_reference(spark, model, examples):
    texts = [
        *examples,
        None,
        "",
        "grob",
        "zwurfs",
        "head",
        "GROBNIK zwurf",
        "İ\0 ǅ 漢字 😀",
    ]
    assert collect_scores(spark, model, texts) == pytest.approx(
        reference_scores(examples, texts), abs=2e-3
    )


def test_detects_insults_when_inflected_or_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 300_000)
    toxic = [
        f"{long_text} zwurf",
        *(
            generate_toxic_text(rng, insult + suffix)
            for insult in INSULTS
            for suffix in ("", "s", "ish")
        ),
    ]
    scores = collect_scores(
        spark,
        model,
        [*toxic, long_text, None, "", *(random_text(rng, 30) for _ in range(50))],
    )
    assert scores[: len(toxic)].min() > 0.3
    assert scores[len(toxic) :].max() < 0.05


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([0, 0], 0.25), ([1, 1], 0.75)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, marks, expected):
    labels = spark.createDataFrame(
        [(doc_id, label, None) for doc_id, label in enumerate(marks)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        create_documents_df(spark, [(0, "one text"), (1, None)]), labels
    )
    assert collect_scores(spark, model, ["one text", None]) == pytest.approx(
        [expected] * 2
    )


def test_ratios_use_all_examples_when_regression_is_subsampled(spark, model, examples):
    labels = spark.createDataFrame(
        [(*label, None) for label in enumerate(examples.values())], LABELS_SCHEMA
    )
    subsampled_model = fit_toxicity_model(
        create_documents_df(spark, list(enumerate(examples))), labels, max_examples=100
    )
    assert np.array_equal(subsampled_model.features.ratios, model.features.ratios)
    assert subsampled_model.intercept != model.intercept


@pytest.mark.parametrize("piece_bytes", [1, 40])
@pytest.mark.parametrize(
    "text", [None, "", "ÉLAN,vital😀 MixedCase  " + "Ab" * 90 + " 中文词 x_1.\n last"]
)
def test_chunking_long_text_preserves_ngrams(monkeypatch, text, piece_bytes):
    column = pa.array(["before", text], pa.string())[1:]
    unchunked = CharNGrams().present(column)
    monkeypatch.setattr("cellmill.llm.texts.PIECE_BYTES", piece_bytes)
    assert all(map(np.array_equal, CharNGrams().present(column), unchunked))
