"""Test the linear-chain CRF against brute-force enumeration, and the scanner on injected secrets.

All credentials in this file are fake test data.
"""

import random
import string
from base64 import b64encode
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cellmill.llm.crf import OUTSIDE, TAGS, LinearChainCRF
from cellmill.llm.secret_examples import build_weak_examples
from cellmill.llm.secret_patterns import match_patterns
from cellmill.llm.secret_scan import _predict_spans, fit_secret_tagger, scan_secrets
from tests.llm.corpora import create_documents_df, random_text, with_edge_case_rows
from tests.llm.plain_secrets import reference_scan


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return fit_secret_tagger(
        build_weak_examples(
            create_documents_df(
                spark,
                with_edge_case_rows(f"{random_text(rng, 80)}." for _ in range(50)),
            )
        )
    )


def run_secret_scan(spark, rows, tagger):
    return (
        scan_secrets(create_documents_df(spark, rows), tagger)
        .select("doc_id", "text", "secrets", "redacted")
        .collect()
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal([1, 0, 0], 2, (30, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(30, size=(2, 13))
    bounds = np.array([0, 1, 7, 9, 13])
    emissions = model.emissions(features)

    best_tags = []
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(bounds):
        tokens = np.arange(start, stop)
        tag_sequences = np.array(list(product(TAGS, repeat=stop - start)))
        padded = np.pad(tag_sequences, [(0, 0), (1, 1)], constant_values=OUTSIDE)
        tag_pairs = (padded[:, :-1], padded[:, 1:])
        potentials = np.exp(
            emissions[tokens, tag_sequences].sum(axis=1)
            + model.transitions[tag_pairs].sum(axis=1)
        )
        best_tags += tag_sequences[potentials.argmax()].tolist()
        np.add.at(
            marginals, (tokens, tag_sequences), (potentials / potentials.sum())[:, None]
        )
        np.add.at(
            transition_counts, tag_pairs, (potentials / potentials.sum())[:, None]
        )

    assert model.decode(features, bounds).tolist() == best_tags
    for actual, expected in zip(
        model.expectations(features, bounds), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é😀 API_Key\' : "abcdefgh+/=."', [("assign", 3, 27)]),
        ("password=short_value", []),
        ("token=token: long_enough_value", []),
        ("ſecret=long_enough_value", []),
        ("AKIA" + "Z" * 13 + " AKIA" + "Z" * 14, [("access", 18, 36)]),
        ("x" + "f" * 15 + "x" + "0" * 16, [("hex", 17, 33)]),
        ("secret=" + "ab" * 8, [("assign", 0, 23), ("hex", 7, 23)]),
        (None, []),
    ],
)
def test_match_patterns_returns_expected_spans(text, expected):
    assert [
        match[:3] for match in match_patterns(pa.array([text], pa.string())).get(0, [])
    ] == expected


def test_tagger_detects_credentials_missed_by_patterns(spark, tagger):
    rng, texts, expected = random.Random(1), [], []
    for opening, closing in [
        ("Authorization: Bearer ", ""),
        ('pwd = "', '"'),
        ("", ""),
    ] * 20:
        prefix = f"{random_text(rng, 20)}\n{opening}"
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        texts.append(f"{prefix}{key}{closing} {random_text(rng, 20)}")
        expected.append([("tagged", len(prefix), len(prefix) + len(key))])
    secrets_by_id = {
        row.doc_id: row.secrets
        for row in run_secret_scan(spark, list(enumerate(texts)), tagger)
    }
    assert (
        sum(secrets_by_id[doc_id] == spans for doc_id, spans in enumerate(expected))
        >= 57
    )


def test_precision_and_recall_on_unseen_key_names_and_schemes(spark, tagger):
    rng = random.Random(2)

    def random_key(length):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    def random_password():
        return (
            random_key(4)
            + rng.choice("!#%^&*")
            + random_key(3)
            + rng.choice("!#%^&*")
            + random_key(2)
        )

    case_factories = [
        lambda: ("export SMTP_PASSWORD='", random_password(), "'"),
        lambda: ("amqp://guest:", random_password(), "@broker.example:5672/"),
        lambda: ("<apiKey>", random_key(32), "</apiKey>"),
        lambda: ("Authorization: Basic ", b64encode(rng.randbytes(21)).decode(), ""),
        lambda: ("", f"npm_{random_key(36)}", ""),
        lambda: (
            f'<img src="data:image/webp;base64,{b64encode(rng.randbytes(200)).decode()}">',
            "",
            "",
        ),
        lambda: (
            f"at 2024-05-{rng.randint(10, 28)}T10:{rng.randint(10, 59)}:00Z",
            "",
            "",
        ),
        lambda: (f"price = ${rng.randint(1, 999)}.99!", "", ""),
    ]
    cases = [
        (f"{random_text(rng, 9)} {prefix}", secret, suffix)
        for prefix, secret, suffix in (factory() for factory in case_factories * 30)
    ]
    result = run_secret_scan(
        spark,
        [
            (doc_id, f"{''.join(case)} {random_text(rng, 9)}")
            for doc_id, case in enumerate(cases)
        ],
        tagger,
    )
    predicted_positions = {
        (row.doc_id, pos)
        for row in result
        for _, start, stop in row.secrets
        for pos in range(start, stop)
    }
    true_positions = {
        (doc_id, len(prefix) + pos)
        for doc_id, (prefix, value, _) in enumerate(cases)
        for pos in range(len(value))
    }
    assert len(predicted_positions & true_positions) >= 0.9 * max(
        len(predicted_positions), len(true_positions)
    )


def test_weak_examples_keep_full_document_and_label_pattern_matches(spark):
    rng = random.Random(3)
    secret = "0123456789abcdef" * 12
    text = f"{random_text(rng, 300)} token = {secret} {random_text(rng, 300)}"
    for example in build_weak_examples(
        create_documents_df(spark, [(1, text)]), max_examples=5
    ).collect():
        remaining_words = iter(example.text.split())
        assert all(word in remaining_words for word in text.split())
        assert f"token = {secret}" in example.text
        assert secret in [example.text[start:stop] for start, stop in example.spans]


def test_clean_text_and_edge_case_rows_are_not_redacted(spark, tagger):
    rows = with_edge_case_rows(
        [
            "The password is kept at https://www.example.org/vault-notes?page=2 since 2019-04-01."
        ]
    )
    result = run_secret_scan(spark, rows, tagger)
    assert len(result) == len(rows)
    assert all(row.secrets == [] and row.redacted == row.text for row in result)


def test_overlapping_spans_are_all_reported_and_redacted_once(spark, tagger):
    (row,) = run_secret_scan(
        spark, [(1, 'é token = "9f3b7c1d5e2a4f60b8c9d0e1f2a3b4c5" end')], tagger
    )
    assert row.secrets == [("assign", 2, 43), ("hex", 11, 43)]
    assert row.redacted == 'é [SECRET]" end'


def test_untrained_tagger_predicts_no_spans(spark):
    untrained_tagger = fit_secret_tagger(
        build_weak_examples(create_documents_df(spark, [(1, None), (2, "")]))
    )
    assert run_secret_scan(spark, [(1, "key " + "0" * 16)], untrained_tagger)[
        0
    ].secrets == [("hex", 4, 20)]


def generate_config_file(rng, n_lines):
    def random_line():
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(8, 40))
        )
        candidates = [
            f'DB_PASSWORD = "{key}!"',
            f"token: {key}",
            f"pg://élan:{key}@db.example/é",
            f"Bearer {key}\r",
            "",
        ]
        return rng.choice(
            [
                *candidates,
                f"AKIA{key.upper()} {rng.randbytes(9).hex()}",
                random_text(rng, 12),
            ]
        )

    return "\n".join(random_line() for _ in range(n_lines))


def test_scan_matches_reference(spark, tagger):
    rng = random.Random(11)
    result = run_secret_scan(
        spark,
        with_edge_case_rows(
            generate_config_file(rng, rng.randint(1, 12)) for _ in range(40)
        ),
        tagger,
    )
    assert {span.kind for row in result for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "tagged",
    }
    for row in result:
        assert list(map(tuple, row.secrets)) == reference_scan(row.text or "", tagger)


@pytest.mark.parametrize("piece_bytes", [1, 300])
def test_chunked_tagging_matches_full_text_tagging(tagger, monkeypatch, piece_bytes):
    texts = pa.array([generate_config_file(random.Random(12), 150) + "\n" * 5])
    expected = _predict_spans(texts, tagger)
    monkeypatch.setattr("cellmill.llm.texts.PIECE_BYTES", piece_bytes)
    assert expected.size and np.array_equal(_predict_spans(texts, tagger), expected)
