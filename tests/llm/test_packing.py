"""Round-trip tests for sequence packing: unpacked sequences must match the reference tokenizer's IDs."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellmill.llm.encoder import Encoder
from cellmill.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
)
from cellmill.llm.texts import mix64
from cellmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    texts_by_id,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)

BYTE_BPE_JSON = resolve_tokenizer_path(None, "byte_bpe_50k.json").read_text()
TOKENIZER = Tokenizer.from_str(BYTE_BPE_JSON)
ENCODER = Encoder(BYTE_BPE_JSON)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "word",
    "é",
    "42",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def encode_texts(encoder, texts):
    token_ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:stop].tolist() for start, stop in pairwise(bounds)]


def reference_encode(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.none(), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(ENCODER, texts) == reference_encode(TOKENIZER, texts)


def test_encodes_latin_characters_and_very_long_words():
    texts = [
        *(
            f"a{chr(code)}{chr(code)} 1{chr(code)}! {chr(code)}b"
            for code in range(0x400)
        ),
        "ab" * 40_000,
    ]
    for text in texts:
        assert encode_texts(ENCODER, [text]) == reference_encode(TOKENIZER, [text])


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_tokenizer_path(None, "word_bpe_49k.json").read_text()
    texts = ["Two  Words", None, "é ß"]
    assert encode_texts(Encoder(tokenizer_json), texts) == reference_encode(
        Tokenizer.from_str(tokenizer_json), texts
    )


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_sequences_are_full_and_round_trip_all_documents(any_spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            *(random_text(rng, rng.randint(1, 900)) for _ in range(40)),
            *["the same"] * 200,
        ]
    )
    chunks_df = pack_documents(create_documents_df(any_spark, rows))
    sequences = sorted(assemble_sequences(chunks_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {2048}

    texts, unpacked = texts_by_id(rows), {}
    expected = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(texts, reference_encode(TOKENIZER, texts.values()))
    }
    for chunk in sorted(chunks_df.collect()):
        token_ids = unpacked.setdefault(chunk.doc_id, [])
        assert (chunk.start, chunk.doc_tokens) == (
            len(token_ids),
            len(expected[chunk.doc_id]),
        )
        token_ids += np.frombuffer(
            sequences[chunk.sequence_id].token_ids,
            "<u4",
            chunk.length,
            4 * chunk.offset,
        ).tolist()
    assert unpacked == expected


def test_documents_are_clustered_by_topic(spark):
    rng = random.Random(2)
    topics = [
        "cell gene read barcode",
        "sun moon star planet",
        "one two three four",
        "red green blue yellow",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 4].split(), k=300)))
        for doc_id in range(200)
    ]
    first_chunks = (
        pack_documents(create_documents_df(spark, rows))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(first_chunks)) < 15


def test_documents_are_ordered_by_hilbert_key_of_projected_vectors(spark):
    rng = random.Random(3)
    texts = [
        *(random_text(rng, rng.randint(1, 200)) for _ in range(40)),
        "tie",
        "tie",
        None,
    ]
    projection = np.random.default_rng(0).normal(size=(256, 4))
    sort_keys = []
    for doc_id, token_ids in enumerate(reference_encode(TOKENIZER, texts)):
        counts = np.bincount(
            (mix64(np.array([*token_ids, 1], np.uint64)) % 256).astype(int),
            minlength=256,
        )
        point = (
            (np.tanh(np.sqrt(counts / counts.sum()) @ projection) + 1) / 2 * (2**15 - 1)
        )
        sort_keys.append((compute_hilbert_keys(point[None], 15)[0], doc_id))
    first_chunks_df = (
        pack_documents(create_documents_df(spark, list(enumerate(texts))))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert [chunk.doc_id for chunk in first_chunks_df.collect()] == [
        doc_id for _, doc_id in sorted(sort_keys)
    ]


def test_pads_only_non_power_of_two_lengths(spark):
    chunks = [(7, 0, 0, 3, b"\5\0\0\0" * 3), (8, 1, 0, 4, b"\6\0\0\0" * 4)]
    df = spark.createDataFrame(
        chunks,
        "doc_id long, sequence_id long, offset long, length long, token_ids binary",
    )
    sequences = sorted(
        assemble_sequences(df, sequence_length=8, padding_id=9).collect()
    )
    assert [np.frombuffer(s.token_ids, "<u4").tolist() for s in sequences] == [
        [5, 5, 5, 9, 9, 9, 9, 9],
        [6, 6, 6, 6],
    ]
