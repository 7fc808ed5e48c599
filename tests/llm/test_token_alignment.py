"""Test cross-tokenizer alignment against encoding each full text with tokenizers and SentencePiece."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellmill.llm import jobs, token_alignment
from cellmill.llm.encoder import token_to_bytes
from cellmill.llm.fragments import Fragment, build_fragments
from cellmill.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    align_tokenizations,
    count_links,
    score_links,
    summarise_alignments,
)
from cellmill.llm.tokenizer_pair import TokenizerPair
from cellmill.llm.vocabularies import resolve_tokenizer_path
from tests.compare import rows, table_rows
from tests.llm.corpora import (
    texts_by_id,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)

A = Tokenizer.from_file(str(resolve_tokenizer_path(None, "byte_bpe_50k.json")))
A.encode_special_tokens = True
TOKENIZER_B = SentencePieceProcessor(
    model_file=str(resolve_tokenizer_path(None, "piece_bpe_32k.model"))
)
TOKEN_BYTES_A = {
    token_id: token_to_bytes(token) for token, token_id in A.get_vocab().items()
}
TOKEN_BYTES_B = [
    (
        bytes([int(piece[1:-1], 16)])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )
    for piece in TOKENIZER_B.id_to_piece(list(range(TOKENIZER_B.vocab_size())))
]
LOCAL_PAIR = TokenizerPair()

TEXT_SNIPPETS = [
    *(" ", "  ", "\n", "\n\n", "\r\n", "\t", "\xa0", "　", " ", "\x85", "\x1c", "\0"),
    *(
        "'",
        "'s",
        "'ll",
        "l",
        "s",
        "re",
        "the",
        "ing",
        "qz",
        "A",
        "é",
        "à",
        "ß",
        "ﬁ",
        "漢",
        "字",
        "。",
        "😀",
        "Σ",
        "ก",
    ),
    *(
        "1",
        "000",
        ".",
        "!?",
        ");",
        "-",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ),
]
edge_case_texts = st.lists(st.sampled_from(TEXT_SNIPPETS), min_size=1, max_size=25).map(
    "".join
)


def reference_groups(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    if not text:
        return []
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = TOKENIZER_B.encode(text)
    a_bytes = [TOKEN_BYTES_A[token_id] for token_id in a_ids]
    b_bytes = [TOKEN_BYTES_B[token_id] for token_id in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_by_end = dict(zip(accumulate(map(len, a_bytes)), a_ids))
    b_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_by_end | b_by_end):
        for side, id_by_end in zip(groups[-1], (a_by_end, b_by_end)):
            side += [id_by_end[end]] if end in id_by_end else []
        if end in a_by_end and end in b_by_end:
            groups.append(([], []))
    return groups[:-1]


def as_alignment(groups):
    ids = [
        [token_id for group in groups for token_id in group[side]] for side in (0, 1)
    ]
    return (*ids, *([len(group[side]) for group in groups] for side in (0, 1)))


def plain_digest(groups):
    serialized = ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )
    return sha256(serialized.encode()).hexdigest() if groups else ""


def reference_report(texts):
    groups = {doc_id: reference_groups(text) for doc_id, text in texts.items()}
    links = {
        doc_id: [(a[-1], b[-1]) for a, b in doc_groups]
        for doc_id, doc_groups in groups.items()
    }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return sorted(
        (
            doc_id,
            *map(len, as_alignment(doc_groups)),
            sum(counts[link] == max_counts[link[1]] for link in links[doc_id]),
            sum(counts[link] for link in links[doc_id]),
            plain_digest(doc_groups),
        )
        for doc_id, doc_groups in groups.items()
    )


def any_ranges(text, size):
    """Return fixed-size byte ranges. Each carries the full text, so ranges never need to be merged."""
    return [
        (text, start, min(start + size, len(text) + 1))
        for start in range(0, len(text) + 1, size)
    ]


def local_fragments(text, size, chunker):
    texts, starts, ends = zip(*chunker(text.encode(), size))
    columns = build_fragments(
        LOCAL_PAIR, LOCAL_PAIR.encode(pa.array(texts)), np.array(starts), np.array(ends)
    )
    return list(Fragment.from_rows(pa.table(columns)))


def content(fragment):
    return pa.table(fragment.to_row()).to_pylist()


@pytest.mark.parametrize("cut", [LOCAL_PAIR.chunks, any_ranges])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(edge_case_texts, st.integers(1, 12), st.randoms(use_true_random=False))
def test_fragment_merge_is_associative_and_matches_reference(cut, text, size, rng):
    fragments = local_fragments(text, size, cut)
    left_fold = sum(fragments, Fragment())
    while len(fragments) > 1:
        i = rng.randrange(len(fragments) - 1)
        fragments[i : i + 2] = [fragments[i] + fragments[i + 1]]
    merged = fragments[0] + Fragment()

    assert content(merged) == content(left_fold)
    assert not any(
        len(part)
        for side in (merged.a, merged.b)
        for part in (side.prefix, side.suffix)
    )
    actual = tuple(
        part.tolist()
        for part in (merged.a.closed, merged.b.closed, merged.a.sizes, merged.b.sizes)
    )
    assert actual == as_alignment(reference_groups(text))


def test_ranges_can_end_inside_alignment_groups():
    text = f"{random_text(random.Random(1), 200)} 100000000000"
    assert any(
        fragment.has_cut and len(fragment.a.suffix)
        for fragment in local_fragments(text, 7, LOCAL_PAIR.chunks)
    )
    assert any(
        not fragment.has_cut and len(fragment.b.prefix)
        for fragment in local_fragments(text, 2, any_ranges)
    )


@pytest.mark.parametrize(
    ("text", "min_chunks"),
    [("a" * 20_000, 1), ("漢字と仮名。" * 1000, 100), (" " * 20_000, 1)],
)
def test_text_without_spaces_or_split_points_is_not_copied_into_every_chunk(
    text, min_chunks
):
    chunks = list(LOCAL_PAIR.chunks(f"one {text} two".encode(), 100))
    assert len(chunks) >= min_chunks
    assert sum(len(chunk.text) for chunk in chunks) < 3 * len(text.encode())


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(2**20, 16), (41, 20)])
def test_edge_case_alignment_is_independent_of_chunk_size(spark, chunk_bytes, fan_in):
    rng = random.Random(2)
    lossy_texts = ["a▁b", f"{random_text(rng, 300)}▁{random_text(rng, 300)}"]
    corpus = with_edge_case_rows(
        [
            *(
                "".join(rng.choices(TEXT_SNIPPETS, k=rng.randint(1, 60)))
                for _ in range(150)
            ),
            *lossy_texts,
        ]
    )
    actual = collect_by_doc_id(
        align_tokenizations(
            create_documents_df(spark, corpus), TokenizerPair(), chunk_bytes, fan_in
        ),
        *ALIGNMENT_COLUMNS,
    )
    assert actual == {
        doc_id: as_alignment(reference_groups(text))
        for doc_id, text in texts_by_id(corpus).items()
    }
    assert actual[150] == actual[151] == actual[-1] == actual[-2] == ([], [], [], [])


def test_sections_are_bounded_and_aggregate_to_full_text_report(spark):
    rng = random.Random(4)
    long_texts = [
        random_text(rng, 250)[:1300],
        "".join(rng.choices(TEXT_SNIPPETS, k=400)),
        "1000000000, " * 100,
    ]
    single_row_texts = [long_texts[0][:200], "1" * 1200, "short", "", None]
    texts = dict(
        enumerate(
            [*long_texts, f"{long_texts[0]}▁", long_texts[0][:390], *single_row_texts]
        )
    )
    alignments = align_tokenizations(
        create_documents_df(spark, list(texts.items())),
        TokenizerPair(),
        7,
        6,
        row_bytes=400,
    )

    section_counts = collect_by_doc_id(
        alignments.filter("section_no is not null").groupBy("doc_id").count(), "count"
    )
    assert set(section_counts) == {0, 1, 2, 3, 4}
    assert alignments.filter("doc_id <= 3 and size(a_sizes) > 50").isEmpty()
    assert rows(
        summarise_alignments(score_links(alignments, count_links(alignments)))
    ) == reference_report(texts)


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    schema = (
        f"doc_id long, {', '.join(f'{name} array<int>' for name in ALIGNMENT_COLUMNS)}"
    )
    counted_rows = [
        (1, [1, 2, 9, 3], [7, 7, 7], [1, 1, 2], [1, 1, 1]),
        (2, [2, 1], [8, 7, 7], [1, 1], [2, 1]),
    ]
    counts = count_links(spark.createDataFrame(counted_rows, schema))
    assert rows(counts) == [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False)]

    held_out_rows = [
        (3, [0, 3, 5], [0, 7, 7], [1, 1, 1], [1, 1, 1]),
        (4, [], [], [], []),
    ]
    scored = score_links(
        spark.createDataFrame(counted_rows + held_out_rows, schema), counts
    )
    assert collect_by_doc_id(scored, "n_links", "n_best", "count_sum") == {
        1: (3, 2, 5),
        2: (2, 2, 4),
        3: (3, 0, 1),
        4: (0, 0, 0),
    }


def test_digests_are_independent_of_batch_size(monkeypatch):
    groups = [
        reference_groups(text)
        for text in (
            None,
            random_text(random.Random(3), 40),
            "",
            "a",
            "a b c d e f g h i",
            None,
        )
    ]
    columns = [
        pa.array(column, pa.list_(pa.int32()))
        for column in zip(*map(as_alignment, groups))
    ]
    for batch_size in (1, 3, 1000):
        monkeypatch.setattr(token_alignment, "_GROUPS_PER_STEP", batch_size)
        assert token_alignment._digests(*columns).to_pylist() == list(
            map(plain_digest, groups)
        )


def test_job_matches_reference(run, spark, sample_dir, sample_documents):
    expected = reference_report(
        {doc_id: document["text"] for doc_id, document in sample_documents.items()}
    )
    assert (
        table_rows(run(jobs.tokenizer_alignment, spark, sample_dir).result) == expected
    )
