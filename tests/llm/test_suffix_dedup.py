"""Test suffix arrays against naive sorting, and suffix deduplication against brute-force substring counting."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill.llm.suffix_array import build_lcp_array, build_suffix_array
from cellmill.llm.suffix_dedup import remove_repeated_bytes
from cellmill.workspace import with_default_setting
from tests.llm.corpora import (
    texts_by_id,
    apply_random_edits,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a" * 37, b"ab" * 20, b"abc"]), min_size=1
).map(b"".join)


def brute_force(rows, width):
    texts = {
        doc_id: (text or "").encode() for doc_id, text in texts_by_id(rows).items()
    }
    counts = Counter(
        text[i : i + width]
        for text in texts.values()
        for i in range(len(text) - width + 1)
    )
    expected = {}
    for doc_id, text in texts.items():
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removed[i : i + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        expected[doc_id] = (
            kept_bytes,
            len(text),
            removed.sum(),
            [(run[0], run[-1] + 1) for run in runs],
        )
    return expected


def run_suffix_dedup(spark, rows, **options):
    return collect_by_doc_id(
        remove_repeated_bytes(create_documents_df(spark, rows), **options),
        "kept",
        "n_bytes",
        "n_removed",
        "spans",
    )


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([np.uint8, np.uint32]), st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive_sort_up_to_depth(text, symbol_type, depth):
    symbols = np.frombuffer(text, np.uint8).astype(symbol_type)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    suffix_array = build_suffix_array(symbols, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert prefixes == sorted(text[i : i + depth] for i in range(len(text)))
    assert build_lcp_array(symbols, suffix_array, depth).tolist() == [
        0,
        *(len(commonprefix(p)) for p in pairwise(prefixes)),
    ]


def test_sorts_shard_too_large_for_packed_keys():
    text = random.Random(0).randbytes(2**20 + 5) * 2
    prefixes = np.ndarray(len(text), "S12", text + bytes(12), strides=(1,))
    sorted_prefixes = prefixes[build_suffix_array(np.frombuffer(text, np.uint8), 12)]
    assert np.all(sorted_prefixes[:-1] <= sorted_prefixes[1:])


def test_removes_duplicate_documents_passages_and_periodic_text(spark):
    rng = random.Random(1)
    passage = random_text(rng, 90)
    long_text = random_text(rng, 40_000)
    digits = "".join(rng.choices("0123456789", k=400))
    rows = with_edge_case_rows(
        [
            *(
                f"{random_text(rng, 30)} {apply_random_edits(rng, passage, n_edits)} {random_text(rng, 30)}"
                for n_edits in (0, 0, 1, 2, 9)
            ),
            *[
                f"<{digits[:200]}>",
                f"[{digits[:200]}]",
                f"<{digits[201:]}>",
                f"[{digits[201:]}]",
            ],
            *["x" * 200, "y" * 201, "hé" * 3000, passage, passage],
            *[
                long_text,
                long_text[100_000:140_000],
                long_text[5000:5120],
                long_text[5120:5240],
            ],
        ]
    )
    assert run_suffix_dedup(spark, rows) == brute_force(rows, 200)


@pytest.mark.parametrize("width", [2, 24])
def test_high_frequency_passages_are_merged_across_shards(spark_at_scale, width):
    rng = random.Random(width)

    def random_noise():
        return "".join(
            rng.choices(
                "\0é" if width > 2 else "\0abcdefghijklmnopqrstuvwxyzé",
                k=rng.randint(0, 14),
            )
        )

    rows = [
        (doc_id, f"{random_noise()}a passage shared{random_noise()}")
        for doc_id in range(150)
    ]
    assert run_suffix_dedup(
        spark_at_scale, rows, min_bytes=width, copies_per_shard=4
    ) == brute_force(rows, width)


def test_dedup_runs_while_another_job_holds_temporary_spark_setting(spark):
    rows = [(1, "one shared passage"), (2, "a shared passage too")]
    with with_default_setting(spark, "spark.cellmill.example", "lent"):
        assert run_suffix_dedup(spark, rows, min_bytes=8) == brute_force(rows, 8)
