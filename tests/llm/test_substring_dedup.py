"""Test the FM-index against naive search, and substring deduplication against a brute-force sliding window."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill.llm import ragged
from cellmill.llm.fm_index import FMIndex
from cellmill.llm.substring_dedup import remove_repeated_words
from cellmill.workspace import with_default_setting
from tests.llm.corpora import (
    texts_by_id,
    apply_random_edits,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)

PIECES = [b"\0", b"\1", b"\2", b"\11", b"\0" * 40, b"\0\1\2" * 20]
DATED_TEXTS = st.lists(
    st.tuples(st.lists(st.sampled_from(PIECES)).map(b"".join), st.integers(0, 5)),
    min_size=1,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, width):
    seen, expected = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        words = split(text)
        windows = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        expected[doc_id] = (
            [word for pos, word in enumerate(words) if pos not in removed],
            len(words),
            len(removed),
        )
        seen.update(windows)
    return expected


def run_substring_dedup(spark, rows, **options):
    result = collect_by_doc_id(
        remove_repeated_words(create_documents_df(spark, rows), **options),
        "text",
        "n_words",
        "n_removed",
    )
    return {
        doc_id: (split(text), *counts) for doc_id, (text, *counts) in result.items()
    }


def as_arrays(dated_texts):
    texts, dates = zip(*dated_texts)
    return (
        np.array(list(b"".join(texts)), np.int32),
        ragged.lengths_to_bounds(list(map(len, texts))),
        np.array(dates),
    )


@settings(deadline=None, max_examples=40)
@given(DATED_TEXTS, DATED_TEXTS, st.integers(1, 60))
def test_matching_statistics_return_longest_matches_in_earlier_texts(
    indexed_texts, query_texts, max_length
):
    def longest_match_length(query, date):
        earlier_texts = [
            text for text, other_date in indexed_texts if other_date < date
        ]
        return sum(
            any(query[:length] in text for text in earlier_texts)
            for length in range(1, len(query) + 1)
        )

    expected = [
        longest_match_length(text[pos : pos + max_length], date)
        for text, date in query_texts
        for pos in range(len(text))
    ]
    assert (
        FMIndex(*as_arrays(indexed_texts), max_length)
        .matching_statistics(*as_arrays(query_texts))
        .tolist()
        == expected
    )


def test_matches_brute_force_on_duplicate_passages_and_periodic_text(spark):
    rng = random.Random(1)
    passage = random_text(rng, 200)
    at_threshold = random_text(rng, 50)
    below_threshold = random_text(rng, 49)
    long_text = random_text(rng, 135_000)
    rows = with_edge_case_rows(
        [
            *(
                f"{random_text(rng, 30)} {apply_random_edits(rng, passage, n_edits)} {random_text(rng, 30)}"
                for n_edits in (3, 2, 0, 1, 0, 30)
            ),
            *[
                f"1 {at_threshold} 2",
                "3 " + at_threshold.replace(" ", "\r\n\t ") + " 4",
                f"5 {below_threshold} 6",
                f"7 {below_threshold} 8",
            ],
            *[
                at_threshold.upper(),
                "la " * 5000,
                "la " * 60,
                (random_text(rng, 60) + " ") * 3,
            ],
            *[long_text, " ".join(long_text.split()[130_000:132_000])],
        ]
    )
    assert run_substring_dedup(spark, rows) == brute_force(rows, 50)


@pytest.mark.parametrize("copies_per_shard", [3, 16])
def test_skewed_passages_are_deduplicated_across_shard_levels(
    spark_at_scale, copies_per_shard
):
    rng = random.Random(copies_per_shard)

    def random_filler():
        return " ".join(rng.choices("abcd", k=rng.randint(0, 5)))

    rows = [
        (doc_id, f"{random_filler()} this passage is shared by all {random_filler()}")
        for doc_id in range(90)
    ]
    assert run_substring_dedup(
        spark_at_scale, rows, min_words=8, copies_per_shard=copies_per_shard
    ) == brute_force(rows, 8)


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, "Title\n\na\tb c\n\nEnd.\n")]
    )
    assert collect_by_doc_id(remove_repeated_words(docs_df, 3), "text", "spans")[2] == (
        "Title\n\n\n\nEnd.\n",
        [(1, 4)],
    )


def test_deduplicates_while_another_job_temporarily_sets_spark_conf(spark):
    rows = [(1, "one shared run of words"), (2, "a shared run of words too")]
    with with_default_setting(spark, "spark.cellmill.example", "lent"):
        assert run_substring_dedup(spark, rows, min_words=3) == brute_force(rows, 3)
