"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re
from math import ceil

from cellmill.llm import decontamination
from cellmill.llm.decontamination import find_contamination
from tests.llm.corpora import (
    texts_by_id,
    apply_random_edits,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, width, is_match):
    windows = [
        (item_id, words[start : start + width])
        for item_id, text in items
        if (words := split(text))
        for start in range(max(len(words) - width + 1, 1))
    ]
    expected = {}
    for doc_id, text in texts_by_id(rows).items():
        words, matched_positions, matched_item_ids = split(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        expected[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return expected


def found(spark, rows, items, **options):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "0 window", "0 doc_id"
    )
    return collect_by_doc_id(
        find_contamination(create_documents_df(spark, rows), benchmark, **options),
        "n_words",
        "hit_words",
        "item_ids",
    )


def test_matches_full_partial_and_short_items(any_spark):
    rng = random.Random(1)
    first = random_text(rng, 25)
    second = random_text(rng, 14)
    null_id_text = random_text(rng, 10)
    items = [
        (10, first),
        (9, second),
        (9, second),
        (2, first[40:]),
        (None, null_id_text),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "Zebra"),
        (6, "blue whale"),
        (7, "one two three four"),
        (8, "la " * 12),
    ]
    nine_words, ten_words = (" ".join(second.split()[2 : 2 + n]) for n in (9, 10))
    rows = with_edge_case_rows(
        [
            *[
                first,
                f"{random_text(rng, 5)} {first} {second} 0 {first}",
                f"0 {nine_words} 0",
                f"0 {ten_words}",
                null_id_text,
            ],
            *[
                first.replace(" ", ",\n- ").replace("k", "K"),
                second.upper(),
                "la " * 9,
                "la " * 40,
            ],
            *[
                "A ZEBRA's stripes",
                "zebras",
                "blue",
                "whale",
                "blue_whale",
                "two three four one two three",
            ],
        ]
    )
    expected = brute_force(rows, items, 10, list.__eq__)
    assert expected[1][2] == [2, 9, 10]
    assert found(any_spark, rows, items) == expected


def test_fuzzy_matches_windows_by_shingle_overlap(spark):
    def is_fuzzy_match(window, candidate):
        bigram_starts = range(len(window) - 1)
        return sum(
            window[i : i + 2] == candidate[i : i + 2] for i in bigram_starts
        ) >= ceil(0.6 * len(bigram_starts))

    rng = random.Random(2)
    items = [(item_id, random_text(rng, 14)) for item_id in range(5)]
    rows = [
        (
            doc_id,
            f"{random_text(rng, 3)} {apply_random_edits(rng, rng.choice(items)[1], 4)} {random_text(rng, 3)}",
        )
        for doc_id in range(60)
    ]
    expected = brute_force(rows, items, 12, is_fuzzy_match)
    assert expected != brute_force(rows, items, 12, list.__eq__)
    assert (
        found(spark, rows, items, window=12, shingle_width=2, min_percent=60)
        == expected
    )


def test_empty_benchmark_yields_no_matches(spark):
    assert found(spark, [(1, "two words")], []) == {1: (2, [], [])}


def test_shared_instruction_yields_one_row_per_document_and_item(spark, monkeypatch):
    def spy_items_met(*dfs):
        matches_df = original_items_met(*dfs)
        row_counts.append(matches_df.count())
        return matches_df

    original_items_met = decontamination._items_met
    row_counts = []
    rng = random.Random(3)
    monkeypatch.setattr(decontamination, "_items_met", spy_items_met)
    instruction = random_text(rng, 40)
    items = [
        (item_id, f"{instruction} item{item_id} {random_text(rng, 10)}")
        for item_id in range(300)
    ]
    result = found(
        spark, [(doc_id, f"{instruction} end") for doc_id in range(20)], items
    )
    assert result == dict.fromkeys(range(20), (41, list(range(40)), list(range(300))))
    assert row_counts == [20 * 300]
