"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from os.path import commonprefix

import pytest

from cellmill.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    texts_by_id,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    with_edge_case_rows,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, max_edits):
    seen_lines, expected = [], {}
    for doc_id, text in texts_by_id(rows).items():
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\r"):
                removed += [line_no] * any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                )
                seen_lines.append(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected[doc_id] = (None if text is None else deduped_text, len(lines), removed)
    return expected


def run_line_dedup(spark, rows, **options):
    return collect_by_doc_id(
        dedup_lines(create_documents_df(spark, rows), **options),
        "text",
        "n_lines",
        "removed_lines",
    )


def add_typo(rng, line):
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "x", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


def test_matches_brute_force_across_line_lengths_and_edit_positions(spark):
    rng, lines = random.Random(1), []
    for length in [*range(1, 70), 127, 128, 500, 20_000]:
        original = random_text(rng, length)[:length]
        lines += [
            original,
            add_typo(rng, original),
            add_typo(rng, add_typo(rng, original)),
        ]
        lines += [
            other := random_text(rng, length)[:length],
            rng.choice([other + "!", "!" + other, other[:-1], other[1:]]),
        ]
    rng.shuffle(lines)
    rows = with_edge_case_rows(
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    )
    assert run_line_dedup(spark, rows) == brute_force(rows, 1)


@pytest.mark.parametrize("max_edits", [0, 2])
def test_matches_brute_force_with_custom_max_edits(spark, max_edits):
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(150)]
    rows = [(doc_id, "\n".join(lines[doc_id::20])) for doc_id in range(20)]
    assert run_line_dedup(spark, rows, max_edits=max_edits) == brute_force(
        rows, max_edits
    )


def test_removes_near_duplicates_of_removed_lines_and_keeps_blank_lines(spark_at_scale):
    rows = [(2, "Page 11 of 9\n\nPage 11 of 99\nend"), (1, "Page 1 of 9\n\nend\nend")]
    assert run_line_dedup(spark_at_scale, rows) == {
        1: ("Page 1 of 9\n\nend", 4, [3]),
        2: ("", 4, [0, 2, 3]),
    }
