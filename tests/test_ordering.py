"""Tests for running aggregates, row numbering and unique names on groups that span many blocks and partitions."""

import random
from itertools import accumulate, count

from pyspark.sql import functions as F

from cellmill.operators.naming import make_unique
from cellmill.operators.ordering import (
    BLOCK_BITS,
    forward_fill,
    with_row_numbers,
    with_running_aggregates,
)
from tests.compare import rows

BLOCK_SIZE = 2**BLOCK_BITS


def unique_names(names, separator):
    reserved, seen, result = set(names), set(), []
    for name in names:
        if name is not None and name in seen:
            name = next(
                candidate
                for n in count(1)
                if (candidate := f"{name}{separator}{n}") not in reserved
            )
        reserved.add(name)
        seen.add(name)
        result.append(name)
    return result


def test_running_sum_and_max_carry_across_blocks(any_spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-3 * BLOCK_SIZE, 9 * BLOCK_SIZE), 60)) + [2**50]
    values = [rng.randint(-9, 9) for _ in positions]
    data = [
        (group, position, value)
        for group in ("a", None)
        for position, value in zip(positions, values)
    ]
    df = any_spark.createDataFrame(data, "group string, place long, value long")
    aggregates = {"sums": {"total": F.col("value")}, "maxima": {"top": F.col("value")}}
    cumulative = list(zip(accumulate(values), accumulate(values, max)))

    for include_current, expected in [
        (True, cumulative),
        (False, [(None, None), *cumulative[:-1]]),
    ]:
        result_df = with_running_aggregates(
            df, ["group"], ["place"], **aggregates, include_current=include_current
        )
        assert [
            row[2:] for row in rows(result_df, "group", "place", "total", "top")
        ] == expected * 2


def test_forward_fill_carries_across_all_null_blocks(spark):
    df = spark.createDataFrame(
        zip(range(0, 6 * BLOCK_SIZE, BLOCK_SIZE), [None, "y", None, None, "x", None]),
        "line long, name string",
    )
    filled_df = forward_fill(df, [], ["line"], {"latest": F.col("name")})
    assert [latest for _, latest in rows(filled_df, "line", "latest")] == [
        None,
        "y",
        "y",
        "y",
        "x",
        "x",
    ]


def test_row_numbering_handles_skewed_group(any_spark):
    df = any_spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, 99).otherwise(F.col("id") % 7).alias("group"), "id"
    )
    numbered_df = with_row_numbers(df, "n", [F.desc("id")])
    assert rows(numbered_df, "id", "n") == [
        (value, 3000 - value) for value in range(3000)
    ]

    counters = {}
    for group, _, row_number in rows(
        with_row_numbers(df, "n", ["id"], within=["group"]), "group", "id", "n"
    ):
        assert row_number == next(counters.setdefault(group, count(1)))


def test_make_unique_skips_existing_suffixes(spark):
    df = spark.createDataFrame(
        enumerate(["a", "a", "a_1", None, "a", None]), "line long, name string"
    )
    assert [name for _, name in rows(make_unique(df, {"name": "_"}, [], ["line"]))] == [
        "a",
        "a_2",
        "a_1",
        None,
        "a_3",
        None,
    ]


def test_make_unique_matches_sequential_reference(any_spark):
    rng = random.Random(2)
    name_pool = [
        "a",
        "a",
        "a",
        "",
        None,
        "a.1",
        "a.2",
        "a.4",
        "a.5",
        "a.01",
        "a.0",
        "a.1.1",
        ".1",
        "1",
        "a.",
        "a.1\n",
    ]
    names_by_file = {
        file: rng.choices(name_pool, k=rng.randint(1, 25)) for file in range(60)
    }
    data = [
        (file, idx * BLOCK_SIZE // 4, name)
        for file, names in names_by_file.items()
        for idx, name in enumerate(names)
    ]
    unique_df = make_unique(
        any_spark.createDataFrame(data, "file int, line long, name string"),
        {"name": "."},
        ["file"],
        ["line"],
    )
    assert [name for *_, name in rows(unique_df)] == [
        name for names in names_by_file.values() for name in unique_names(names, ".")
    ]


def test_make_unique_handles_duplicates_and_suffixes_exceeding_block_size(spark):
    n_rows = 6 * BLOCK_SIZE
    df = spark.range(n_rows).selectExpr(
        "id as line", "if(id % 2 = 0, 'a', concat('a_', id)) as name"
    )
    unique_df = make_unique(df, {"name": "_"}, [], ["line"])
    assert (
        unique_df.filter("name = if(line = 0, 'a', concat('a_', line))").count()
        == n_rows
    )
