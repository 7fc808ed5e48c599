"""Tests for interval joins and sweep-line operators against brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellmill.operators.interval_bins import BinnedIntervals
from cellmill.operators.intervals import (
    compute_coverage,
    label_loci,
    mask_overlaps,
    overlap_anti_join,
    overlap_join,
    overlap_semi_join,
)
from cellmill.operators.support import compute_feature_coverage
from cellmill.operators.sweep import sweep_join
from tests.compare import rows

INTERVAL_SCHEMA = "seqname string, start_pos long, end_pos long, strand string"


def random_intervals(seed, size):
    """Generate intervals with lengths across many orders of magnitude, often starting or ending on a bin boundary."""
    rng = random.Random(seed)
    boundaries = [
        2**bits + offset
        for bits in (0, 5, 7, 13, 17, 19, 23, 26, 40, 59)
        for offset in (-1, 0, 1)
    ]
    starts = [rng.choice([-2, *boundaries]) for _ in range(size)]
    return [
        (
            idx,
            rng.choice("12"),
            start,
            start + rng.choice(boundaries),
            rng.choice(["+", "-", None]),
        )
        for idx, start in enumerate(starts)
    ]


def overlaps(a, b):
    return (
        a[1] == b[1]
        and a[2] <= b[3]
        and b[2] <= a[3]
        and (a[4] == b[4] or None in (a[4], b[4]))
    )


@pytest.mark.parametrize("longest", [100, 2**18, 2**60])
def test_overlap_join_returns_each_overlap_exactly_once(any_spark, longest):
    left = random_intervals(1, 300)
    right = [row for row in random_intervals(2, 200) if row[3] - row[2] <= longest]
    joined_df = overlap_join(
        any_spark.createDataFrame(left, f"a int, {INTERVAL_SCHEMA}"),
        any_spark.createDataFrame(right, f"b int, {INTERVAL_SCHEMA}"),
    )
    assert rows(joined_df, "a", "b") == [
        (a[0], b[0]) for a in left for b in right if overlaps(a, b)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_sweep_join_with_small_ranges_matches_binned_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    left_df = session.createDataFrame(
        random_intervals(3, 300), f"a int, {INTERVAL_SCHEMA}"
    )
    right_df = session.createDataFrame(
        random_intervals(4, 200), f"b int, {INTERVAL_SCHEMA}"
    ).filter("end_pos - start_pos < 200")
    sweep_df = sweep_join(left_df, right_df, how, rows_per_range=16)
    binned_df = BinnedIntervals(right_df).join_to(left_df)
    if how == "inner":
        assert rows(sweep_df) == rows(binned_df)
    else:
        assert rows(sweep_df) == rows(
            left_df.join(binned_df.drop(*left_df.columns[1:]), "a", how)
        )


def test_sweep_join_balances_partitions_with_skewed_locus(spark_at_scale):
    start_expr = "if(id % 3 = 0, 500000, id * 11)"
    interval_exprs = (
        "'1' as seqname",
        f"{start_expr} as start_pos",
        f"{start_expr} + 21 as end_pos",
        "'+' as strand",
    )
    hits_df = spark_at_scale.range(90_000).selectExpr("id as a", *interval_exprs)
    genes_df = spark_at_scale.range(10_000).selectExpr(
        "id", "'1'", "id * 100", "id * 100 + 99", "'+'"
    )
    joined_df = overlap_join(hits_df, genes_df.toDF("b", *hits_df.columns[1:]))
    hits_per_partition = [
        n_hits
        for _, n_hits in rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count_distinct("a"))
        )
    ]
    assert sum(hits_per_partition) == 90_000
    assert max(hits_per_partition) < 1.25 * 90_000 / 3


def test_feature_coverage_matches_hand_computed_values(spark):
    hits = [
        *(
            (1, "s", 1, "1", 8, 14, "+"),
            (2, "s", 1, "1", 8, 14, "+"),
            (3, "t", 1, "1", 13, 16, "-"),
        ),
        *((4, "t", 2, "1", 18, 19, "+"), (4, "t", 2, "1", 19, 30, "+")),
    ]
    annotation = [
        (1, "g", "gene", "1", 11, 20, "+"),
        (2, "g", "exon", "1", 11, 20, None),
        (3, "h", "gene", "2", 1, 9, "+"),
    ]
    coverage_df = compute_feature_coverage(
        spark.createDataFrame(
            hits, f"read_id long, sample_id string, nh int, {INTERVAL_SCHEMA}"
        ),
        spark.createDataFrame(
            annotation,
            f"row_no long, gene_id string, feature_type string, {INTERVAL_SCHEMA}",
        ),
    )
    assert rows(coverage_df) == [
        (1, "g", "gene", 4, 3, 2, 7, 1.2, 2, 11),
        (2, "g", "exon", 5, 4, 2, 9, 1.6, 3, 13),
        (3, "h", "gene", 0, 0, 0, 0, 0.0, 0, None),
    ]


def test_keep_unmatched_retains_unmatched_and_null_interval_rows(any_spark):
    left_df = any_spark.createDataFrame(
        [(1, "1", 5, 9, "+"), (2, "1", 50, 2**40, "+"), (3, None, None, None, None)],
        f"a int, {INTERVAL_SCHEMA}",
    )
    right_df = any_spark.createDataFrame(
        [(7, "1", 9, 20, None)], f"b int, {INTERVAL_SCHEMA}"
    )
    assert rows(overlap_join(left_df, right_df, keep_unmatched=True), "a", "b") == [
        (1, 7),
        (2, None),
        (3, None),
    ]
    assert rows(overlap_join(left_df, right_df.limit(0), keep_unmatched=True), "a") == [
        (1,),
        (2,),
        (3,),
    ]


def test_intervals_are_closed_and_null_strand_matches_either_strand(spark):
    candidates = [
        (1, "1", 20, 30, "+"),
        (2, "1", 21, 30, "+"),
        (3, "1", 15, 18, "-"),
        (4, "1", 15, 18, None),
    ]
    left_df = spark.createDataFrame(candidates, f"a int, {INTERVAL_SCHEMA}")
    right_df = spark.createDataFrame([("1", 10, 20, "+")] * 3, INTERVAL_SCHEMA)
    assert rows(overlap_semi_join(left_df, right_df, ["a"]), "a") == [(1,), (4,)]
    assert rows(overlap_anti_join(left_df, right_df, ["a"]), "a") == [(2,), (3,)]


def test_mask_overlaps_stops_after_two_hops(spark):
    base_df = spark.createDataFrame(
        [(1, "1", 18, 40, "+"), (2, "1", 35, 60, "+"), (3, "1", 55, 80, "+")],
        f"a int, {INTERVAL_SCHEMA}",
    )
    masked_df = mask_overlaps(
        base_df, spark.createDataFrame([("1", 10, 20, "+")], INTERVAL_SCHEMA), ["a"]
    )
    assert rows(masked_df, "a", "verdict") == [
        (1, "direct"),
        (2, "indirect"),
        (3, "kept"),
    ]


def test_coverage_matches_per_position_counts(spark):
    rng = random.Random(3)
    intervals = [
        (start, start + rng.choice([0, 499, 20_000]))
        for start in rng.choices(range(0, 90_000, 500), k=40)
    ]
    df = spark.createDataFrame(
        [("1", *interval, "+") for interval in intervals], INTERVAL_SCHEMA
    )
    segments = rows(compute_coverage(df, ["seqname"]), "start_pos", "end_pos", "depth")
    assert {
        pos: depth for start, end, depth in segments for pos in range(start, end + 1)
    } == Counter(pos for start, end in intervals for pos in range(start, end + 1))
    assert not any(
        a[1] + 1 == b[0] and a[2] == b[2] for a, b in zip(segments, segments[1:])
    )


def test_label_loci_groups_transitively_overlapping_intervals(spark):
    intervals = [
        (1, 100_000),
        (5, 6),
        (50_000, 50_001),
        (100_000, 100_010),
        (100_011, 100_020),
    ]
    loci_df = label_loci(
        spark.createDataFrame(
            [("1", *interval, "+") for interval in intervals], INTERVAL_SCHEMA
        ),
        ["seqname"],
    )
    assert [locus for _, locus in rows(loci_df, "start_pos", "locus_start")] == [
        1,
        1,
        1,
        1,
        100_011,
    ]
