"""Joins and sweep-line operations on genomic intervals.

An interval consists of ``seqname``, ``start_pos`` and ``end_pos`` (1-based, inclusive) and ``strand``. Two
intervals overlap if they share a position and their strands are equal or either is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.interval_bins import INTERVAL_COLUMNS, BinnedIntervals
from cellmill.operators.joins import lookup_join
from cellmill.operators.ordering import with_running_aggregates
from cellmill.operators.sweep import sweep_join
from cellmill.workspace import checkpoint


def overlap_join(
    left: DataFrame, right: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per overlapping pair, with ``right``'s range as ``other_start`` and ``other_end``.

    Duplicate rows of ``right`` count once. With ``keep_unmatched``, every left row appears at least once, with nulls
    on the right if unmatched. A null-padded row can also appear alongside real matches, which is fine for aggregation.

    ``right`` is scanned first to estimate its size, so it should be the smaller side and materialized or cheap to
    recompute. It is binned and broadcast if it fits; otherwise a sweep-line join runs over equally sized ranges.
    """
    return _dispatch_overlap_join(left, right, "left" if keep_unmatched else "inner")


def flag_overlaps(
    left: DataFrame, right: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the rows that overlap any row of ``right``.

    ``key`` must uniquely identify a left row and contain no nulls.
    """
    intervals = left.select(
        *key, *(column for column in INTERVAL_COLUMNS if column not in key)
    )
    matched = _find_overlapping_intervals(intervals, right).select(
        *key, F.lit(True).alias(flag_column)
    )
    return left.join(matched, list(key), "left").select(
        *left.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def overlap_semi_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that overlap any row of ``right``, once each."""
    return (
        flag_overlaps(left, right, key, "_overlaps")
        .filter("_overlaps")
        .drop("_overlaps")
    )


def overlap_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that overlap no row of ``right``."""
    return (
        flag_overlaps(left, right, key, "_overlaps")
        .filter("not _overlaps")
        .drop("_overlaps")
    )


def mask_overlaps(
    base: DataFrame, preferred: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``verdict``: 'direct' if a row overlaps ``preferred``, 'indirect' if it overlaps a direct row, else 'kept'.

    The second hop also masks the remaining parts of a displaced gene; masking does not propagate further. Both
    hops use only the key and interval columns. ``base`` is read three times, so it should be materialized.
    """
    intervals = base.select(
        *key, *(column for column in INTERVAL_COLUMNS if column not in key)
    )
    direct_overlaps = checkpoint(_find_overlapping_intervals(intervals, preferred))
    verdicts = direct_overlaps.select(*key, F.lit("direct").alias("verdict"))
    verdicts = verdicts.union(
        _find_overlapping_intervals(intervals, direct_overlaps).select(
            *key, F.lit("indirect")
        )
    )
    masked = lookup_join(
        base, verdicts.groupBy(*key).agg(F.min("verdict").alias("verdict")), key
    )
    return masked.select(
        *base.columns, F.coalesce("verdict", F.lit("kept")).alias("verdict")
    )


def overlap_length() -> Column:
    """Return the number of positions shared by the two intervals in an ``overlap_join`` row."""
    return F.least("end_pos", "other_end") - F.greatest("start_pos", "other_start") + 1


def compute_coverage(intervals: DataFrame, track_key: Sequence[str]) -> DataFrame:
    """Return the maximal runs of constant, positive ``depth`` on each track.

    Intervals are pre-aggregated to a net depth change per position before the shuffle, so even a
    locus with a third of all reads causes no skew.
    """
    endpoints = F.array(
        F.struct(F.col("start_pos").alias("position"), F.lit(1).alias("change")),
        F.struct((F.col("end_pos") + 1).alias("position"), F.lit(-1).alias("change")),
    )
    changes = (
        intervals.select(*track_key, F.inline(endpoints))
        .groupBy(*track_key, "position")
        .agg(F.sum("change").alias("change"))
    )
    depth_before_change = with_running_aggregates(
        checkpoint(changes.filter(F.col("change") != 0)),
        track_key,
        ["position"],
        sums={"depth": F.col("change")},
        maxima={"start_pos": F.col("position")},
        include_current=False,
    )
    covered_runs = depth_before_change.filter(F.col("depth") > 0)
    return covered_runs.select(
        *track_key, "start_pos", (F.col("position") - 1).alias("end_pos"), "depth"
    )


def label_loci(intervals: DataFrame, track_key: Sequence[str]) -> DataFrame:
    """Add ``locus_start``, which is the same for distinct intervals that overlap directly or transitively."""
    order = ["start_pos", "end_pos"]
    with_max_end = with_running_aggregates(
        checkpoint(intervals),
        track_key,
        order,
        maxima={"reach": F.col("end_pos")},
        include_current=False,
    )
    new_locus_start = F.when(
        F.col("reach").isNull() | (F.col("reach") < F.col("start_pos")),
        F.col("start_pos"),
    )
    return with_running_aggregates(
        checkpoint(with_max_end),
        track_key,
        order,
        maxima={"locus_start": new_locus_start},
    ).drop("reach")


def _find_overlapping_intervals(left: DataFrame, right: DataFrame) -> DataFrame:
    return _dispatch_overlap_join(
        left, right.select(*INTERVAL_COLUMNS), "left_semi"
    ).distinct()


def _dispatch_overlap_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    binned = BinnedIntervals(right)
    return (
        binned.join_to(left, how)
        if binned.is_small or left.isStreaming
        else sweep_join(left, right, how)
    )
