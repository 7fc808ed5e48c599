"""Interval overlap join for two large DataFrames, using a plane sweep over quantile-based range partitions.

The left side is sorted by position and split into ranges with equal row counts, splitting skewed loci if necessary.
Each right row is replicated to every range whose extent it overlaps. Left rows are therefore never replicated, each
pair is produced exactly once, and tasks are balanced without relying on adaptive query execution. A task buffers the
left rows of one range at a time, and streams the right rows and the output pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import cogroup_sorted_batches
from cellmill.operators.interval_bins import (
    INTERVAL_COLUMNS,
    OTHER_RANGE_ALIASES,
    BinnedIntervals,
)
from cellmill.operators.joins import get_shuffle_partition_count
from cellmill.workspace import checkpoint

ROWS_PER_RANGE = 2**16

_GROUP_KEY = ("_range", "seqname")
_PAIRS_PER_BATCH = 2**16


def sweep_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Perform an 'inner', 'left' or 'left_semi' join on interval overlap, with the same columns as ``overlap_join``.

    ``right`` is deduplicated, and rows with null coordinates never match. Sampling the range boundaries scans
    ``left`` an extra time, so it should be materialised or end in a shuffle.
    """
    n_partitions = get_shuffle_partition_count(left.sparkSession)
    sort_key = ("seqname", "start_pos")
    sorted_left = left.repartitionByRange(
        n_partitions, *sort_key, F.xxhash64(*left.columns)
    ).sortWithinPartitions(*sort_key)
    range_no = F.expr(f"monotonically_increasing_id() div {rows_per_range}")
    partitioned_left = checkpoint(
        sorted_left.withColumns({"_task": F.spark_partition_id(), "_range": range_no})
    )
    has_coordinates = F.expr(
        "seqname is not null and start_pos is not null and end_pos is not null"
    )

    extents = partitioned_left.filter(has_coordinates).groupBy("_task", *_GROUP_KEY)
    extents = checkpoint(
        extents.agg(
            F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos")
        )
    )
    replicated_right = BinnedIntervals(
        extents.withColumn("strand", F.lit(None).cast("string"))
    ).join_to(right.distinct())
    combined = (
        partitioned_left.filter(has_coordinates)
        .withColumn("_side", F.lit(0))
        .unionByName(
            replicated_right.drop(*OTHER_RANGE_ALIASES.values()).withColumn(
                "_side", F.lit(1)
            ),
            allowMissingColumns=True,
        )
        .repartitionById(n_partitions, "_task")
        .sortWithinPartitions(*_GROUP_KEY, "_side", "start_pos")
    )
    if how == "left_semi":
        return combined.mapInArrow(
            partial(_filter_overlapping_rows, columns=left.columns),
            combined.select(left.columns).schema,
        )

    payload_columns = [
        column for column in right.columns if column not in INTERVAL_COLUMNS
    ]
    other_range = [
        F.col(column).alias(name) for column, name in OTHER_RANGE_ALIASES.items()
    ]
    kernel = partial(
        _generate_overlap_pairs,
        columns=left.columns,
        carried=payload_columns,
        keep_unmatched=how == "left",
    )
    pairs = combined.mapInArrow(
        kernel,
        combined.select(
            *left.columns, *other_range, *payload_columns
        ).schema.toNullable(),
    )
    if how == "inner":
        return pairs
    return pairs.unionByName(
        partitioned_left.filter(~has_coordinates).select(left.columns),
        allowMissingColumns=True,
    )


class _Intervals(NamedTuple):
    """Intervals on one contig, sorted by start position. Strands are encoded as 1 or -1, or 0 if unknown."""

    starts: np.ndarray
    ends: np.ndarray
    strands: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Intervals:
        strands = pc.if_else(pc.equal(batch["strand"], "+"), 1, -1).fill_null(0)
        return cls(
            batch["start_pos"].to_numpy(),
            batch["end_pos"].to_numpy(),
            strands.to_numpy(),
        )


def _generate_overlap_pairs(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    carried: Sequence[str],
    keep_unmatched: bool,
) -> Iterator[pa.RecordBatch]:
    output_columns = [*columns, *OTHER_RANGE_ALIASES.values(), *carried]
    right_columns = [*OTHER_RANGE_ALIASES, *carried]
    for left_batch, right_batches in cogroup_sorted_batches(
        batches, _GROUP_KEY, "_side"
    ):
        left = _Intervals.of(left_batch)
        is_matched = np.zeros(len(left_batch), bool)
        for right_batch in right_batches:
            right = _Intervals.of(right_batch)
            for left_idx, right_idx in _sweep(left, right):
                strands_match = left.strands[left_idx] * right.strands[right_idx] >= 0
                is_matched[left_idx[strands_match]] = True
                matched = left_batch.select(columns).take(
                    left_idx[strands_match]
                ), right_batch.select(right_columns).take(right_idx[strands_match])
                yield pa.record_batch(
                    [*matched[0].columns, *matched[1].columns], output_columns
                )
        if keep_unmatched:
            unmatched = left_batch.filter(~is_matched)
            null_arrays = [
                pa.nulls(len(unmatched), unmatched[column].type)
                for column in right_columns
            ]
            yield pa.record_batch(
                [*unmatched.select(columns).columns, *null_arrays], output_columns
            )


def _sweep(
    left: _Intervals, right: _Intervals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of overlapping intervals.

    In any overlapping pair, one interval starts within the other. Both sides are sorted by start, so the intervals
    that start within a given interval form a contiguous index range.
    """
    right_index_ranges = np.searchsorted(
        right.starts, [left.starts, left.ends], "right"
    )
    yield from _expand_ranges(*right_index_ranges)
    left_index_ranges = np.searchsorted(left.starts, right.starts), np.searchsorted(
        left.starts, right.ends, "right"
    )
    yield from (
        (left_idx, right_idx)
        for right_idx, left_idx in _expand_ranges(*left_index_ranges)
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand half-open ranges into batches of (range index, element) pairs."""
    offsets = np.cumulative_sum(stops - starts, include_initial=True)
    for batch_start in range(0, offsets[-1], _PAIRS_PER_BATCH):
        pair_idx = np.arange(
            batch_start, min(batch_start + _PAIRS_PER_BATCH, offsets[-1])
        )
        range_idx = np.searchsorted(offsets, pair_idx, "right") - 1
        yield range_idx, starts[range_idx] + pair_idx - offsets[range_idx]


def _filter_overlapping_rows(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the left rows that overlap any right row, without enumerating pairs.

    A left row matches if, among the strand-compatible right rows that start at or before its end, the maximum end
    is at or after its start.
    """
    for left_batch, right_batches in cogroup_sorted_batches(
        batches, _GROUP_KEY, "_side"
    ):
        left = _Intervals.of(left_batch)
        is_matched = np.zeros(len(left_batch), bool)
        for right in map(_Intervals.of, right_batches):
            last_candidate_idx = np.searchsorted(right.starts, left.ends, "right") - 1
            for strand in (1, -1, 0):
                running_max_end = np.maximum.accumulate(
                    np.where(
                        strand * right.strands >= 0, right.ends, left.starts[0] - 1
                    )
                )
                is_matched |= (
                    (left.strands == strand)
                    & (last_candidate_idx >= 0)
                    & (running_max_end[last_candidate_idx] >= left.starts)
                )
        yield left_batch.select(columns).filter(is_matched)
