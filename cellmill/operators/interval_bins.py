"""Overlap join implemented as an equi-join on multi-level bins, so an interval of any length expands to few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    compute_table_stats,
)

INTERVAL_COLUMNS = ("seqname", "start_pos", "end_pos", "strand")
# Aliases for the right side's range columns in the join output.
OTHER_RANGE_ALIASES = {"start_pos": "other_start", "end_pos": "other_end"}

# Bin width of each grid level, as a power of two. The coarsest level fits any contig in a single bin.
_GRID_BITS = (7, 13, 19, 26, 62)
_MAX_BINS_WHEN_BROADCAST = 1024


class BinnedIntervals:
    """The right side of an overlap join, with size statistics. ``is_small`` means it can be broadcast after binning.

    Each interval is assigned a grid level based on its length, and a pair is joined on the coarser of
    its two levels. On that grid, the left interval is keyed by the bin where it starts, and the right one
    is replicated to every bin where an overlapping interval can start. The grid's sign encodes which side
    the level belongs to, so two short intervals are never compared in a coarse bin. As long as it still
    fits in a broadcast, the right side uses finer levels than necessary, so most left rows need only one lookup.
    """

    def __init__(self, right: DataFrame) -> None:
        spark = right.sparkSession
        coarse_level = _home(max_bins=1)
        fine_level = _home(max_bins=_MAX_BINS_WHEN_BROADCAST)
        stats = compute_table_stats(
            right,
            snug=_aggregate_bin_stats(coarse_level),
            fine=_aggregate_bin_stats(fine_level),
        )
        can_broadcast_fine = fits_broadcast(spark, stats.n_bytes * stats.fine.copies)
        self._right, self._n_bytes = right, stats.n_bytes
        self._home, (self._homes, self._copies) = (
            (fine_level, stats.fine)
            if can_broadcast_fine
            else (coarse_level, stats.snug)
        )
        self.is_small = fits_broadcast(spark, self._n_bytes * self._copies)

    def join_to(self, left: DataFrame, how: str = "inner") -> DataFrame:
        """Run an 'inner', 'left' or 'left_semi' join that matches each overlapping pair once.

        A left row that probes several grids can also appear as unmatched in a left join, and
        more than once in a semi-join.
        """
        left_grids, right_grids, index_bytes = self._choose_grids(left)
        probes = left.selectExpr("*", f"posexplode({left_grids}) as (_grid_no, _grid)")
        bins = "sequence(shiftright(start_pos, abs(_other_grid)) - 1, shiftright(end_pos, abs(_other_grid)))"
        index = (
            self._right.distinct()
            .selectExpr("*", f"explode({right_grids}) as _other_grid")
            .selectExpr("*", f"explode({bins}) as _bin")
            .withColumnsRenamed(
                {
                    "seqname": "_other_seqname",
                    **OTHER_RANGE_ALIASES,
                    "strand": "_other_strand",
                }
            )
        )
        join_condition = F.expr(
            """seqname = _other_seqname and _grid = _other_grid and shiftright(start_pos, abs(_grid)) = _bin
            and start_pos <= other_end and other_start <= end_pos and coalesce(strand = _other_strand, true)"""
        )
        joined = probes.join(
            broadcast_if_small(index, index_bytes), join_condition, how
        )
        if how == "left_semi":
            return joined.select(left.columns)
        if how == "left":
            joined = joined.filter("other_start is not null or _grid_no = 0")
        payload_columns = (
            column for column in self._right.columns if column not in INTERVAL_COLUMNS
        )
        return joined.select(
            *left.columns, *OTHER_RANGE_ALIASES.values(), *payload_columns
        )

    def _choose_grids(self, left: DataFrame) -> tuple[str, str, int]:
        """Return the SQL for each side's grids and the estimated size in bytes of the binned right side.

        A side is replicated only to grids where the other side may have matching rows.
        """
        coarse_level = _home(max_bins=1)
        left_levels = _GRID_BITS
        replication_factor = self._copies
        if not self.is_small and not left.isStreaming:
            left_levels = left.selectExpr(f"collect_set({coarse_level})").first()[0]
            replication_factor = min(
                replication_factor, 3 * len({_GRID_BITS[0], *left_levels})
            )

        left_grids = {
            level: [bits for bits in self._homes if bits >= level]
            for level in _GRID_BITS
        }
        for level, grids in left_grids.items():
            if not grids or min(self._homes) < level:
                grids.append(-level)
        return (
            _grids_by_level_sql(coarse_level, left_grids),
            _right_grids_sql(self._home, left_levels),
            self._n_bytes * replication_factor,
        )


def _right_grids_sql(level_sql: str, left_levels: Sequence[int]) -> str:
    return _grids_by_level_sql(
        level_sql,
        {
            level: [level, *(-bits for bits in left_levels if bits > level)]
            for level in _GRID_BITS
        },
    )


def _aggregate_bin_stats(level_sql: str) -> Column:
    """Aggregate the right side's distinct grid levels (``homes``) and mean replication factor (``copies``)."""
    n_bins = f"shiftright(end_pos - start_pos, {level_sql}) + 1 + 2 * size({_right_grids_sql(level_sql, _GRID_BITS)})"
    return F.expr(
        f"struct(collect_set({level_sql}) as homes, coalesce(ceil(avg({n_bins})), 0) as copies)"
    )


def _home(max_bins: int) -> str:
    """Return SQL for the finest grid level at which an interval is at most ``max_bins`` bins long."""
    when_clauses = (
        f"when end_pos - start_pos < {max_bins << bits} then {bits}"
        for bits in _GRID_BITS[:-1]
    )
    return f"case {' '.join(when_clauses)} else {_GRID_BITS[-1]} end"


def _grids_by_level_sql(level_sql: str, grids_by_level: dict[int, list[int]]) -> str:
    """Return SQL that maps an interval's level to the array of grids it is replicated to."""
    when_clauses = (
        f"when {level} then array({', '.join(map(str, grids))})"
        for level, grids in grids_by_level.items()
    )
    return f"case {level_sql} {' '.join(when_clauses)} end"
