"""End-to-end alignment that allows one short insertion or deletion in addition to a mismatch.

The first paired bases of an alignment are split into blocks. The gap disrupts at most one block and shifts those after
it, and the mismatch disrupts at most one more. Each seed consists of the blocks left intact by one such combination,
so some seed always matches exactly and no hit is missed. Seeds are bitmasks over packed bases and are matched with an
equi-join, which also determines the alignment start. Each candidate is then verified by banded alignment over the
diagonals that a gap can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import flatten_bytes, to_list_array
from cellmill.functions.packed import encode_bases, position_bitmask, pack_digits
from cellmill.operators.alignment import (
    HIT_COLUMNS,
    PLACES_PER_SEED,
    align_inserts,
    expand_strands,
    bloom_filter_seeds,
    limit_repeat_copies,
)
from cellmill.operators.gapped_repeats import (
    LOCUS_COLUMNS,
    QUERY_COLUMNS,
    join_on_blocks,
)
from cellmill.operators.genome import (
    UNKNOWN_BASE,
    Genome,
    fetch_bases,
    genome_length,
    build_genome_tiles,
)
from cellmill.operators.hits import rank_hits, ungapped_score, is_within_limits
from cellmill.operators.joins import (
    LookupTable,
    broadcast_if_small,
    fits_broadcast,
    compute_table_stats,
    get_shuffle_partition_count,
)
from cellmill.operators.seeds import build_packed_windows
from cellmill.protocol import AlignmentLimits, GapLimits
from cellmill.workspace import checkpoint, run_concurrently

# Seeds fit within this many bases, which leaves 13 bits of the join key for the mask index.
_WINDOW_WIDTH = 25
_MAX_SPAN = 20
# Costs of a query seed and of a spurious match, relative to one genome seed.
_PROBE_COST = 30
_CANDIDATE_COST = 200

_SEED_KEY = ["seed", "size"]


class GappedSeed(NamedTuple):
    """Bitmasks of the genome bases ``before`` and ``after`` a gap that puts the genome ``shift`` bases ahead of the read."""

    before: int
    after: int
    shift: int

    @property
    def mask(self) -> int:
        return self.before | self.after


def align_with_gaps(
    reads: DataFrame,
    genome: Genome,
    limits: AlignmentLimits = AlignmentLimits(),
    gaps: GapLimits = GapLimits(),
) -> DataFrame:
    """Align like ``align_inserts``, allowing at most one gap, and add each hit's plus-strand ``cigar``.

    The limits apply to the paired bases. Ties between gap positions resolve to the leftmost. A gap costs more
    than the mismatch it could avoid, so gapped alignment runs only on inserts with no ungapped hit.
    """
    if gaps.penalty(1) <= 2 * limits.max_mismatches + limits.score_range:
        raise ValueError(
            "A gap must cost more than a mismatch and the score range together."
        )
    inserts = checkpoint(
        reads.select("insert_seq")
        .filter(F.length("insert_seq") >= limits.min_matches)
        .distinct()
    )
    ungapped, n_bases = run_concurrently(
        reads.sparkSession,
        lambda: checkpoint(align_inserts(inserts, genome, limits)),
        lambda: genome_length(genome),
    )
    # Few inserts remain, but each is expensive to align, so repartition them across all tasks.
    unaligned = inserts.join(ungapped, "insert_seq", "left_anti")
    unaligned = checkpoint(
        unaligned.repartition(
            get_shuffle_partition_count(reads.sparkSession), "insert_seq"
        )
    )

    hits = _run_banded_alignment(
        find_gapped_candidates(unaligned, genome, n_bases, limits, gaps), limits, gaps
    )
    gapped = rank_hits(
        hits, "insert_seq", ["seqname", "start_pos", "end_pos", "strand"], limits
    )
    ungapped_with_cigar = ungapped.withColumn(
        "cigar", F.concat(F.length("insert_seq").cast("string"), F.lit("M"))
    )
    return ungapped_with_cigar.union(gapped.select("insert_seq", *HIT_COLUMNS, "cigar"))


def build_gapped_seeds(
    span: int, n_blocks: int, n_mismatches: int, gaps: GapLimits
) -> set[GappedSeed]:
    """Build the seeds for alignments with at least ``span`` paired bases, split into ``n_blocks`` blocks."""
    blocks = [
        range(*bounds)
        for bounds in pairwise(
            block * span // n_blocks for block in range(n_blocks + 1)
        )
    ]
    return {
        GappedSeed(
            before=sum(
                position_bitmask(block, _WINDOW_WIDTH)
                for block in seed_blocks
                if block.start < gap_block.start
            ),
            after=sum(
                position_bitmask(block, _WINDOW_WIDTH)
                for block in seed_blocks
                if block.start > gap_block.start
            )
            >> 2 * max(shift, 0),
            shift=shift,
        )
        for gap_block in blocks
        for seed_blocks in combinations(
            [block for block in blocks if block != gap_block],
            n_blocks - 1 - n_mismatches,
        )
        for shift in gaps.shifts
    }


def cheapest_seeds(
    span: int, n_mismatches: int, gaps: GapLimits, n_bases: int, n_queries: int
) -> set[GappedSeed]:
    """Return the seed set with the lowest estimated cost.

    More blocks produce more but longer seeds, which pays off for larger genomes and more reads.
    """

    def estimate_cost(seeds: set[GappedSeed]) -> float:
        cost_per_query = sum(
            _PROBE_COST + _CANDIDATE_COST * n_bases / 2 ** seed.mask.bit_count()
            for seed in seeds
        )
        return len({seed.mask for seed in seeds}) * n_bases + n_queries * cost_per_query

    seed_sets = (
        build_gapped_seeds(span, n_blocks, n_mismatches, gaps)
        for n_blocks in range(n_mismatches + 2, span + 1)
    )
    return min(seed_sets, key=estimate_cost)


def find_gapped_candidates(
    inserts: DataFrame,
    genome: Genome,
    n_bases: int,
    limits: AlignmentLimits,
    gaps: GapLimits,
) -> DataFrame:
    """Pair each insert's ``query`` with the loci that share a seed with it, including their ``window`` of bases.

    ``inserts`` should be materialised. Identical windows are capped at the number that can affect the result,
    and skewed seeds are joined on finer-grained keys.
    """
    stats = compute_table_stats(inserts, n_inserts=F.count("*"))
    probes = sorted(_generate_probes(limits, gaps, n_bases, 2 * stats.n_inserts))
    masks = sorted({seed.mask for seed, *_ in probes})
    query_seeds = _build_query_seeds(inserts, probes, masks)
    genome_seeds = _build_genome_seeds(genome, masks)
    n_bytes = 2 * len(probes) * stats.n_bytes
    if not fits_broadcast(inserts.sparkSession, n_bytes):
        genome_seeds = bloom_filter_seeds(genome_seeds, query_seeds, ["seed"])

    query_keys = query_seeds.select(_SEED_KEY).distinct()
    loci = genome_seeds.join(broadcast_if_small(query_keys, n_bytes), "seed")
    intervals = loci.withColumn(
        "end_pos", F.col("start_pos") + F.col("size") + (gaps.max_length - 1)
    )
    windows = (
        fetch_bases(intervals, genome)
        .withColumnRenamed("bases", "window")
        .drop("end_pos")
    )
    capped_loci = checkpoint(
        limit_repeat_copies(windows, [*_SEED_KEY, "window"], limits)
    )

    skewed_keys = LookupTable(
        capped_loci.groupBy(_SEED_KEY)
        .count()
        .filter(F.col("count") > PLACES_PER_SEED)
        .drop("count"),
        _SEED_KEY,
    )
    candidates = (
        skewed_keys.join_to(capped_loci, "left_anti")
        .join(query_seeds.hint("merge"), _SEED_KEY)
        .select(*QUERY_COLUMNS, *LOCUS_COLUMNS)
    )
    if skewed_keys.n_rows:
        candidates = candidates.union(
            join_on_blocks(
                *(
                    skewed_keys.join_to(side, "left_semi")
                    for side in (capped_loci, query_seeds)
                ),
                gaps,
            )
        )
    return candidates.distinct()


def _generate_probes(
    limits: AlignmentLimits, gaps: GapLimits, n_bases: int, n_queries: int
) -> Iterator[tuple[GappedSeed, int, int]]:
    """Yield each seed with the minimum and maximum number of paired bases it applies to.

    Alignments too short to allow a mismatch need fewer seeds.
    """
    bounds = [
        limits.min_matches,
        *[limits.min_length_with_mismatch] * limits.max_mismatches,
        2**31 - 1,
    ]
    for n_mismatches, (min_paired, next_min_paired) in enumerate(pairwise(bounds)):
        span = min(min_paired, _MAX_SPAN, _WINDOW_WIDTH - gaps.max_length)
        for seed in cheapest_seeds(span, n_mismatches, gaps, n_bases, n_queries):
            yield seed, min_paired, next_min_paired - 1


def _build_query_seeds(
    inserts: DataFrame, probes: list[tuple[GappedSeed, int, int]], masks: list[int]
) -> DataFrame:
    probe_rows = [
        [masks.index(seed.mask), *seed, min_paired, max_paired]
        for seed, min_paired, max_paired in probes
    ]
    fields = ("mask_no", *GappedSeed._fields, "fewest", "most")
    shifted_expr = "if(shift > 0, shiftright(packed, int(2 * shift)), shiftleft(packed, int(-2 * shift)))"
    return (
        expand_strands(inserts)
        .withColumn("size", F.length("query"))
        .withColumn(
            "packed",
            pack_digits(
                encode_bases(F.rpad(F.col("query").cast("string"), _WINDOW_WIDTH, "N"))
            ),
        )
        .withColumn(
            "probe",
            F.explode(F.from_json(F.lit(str(probe_rows)), "array<array<bigint>>")),
        )
        .withColumns({name: F.col("probe")[i] for i, name in enumerate(fields)})
        .filter("size + least(shift, 0) between fewest and most")
        .select(
            "insert_seq",
            "strand",
            "query",
            "size",
            _seed_key(f"packed & before | {shifted_expr} & after"),
        )
    )


def _build_genome_seeds(genome: Genome, masks: list[int]) -> DataFrame:
    exploded_masks = F.posexplode(
        F.from_json(F.lit(str(masks)), "array<bigint>")
    ).alias("mask_no", "mask")
    masked = build_packed_windows(
        build_genome_tiles(genome, _WINDOW_WIDTH - 1), _WINDOW_WIDTH
    ).select("*", exploded_masks)
    return masked.filter("unknown & mask = 0").select(
        "seqname", "start_pos", _seed_key("packed & mask")
    )


def _seed_key(masked_bases: str) -> Column:
    return F.expr(
        f"shiftleft(bigint(mask_no), {2 * _WINDOW_WIDTH}) | ({masked_bases})"
    ).alias("seed")


def _run_banded_alignment(
    candidates: DataFrame, limits: AlignmentLimits, gaps: GapLimits
) -> DataFrame:
    """Return each candidate's alignments that are within the limits, at most one per gap type and length."""

    def find_gaps_in_batch(queries: pa.Array, windows: pa.Array) -> pa.Array:
        return find_best_gaps(queries, windows, gaps, limits.max_mismatches)

    size = F.length("query")
    shift = F.col("shift")
    n_left = F.col("n_left")
    nm = F.col("nm")
    padded_window = F.rpad("window", size + gaps.max_length, UNKNOWN_BASE)
    best_gaps = F.arrow_udf(
        find_gaps_in_batch, "array<struct<shift: int, n_left: int, nm: int>>"
    )("query", padded_window)
    n_paired = size + F.least(shift, F.lit(0))
    cigar_op = F.when(shift > 0, "D").otherwise("I")
    return (
        candidates.select("*", F.inline_outer(best_gaps))
        .filter(
            is_within_limits(n_paired, nm, limits)
            & (size + shift <= F.length("window"))
        )
        .withColumn("end_pos", F.col("start_pos") + size + shift - 1)
        .withColumn("score", ungapped_score(n_paired, nm) - gaps.penalty(F.abs(shift)))
        .withColumn(
            "cigar",
            F.format_string(
                "%dM%d%s%dM", n_left, F.abs(shift), cigar_op, n_paired - n_left
            ),
        )
    )


def find_best_gaps(
    queries: pa.Array, windows: pa.Array, gaps: GapLimits, max_mismatches: int
) -> pa.Array:
    """For each query, find the shifts at which it aligns to the start of its window, which is ``gaps.max_length`` longer.

    A path through the band follows the main diagonal for ``n_left`` bases and the shifted diagonal for the rest. Its
    mismatch count ``nm`` is therefore the sum of two cumulative counts, and traceback reduces to the first argmin.
    """
    (query_bases, query_starts), (window_bases, window_starts) = flatten_bytes(
        queries
    ), flatten_bytes(windows)
    sizes = pc.binary_length(queries).to_numpy()
    results = [np.zeros((4, 0), np.int64)]
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        query = query_bases[query_starts[rows, None] + np.arange(size)]
        window = window_bases[
            window_starts[rows, None] + np.arange(size + gaps.max_length)
        ]
        main_mismatches = _cumulative_mismatches(query, window)
        for shift in gaps.shifts:
            shifted_mismatches = _cumulative_mismatches(
                query[:, max(-shift, 0) :], window[:, max(shift, 0) :]
            )
            n_left = np.arange(
                gaps.min_flank, shifted_mismatches.shape[1] - gaps.min_flank
            )
            if len(n_left):
                nm = (
                    main_mismatches[:, n_left]
                    + shifted_mismatches[:, -1:]
                    - shifted_mismatches[:, n_left]
                )
                best = np.array(
                    [
                        rows,
                        np.full(len(rows), shift),
                        n_left[nm.argmin(axis=1)],
                        nm.min(axis=1),
                    ]
                )
                results.append(best[:, best[-1] <= max_mismatches])

    alignments = np.hstack(results).astype(np.int32)
    rows, *fields = alignments[:, np.argsort(alignments[0])]
    best_gaps = pa.StructArray.from_arrays(fields, ["shift", "n_left", "nm"])
    return to_list_array(np.searchsorted(rows, np.arange(len(queries) + 1)), best_gaps)


def _cumulative_mismatches(query: np.ndarray, window: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(
        query != window[:, : query.shape[1]],
        axis=1,
        dtype=np.int32,
        include_initial=True,
    )
