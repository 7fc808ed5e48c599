"""Tile and slice a genome without materialising whole contigs.

A genome is either the sequence chunks returned by ``parse_fasta`` or a persisted index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import get_shuffle_partition_count
from cellmill.protocol import AlignmentLimits

TILE_LENGTH = 256
# Maximum number of downstream bases stored with each position. Longer inserts fetch their bases in a later step.
MAX_WINDOW = 150

# Placeholder for any reference character other than A, C, G or T. It never occurs in a read, so it never matches.
UNKNOWN_BASE = "."


@dataclass(frozen=True)
class IndexLayer:
    """Bucketed tables for a batch of contigs that were indexed together."""

    tiles: DataFrame
    seeds: DataFrame
    tile_bytes: int


@dataclass(frozen=True)
class GenomeIndex:
    """Tables loaded by ``open_genome_index``. ``digest`` changes with the bases, the layers and the seed layout."""

    contigs: DataFrame
    layers: list[IndexLayer]
    gaps: list[range]
    n_bases: int
    digest: str

    def gaps_for(self, limits: AlignmentLimits) -> list[range]:
        """Return the stored seeds' ``seed_gaps``, or raise ``ValueError`` if they could miss hits within ``limits``."""
        if (
            self.gaps[-1].start > limits.min_matches
            or self.gaps[-1].stop > limits.min_length_with_mismatch
        ):
            raise ValueError(
                f"The genome index would miss hits as short as {limits} allows; build one for them."
            )
        return self.gaps


Genome = DataFrame | GenomeIndex


def build_genome_tiles(genome: Genome, overlap: int = 0) -> DataFrame:
    """Split the contigs into tiles with ``seqname``, a zero-based ``tile_no`` and ``bases``.

    Each tile also includes the next ``overlap`` bases, so a match can be verified within a single tile. Tiles
    are small relative to the downstream work they generate, so they are repartitioned across all tasks. An
    index has precomputed tiles with enough overlap for any window.
    """
    if isinstance(genome, GenomeIndex):
        return reduce(DataFrame.union, (layer.tiles for layer in genome.layers))
    tile_start = F.col("tile_no") * TILE_LENGTH + 1
    first_pos = F.greatest("start_pos", tile_start)
    last_pos = F.least("end_pos", tile_start + (TILE_LENGTH + overlap - 1))
    tile_numbers = _tile_numbers(
        F.greatest(F.col("start_pos") - overlap, F.lit(1)), F.col("end_pos")
    )

    # Unlike strings, binary values are sliced in constant time, which matters when a contig is on a single line.
    seq_bytes = F.regexp_replace("seq", "[^ACGT]", UNKNOWN_BASE).cast("binary")
    return (
        genome.withColumn("seq", seq_bytes)
        .withColumn("tile_no", F.explode(tile_numbers))
        .select(
            "seqname",
            "tile_no",
            first_pos.alias("first"),
            _slice_bases("seq", F.col("start_pos"), first_pos, last_pos).alias("part"),
        )
        .repartition(
            get_shuffle_partition_count(genome.sparkSession), "seqname", "tile_no"
        )
        .groupBy("seqname", "tile_no")
        .agg(
            _concat_in_order(F.col("first"), F.col("part").cast("string")).alias(
                "bases"
            )
        )
    )


def genome_length(genome: Genome) -> int:
    """Return the total number of bases across all contigs."""
    if isinstance(genome, GenomeIndex):
        return genome.n_bases
    return genome.agg(F.sum(F.length("seq"))).first()[0] or 0


def describe_contigs(genome: Genome) -> DataFrame:
    """Return ``contig_length`` and ``n_unknown_bases`` (bases other than A, C, G or T) per ``seqname``."""
    if isinstance(genome, GenomeIndex):
        return genome.contigs
    n_unknown = F.sum(F.length(F.regexp_replace("seq", "[ACGT]+", "")))
    return genome.groupBy("seqname").agg(
        F.max("end_pos").alias("contig_length"), n_unknown.alias("n_unknown_bases")
    )


def fetch_bases(intervals: DataFrame, genome: Genome) -> DataFrame:
    """Add the plus-strand ``bases`` from ``start_pos`` to ``end_pos`` to each interval. Input rows must be distinct.

    The bases are truncated at the end of the contig, and intervals that start beyond it are dropped.
    """
    lengths = describe_contigs(genome).select(
        "seqname", F.col("contig_length").alias("_length")
    )
    in_bounds = intervals.join(lengths, "seqname").filter(
        F.col("start_pos") <= F.col("_length")
    )
    tiled = in_bounds.withColumn(
        "tile_no",
        F.explode(_tile_numbers(F.col("start_pos"), F.least("end_pos", "_length"))),
    )
    tile_start = F.col("tile_no") * TILE_LENGTH + 1
    first_pos = F.greatest("start_pos", tile_start)
    last_pos = F.least("end_pos", tile_start + (TILE_LENGTH - 1))
    part = _slice_bases("bases", tile_start, first_pos, last_pos)
    return (
        tiled.join(build_genome_tiles(genome), ["seqname", "tile_no"])
        .groupBy(*intervals.columns)
        .agg(_concat_in_order(F.col("tile_no"), part).alias("bases"))
    )


def _tile_numbers(first_pos: Column, last_pos: Column) -> Column:
    return F.sequence(
        *(
            F.call_function("div", position - 1, F.lit(TILE_LENGTH))
            for position in (first_pos, last_pos)
        )
    )


def _slice_bases(
    seq_col: str, seq_start: Column, first_pos: Column, last_pos: Column
) -> Column:
    return F.substring(
        seq_col,
        (first_pos - seq_start + 1).cast("int"),
        (last_pos - first_pos + 1).cast("int"),
    )


def _concat_in_order(position: Column, part: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(position, part.alias("part"))))["part"], ""
    )
