"""Decode, filter and rank alignment records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.dna import reverse_complement
from cellmill.functions.text import matches
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.protocol import AlignmentLimits

UNMAPPED_BIT = 4
MINUS_STRAND_BIT = 16
SECONDARY_BIT = 256


def has_flag(bit: int) -> Column:
    """Check whether ``bit`` is set in a record's ``sam_flag``."""
    return F.col("sam_flag").bitwiseAND(bit) != 0


def is_hit() -> Column:
    """Check whether a record is mapped and has a contig, start position and CIGAR."""
    return ~has_flag(UNMAPPED_BIT) & F.expr(
        "seqname is not null and start_pos is not null and cigar is not null"
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``is_hit``, ``strand``, ``end_pos`` and ``match_length``, and null the location columns of non-hits.

    ``match_length`` is null unless the CIGAR is a single match operation, without clips or gaps.
    """
    cigar, is_mapped = F.col("cigar"), F.col("is_hit")
    # A CIGAR of up to three characters cannot hold two operations, so most records skip the regex.
    is_single_match = cigar.endswith("M") & (
        (F.octet_length(cigar) <= 3) | matches(cigar, "[0-9]+M")
    )
    match_length = F.when(
        is_single_match, F.substring_index(cigar, "M", 1).try_cast("int")
    )
    reference_span = F.expr(
        "aggregate(regexp_extract_all(cigar, '([0-9]+)[MDN]'), 0L, (span, n) -> span + bigint(n))"
    )
    location_columns = {
        "seqname": F.col("seqname"),
        "start_pos": F.col("start_pos"),
        "end_pos": F.col("start_pos") - 1 + F.coalesce("match_length", reference_span),
        "strand": F.when(has_flag(MINUS_STRAND_BIT), "-").otherwise("+"),
        "cigar": cigar,
    }
    flagged = with_columns_evaluated_once(
        records, is_hit=is_hit(), match_length=match_length
    )
    return flagged.withColumns(
        {name: F.when(is_mapped, value) for name, value in location_columns.items()}
    )


def get_first_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each read's representative record, the one with the lowest ``hit_no``."""
    first_record = F.min_by(F.struct(*columns), "hit_no")
    return (
        records.groupBy("read_id")
        .agg(first_record.alias("first"))
        .select("read_id", "first.*")
    )


def original_orientation_columns() -> dict[str, Column]:
    """Return ``seq`` and ``qual`` in sequencing orientation; records store them in plus-strand orientation."""
    is_reversed = F.col("strand") == "-"
    return {
        "seq": F.when(is_reversed, reverse_complement(F.col("seq"))).otherwise(
            F.col("seq")
        ),
        "qual": F.when(is_reversed, F.reverse("qual")).otherwise(F.col("qual")),
    }


def to_sam_records(alignments: DataFrame) -> DataFrame:
    """Convert ``tag_alignments`` rows to the ``sam_alignments`` schema, as an external aligner would emit them."""
    is_mapped = F.col("nh") > 0
    is_primary = F.col("hi") <= 1
    is_reversed = F.col("strand").eqNullSafe("-")
    flag_conditions = {
        UNMAPPED_BIT: ~is_mapped,
        MINUS_STRAND_BIT: is_reversed,
        SECONDARY_BIT: ~is_primary,
    }
    sequence_columns = {
        "seq": F.when(is_primary, F.col("insert_seq")),
        "qual": F.when(is_primary, F.col("insert_qual")),
    }
    # Reverse complementing is its own inverse, so the same expressions also convert to plus-strand orientation.
    return (
        alignments.withColumns(sequence_columns)
        .withColumns(original_orientation_columns())
        .select(
            "read_id",
            F.col("hi").alias("hit_no"),
            "sample_id",
            F.lit(1).alias("batch_no"),
            sum(
                F.when(is_set, bit).otherwise(0)
                for bit, is_set in flag_conditions.items()
            ).alias("sam_flag"),
            "seqname",
            "start_pos",
            F.when(
                is_mapped, F.concat(F.length("insert_seq").cast("string"), F.lit("M"))
            ).alias("cigar"),
            *("nm", "score", "seq", "qual", "cb", "ur"),
        )
    )


def is_within_limits(
    length: Column, mismatches: Column, limits: AlignmentLimits = AlignmentLimits()
) -> Column:
    """Check whether an ungapped hit meets the limits on mismatch count, mismatch rate and minimum matches."""
    return (
        (mismatches <= limits.max_mismatches)
        & (mismatches.cast("long") * limits.bases_per_mismatch <= length)
        & (length - mismatches >= limits.min_matches)
    )


def filter_passing_hits(
    records: DataFrame, limits: AlignmentLimits = AlignmentLimits()
) -> DataFrame:
    """Return the end-to-end, ungapped hits that are within the limits. Duplicate records are preserved."""
    length = F.col("match_length")
    mismatches = F.col("nm")
    passing = decode_records(records).filter(
        F.col("is_hit") & is_within_limits(length, mismatches, limits)
    )
    return passing.withColumn(
        "score", F.coalesce("score", ungapped_score(length, mismatches))
    )


def ungapped_score(length: Column, mismatches: Column) -> Column:
    """Score an ungapped alignment as +1 per match and -1 per mismatch."""
    return length - 2 * mismatches


def rank_hits(
    hits: DataFrame,
    read_column: str,
    tiebreakers: Sequence[str],
    limits: AlignmentLimits,
) -> DataFrame:
    """Return each read's top-scoring hits, with their rank as ``hi`` and their count as ``nh``.

    ``nh`` is capped at ``max_loci + 1``, which is enough to detect a read with too many loci. Each task
    applies this limit before the shuffle, so highly repetitive reads cost no more than others.
    """
    read_window = Window.partitionBy(read_column)
    ranked = hits.withColumn(
        "hi", F.row_number().over(read_window.orderBy(F.desc("score"), *tiebreakers))
    )
    return (
        ranked.filter(F.col("hi") <= limits.max_loci + 1)
        .withColumn("_top", F.max("score").over(read_window))
        .filter(F.col("score") >= F.col("_top").cast("long") - limits.score_range)
        .withColumn("nh", F.count("*").over(read_window).cast("int"))
        .drop("_top")
    )


def get_best_hits(
    records: DataFrame, limits: AlignmentLimits = AlignmentLimits()
) -> DataFrame:
    """Return each read's top-scoring passing hits, excluding reads with more than ``max_loci`` of them."""
    columns = (
        "read_id",
        "hit_no",
        "sample_id",
        "seqname",
        "start_pos",
        "end_pos",
        "strand",
        "score",
    )
    hits = filter_passing_hits(records, limits).select(*columns).distinct()
    return rank_hits(hits, "read_id", ["hit_no"], limits).filter(
        F.col("nh") <= limits.max_loci
    )
