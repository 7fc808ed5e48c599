"""Extract cell barcodes and UMIs from the barcode read, and correct barcodes against the whitelist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.dna import (
    is_homopolymer,
    mismatches_up_to_one,
    reverse_complement,
    drop_segment,
)
from cellmill.operators.columns import fraction_of_group_total
from cellmill.operators.joins import LookupTable
from cellmill.protocol import BarcodeLayout
from cellmill.workspace import checkpoint

# Each join key omits a quarter of a 16-base barcode, so at most 4^4 whitelist entries can share a key.
_BARCODE_PIECES = 4


def barcode_read_columns(layout: BarcodeLayout = BarcodeLayout()) -> dict[str, Column]:
    """Return ``bc_seq`` and ``bc_qual``, which concatenate the read halves in order and are null if any half is."""
    halves = layout.halves
    reversed_halves = layout.reversed_halves
    bases = [
        reverse_complement(F.col(half)) if half in reversed_halves else F.col(half)
        for half in halves
    ]
    qualities = [
        F.reverse(f"{half}_qual") if half in reversed_halves else F.col(f"{half}_qual")
        for half in halves
    ]
    return {"bc_seq": F.concat(*bases), "bc_qual": F.concat(*qualities)}


def extract_tags(
    reads: DataFrame, layout: BarcodeLayout = BarcodeLayout()
) -> DataFrame:
    """Add the raw barcode ``cr``, the raw UMI ``ur`` and ``umi_status``, all derived from ``bc_seq``."""
    is_full_length = F.length("bc_seq") >= layout.read_length
    tags = {
        "cr": F.when(is_full_length, F.substring("bc_seq", 1, layout.cb_length)),
        "ur": F.when(
            is_full_length, F.substring("bc_seq", layout.umi_start, layout.umi_length)
        ),
    }
    umi = F.col("ur")
    status = (
        F.when(umi.isNull(), "too_short")
        .when(umi.contains("N"), "has_n")
        .when(is_homopolymer(umi), "homopolymer")
    )
    return reads.withColumns(tags).withColumn("umi_status", status.otherwise("ok"))


def has_usable_tags(layout: BarcodeLayout = BarcodeLayout()) -> Column:
    """Check that a read has a barcode ``cb`` and a full-length, ACGT-only, non-homopolymer UMI ``ur``."""
    umi = F.col("ur")
    is_valid_umi = (
        (F.length(umi) == layout.umi_length)
        & ~umi.rlike("[^ACGT]")
        & ~is_homopolymer(umi)
    )
    return F.col("cb").isNotNull() & umi.isNotNull() & is_valid_umi


def find_corrections(
    reads: DataFrame, whitelist: DataFrame, library_cols: Sequence[str]
) -> LookupTable:
    """Build a per-library lookup from raw barcode to ``cb`` and ``cb_status``, allowing up to one mismatch.

    A barcode is corrected only to a whitelist entry that has an exact match in the same library, and only if
    there is exactly one such candidate. Matching runs once per distinct barcode, not once per read.
    """
    observed = checkpoint(
        reads.filter(F.col("cr").isNotNull()).select(*library_cols, "cr").distinct()
    )
    whitelisted = observed.withColumnRenamed("cr", "cb").join(
        whitelist, "cb", "left_semi"
    )
    candidates = _with_join_keys(observed, "cr").join(
        _with_join_keys(whitelisted, "cb"), [*library_cols, "piece_no", "rest"]
    )
    matches = (
        candidates.filter(mismatches_up_to_one(F.col("cr"), F.col("cb")) >= 0)
        .groupBy(*library_cols, "cr")
        .agg(
            F.bool_or(F.col("cr") == F.col("cb")).alias("is_exact"),
            F.min("cb").alias("cb"),
            F.max("cb").alias("last"),
        )
    )
    is_exact = F.col("is_exact")
    is_unambiguous = F.col("cb") == F.col("last")
    corrections = matches.select(
        *library_cols,
        "cr",
        F.when(is_exact, F.col("cr")).when(is_unambiguous, F.col("cb")).alias("cb"),
        F.when(is_exact, "exact")
        .when(is_unambiguous, "corrected")
        .otherwise("ambiguous")
        .alias("cb_status"),
    )
    return LookupTable(corrections, [*library_cols, "cr"])


def apply_corrections(reads: DataFrame, corrections: LookupTable) -> DataFrame:
    """Add ``cb_status`` and ``cb``, which is null unless the barcode is exact or corrected."""
    unmatched_status = F.when(F.col("cr").isNull(), "too_short").otherwise("no_match")
    return corrections.join_to(reads).withColumn(
        "cb_status", F.coalesce("cb_status", unmatched_status)
    )


def correct(
    reads: DataFrame, whitelist: DataFrame, library_cols: Sequence[str]
) -> DataFrame:
    """Find and apply barcode corrections. ``reads`` is read twice, so it should be materialised or cheap to compute."""
    return apply_corrections(reads, find_corrections(reads, whitelist, library_cols))


def compute_tag_statistics(reads: DataFrame, library_cols: Sequence[str]) -> DataFrame:
    """Count each library's reads by barcode status and UMI status, and add their share of the library total."""
    counts = reads.groupBy(*library_cols, "cb_status", "umi_status").agg(
        F.count("*").alias("n_reads")
    )
    return counts.withColumn(
        "library_share", fraction_of_group_total("n_reads", library_cols)
    )


def _with_join_keys(barcodes: DataFrame, barcode_col: str) -> DataFrame:
    exploded = barcodes.withColumn(
        "piece_no", F.explode(F.lit(list(range(_BARCODE_PIECES))))
    )
    return exploded.withColumn(
        "rest", drop_segment(F.col(barcode_col), F.col("piece_no"), _BARCODE_PIECES)
    )
