"""Comparing and cutting base and quality strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reverse_complement(bases: Column) -> Column:
    """The other strand, read from its own 5' end. Letters other than A, C, G and T stay."""
    return F.reverse(F.translate(bases, "ACGT", "TGCA"))


def hamming_distance(left: Column, right: Column) -> Column:
    """The number of positions in which two strings differ; null unless they are equally long."""
    differs = F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a != b)
    return F.when(
        F.length(left) == F.length(right), F.size(F.array_remove(differs, False))
    )


def mismatches_up_to_one(left: Column, right: Column) -> Column:
    """0 or 1 for equally long strings that differ in so many positions, and -1 beyond that.

    Between strings of one length a single edit can only be a substitution, so the bounded edit
    distance gives the answer in generated code.
    """
    return F.when(left == right, 0).otherwise(F.levenshtein(left, right, 1))


def get_segment(bases: Column, piece_no: Column, n_pieces: Column | int) -> Column:
    """One of ``n_pieces`` near-equal pieces, counted from 0.

    Equally long strings that differ in fewer than ``n_pieces`` positions agree on some piece.
    """
    start, stop = _segment_bounds(bases, piece_no, n_pieces)
    return F.substring(bases, start + 1, stop - start)


def drop_segment(bases: Column, piece_no: Column, n_pieces: Column | int) -> Column:
    """The string with one of its pieces left out.

    Strings one mismatch apart agree once the piece with the mismatch is gone, which makes the
    remainder a far more selective join key than a piece.
    """
    start, stop = _segment_bounds(bases, piece_no, n_pieces)
    return F.overlay(bases, F.lit(""), start + 1, stop - start)


def count_bases(bases: Column, wanted: str) -> Column:
    """How many of the bases are among the ``wanted`` ones."""
    return sum(
        F.length(bases) - F.length(F.replace(bases, F.lit(base))) for base in wanted
    )


def count_q30(qualities: Column) -> Column:
    """How many bases have a quality of 30 or more, that is ``?`` or above; 0 for null."""
    return F.coalesce(F.length(F.regexp_replace(qualities, r"[\x00->]+", "")), F.lit(0))


def length_or_zero(bases: Column) -> Column:
    """The number of bases; 0 for null."""
    return F.coalesce(F.length(bases), F.lit(0))


def is_homopolymer(bases: Column) -> Column:
    """Whether all bases are the same."""
    return F.ltrim(bases, F.substring(bases, 1, 1)) == ""


def _segment_bounds(
    bases: Column, piece_no: Column, n_pieces: Column | int
) -> tuple[Column, Column]:
    length = F.length(bases)
    return (piece_no * length / n_pieces).cast("int"), (
        (piece_no + 1) * length / n_pieces
    ).cast("int")
