"""Pair the segments of a read, which are delivered in separate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.barcodes import barcode_read_columns
from cellmill.operators.demux import READ_SEGMENTS, SAMPLE
from cellmill.protocol import BarcodeLayout

READ_KEY = (*SAMPLE, "read_name")

_SEGMENT_RECORD_COLUMNS = [f"{segment}_record" for segment in READ_SEGMENTS]


def pivot_segments(
    records: DataFrame, key: Sequence[str] = READ_KEY, **aggregates: Column
) -> DataFrame:
    """Pivot labelled FASTQ records to one row per read, with each segment's first record and any extra ``aggregates``.

    This uses one aggregation instead of two joins, and deduplicates records before the shuffle.
    """
    record = F.struct("file_path", "record_no", "seq", "qual")
    first_records = {
        f"{segment}_record": F.min(F.when(F.col("segment") == segment, record))
        for segment in READ_SEGMENTS
    }
    return records.groupBy(*key).agg(
        *(value.alias(name) for name, value in (first_records | aggregates).items())
    )


def join_mates(
    pivoted: DataFrame, layout: BarcodeLayout = BarcodeLayout()
) -> DataFrame:
    """Return each read's ``missing_segments`` and, for complete reads, the barcode read and cDNA read."""
    is_complete = F.expr(
        " and ".join(f"{segment}_record is not null" for segment in READ_SEGMENTS)
    )
    missing_segments = [
        F.when(F.col(f"{segment}_record").isNull(), segment)
        for segment in READ_SEGMENTS
    ]
    columns = {"missing_segments": F.array_compact(F.array(*missing_segments))}
    for segment, (seq_column, qual_column) in READ_SEGMENTS.items():
        columns[seq_column] = F.when(is_complete, F.col(f"{segment}_record.seq"))
        columns[qual_column] = F.when(is_complete, F.col(f"{segment}_record.qual"))
    read_columns = {
        **barcode_read_columns(layout),
        "cdna_seq": F.col("r3"),
        "cdna_qual": F.col("r3_qual"),
    }
    key = pivoted.drop(*_SEGMENT_RECORD_COLUMNS).columns
    return (
        pivoted.withColumns(columns)
        .withColumns(read_columns)
        .select(*key, "missing_segments", *read_columns)
    )


def filter_complete_reads(reads: DataFrame) -> DataFrame:
    """Return the rows from ``join_mates`` that have all segments."""
    return reads.filter(F.size("missing_segments") == 0).drop("missing_segments")


def orphan_reads(reads: DataFrame) -> DataFrame:
    """Return the rows from ``join_mates`` that are missing at least one segment."""
    return reads.filter(F.size("missing_segments") > 0).select(
        *READ_KEY, "missing_segments"
    )
