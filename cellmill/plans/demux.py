"""Jobs that demultiplex base-called reads by sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import extract_tags
from cellmill.operators.demux import (
    INDEX_SEGMENT,
    LANE_KEY,
    LIBRARY_KEY,
    READ_SEGMENTS,
    SAMPLE,
    get_top_unknown_indexes,
    demultiplex,
    count_index_hopped_molecules,
    lane_statistics,
    read_yield_columns,
)
from cellmill.operators.trimming import trim_and_filter
from cellmill.plans.inputs import Inputs
from cellmill.sources.fastq import count_written_fastq, write_fastq
from cellmill.workspace import resolve_output_dir

_ASSIGNMENT_COLUMNS = (
    "read_id",
    *LANE_KEY,
    "project_id",
    "sample_id",
    "index_mismatches",
)


def demultiplex_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reads from runs with a valid sample sheet to samples by index, marking unmatched reads undetermined."""
    return (
        Inputs(spark, data_dir)
        .demultiplexed_reads()
        .select(*_ASSIGNMENT_COLUMNS)
        .distinct()
    )


def demux_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report read counts, index mismatches, yield and quality per run, lane and sample."""
    yield_columns = read_yield_columns()
    reads = Inputs(spark, data_dir).demultiplexed_reads().withColumns(yield_columns)
    return lane_statistics(
        reads.select(*_ASSIGNMENT_COLUMNS, *yield_columns).distinct()
    )


def top_unknown_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent undetermined indexes per lane, to detect samples missing from a sample sheet."""
    reads = Inputs(spark, data_dir).demultiplexed_reads()
    return get_top_unknown_indexes(
        reads.select("read_id", *LANE_KEY, "i1", "index_mismatches").distinct()
    )


def index_hopping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each library's molecules that also appear in another library of the same run, a sign of index hopping."""
    reads = extract_tags(
        trim_and_filter(Inputs(spark, data_dir).library_reads())
    ).filter("umi_status = 'ok'")
    return count_index_hopped_molecules(
        reads.select("read_id", *LIBRARY_KEY, "cr", "ur", "insert_seq").distinct()
    )


def write_sample_fastq(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_fastq: bool = False,
) -> DataFrame:
    """Write gzipped ``fastq`` files by run, project, sample and segment, for runs with ``write_fastq`` enabled.

    If ``index_fastq`` is set, also write the index read. Returns the record and base counts of the written files.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir, 'write_sample_fastq')}/fastq"
    sheets = inputs.sheets().join(
        inputs.table("sequencing_runs").filter("write_fastq"), "run_id", "left_semi"
    )
    segments = READ_SEGMENTS | INDEX_SEGMENT if index_fastq else READ_SEGMENTS
    segment_columns = [column for pair in segments.values() for column in pair]
    reads = (
        demultiplex(inputs.raw_reads(), sheets)
        .select("read_id", *SAMPLE, *segment_columns)
        .distinct()
    )
    write_fastq(reads, path, SAMPLE, F.col("read_id"), segments)
    return count_written_fastq(spark, path, SAMPLE)
