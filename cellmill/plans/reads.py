"""Jobs on unaligned reads: barcode processing, trimming and approximate run statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import correct, extract_tags, compute_tag_statistics
from cellmill.operators.demux import LIBRARY_KEY
from cellmill.operators.sketches import (
    estimate_depth_percentiles,
    estimate_complexity,
    find_frequent_values,
)
from cellmill.operators.trimming import (
    compute_length_distribution,
    rank_inserts,
    trim,
    trim_and_filter,
)
from cellmill.plans.inputs import Inputs
from cellmill.protocol import Adapter, Trimming
from cellmill.sources.folders import read_parquet, write_delimited, write_parquet
from cellmill.workspace import checkpoint, resolve_output_dir

OVERREPRESENTED_FRACTION = 0.002
LONG_POLY_A_ADAPTER = Adapter("A" * 12)


def extract_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell barcode and UMI from each barcode read, and flag invalid UMIs."""
    return (
        extract_tags(Inputs(spark, data_dir).raw_reads())
        .select("read_id", "cr", "ur", "umi_status")
        .distinct()
    )


def correct_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each library's raw barcodes to the whitelist, correcting a single mismatch where unambiguous."""
    return _load_corrected_reads(Inputs(spark, data_dir)).select(
        "read_id", *LIBRARY_KEY, "cr", "cb", "cb_status"
    )


def barcode_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each library's reads by barcode and UMI status, and write the result to ``barcode_stats``."""
    statistics = checkpoint(
        compute_tag_statistics(
            _load_corrected_reads(Inputs(spark, data_dir)), LIBRARY_KEY
        )
    )
    path = f"{resolve_output_dir(spark, out_dir, 'barcode_stats')}/barcode_stats"
    write_delimited(statistics, path, order=[*LIBRARY_KEY, "cb_status", "umi_status"])
    return statistics


def trim_cdna_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim cDNA reads to their inserts, drop short inserts, and write the rest to ``trimmed``, partitioned by run."""
    trimmed = trim_and_filter(Inputs(spark, data_dir).raw_reads(), qualities="r3_qual")
    return _write_trimmed_reads(
        trimmed, ["tail_found"], resolve_output_dir(spark, out_dir, "trim_cdna_reads")
    )


def trim_adapters_with_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    adapter: Adapter = LONG_POLY_A_ADAPTER,
) -> DataFrame:
    """Trim a 3' adapter from cDNA reads, allowing mismatches and indels, and report each match's length and errors.

    Writes inserts that meet the minimum length to ``trimmed``, partitioned by run. Passing ``Adapter()`` produces
    the same inserts as ``trim_cdna_reads``.
    """
    trimmed = trim_and_filter(
        Inputs(spark, data_dir).raw_reads(),
        qualities="r3_qual",
        rules=Trimming(adapter=adapter),
    )
    out = resolve_output_dir(spark, out_dir, "trim_adapters_with_errors")
    return _write_trimmed_reads(trimmed, ["adapter_bases", "n_errors"], out)


def insert_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's insert length distribution, including reads that trimming drops as too short."""
    trimmed = trim(Inputs(spark, data_dir).raw_reads().filter(F.col("r3").isNotNull()))
    lengths = trimmed.select(
        "read_id", "run_id", F.length("insert_seq").alias("insert_length"), "tail_found"
    )
    return compute_length_distribution(lengths.distinct())


def collapse_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse trimmed reads to distinct sequences ranked by abundance, the usual input for variant calling."""
    trimmed = trim_and_filter(Inputs(spark, data_dir).raw_reads())
    return rank_inserts(trimmed.select("read_id", "run_id", "insert_seq").distinct())


def approx_library_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's distinct insert, barcode and molecule counts in one pass, without shuffling the reads."""
    reads = extract_tags(trim_and_filter(Inputs(spark, data_dir).raw_reads()))
    return estimate_complexity(reads.filter(F.col("umi_status") == "ok"))


def approx_frequent_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrepresented inserts (dominant miRNAs and contaminants) without keeping a count for every sequence."""
    inserts = (
        trim_and_filter(Inputs(spark, data_dir).raw_reads())
        .select("read_id", "insert_seq")
        .distinct()
    )
    return find_frequent_values(
        inserts, "insert_seq", OVERREPRESENTED_FRACTION
    ).withColumnRenamed("estimate", "est_reads")


def approx_barcode_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reads per raw barcode in each run, as a preview of the barcode rank plot."""
    reads = extract_tags(Inputs(spark, data_dir).raw_reads())
    return estimate_depth_percentiles(
        reads.select("read_id", "run_id", "cr").distinct()
    )


def _load_corrected_reads(inputs: Inputs) -> DataFrame:
    tags = (
        extract_tags(inputs.library_reads())
        .select("read_id", *LIBRARY_KEY, "cr", "umi_status")
        .distinct()
    )
    return correct(checkpoint(tags), inputs.whitelist(), LIBRARY_KEY)


def _write_trimmed_reads(
    trimmed: DataFrame, extra_columns: Sequence[str], out: str
) -> DataFrame:
    inserts = trimmed.select(
        "read_id", "run_id", "insert_seq", "insert_qual", *extra_columns
    ).distinct()
    write_parquet(inserts, f"{out}/trimmed", ["run_id"])
    return read_parquet(
        trimmed.sparkSession, f"{out}/trimmed", inserts.schema.toDDL(), ["run_id"]
    )
