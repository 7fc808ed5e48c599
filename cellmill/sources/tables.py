"""Schemas and readers for the input tables, which are stored as ``NAME.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sequencing_runs": """
        run_id string, sequencer string, run_module string, barcode_mismatches int, write_fastq boolean,
        r1_cycles int, i1_cycles int, r2_cycles int, r3_cycles int, started_at timestamp""",
    "sample_manifest": "run_id string, row_no bigint, project_id string, sample_id string, index_seq string",
    "barcode_whitelist": "line_text string",
    "genome_fasta": "line_no bigint, line_text string",
    "gene_annotation": """
        row_no bigint, seqname string, source_name string, feature_type string, start_pos bigint, end_pos bigint,
        strand string, gene_id string, gene_name string, gene_biotype string,
        transcript_id string, transcript_name string, transcript_biotype string, exon_id string""",
    "basecall_files": "run_id string, lane int, tile bigint, cycle_no int, file_bytes binary, written_at timestamp",
    "cluster_reads": """
        read_id bigint, run_id string, lane int, tile bigint, r1 string, r1_qual string, i1 string, i1_qual string,
        r2 string, r2_qual string, r3 string, r3_qual string, called_at timestamp""",
    "fastq_lines": "file_path string, line_no bigint, line_text string",
    "sam_alignments": """
        read_id bigint, hit_no int, sample_id string, batch_no int, sam_flag int, seqname string, start_pos bigint,
        cigar string, nm int, score int, seq string, qual string, cb string, ur string""",
    "cell_labels": "sample_id string, cb string, cell_type string",
    "catalogue_lines": "catalogue string, line_no bigint, line_text string",
    "qc_report_lines": "file_path string, line_no bigint, line_text string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, stored_as: str | None = None
) -> DataFrame:
    """Read an input table, ignoring columns outside its schema. ``stored_as`` overrides the file name."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{stored_as or name}.parquet"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive under ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
