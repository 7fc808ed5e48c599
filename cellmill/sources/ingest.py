"""Ingest raw sequencing lab files into the input tables.

Gzipped text is not splittable and its lines must be numbered, so ingestion runs once rather than in every job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmill.functions.attributes import gtf_attribute
from cellmill.functions.text import substring_from
from cellmill.sources.basecalls import read_run_folders
from cellmill.sources.features import GTF_ATTRIBUTES, read_gtf
from cellmill.sources.lines import read_lines
from cellmill.sources.paths import list_names, qualify_path
from cellmill.sources.reports import read_report_lines
from cellmill.sources.sam import read_sam
from cellmill.sources.sheets import read_manifest
from cellmill.sources.tables import SCHEMAS


def _read_launch_parameters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path,
        SCHEMAS["sequencing_runs"],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _read_annotation(spark: SparkSession, path: str) -> DataFrame:
    attribute_cols = {
        name: gtf_attribute(F.col("attributes"), name) for name in GTF_ATTRIBUTES
    }
    gtf_df = read_gtf(spark, path).withColumns(
        {**attribute_cols, "row_no": F.col("line_no")}
    )
    return gtf_df.filter(
        "feature_type in ('gene', 'transcript', 'exon') and gene_id is not null"
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path, keep_byte_order_mark=False)


def _read_catalogue_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_text_lines(spark, path).withColumn(
        "catalogue", F.regexp_extract("file_path", r"/([^/.]*)[^/]*\z", 1)
    )


def _read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    prefix = f"{qualify_path(spark, folder)}/"
    return _read_text_lines(spark, folder).withColumn(
        "file_path", substring_from(F.col("file_path"), len(prefix) + 1)
    )


def _read_qc_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    is_job_output = any(
        name.startswith("run_id=") for name in list_names(spark, folder)
    )
    return (
        read_report_lines(spark, folder)
        if is_job_output
        else _read_folder_lines(spark, folder)
    )


# Maps each table name to its reader and a description of the expected input.
IMPORTERS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "sequencing_runs": (
        _read_launch_parameters,
        "CSV with the table's columns as its header",
    ),
    "sample_manifest": (read_manifest, "a folder of spreadsheets saved as RUN_ID.csv"),
    "barcode_whitelist": (_read_text_lines, "text with one barcode per line"),
    "genome_fasta": (_read_text_lines, "one FASTA file"),
    "gene_annotation": (_read_annotation, "one GTF file"),
    "basecall_files": (read_run_folders, "a run folder, or a folder of them"),
    "fastq_lines": (
        _read_folder_lines,
        "a folder laid out as RUN/PROJECT/SAMPLE_S1_R1_001.fastq.gz",
    ),
    "sam_alignments": (
        read_sam,
        "SAM text with the tags CB and UR, and with RG or one file per sample",
    ),
    "catalogue_lines": (
        _read_catalogue_lines,
        "a folder of files named after their catalogue, such as mirbase.gff3",
    ),
    "qc_report_lines": (
        _read_qc_report_lines,
        "a folder of report files, or the reports folder of a job",
    ),
}


def import_table(
    spark: SparkSession, table_name: str, path: str, data_dir: str
) -> None:
    """Read the plain or gzipped files at ``path`` and write them to ``data_dir`` as Parquet table ``table_name``."""
    reader, _ = IMPORTERS[table_name]
    reader(spark, path).select(
        *StructType.fromDDL(SCHEMAS[table_name]).names
    ).write.parquet(f"{data_dir}/{table_name}.parquet")
