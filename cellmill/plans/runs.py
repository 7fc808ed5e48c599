"""Jobs that validate and prepare launch parameters and sample manifests before any data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.runs import (
    validate_sample_sheets,
    dispatch,
    faulty_rows,
    find_index_collisions,
)
from cellmill.plans.inputs import Inputs
from cellmill.sources.folders import write_delimited
from cellmill.sources.sheets import (
    is_incomplete,
    read_manifest,
    build_sample_sheets,
    write_sample_sheets,
)
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

# These tables are optional: which ones exist depends on the modules a lab uses.
RUN_TABLES = ("sample_manifest", "basecall_files", "cluster_reads", "fastq_lines")


def dispatch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's parameters and inputs, apply defaults, and select the modules to execute.

    Rejected runs are assigned no modules and do not block other runs. ``launch_runs`` executes the resulting plan.
    """
    inputs = Inputs(spark, data_dir, optional=RUN_TABLES)
    return dispatch(
        inputs.table("sequencing_runs"),
        inputs.table("sample_manifest"),
        list_raw_inputs(inputs),
    )


def list_raw_inputs(inputs: Inputs) -> DataFrame:
    """Return one row per ``run_id`` and ``input`` table that contains raw data for that run."""
    # A run ID may contain slashes, so every directory prefix of a path is a candidate run ID.
    prefixes = F.expr(
        "transform(sequence(1, size(split(file_path, '/')) - 1), n -> substring_index(file_path, '/', n))"
    )
    files = (
        inputs.table("fastq_lines")
        .select("file_path")
        .distinct()
        .filter(F.col("file_path").contains("/"))
    )
    return (
        files.select(
            F.explode(prefixes).alias("run_id"), F.lit("fastq_lines").alias("input")
        )
        .union(inputs.table("basecall_files").select("run_id", F.lit("basecall_files")))
        .union(inputs.table("cluster_reads").select("run_id", F.lit("cluster_reads")))
        .distinct()
    )


def validate_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each run's sample manifest for missing values, malformed indexes and index collisions.

    Writes ``faulty_rows`` and ``colliding_indexes`` so that the lab can see what to correct.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "validate_manifest")
    manifest = inputs.table("sample_manifest")
    runs = inputs.table("sequencing_runs")
    sort_keys = ["run_id", "row_no"]
    run_concurrently(
        spark,
        lambda: write_delimited(
            faulty_rows(manifest), f"{out}/faulty_rows", order=sort_keys
        ),
        lambda: write_delimited(
            find_index_collisions(manifest, runs),
            f"{out}/colliding_indexes",
            order=sort_keys,
        ),
    )
    return validate_sample_sheets(manifest, runs).select(
        "run_id", "n_rows", "n_incomplete", "n_collisions", "status"
    )


def convert_sample_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each complete sample manifest to lines in the sequencer's standard sample sheet format.

    Writes one CSV file per run under ``sample_sheets``, and the incomplete rows under ``refused_runs``.
    """
    manifest = Inputs(spark, data_dir).table("sample_manifest")
    sheets = build_sample_sheets(manifest)
    out = resolve_output_dir(spark, out_dir, "convert_sample_sheets")
    run_concurrently(
        spark,
        lambda: write_sample_sheets(sheets, f"{out}/sample_sheets"),
        lambda: write_delimited(
            manifest.filter(is_incomplete()), f"{out}/refused_runs"
        ),
    )
    return sheets


def load_spreadsheets(spark: SparkSession, input_dir: str, out: str) -> DataFrame:
    """Load a directory of sample spreadsheets and add a per-run ``sheet_complete`` flag to each row.

    Writes the runs with missing required values, and the affected row numbers, to ``incomplete_runs``.
    """
    manifest = checkpoint(
        read_manifest(spark, input_dir).withColumnRenamed("row_no", "sheet_row")
    )
    row_numbers = F.array_join(
        F.sort_array(F.collect_list("sheet_row")).cast("array<string>"), ","
    )
    incomplete_runs = (
        manifest.filter(is_incomplete())
        .groupBy("run_id")
        .agg(row_numbers.alias("incomplete_rows"))
    )
    write_delimited(incomplete_runs, f"{out}/incomplete_runs", order=["run_id"])
    is_complete = F.col("incomplete_rows").isNull()
    return manifest.join(incomplete_runs, "run_id", "left").select(
        *manifest.columns, is_complete.alias("sheet_complete")
    )
