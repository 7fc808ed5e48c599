"""Validate the launch parameters and sample sheets of sequencing runs, and select the modules to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.dna import hamming_distance, length_or_zero, get_segment
from cellmill.functions.text import matches
from cellmill.sources.sheets import is_incomplete

# Default values for omitted launch parameters.
LAUNCH_DEFAULTS = {
    "sequencer": "nextseq",
    "run_module": "complete",
    "barcode_mismatches": 1,
    "write_fastq": False,
}

SEQUENCERS = ("nextseq", "miseq")
MODULES = ("complete", "demux", "fastq")
DEMUX_MODULES = ("complete", "demux")
QUANTIFY_MODULES = ("complete", "fastq")


def with_launch_defaults(runs: DataFrame) -> DataFrame:
    """Fill null launch parameters with their defaults."""
    return runs.fillna(LAUNCH_DEFAULTS)


def parameter_error() -> Column:
    """Return the error code for a run's launch parameters, or null if they are valid. Values must match exactly."""
    sequencer_error = F.when(~F.col("sequencer").isin(*SEQUENCERS), "bad_sequencer")
    return sequencer_error.when(~F.col("run_module").isin(*MODULES), "bad_module")


def dispatch(runs: DataFrame, manifest: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return each run's parameters, ``status`` and enabled modules. ``inputs`` holds the ``run_id`` of all raw data."""
    presence_flags = inputs.select(
        "run_id", F.lit(True).alias("has_input")
    ).unionByName(
        manifest.select("run_id", F.lit(True).alias("has_sheet")),
        allowMissingColumns=True,
    )
    flags_by_run = presence_flags.groupBy("run_id").agg(
        *(F.max(flag).alias(flag) for flag in ("has_input", "has_sheet"))
    )
    module = F.col("run_module")
    status = F.coalesce(
        F.when(F.col("has_input").isNull(), "no_input"),
        parameter_error(),
        F.when(
            module.isin(*DEMUX_MODULES) & F.col("has_sheet").isNull(), "no_sheet"
        ).otherwise("ok"),
    )
    is_ok = F.col("status") == "ok"
    return (
        with_launch_defaults(runs)
        .join(flags_by_run, "run_id", "left")
        .select("run_id", *LAUNCH_DEFAULTS, status.alias("status"))
        .withColumn("do_demux", is_ok & module.isin(*DEMUX_MODULES))
        .withColumn("do_quantify", is_ok & module.isin(*QUANTIFY_MODULES))
    )


def find_index_collisions(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Find pairs of indexes within a run that could both match the same read.

    ``n_pairs`` counts the colliding pairs of sheet rows. A duplicated index appears as a pair with itself.
    """
    current_index = F.struct("index_seq", "row_no", "n_rows")
    other_index = F.explode(F.array_append("close_indexes", current_index)).alias(
        "other"
    )
    pairs = _compare_indexes(manifest, runs).select("*", other_index)
    return pairs.selectExpr(
        "run_id",
        "row_no",
        "index_seq",
        "other.row_no as other_row_no",
        "other.index_seq as other_index_seq",
        "if(index_seq <=> other.index_seq, n_equal_pairs, n_rows * other.n_rows) as n_pairs",
    ).filter("n_pairs > 0")


def validate_sample_sheets(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per sample sheet with its error counts and a ``status`` that is 'ok' if it is valid.

    Also includes the inputs to demultiplexing: ``barcode_mismatches`` and ``samples``, with one entry per index.
    """
    index_length = F.length("index_seq")
    n_close_pairs = F.expr(
        "n_rows * aggregate(close_indexes.n_rows, 0L, (total, n) -> total + n)"
    )
    sheets = (
        _compare_indexes(manifest, runs)
        .groupBy("run_id", "barcode_mismatches")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_incomplete").alias("n_incomplete"),
            F.sum(F.col("n_equal_pairs") + n_close_pairs).alias("n_collisions"),
            (
                F.bool_or(_is_malformed(F.col("index_seq")))
                | (F.min(index_length) != F.max(index_length))
            ).alias("has_bad_index"),
            F.collect_list(F.struct("project_id", "sample_id", "index_seq")).alias(
                "samples"
            ),
        )
    )
    status = (
        F.when(F.col("n_incomplete") > 0, "missing_value")
        .when(F.col("has_bad_index"), "bad_index")
        .when(F.col("n_collisions") > 0, "index_collision")
        .otherwise("ok")
    )
    return sheets.withColumn("status", status).drop("has_bad_index")


def faulty_rows(manifest: DataFrame) -> DataFrame:
    """Return the invalid sample sheet rows, with the error code in ``fault``."""
    index = F.col("index_seq")
    modal_lengths = manifest.groupBy("run_id").agg(
        F.mode(F.length(index), deterministic=True).alias("usual_length")
    )
    error_code = (
        F.when(is_incomplete(), "missing_value")
        .when(_is_malformed(index), "malformed_index")
        .when(F.length(index) != F.col("usual_length"), "unusual_index_length")
    )
    flagged_rows = manifest.join(modal_lengths, "run_id").select(
        *manifest.columns, error_code.alias("fault")
    )
    return flagged_rows.filter(F.col("fault").isNotNull())


def validate_demux_runs(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the runs that request demultiplexing, with their ``samples`` and a ``status`` that is 'ok' if valid."""
    sheets = validate_sample_sheets(manifest, runs).select(
        "run_id", "samples", "status"
    )
    demux_runs = (
        with_launch_defaults(runs)
        .filter(F.col("run_module") != "fastq")
        .join(sheets, "run_id", "left")
    )
    return demux_runs.withColumn(
        "status", F.coalesce(parameter_error(), "status", F.lit("no_sheet"))
    )


def _is_malformed(index: Column) -> Column:
    return ~matches(index, "[ACGT]+")


def _compare_indexes(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per distinct index of a sheet, with the colliding indexes that sort before it in ``close_indexes``.

    Two indexes collide if their Hamming distance is at most d, twice the allowed mismatches. By the pigeonhole
    principle, they then share at least one of d + 1 segments, so only indexes that share a segment are compared.
    Rows with a duplicate index are counted rather than paired. Sample sheets are written by hand and stay small
    regardless of sequencing volume, so a single repartition by run serves all steps.
    """
    max_distance = 2 * F.col("barcode_mismatches").cast("long")
    index = F.col("index_seq")
    indexes = (
        manifest.join(runs.select("run_id", "barcode_mismatches"), "run_id", "left")
        .fillna({"barcode_mismatches": LAUNCH_DEFAULTS["barcode_mismatches"]})
        .repartition("run_id")
        .groupBy("run_id", "barcode_mismatches", "index_seq")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_incomplete()).alias("n_incomplete"),
            *(
                F.min(column).alias(column)
                for column in ("row_no", "project_id", "sample_id")
            ),
        )
    )
    n_segments = F.greatest(F.least(max_distance, length_or_zero(index)), F.lit(0)) + 1
    segment_window = Window.partitionBy(
        "run_id",
        F.length(index),
        "piece_no",
        get_segment(index, F.col("piece_no"), n_segments),
    )
    preceding_window = segment_window.orderBy(index).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = F.array_distinct(F.flatten(F.collect_list("candidates")))
    n_equal_pairs = F.expr(
        "if(index_seq is null or barcode_mismatches < 0, 0, n_rows * (n_rows - 1) div 2)"
    )
    return (
        indexes.withColumn("piece_no", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .withColumn(
            "candidates",
            F.collect_list(F.struct("index_seq", "row_no", "n_rows")).over(
                preceding_window
            ),
        )
        .groupBy(*indexes.columns)
        .agg(
            F.filter(
                candidates,
                lambda other: hamming_distance(index, other["index_seq"])
                <= max_distance,
            ).alias("close_indexes")
        )
        .withColumn("n_equal_pairs", n_equal_pairs)
    )
