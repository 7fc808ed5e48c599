"""End-to-end jobs that turn base calls, multiplexed reads or FASTQ files into cell-by-gene matrices.

``mode`` controls how multi-gene molecules are allocated. If several modes are given, the first populates
``n_total`` and each additional one adds its own column and matrix file. ``genome_index`` is the directory of an
index built by ``index_genome``, used instead of the FASTA. If ``protocol`` sets ``gaps``, every job also counts
reads with a short insertion or deletion.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import (
    barcode_read_columns,
    extract_tags,
    has_usable_tags,
)
from cellmill.operators.counting import MULTI_GENE_MODES, validate_modes, count_matrix
from cellmill.operators.demux import (
    LANE_KEY,
    LIBRARY_KEY,
    SAMPLE,
    demultiplex,
    has_sample,
    lane_statistics,
    read_yield_columns,
)
from cellmill.operators.joins import broadcast_if_small
from cellmill.operators.runs import validate_sample_sheets, with_launch_defaults
from cellmill.operators.tagging import ReferenceData, tag_reads
from cellmill.operators.trimming import is_long_enough, trim
from cellmill.plans.basecalls import demux_module, load_demultiplexed
from cellmill.plans.fastq import pair_reads
from cellmill.plans.inputs import Inputs
from cellmill.plans.reports import write_qc_outputs
from cellmill.plans.runs import RUN_TABLES, dispatch_runs, list_raw_inputs
from cellmill.protocol import UNDETERMINED, GapLimits, Protocol
from cellmill.sources.folders import read_parquet, write_delimited, write_parquet
from cellmill.sources.ledger import Commit, Ledger, file_fingerprint, stage_label
from cellmill.sources.matrix import MATRIX_FILE, write_matrices
from cellmill.sources.reports import read_reports
from cellmill.sources.tables import SCHEMAS
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

COUNTS_SCHEMA = "run_id string, sample_id string, cb string, gene_id string, n_unique bigint, n_total double"

_READ_KEY = (*LIBRARY_KEY, "bc_seq", "cdna_seq")
_SHEET_TABLES = ("sequencing_runs", "sample_manifest")
_DEMULTIPLEXED_SCHEMA = f"{SCHEMAS['cluster_reads']}, project_id string, sample_id string, index_mismatches int"

Modes = str | Sequence[str]


def quantify_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    reports: bool = False,
    genome_index: str | None = None,
) -> DataFrame:
    """Count molecules per library, cell and gene from multiplexed reads.

    Writes the outputs of ``quantify_module``, plus ``rejected_runs`` for runs whose sample sheet failed validation.
    """
    modes = checked_modes(mode)
    out = resolve_output_dir(spark, out_dir, "quantify_reads")

    def quantify(reads: DataFrame, reference: ReferenceData) -> DataFrame:
        return quantify_module(
            reads.select("read_id", *_READ_KEY).distinct(),
            reference,
            out,
            modes,
            protocol,
            reports,
        )

    return process_multiplexed_reads(
        Inputs(spark, data_dir, genome_index=genome_index), out, protocol, quantify
    )


def quantify_with_indels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    reports: bool = False,
    genome_index: str | None = None,
) -> DataFrame:
    """Count molecules like ``quantify_reads``, including reads that only align with a short insertion or deletion.

    Without them, a gene where the sample differs from the reference by an indel appears unexpressed. Rescued reads
    are added before UMI deduplication, so a molecule sequenced both with and without a gap is counted once.
    """
    gapped_protocol = replace(protocol, gaps=protocol.gaps or GapLimits())
    out = resolve_output_dir(spark, out_dir, "quantify_with_indels")
    return quantify_reads(
        spark, data_dir, out, mode, gapped_protocol, reports, genome_index
    )


def write_qc_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = Protocol(),
    genome_index: str | None = None,
) -> DataFrame:
    """Generate each library's four QC reports and cell-filtered matrix from multiplexed reads.

    Writes the outputs of ``quantify_reads`` with ``reports=True`` and returns the metrics read back from the reports.
    """
    out = resolve_output_dir(spark, out_dir, "write_qc_reports")
    quantify_reads(
        spark, data_dir, out, protocol=protocol, reports=True, genome_index=genome_index
    )
    return read_reports(spark, f"{out}/reports")


def quantify_fastq(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    genome_index: str | None = None,
) -> DataFrame:
    """Run the 'fastq' module: count molecules per library, cell and gene from FASTQ files, without a sample sheet.

    Writes the outputs of ``pair_reads`` and ``quantify_module``.
    """
    modes = checked_modes(mode)
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    lines = inputs.table("fastq_lines")
    out = resolve_output_dir(spark, out_dir, "quantify_fastq")
    reads, reference = run_concurrently(
        spark, lambda: prepare_fastq_reads(lines, out, protocol), inputs.targets
    )
    return quantify_module(reads, reference, out, modes, protocol)


def complete_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    genome_index: str | None = None,
) -> DataFrame:
    """Run the 'complete' module: count molecules per library, cell and gene from base calls and sample sheets.

    ``demux_module`` and ``quantify_module`` each commit a directory to a ledger in ``out_dir``. When rerun with
    the same ``out_dir``, the job reuses a completed stage if its input files and settings are unchanged, and
    recomputes it otherwise. A restart therefore always produces the same result as a fresh run.
    """
    modes = checked_modes(mode)
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    ledger = Ledger(spark, resolve_output_dir(spark, out_dir, "complete_run"))
    reference_version = inputs.describe_targets(file_fingerprint)

    def demux(stage: Commit) -> None:
        runs = with_launch_defaults(inputs.table("sequencing_runs")).filter(
            F.col("run_module") != "demux"
        )
        demux_module(
            inputs.table("basecall_files"),
            runs,
            inputs.table("sample_manifest"),
            stage.path,
        )

    demux_commit = ledger.commit_once(
        stage_label("demux", inputs.fingerprint(*_SHEET_TABLES, "basecall_files")),
        demux,
    )

    def quantify(stage: Commit) -> None:
        reads = library_reads(load_demultiplexed(spark, demux_commit.path), protocol)
        quantify_module(reads, inputs.targets(), stage.path, modes, protocol)

    quantify_label = stage_label(
        f"quantify-{'-'.join(modes)}", demux_commit.label, reference_version, protocol
    )
    return load_counts(spark, ledger.commit_once(quantify_label, quantify).path, modes)


def launch_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    genome_index: str | None = None,
) -> DataFrame:
    """Process all of each run's data with the module assigned by ``dispatch_runs``. This is the main entry point.

    Multiplexed reads are demultiplexed for every accepted run, and base calls for 'complete' and 'demux' runs.
    For 'complete' and 'fastq' runs, these reads and any FASTQ files are then quantified together. Stages are
    reused as in ``complete_run``.

    Returns library, barcode and molecule counts per run. ``status`` is 'ok' only if no input was skipped. Otherwise
    it is the rejection reason from ``dispatch_runs``, 'rejected_sheet' (see ``sheet_status``), or 'unused_input'
    for data the run's module does not support. ``unused_inputs`` lists the tables whose rows were not processed.
    """
    modes = checked_modes(mode)
    inputs = Inputs(spark, data_dir, optional=RUN_TABLES, genome_index=genome_index)
    ledger = Ledger(spark, resolve_output_dir(spark, out_dir, "launch_runs"))
    demux_label = stage_label(
        "demux", inputs.fingerprint(*_SHEET_TABLES, "basecall_files", "cluster_reads")
    )
    quantify_deps = (
        demux_label,
        inputs.fingerprint("fastq_lines"),
        inputs.describe_targets(file_fingerprint),
        protocol,
    )
    sheets = checkpoint(
        validate_sample_sheets(
            inputs.table("sample_manifest"), inputs.table("sequencing_runs")
        )
    )
    plan = checkpoint(
        _build_launch_plan(
            dispatch_runs(spark, data_dir), sheets, list_raw_inputs(inputs)
        )
    )

    def filter_to_runs(df: DataFrame, condition: str) -> DataFrame:
        return df.join(
            broadcast_if_small(plan.filter(condition).select("run_id")),
            "run_id",
            "left_semi",
        )

    def demux(stage: Commit) -> None:
        files = inputs.table("basecall_files")
        runs = filter_to_runs(inputs.table("sequencing_runs"), "do_demux")
        valid_sheets = filter_to_runs(
            sheets.filter("status = 'ok'"), "do_demux or do_quantify"
        )
        run_concurrently(
            spark,
            lambda: demux_module(
                files, runs, inputs.table("sample_manifest"), stage.path
            ),
            lambda: _write_demultiplexed_reads(
                inputs.table("cluster_reads"), valid_sheets, stage.path
            ),
        )

    demux_commit = ledger.commit_once(demux_label, demux)

    def quantify(stage: Commit) -> None:
        lines = inputs.table("fastq_lines").withColumn(
            "run_id", F.substring_index("file_path", "/", 1)
        )
        lines = filter_to_runs(lines, "do_quantify")
        fastq_reads, reference = run_concurrently(
            spark,
            lambda: prepare_fastq_reads(lines, stage.path, protocol),
            inputs.targets,
        )
        basecall_reads = library_reads(
            load_demultiplexed(spark, demux_commit.path), protocol
        )
        cluster_reads = library_reads(
            _load_demultiplexed_reads(spark, demux_commit.path), protocol
        )
        reads = reduce(
            DataFrame.union,
            (
                df.select(*_READ_KEY)
                for df in (basecall_reads, cluster_reads, fastq_reads)
            ),
        )
        quantify_module(
            filter_to_runs(reads, "do_quantify"), reference, stage.path, modes, protocol
        )

    quantify_commit = ledger.commit_once(
        stage_label(f"quantify-{'-'.join(modes)}", *quantify_deps), quantify
    )
    run_totals = (
        load_counts(spark, quantify_commit.path)
        .groupBy(*LIBRARY_KEY, "cb")
        .agg(F.round(F.sum("n_total")).cast("long").alias("n_molecules"))
        .groupBy("run_id")
        .agg(
            F.count_distinct("sample_id").alias("n_libraries"),
            F.count("*").alias("n_barcodes"),
            F.sum("n_molecules").alias("n_molecules"),
        )
    )
    return plan.join(run_totals, "run_id", "left").fillna(0)


def quantify_module(
    reads: DataFrame,
    reference: ReferenceData,
    out: str,
    mode: Modes = "Uniform",
    protocol: Protocol = Protocol(),
    reports: bool = True,
) -> DataFrame:
    """Trim reads, correct barcodes, align, assign genes and count molecules.

    ``reads`` has one row per read with its library key, ``bc_seq`` and ``cdna_seq``. Writes the ``counts`` table,
    per-library ``matrices``, ``stage_counts`` (reads remaining after each stage) and, if ``reports`` is set, the
    outputs of ``write_qc_outputs``. Reads with an invalid UMI are aligned only when the reports need them.
    """
    spark, (primary_mode, *extra_modes) = reads.sparkSession, checked_modes(mode)
    should_align = F.lit(reports) | (F.col("umi_status") == "ok")
    tagged = tag_reads(
        checkpoint(_collapse_duplicate_reads(reads, protocol)),
        LIBRARY_KEY,
        reference,
        protocol,
        align_only=should_align,
    )
    tagged = checkpoint(tagged.drop("cr", "insert_seq"))

    def write_counts() -> None:
        counts = count_matrix(
            tagged.filter(has_usable_tags(protocol.barcodes)),
            [*LIBRARY_KEY, "cb"],
            [primary_mode, *extra_modes],
        )
        write_parquet(
            counts.withColumnRenamed(MULTI_GENE_MODES[primary_mode], "n_total"),
            f"{out}/counts",
        )
        column_by_file = {MATRIX_FILE: "n_total"} | {
            f"matrix-{name}.mtx": MULTI_GENE_MODES[name] for name in extra_modes
        }
        write_matrices(
            load_counts(spark, out, mode),
            f"{out}/matrices",
            LIBRARY_KEY,
            "gene_id",
            column_by_file,
        )

    def write_metrics() -> None:
        write_delimited(
            _count_reads_per_stage(tagged, protocol),
            f"{out}/stage_counts",
            order=LIBRARY_KEY,
        )
        if reports:
            write_qc_outputs(
                tagged.filter(F.col("umi_status").isNotNull()), out, protocol.barcodes
            )

    run_concurrently(spark, write_counts, write_metrics)
    return load_counts(spark, out, mode)


def load_counts(spark: SparkSession, out: str, mode: Modes = "Uniform") -> DataFrame:
    """Load the counts written by ``quantify_module`` with the given ``mode``."""
    extra_fields = [
        f"{MULTI_GENE_MODES[name]} double" for name in checked_modes(mode)[1:]
    ]
    return read_parquet(
        spark, f"{out}/counts", ", ".join([COUNTS_SCHEMA, *extra_fields])
    )


def process_multiplexed_reads(
    inputs: Inputs,
    out: str,
    protocol: Protocol,
    process_fn: Callable[[DataFrame, ReferenceData], DataFrame],
) -> DataFrame:
    """Apply ``process_fn`` to the ``library_reads`` of runs with a valid sample sheet, and write ``rejected_runs``."""
    validated = validate_sample_sheets(
        inputs.table("sample_manifest"), inputs.table("sequencing_runs")
    )
    sheets, reference = run_concurrently(
        inputs.spark, lambda: checkpoint(validated), inputs.targets
    )

    def process_valid_runs() -> DataFrame:
        demultiplexed = demultiplex(
            inputs.table("cluster_reads"), sheets.filter("status = 'ok'")
        )
        return process_fn(library_reads(demultiplexed, protocol), reference)

    def write_rejected_runs() -> None:
        write_delimited(
            sheets.filter("status != 'ok'").select("run_id", "status"),
            f"{out}/rejected_runs",
        )

    return run_concurrently(inputs.spark, process_valid_runs, write_rejected_runs)[0]


def library_reads(demultiplexed: DataFrame, protocol: Protocol) -> DataFrame:
    """Filter to reads assigned to a sample and add the barcode read and cDNA read columns."""
    cdna_columns = {"cdna_seq": F.col("r3"), "cdna_qual": F.col("r3_qual")}
    return demultiplexed.filter(has_sample()).withColumns(
        barcode_read_columns(protocol.barcodes) | cdna_columns
    )


def prepare_fastq_reads(lines: DataFrame, out: str, protocol: Protocol) -> DataFrame:
    """Build read pairs from FASTQ lines and drop undetermined reads. Writes the outputs of ``pair_reads``."""
    return pair_reads(lines, out, protocol.barcodes).filter(
        F.col("project_id") != UNDETERMINED
    )


def checked_modes(mode: Modes) -> list[str]:
    """Normalize one or more multi-gene modes to a list, raising an error if any is unknown."""
    modes = [mode] if isinstance(mode, str) else list(mode)
    validate_modes(modes)
    return modes


def _build_launch_plan(
    decisions: DataFrame, sheets: DataFrame, raw_inputs: DataFrame
) -> DataFrame:
    """Add each run's sample sheet status and unused inputs (from ``list_raw_inputs``) to the ``dispatch_runs`` result."""
    is_used = F.expr("""case input
        when 'basecall_files' then do_demux and sheet_status <=> 'ok'
        when 'cluster_reads' then (do_demux or do_quantify) and sheet_status <=> 'ok'
        else do_quantify end""")
    status = F.expr(
        """case when status != 'ok' then status when sheet_status != 'ok' then 'rejected_sheet'
        when size(unused_inputs) > 0 then 'unused_input' else 'ok' end"""
    )
    return (
        decisions.join(
            sheets.select("run_id", F.col("status").alias("sheet_status")),
            "run_id",
            "left",
        )
        .join(raw_inputs, "run_id", "left")
        .groupBy(
            "run_id", "run_module", "status", "sheet_status", "do_demux", "do_quantify"
        )
        .agg(
            F.sort_array(F.collect_set(F.when(~is_used, F.col("input")))).alias(
                "unused_inputs"
            )
        )
        .withColumn("status", status)
    )


def _write_demultiplexed_reads(
    multiplexed: DataFrame, sheets: DataFrame, out: str
) -> None:
    """Demultiplex reads and write ``cluster_reads``, partitioned by sample, and ``cluster_lane_statistics``."""
    write_parquet(
        demultiplex(multiplexed, sheets).distinct(), f"{out}/cluster_reads", SAMPLE
    )
    statistics = lane_statistics(
        _load_demultiplexed_reads(multiplexed.sparkSession, out).withColumns(
            read_yield_columns()
        )
    )
    write_delimited(
        statistics,
        f"{out}/cluster_lane_statistics",
        order=[*LANE_KEY, "project_id", "sample_id"],
    )


def _load_demultiplexed_reads(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet(spark, f"{out}/cluster_reads", _DEMULTIPLEXED_SCHEMA, SAMPLE)


def _collapse_duplicate_reads(reads: DataFrame, protocol: Protocol) -> DataFrame:
    """Collapse PCR duplicates, counting them in ``n_reads``. Reads that fail trimming form one null row per library."""
    passes_trimming = is_long_enough(F.col("insert_seq"), protocol.trimming)
    trimmed = extract_tags(
        trim(reads, "cdna_seq", rules=protocol.trimming), protocol.barcodes
    )
    dedup_columns = [
        F.when(passes_trimming, F.col(column)).alias(column)
        for column in ("cr", "ur", "umi_status", "insert_seq")
    ]
    return trimmed.groupBy(*LIBRARY_KEY, *dedup_columns).agg(
        F.count("*").alias("n_reads")
    )


def _count_reads_per_stage(tagged: DataFrame, protocol: Protocol) -> DataFrame:
    """Count the reads remaining in each library after each stage."""
    stage_filters = {
        "n_raw": F.lit(True),
        "n_trimmed": F.col("umi_status").isNotNull(),
        "n_with_barcode": F.col("cb").isNotNull(),
        "n_with_umi": has_usable_tags(protocol.barcodes),
        "n_aligned": F.col("gene_ids").isNotNull(),
        "n_with_gene": F.size("gene_ids") > 0,
    }
    cumulative_filters = zip(stage_filters, accumulate(stage_filters.values(), and_))
    return tagged.groupBy(*LIBRARY_KEY).agg(
        *(
            F.sum(F.when(passed, F.col("n_reads")).otherwise(0)).alias(stage)
            for stage, passed in cumulative_filters
        )
    )
