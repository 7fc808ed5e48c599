"""Jobs that process the sequencer's base call files."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.demux import (
    INDEX_SEGMENT,
    LANE_KEY,
    READ_SEGMENTS,
    SAMPLE,
    demultiplex,
    lane_statistics,
    read_yield_columns,
)
from cellmill.operators.joins import broadcast_if_small, lookup_join
from cellmill.operators.runs import validate_demux_runs
from cellmill.plans.inputs import Inputs
from cellmill.sources.basecalls import (
    TILE_KEY,
    compute_cycle_profile,
    decode_clusters,
    find_files_without_reads,
    validate_tiles,
    unsound_tiles,
)
from cellmill.sources.fastq import write_fastq
from cellmill.sources.folders import read_parquet, write_delimited, write_parquet
from cellmill.sources.ledger import Commit, Ledger
from cellmill.sources.sheets import build_sample_sheets, write_sample_sheets
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

READS_SCHEMA = """
    run_id string, lane int, tile bigint, cluster_no bigint, project_id string, sample_id string,
    index_mismatches int, r1 string, r1_qual string, i1 string, i1_qual string,
    r2 string, r2_qual string, r3 string, r3_qual string"""

_FINISHED_TILES_SCHEMA = "run_id string, lane int, tile bigint"


def decode_basecalls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode per-cycle files into one read per passing-filter cluster, split into its four segments.

    Writes the tiles that cannot be decoded, with the reason, to ``unsound_tiles``.
    """
    inputs = Inputs(spark, data_dir)
    files = inputs.table("basecall_files")
    runs = inputs.table("sequencing_runs")
    write_delimited(
        unsound_tiles(files, runs),
        f"{resolve_output_dir(spark, out_dir, 'decode_basecalls')}/unsound_tiles",
    )
    return decode_clusters(files, runs)


def cycle_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile base composition and quality per run, lane and cycle, to detect failing cycles."""
    return compute_cycle_profile(Inputs(spark, data_dir).table("basecall_files"))


def demux_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_fastq: bool = False,
) -> DataFrame:
    """Demultiplex base calls into reads per project and sample, using the run parameters and sample manifest.

    See ``demux_module`` for the output files.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "demux_run")
    demux_module(
        *map(inputs.table, ("basecall_files", "sequencing_runs", "sample_manifest")),
        output_dir,
        index_fastq,
    )
    return load_demultiplexed(spark, output_dir)


def demux_module(
    files: DataFrame,
    runs: DataFrame,
    manifest: DataFrame,
    out: str,
    index_fastq: bool = False,
) -> None:
    """Demultiplex the runs whose parameters and sample sheets pass validation.

    Writes ``reads`` partitioned by run, project and sample (undetermined reads get their own partitions),
    ``lane_statistics``, ``sample_sheets``, and ``fastq`` for runs with ``write_fastq`` set. Skipped inputs are
    reported in ``rejected_runs`` and ``unsound_tiles``. If ``index_fastq`` is set, FASTQ includes the index read.
    """
    spark = files.sparkSession
    validated_runs = checkpoint(validate_demux_runs(runs, manifest))
    accepted_runs = validated_runs.filter("status = 'ok'")
    rejected_runs = validated_runs.filter("status != 'ok'").select("run_id", "status")
    sample_sheets = build_sample_sheets(
        manifest.join(accepted_runs, "run_id", "left_semi")
    )

    def write_read_outputs() -> None:
        write_parquet(
            demultiplex(decode_clusters(files, accepted_runs), accepted_runs),
            f"{out}/reads",
            SAMPLE,
        )
        reads = load_demultiplexed(spark, out)
        run_concurrently(
            spark,
            lambda: write_lane_statistics(reads),
            lambda: write_requested_fastq(reads),
            lambda: write_invalid_tiles(reads),
        )

    def write_lane_statistics(reads: DataFrame) -> None:
        statistics = lane_statistics(reads.withColumns(read_yield_columns()))
        write_delimited(
            statistics,
            f"{out}/lane_statistics",
            order=[*LANE_KEY, "project_id", "sample_id"],
        )

    def write_requested_fastq(reads: DataFrame) -> None:
        fastq_reads = lookup_join(
            reads,
            accepted_runs.filter("write_fastq").select("run_id"),
            ["run_id"],
            "left_semi",
        )
        segments = READ_SEGMENTS | INDEX_SEGMENT if index_fastq else READ_SEGMENTS
        write_fastq(
            fastq_reads,
            f"{out}/fastq",
            SAMPLE,
            F.concat_ws(":", *TILE_KEY, "cluster_no"),
            segments,
        )

    def write_invalid_tiles(reads: DataFrame) -> None:
        accepted_files = files.join(
            broadcast_if_small(accepted_runs.select("run_id")), "run_id", "left_semi"
        )
        write_delimited(
            unsound_tiles(find_files_without_reads(accepted_files, reads), runs),
            f"{out}/unsound_tiles",
        )

    run_concurrently(
        spark,
        write_read_outputs,
        lambda: write_delimited(rejected_runs, f"{out}/rejected_runs"),
        lambda: write_sample_sheets(sample_sheets, f"{out}/sample_sheets"),
    )


def load_demultiplexed(spark: SparkSession, out: str) -> DataFrame:
    """Load the reads written by ``demux_module``."""
    return read_parquet(spark, f"{out}/reads", READS_SCHEMA, SAMPLE)


def demultiplex_incrementally(
    files: DataFrame,
    runs: DataFrame,
    manifest: DataFrame,
    store_dir: str,
    start_no: int,
    tiles_per_commit: int = 5000,
) -> int:
    """Demultiplex the valid tiles that are not yet in the store, and return the number of tiles processed.

    Reads are committed atomically with their tile list, in batches of lanes, so an interruption loses only
    the current batch and partial output is never visible. Invalid tiles are retried on later invocations.
    ``start_no`` identifies the invocation and is recorded in the ``stored_by`` column.
    """
    ledger = Ledger(files.sparkSession, store_dir)
    accepted_runs = checkpoint(
        validate_demux_runs(runs, manifest).filter("status = 'ok'")
    )
    unprocessed_files = files.join(
        broadcast_if_small(ledger.read("tiles", _FINISHED_TILES_SCHEMA)),
        list(TILE_KEY),
        "left_anti",
    )
    pending_tiles = checkpoint(
        validate_tiles(unprocessed_files, accepted_runs)
        .filter("is_ready")
        .select(*TILE_KEY)
    )

    def write_batch(batch_filter: Column, commit: Commit) -> None:
        reads = demultiplex(
            decode_clusters(unprocessed_files.filter(batch_filter), accepted_runs),
            accepted_runs,
        )
        write_parquet(
            reads.withColumn("stored_by", F.lit(start_no)), f"{commit.path}/reads"
        )
        write_parquet(pending_tiles.filter(batch_filter), f"{commit.path}/tiles")

    n_tiles, batches = 0, defaultdict(list)
    for run_id, lane, n_lane_tiles in sorted(
        pending_tiles.groupBy(*LANE_KEY).count().collect()
    ):
        batches[n_tiles // tiles_per_commit].append((run_id, lane))
        n_tiles += n_lane_tiles
    for lanes in batches.values():
        ledger.commit(
            "tiles", partial(write_batch, _is_in_lane_range(lanes[0], lanes[-1]))
        )
    return n_tiles


def load_incremental_demux(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load all reads committed by ``demultiplex_incrementally``, with the invocation number in ``stored_by``."""
    return Ledger(spark, store_dir).read("reads", f"{READS_SCHEMA}, stored_by int")


def _is_in_lane_range(first: tuple[str, int], last: tuple[str, int]) -> Column:
    """Build an inclusive ``(run_id, lane)`` range filter.

    Columns are compared individually so the predicate is pushed down to the scan and other lanes' files are skipped.
    """
    run_id, lane = map(F.col, LANE_KEY)
    within_lower_bound = (run_id > first[0]) | (lane >= first[1])
    within_upper_bound = (run_id < last[0]) | (lane <= last[1])
    return run_id.between(first[0], last[0]) & within_lower_bound & within_upper_bound
