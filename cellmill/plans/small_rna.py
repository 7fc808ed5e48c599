"""End-to-end small-RNA workflow: align reads once, then build the miRNA, all-biotype and isomiR count matrices."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import CELL_KEY, call_cells_by_threshold
from cellmill.operators.demux import LIBRARY_KEY
from cellmill.operators.hits import to_sam_records, get_first_records, is_hit
from cellmill.operators.isomirs import build_templates
from cellmill.operators.libraries import pack_library_key, unpack_library_key
from cellmill.operators.mates import READ_KEY
from cellmill.operators.ordering import with_row_numbers
from cellmill.operators.runs import with_launch_defaults
from cellmill.operators.tagging import ReferenceData
from cellmill.operators.umis import deduplicate, get_read_positions
from cellmill.plans.alignments import write_cell_outputs
from cellmill.plans.basecalls import demux_module, load_demultiplexed
from cellmill.plans.counts import run_mirna_branch
from cellmill.plans.features import run_feature_branch, run_isomir_branch
from cellmill.plans.inputs import Inputs
from cellmill.plans.mapping import write_sorted_alignments, tag_library_reads
from cellmill.plans.quantify import (
    prepare_fastq_reads,
    library_reads,
    process_multiplexed_reads,
)
from cellmill.protocol import Protocol
from cellmill.sources.basecalls import TILE_KEY
from cellmill.sources.buckets import checkpoint_bucketed
from cellmill.sources.folders import write_parquet
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir


def quantify_small_rna(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genome_index: str | None = None,
) -> DataFrame:
    """Build each library's miRNA, all-biotype and isomiR matrices from multiplexed reads.

    Writes the ``small_rna_module`` outputs, and lists runs whose sample sheet failed validation in ``rejected_runs``.
    """
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    out = resolve_output_dir(spark, out_dir, "quantify_small_rna")
    return process_multiplexed_reads(
        inputs,
        out,
        Protocol(),
        lambda reads, targets: small_rna_module(reads, targets, out),
    )


def small_rna_from_fastq(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genome_index: str | None = None,
) -> DataFrame:
    """Build the three small-RNA matrices from FASTQ files, retaining tagged alignments and unmapped reads.

    Writes the ``pair_reads`` and ``small_rna_module`` outputs, and the ID-to-read-name mapping as ``read_ids``.
    """
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    out = resolve_output_dir(spark, out_dir, "small_rna_from_fastq")
    reads = prepare_fastq_reads(inputs.table("fastq_lines"), out, Protocol())
    return small_rna_module(_with_read_ids(reads, READ_KEY, out), inputs.targets(), out)


def small_rna_from_basecalls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genome_index: str | None = None,
) -> DataFrame:
    """Build the three small-RNA matrices from the base calls of 'complete' runs, retaining tagged alignments.

    Writes the ``demux_module`` and ``small_rna_module`` outputs, and the ID-to-cluster mapping as ``read_ids``.
    """
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    out = resolve_output_dir(spark, out_dir, "small_rna_from_basecalls")
    runs = with_launch_defaults(inputs.table("sequencing_runs")).filter(
        F.col("run_module") != "demux"
    )
    demux_module(
        inputs.table("basecall_files"), runs, inputs.table("sample_manifest"), out
    )
    reads = library_reads(load_demultiplexed(spark, out), Protocol())
    return small_rna_module(
        _with_read_ids(reads, [*TILE_KEY, "cluster_no"], out), inputs.targets(), out
    )


def small_rna_module(reads: DataFrame, targets: ReferenceData, out: str) -> DataFrame:
    """Align ``reads`` and count molecules per miRNA, feature and isomiR.

    ``reads`` must match the input schema of ``tag_library_reads``. Returns one row per library, ``matrix_name``,
    barcode and feature. Writes the ``write_sorted_alignments`` outputs, the ``deduplicated`` alignments, the alignments
    and FASTQ of the called ``cells``, and the three branch outputs under ``mirna``, ``feature`` and ``isomir``.
    """
    spark = reads.sparkSession
    annotation = targets.annotation
    alignments, templates = run_concurrently(
        spark,
        lambda: write_sorted_alignments(tag_library_reads(reads, targets), out),
        lambda: build_templates(annotation, targets.genome),
    )
    tagged_reads = pack_library_key(alignments)
    # Deduplication and all branches group and join on read_id, so bucket the records once to avoid repeated shuffles.
    records = checkpoint_bucketed(to_sam_records(tagged_reads), "read_id")
    molecules = checkpoint_bucketed(
        _with_read_sequences(deduplicate(get_read_positions(records)), records),
        "read_id",
    )
    deduped_records = checkpoint_bucketed(
        records.join(molecules, "read_id", "left_semi"), "read_id"
    )

    countable_reads = tagged_reads.filter(F.col("gx").isNotNull() & has_usable_tags())
    umi_totals = countable_reads.groupBy(*CELL_KEY).agg(
        F.count_distinct("gx", "ub").alias("n_umis")
    )
    mirnas, features, isomirs, *_ = run_concurrently(
        spark,
        lambda: run_mirna_branch(records.filter(is_hit()), annotation, f"{out}/mirna"),
        lambda: run_feature_branch(
            deduped_records, molecules, annotation, f"{out}/feature"
        ),
        lambda: run_isomir_branch(molecules, templates, f"{out}/isomir"),
        lambda: write_parquet(
            unpack_library_key(deduped_records), f"{out}/deduplicated", LIBRARY_KEY
        ),
        lambda: write_cell_outputs(
            deduped_records,
            molecules,
            call_cells_by_threshold(checkpoint(umi_totals)),
            f"{out}/cells",
        ),
    )
    matrices = [
        mirnas.select(F.lit("mirna"), *CELL_KEY, "mirna_id", F.lit(""), "n_total"),
        features.select(
            F.lit("feature"), *CELL_KEY, "group_id", "round_name", "n_molecules"
        ),
        isomirs.select(
            F.lit("isomir"), *CELL_KEY, "mirna_id", "insert_seq", "n_isomir"
        ),
    ]
    entry_columns = ("feature_id", "feature_detail", "n_molecules")
    all_counts = reduce(DataFrame.union, matrices).toDF(
        "matrix_name", *CELL_KEY, *entry_columns
    )
    return unpack_library_key(all_counts).select(
        *LIBRARY_KEY, "matrix_name", "cb", *entry_columns
    )


def _with_read_sequences(molecules: DataFrame, records: DataFrame) -> DataFrame:
    """Join each molecule to its read's ``seq`` and ``qual``, which are kept out of the deduplication shuffle."""
    seq_columns = ("seq", "qual")
    return molecules.join(
        get_first_records(records, seq_columns), "read_id", "left"
    ).select(*molecules.columns, *seq_columns)


def _with_read_ids(reads: DataFrame, name: Sequence[str], out: str) -> DataFrame:
    """Assign a ``read_id`` ordered by the ``name`` columns, and write the mapping to ``read_ids``.

    Row numbering sorts and materialises whole rows, so only ``name`` and the columns that ``small_rna_module``
    needs are selected.
    """
    columns = dict.fromkeys(
        [*name, *LIBRARY_KEY, "bc_seq", "bc_qual", "cdna_seq", "cdna_qual"]
    )
    numbered_reads = with_row_numbers(reads.select(*columns), "read_id", name)
    write_parquet(numbered_reads.select("read_id", *name), f"{out}/read_ids")
    return numbered_reads
