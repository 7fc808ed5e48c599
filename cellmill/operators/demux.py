"""Demultiplex reads into samples by their index sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.dna import count_q30, hamming_distance, length_or_zero
from cellmill.operators.columns import (
    fraction_of_group_total,
    with_columns_evaluated_once,
)
from cellmill.operators.joins import broadcast_if_small, compute_table_stats
from cellmill.operators.runs import validate_sample_sheets
from cellmill.protocol import UNDETERMINED
from cellmill.workspace import checkpoint

SAMPLE = ("run_id", "project_id", "sample_id")
LIBRARY_KEY = ("run_id", "sample_id")
LANE_KEY = ("run_id", "lane")

# Maps each delivered segment to its sequence and quality columns.
READ_SEGMENTS = {
    "R1": ("r1", "r1_qual"),
    "R2": ("r2", "r2_qual"),
    "R3": ("r3", "r3_qual"),
}
INDEX_SEGMENT = {"I1": ("i1", "i1_qual")}


def get_valid_sample_sheets(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the checkpointed ``samples`` and ``barcode_mismatches`` of each run with a valid sample sheet."""
    valid_sheets = validate_sample_sheets(manifest, runs).filter("status = 'ok'")
    return checkpoint(valid_sheets.select("run_id", "barcode_mismatches", "samples"))


def demultiplex(
    reads: DataFrame, sheets: DataFrame, keep_other_runs: bool = False
) -> DataFrame:
    """Add ``project_id``, ``sample_id`` and ``index_mismatches`` from the index read ``i1``.

    ``sheets`` comes from ``get_valid_sample_sheets``, so no read can match two samples. Unmatched reads are
    undetermined and have null mismatches. Reads from runs without a sheet are dropped or, with
    ``keep_other_runs``, kept with null IDs. The reads are not shuffled and may be a streaming DataFrame.

    Every index is expanded to its single-mismatch variants, so a hash lookup resolves almost every read.
    Only the remaining reads of runs that allow more mismatches are compared with every index in the sheet.
    """
    stats = compute_table_stats(
        sheets, longest=F.expr("coalesce(max(length(samples[0].index_seq)), 0)")
    )

    # Exploded into its own row, a sample takes up to four times the space it does nested in its sheet.
    variants = broadcast_if_small(
        _expand_index_variants(sheets), 4 * stats.n_bytes * (4 * stats.longest + 1)
    )
    run_sheets = sheets.selectExpr(
        "run_id",
        "barcode_mismatches as _allowed",
        "if(barcode_mismatches > 1, samples, null) as _rows",
    )

    def compare_index(sample: Column) -> Column:
        return _match(
            sample["project_id"],
            sample["sample_id"],
            hamming_distance(sample["index_seq"], F.col("i1")),
        )

    fuzzy_matches = F.filter(
        F.transform("_rows", compare_index),
        lambda match: match["index_mismatches"] <= F.col("_allowed"),
    )
    no_match = _match(F.lit(UNDETERMINED), F.lit(UNDETERMINED), F.lit(None))
    match = F.coalesce(
        "_listed",
        F.get(fuzzy_matches, 0),
        F.when(F.col("_allowed").isNotNull(), no_match),
    )
    join_type = "left" if keep_other_runs else "inner"
    reads_with_sheets = reads.join(
        broadcast_if_small(run_sheets, stats.n_bytes), "run_id", join_type
    )
    matched = with_columns_evaluated_once(
        reads_with_sheets.join(variants, ["run_id", "i1"], "left"), _match=match
    )
    return matched.select(*reads.columns, "_match.*")


def has_sample() -> Column:
    """Return whether a read matched a sample sheet row, even one whose sample is named 'Undetermined'."""
    return F.col("index_mismatches").isNotNull()


def read_yield_columns() -> dict[str, Column]:
    """Return expressions for a read's ``yield_bases`` and ``q30_bases`` across the delivered segments."""
    return {
        "yield_bases": sum(
            length_or_zero(F.col(seq_col)) for seq_col, _ in READ_SEGMENTS.values()
        ),
        "q30_bases": count_q30(
            F.concat_ws("", *(qual_col for _, qual_col in READ_SEGMENTS.values()))
        ),
    }


def lane_statistics(reads: DataFrame) -> DataFrame:
    """Aggregate read counts, index mismatches and yield per lane and sample.

    ``reads`` must be demultiplexed and include the columns from ``read_yield_columns``.
    """
    totals = reads.groupBy(*LANE_KEY, "project_id", "sample_id").agg(
        F.count("*").alias("n_reads"),
        F.count_if(F.col("index_mismatches") == 0).alias("n_perfect"),
        F.count_if(F.col("index_mismatches") > 0).alias("n_mismatched"),
        F.sum("yield_bases").alias("yield_bases"),
        F.sum("q30_bases").alias("q30_bases"),
    )
    return totals.withColumn("lane_share", fraction_of_group_total("n_reads", LANE_KEY))


def get_top_unknown_indexes(reads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent indexes among each lane's undetermined reads, with their share of those reads.

    Each task keeps only its local top N before the shuffle, regardless of a lane's index cardinality.
    """
    undetermined = reads.filter(~has_sample() & F.col("i1").isNotNull())
    counts = checkpoint(
        undetermined.groupBy(*LANE_KEY, "i1").agg(F.count("*").alias("n_reads"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*LANE_KEY).orderBy(F.desc("n_reads"), "i1")
    )
    top_indexes = counts.withColumn("index_rank", rank).filter(
        F.col("index_rank") <= top_n
    )
    totals = counts.groupBy(*LANE_KEY).agg(F.sum("n_reads").alias("n_unknown"))
    share = F.col("n_reads") / F.col("n_unknown")
    return top_indexes.join(totals, list(LANE_KEY)).select(
        *LANE_KEY, "index_rank", "i1", "n_reads", share.alias("unknown_share")
    )


def count_index_hopped_molecules(
    reads: DataFrame, min_owner_share: float = 0.8
) -> DataFrame:
    """Count each library's raw molecules and those that also occur in another library of the same run.

    The same barcode, UMI and insert rarely occur twice by chance, so shared molecules indicate index
    hopping (Griffiths et al. 2018). A molecule is flagged as foreign when another library has at least
    ``min_owner_share`` of its reads. Each window partition holds at most one row per sample in the sheet.
    """
    molecule_window = Window.partitionBy("run_id", "cr", "ur", "insert_seq")
    n_reads = F.col("count")
    max_reads = F.max("count").over(molecule_window)
    flags = {
        "is_shared": F.count("*").over(molecule_window) > 1,
        "is_foreign": (n_reads < max_reads)
        & (max_reads >= min_owner_share * F.sum(n_reads).over(molecule_window)),
    }
    return (
        reads.groupBy(*LIBRARY_KEY, "cr", "ur", "insert_seq")
        .count()
        .withColumns(flags)
        .groupBy(*LIBRARY_KEY)
        .agg(
            F.count("*").alias("n_molecules"),
            F.count_if("is_shared").alias("n_shared"),
            F.count_if("is_foreign").alias("n_foreign"),
            (F.sum(n_reads * F.col("is_foreign").cast("int")) / F.sum(n_reads)).alias(
                "foreign_read_share"
            ),
        )
    )


def _match(project_id: Column, sample_id: Column, mismatches: Column) -> Column:
    return F.struct(
        project_id.alias("project_id"),
        sample_id.alias("sample_id"),
        mismatches.cast("int").alias("index_mismatches"),
    )


def _expand_index_variants(sheets: DataFrame) -> DataFrame:
    """Expand each index into ``i1`` rows: the exact sequence and the four substitutions at each position."""
    index = F.col("index_seq")
    variant_no = F.col("variant_no")
    n_variants = F.when(F.col("barcode_mismatches") > 0, 4 * F.length(index)).otherwise(
        0
    )
    position = F.shiftright(variant_no + 3, 2)
    other_bases = F.replace(F.lit("ACGTN"), F.substring(index, position, 1))
    variant_seq = F.overlay(
        index, F.substring(other_bases, variant_no % 4 + 1, 1), position
    )
    return (
        sheets.filter(F.col("barcode_mismatches") >= 0)
        .select("run_id", "barcode_mismatches", F.inline("samples"))
        .withColumn("variant_no", F.explode(F.sequence(F.lit(0), n_variants)))
        .select(
            "run_id",
            F.when(variant_no == 0, index).otherwise(variant_seq).alias("i1"),
            _match(F.col("project_id"), F.col("sample_id"), variant_no > 0).alias(
                "_listed"
            ),
        )
    )
