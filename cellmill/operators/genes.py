"""Assign aligned reads to the genes that their hits overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.genes import SMALL_RNA_BIOTYPES, is_small_biotype
from cellmill.operators.hits import decode_records
from cellmill.operators.intervals import INTERVAL_COLUMNS, overlap_join

# The counting rounds in order of priority.
ROUNDS = ("small", "long_exon", "long_intron")

MATURE_PADDING = 3

_READ_TAGS = ("sample_id", "batch_no", "cb", "ur")


def get_gene_spans(annotation: DataFrame) -> DataFrame:
    """Return the full span of every gene row, including introns. A gene with multiple loci has one span per locus."""
    return annotation.filter(F.col("feature_type") == "gene").select(
        *INTERVAL_COLUMNS, "gene_id"
    )


def get_gene_attribute(annotation: DataFrame, column: str) -> DataFrame:
    """Return one value of ``column`` per gene, taking the minimum across its gene rows."""
    return (
        annotation.filter(F.col("feature_type") == "gene")
        .groupBy("gene_id")
        .agg(F.min(column).alias(column))
    )


def filter_mature_mirnas(annotation: DataFrame) -> DataFrame:
    """Keep the annotation rows for mature miRNAs with a non-null ``transcript_id``."""
    return annotation.filter(
        "feature_type = 'transcript' and transcript_biotype = 'miRNA' and transcript_id is not null"
    )


def pad_intervals(intervals: DataFrame, padding: int = MATURE_PADDING) -> DataFrame:
    """Extend both ends of each interval by ``padding``, regardless of strand and without clamping."""
    return intervals.withColumns(
        {
            "start_pos": F.col("start_pos") - padding,
            "end_pos": F.col("end_pos") + padding,
        }
    )


def get_mirna_spans(annotation: DataFrame, padding: int = MATURE_PADDING) -> DataFrame:
    """Return mature miRNAs as gene spans, padded to capture variants with shifted ends."""
    return pad_intervals(filter_mature_mirnas(annotation), padding).select(
        *INTERVAL_COLUMNS, F.col("transcript_id").alias("gene_id")
    )


def records_to_placements(records: DataFrame) -> DataFrame:
    """Convert alignment records to placements: ``read_id``, ``hit_no``, the tags and nullable interval columns."""
    return decode_records(records).select(
        "read_id", "hit_no", *_READ_TAGS, *INTERVAL_COLUMNS
    )


def hits_to_placements(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Build placements with intervals from the selected ``hits`` only and tags from all ``records``."""
    tags = records.select("read_id", "hit_no", *_READ_TAGS)
    return tags.unionByName(
        hits.select("read_id", *INTERVAL_COLUMNS), allowMissingColumns=True
    )


def collect_gene_ids() -> Column:
    """Aggregate ``gene_id`` into the sorted set ``gene_ids``, whose size is bounded by the annotation."""
    return F.sort_array(F.collect_set("gene_id")).alias("gene_ids")


def assign_reads(placements: DataFrame, genes: DataFrame) -> DataFrame:
    """Return one row per read with the tags of its first record, ``n_hits`` and the ``gene_ids`` its hits overlap.

    Duplicate records do not affect any of the aggregates, so no extra shuffle is needed to deduplicate them.
    """
    n_hits = F.count_distinct(
        F.when(F.col("seqname").isNotNull(), F.col("hit_no"))
    ).cast("int")
    return (
        overlap_join(placements, genes, keep_unmatched=True)
        .groupBy("read_id")
        .agg(_first_tags(), n_hits.alias("n_hits"), collect_gene_ids())
        .select("read_id", "tags.*", "n_hits", "gene_ids")
    )


def assign_by_priority(
    placements: DataFrame,
    annotation: DataFrame,
    small_biotypes: Sequence[str] = SMALL_RNA_BIOTYPES,
) -> DataFrame:
    """Return one row per assigned read with its tags, its highest-priority round and its ``gene_ids`` in that round.

    Small RNAs often lie inside long genes, so they take precedence over those genes' exons, and exons over introns.
    """
    is_small = is_small_biotype(F.col("gene_biotype"), small_biotypes)
    feature_type = F.col("feature_type")
    round_no = (
        F.when(is_small, F.when(feature_type == "gene", 0))
        .when(feature_type == "exon", 1)
        .when(feature_type == "gene", 2)
    )
    features = annotation.select(
        *INTERVAL_COLUMNS, "gene_id", round_no.alias("round_no")
    ).filter("round_no is not null")
    matched_genes = F.sort_array(
        F.collect_set(
            F.when(F.col("gene_id").isNotNull(), F.struct("round_no", "gene_id"))
        )
    )
    overlaps_by_read = overlap_join(placements, features, keep_unmatched=True).groupBy(
        "read_id"
    )
    first_round = F.get("reached", 0)["round_no"]
    return (
        overlaps_by_read.agg(_first_tags(), matched_genes.alias("reached"))
        .filter(F.size("reached") > 0)
        .select(
            "read_id",
            "tags.*",
            F.get(F.lit(list(ROUNDS)), first_round).alias("round_name"),
            F.filter("reached", lambda gene: gene["round_no"] == first_round)[
                "gene_id"
            ].alias("gene_ids"),
        )
    )


def explode_weighted_genes(reads: DataFrame) -> DataFrame:
    """Return one row per read and ``gene_id``, with an equal share of the read as ``weight``."""
    return (
        reads.withColumn("weight", 1 / F.size("gene_ids"))
        .withColumn("gene_id", F.explode("gene_ids"))
        .drop("gene_ids")
    )


def _first_tags() -> Column:
    return F.min_by(F.struct(*_READ_TAGS), "hit_no").alias("tags")
