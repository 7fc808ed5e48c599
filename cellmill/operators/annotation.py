"""Merge normalised catalogues into one annotation and validate it before read counting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.genes import (
    SMALL_RNA_BIOTYPES,
    contig_sort_key,
    is_small_biotype,
    rank_in_list,
)
from cellmill.operators.catalogues import LEVELS
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.intervals import INTERVAL_COLUMNS, overlap_join, overlap_length
from cellmill.operators.ordering import with_row_numbers, with_running_aggregates
from cellmill.workspace import checkpoint


def union_annotations(annotations_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union the annotations by column name, adding each one's key as ``origin``. Missing columns are null."""
    labelled = [
        df.select(F.lit(origin).alias("origin"), "*")
        for origin, df in annotations_by_origin.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def sort_genomic(annotation: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Sort by contig in natural order, strand and position, and number the rows as ``sort_no``."""
    # Sort keys are evaluated in every comparison, so precompute the expensive contig key as a column.
    with_contig_key = annotation.withColumn("contig", contig_sort_key(F.col("seqname")))
    position_keys = ["contig", F.col("strand").asc_nulls_last(), "start_pos", "end_pos"]
    tie_breakers = [
        rank_in_list(F.col("origin"), origins),
        "line_no",
        rank_in_list(F.col("feature_type"), LEVELS),
    ]
    return with_row_numbers(
        with_contig_key, "sort_no", [*position_keys, *tie_breakers]
    ).select("sort_no", *annotation.columns)


def biotype_rounds(
    annotation: DataFrame, small_biotypes: Sequence[str] = SMALL_RNA_BIOTYPES
) -> DataFrame:
    """Return each ``biotype`` with its assignment round ('small' or 'long') and its row count ``n_rows``."""
    biotype_counts = annotation.groupBy(F.col("gene_biotype").alias("biotype")).agg(
        F.count("*").alias("n_rows")
    )
    assignment_round = F.when(
        is_small_biotype(F.col("biotype"), small_biotypes), "small"
    ).otherwise("long")
    return biotype_counts.select(
        "biotype", assignment_round.alias("assignation_round"), "n_rows"
    )


def transcript_models(annotation: DataFrame) -> DataFrame:
    """Return one row per transcript that has exons, with overlapping or adjacent exons merged into blocks.

    ``annotation`` must have ``sort_no``. Transcripts are keyed by gene, transcript id, contig and strand. Output
    coordinates are 0-based and half-open. Without CDS rows, ``cds_start`` and ``cds_end`` both equal ``tx_end``.
    """

    def when_feature_type(feature_type: str, value: Column) -> Column:
        return F.when(F.col("feature_type") == feature_type, value)

    start = F.col("start_pos") - 1
    end = F.col("end_pos")
    exon_and_cds_rows = annotation.filter(
        "transcript_id is not null and feature_type in ('exon', 'CDS')"
    )
    transcripts = exon_and_cds_rows.groupBy(
        "gene_id", "transcript_id", "seqname", "strand"
    ).agg(
        F.min(when_feature_type("exon", F.struct("sort_no", "gene_name"))).alias(
            "first"
        ),
        F.collect_set(
            when_feature_type("exon", F.struct(start.alias("start"), end.alias("end")))
        ).alias("exons"),
        F.min(when_feature_type("CDS", start)).alias("cds_start"),
        F.max(when_feature_type("CDS", end)).alias("cds_end"),
    )
    # With starts and ends sorted independently, a new block begins wherever a start exceeds the previous end.
    exon_bounds = with_columns_evaluated_once(
        transcripts.filter("first is not null"),
        starts=F.sort_array("exons.start"),
        ends=F.sort_array("exons.end"),
    )
    blocks = with_columns_evaluated_once(
        exon_bounds,
        exon_starts=F.expr(
            "filter(starts, (edge, at) -> coalesce(edge > get(ends, at - 1), true))"
        ),
        exon_ends=F.expr(
            "filter(ends, (edge, at) -> coalesce(edge < get(starts, at + 1), true))"
        ),
    )
    tx_end = F.array_max("ends")
    return blocks.select(
        *(
            "first.sort_no",
            "gene_id",
            "first.gene_name",
            "transcript_id",
            "seqname",
            "strand",
        ),
        F.array_min("starts").alias("tx_start"),
        tx_end.alias("tx_end"),
        *(F.coalesce(name, tx_end).alias(name) for name in ("cds_start", "cds_end")),
        F.size("exon_starts").alias("n_blocks"),
        "exon_starts",
        "exon_ends",
    )


def find_host_genes(annotation: DataFrame) -> DataFrame:
    """Return the overlapping pairs of small and long genes in a materialised annotation with ``sort_no``.

    Long genes and their exons are matched in a single overlap join; exon matches only set ``in_exon`` on the pair.
    """
    is_small = is_small_biotype(F.col("gene_biotype"))
    feature_type = F.col("feature_type")
    small_genes = annotation.filter((feature_type == "gene") & is_small).selectExpr(
        *INTERVAL_COLUMNS,
        "sort_no as small_no",
        "gene_id as small_gene_id",
        "gene_biotype as small_biotype",
    )
    host_candidates = annotation.withColumnsRenamed(
        {"sort_no": "host_no", "gene_id": "host_gene_id"}
    )
    hosts = host_candidates.filter((feature_type == "gene") & ~is_small).select(
        *INTERVAL_COLUMNS, "host_gene_id", "host_no"
    )
    exons = (
        host_candidates.filter(feature_type == "exon")
        .select(*INTERVAL_COLUMNS, "host_gene_id")
        .distinct()
    )
    host_exons = exons.join(hosts, "host_gene_id", "left_semi")

    in_exon = F.bool_or(F.col("host_no").isNull()).over(
        Window.partitionBy("small_no", "host_gene_id")
    )
    return (
        overlap_join(
            small_genes,
            checkpoint(hosts.unionByName(host_exons, allowMissingColumns=True)),
        )
        .withColumns({"n_shared_bases": overlap_length(), "in_exon": in_exon})
        .filter(F.col("host_no").isNotNull())
        .select(
            "small_no",
            "host_no",
            "small_gene_id",
            "small_biotype",
            "host_gene_id",
            "n_shared_bases",
            "in_exon",
        )
    )


def find_invalid_genes(annotation: DataFrame) -> DataFrame:
    """Return gene ids that are null, lack exactly one gene row, or have child rows contained in no gene row.

    A child row is contained if its end is at most the maximum end of the gene rows that start at or before it.
    Using a running maximum avoids a quadratic self-join for ids with many loci.
    """
    partition_cols = ["gene_id", "seqname", "strand"]
    is_child = F.col("is_part")
    flagged = annotation.withColumn("is_part", F.col("feature_type") != "gene")
    interval_counts = checkpoint(
        flagged.groupBy(*partition_cols, "start_pos", "end_pos", is_child).count()
    )
    with_max_gene_end = with_running_aggregates(
        interval_counts,
        partition_cols,
        ["start_pos", "is_part"],
        maxima={"reach": F.when(~is_child, F.col("end_pos"))},
    )
    is_outside_gene = is_child & ~F.coalesce(
        F.col("reach") >= F.col("end_pos"), F.lit(False)
    )
    count_conditions = {
        "n_gene_rows": ~is_child,
        "n_child_rows": is_child,
        "n_stray_rows": is_outside_gene,
    }
    return (
        with_max_gene_end.groupBy("gene_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count_distinct("seqname").alias("n_contigs"),
        )
        .filter("gene_id is null or n_gene_rows != 1 or n_stray_rows > 0")
        .select("gene_id", "n_gene_rows", "n_child_rows", "n_contigs", "n_stray_rows")
    )


def find_best_overlaps(features: DataFrame, other_features: DataFrame) -> DataFrame:
    """Add each feature's longest-overlapping match in ``other_features``, with the start and end offsets.

    Both inputs need ``line_no`` and ``feature_id``. ``features`` is read twice, so it should be materialised.
    """
    first_line = F.min(
        F.struct(
            F.col("line_no").alias("partner_line_no"),
            F.col("feature_id").alias("partner_id"),
        )
    )
    distinct_intervals = checkpoint(
        other_features.groupBy(*INTERVAL_COLUMNS)
        .agg(first_line.alias("first"))
        .select(*INTERVAL_COLUMNS, "first.*")
    )
    candidate = F.struct(
        (-overlap_length()).alias("rank"),
        "partner_line_no",
        "partner_id",
        (F.col("other_start") - F.col("start_pos")).alias("start_shift"),
        (F.col("other_end") - F.col("end_pos")).alias("end_shift"),
    )
    best_matches = (
        overlap_join(features, distinct_intervals)
        .groupBy("line_no")
        .agg(F.min(candidate).alias("best"))
    )
    is_exact_match = F.expr("start_shift = 0 and end_shift = 0")
    agreement = (
        F.when(is_exact_match, "same")
        .when(~is_exact_match, "shifted")
        .otherwise("absent")
    )
    joined = (
        features.join(best_matches, "line_no", "left")
        .select(*features.columns, "best.*")
        .drop("rank")
    )
    return joined.withColumn("agreement", agreement)
