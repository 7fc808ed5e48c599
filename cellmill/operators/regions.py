"""Classify aligned bases by genomic region type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.columns import (
    fraction_of_group_total,
    with_columns_evaluated_once,
)
from cellmill.operators.intervals import INTERVAL_COLUMNS, overlap_join

# In order of priority.
REGIONS = ("ribosomal", "exonic", "intronic", "intergenic")
RIBOSOMAL_BIOTYPES = ("rRNA", "Mt_rRNA")


def compute_region_metrics(hits: DataFrame, annotation: DataFrame) -> DataFrame:
    """Compute ``n_bases``, ``n_antisense_bases`` and ``base_share`` of the hits per sample and ``region``.

    A base is assigned to the highest-priority region that covers it on either strand, and is antisense if all
    covering features of that region are on the opposite strand. Identical hits are pre-aggregated and then split
    only at feature boundaries, which avoids one row per hit at high-coverage loci or one row per base.
    """
    is_gene = F.col("feature_type") == "gene"
    is_exon = F.col("feature_type") == "exon"
    region_no = (
        F.when(is_gene & F.col("gene_biotype").isin(*RIBOSOMAL_BIOTYPES), 0)
        .when(is_exon, 1)
        .when(is_gene, 2)
    )
    unstranded_columns = {
        "region_no": region_no,
        "row_strand": F.col("strand"),
        "strand": F.lit(None).cast("string"),
    }
    features = (
        annotation.withColumns(unstranded_columns)
        .select(*INTERVAL_COLUMNS, "region_no", "row_strand")
        .filter("region_no >= 0")
    )
    hit_counts = hits.groupBy("sample_id", *INTERVAL_COLUMNS).count()

    # The lowest rank covering a base determines its region. An odd rank means the base is antisense.
    overlap = F.expr("""if(region_no is null, null, struct(
        greatest(start_pos, other_start) as first, least(end_pos, other_end) + 1 as beyond,
        2 * region_no + if(strand != row_strand, 1, 0) as rank))""")
    overlaps_by_hit = overlap_join(hit_counts, features, keep_unmatched=True).groupBy(
        *hit_counts.columns
    )
    breakpoints = F.expr(
        "sort_array(array_distinct(concat(array(start_pos, end_pos + 1), covers.first, covers.beyond)))"
    )
    segments = with_columns_evaluated_once(
        overlaps_by_hit.agg(F.collect_set(overlap).alias("covers")), cuts=breakpoints
    ).select(
        "sample_id",
        F.expr(
            """inline(transform(slice(cuts, 2, size(cuts)), (beyond, at) -> struct(
            count * (beyond - cuts[at]) as n_bases,
            array_min(filter(covers, cover -> cover.first <= cuts[at] and cuts[at] < cover.beyond).rank) as rank)))"""
        ),
    )
    rank = F.coalesce("rank", F.lit(2 * REGIONS.index("intergenic")))

    def count_bases_with_rank(target_rank: int) -> Column:
        return F.sum(F.when(rank == target_rank, F.col("n_bases")).otherwise(0))

    def aggregate_region(region_index: int, region: str) -> Column:
        n_antisense = count_bases_with_rank(2 * region_index + 1)
        n_bases = count_bases_with_rank(2 * region_index) + n_antisense
        return F.struct(
            F.lit(region).alias("region"),
            n_bases.alias("n_bases"),
            n_antisense.alias("n_antisense_bases"),
        )

    region_counts = segments.groupBy("sample_id").agg(
        F.array(*(aggregate_region(*item) for item in enumerate(REGIONS))).alias("all")
    )
    return region_counts.select("sample_id", F.inline("all")).withColumn(
        "base_share", fraction_of_group_total("n_bases", ["sample_id"])
    )
