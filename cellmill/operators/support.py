"""Coverage breadth and depth of annotation features, for when both hits and annotation are too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.operators.intervals import (
    INTERVAL_COLUMNS,
    compute_coverage,
    overlap_length,
)
from cellmill.operators.sweep import sweep_join
from cellmill.workspace import run_concurrently

_BOTH_STRANDS = "."


def compute_feature_coverage(hits: DataFrame, annotation: DataFrame) -> DataFrame:
    """Compute hit, read and sample counts, coverage breadth, and mean and maximum depth for each annotation row.

    ``hits`` is the persisted output of ``get_best_hits``. The mean is over all positions of the feature, and
    ``peak_pos`` is the first position with the maximum depth. Features without hits get zeros and a null ``peak_pos``.
    """
    features = annotation.select(*INTERVAL_COLUMNS, "row_no")
    support, depth = run_concurrently(
        hits.sparkSession,
        lambda: compute_read_support(hits, features),
        lambda: compute_feature_depth(hits, features),
    )
    mean_depth = F.zeroifnull("depth_sum") / (F.col("end_pos") - F.col("start_pos") + 1)
    return (
        annotation.join(support, "row_no", "left")
        .join(depth, "row_no", "left")
        .select(
            *("row_no", "gene_id", "feature_type"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_hits", "n_reads", "n_samples", "n_covered_bases")
            ),
            mean_depth.alias("mean_depth"),
            F.zeroifnull("max_depth").alias("max_depth"),
            "peak_pos",
        )
    )


def compute_read_support(hits: DataFrame, features: DataFrame) -> DataFrame:
    """Compute ``n_hits``, ``n_reads`` and ``n_samples`` for each ``row_no`` that has hits.

    Uniquely mapped reads cannot be double-counted, so they are pre-aggregated per sample and locus before the join.
    """
    multi_locus_read = F.when(F.col("nh") > 1, F.col("read_id")).alias("read_id")
    hit_counts = hits.groupBy(*INTERVAL_COLUMNS, "sample_id", multi_locus_read).agg(
        F.count("*").alias("n_hits")
    )
    n_reads = F.when(F.col("read_id").isNull(), F.col("n_hits")).otherwise(1)
    return (
        sweep_join(hit_counts, features)
        .groupBy("row_no", "sample_id", "read_id")
        .agg(F.sum("n_hits").alias("n_hits"))
        .groupBy("row_no")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.sum(n_reads).alias("n_reads"),
            F.count_distinct("sample_id").alias("n_samples"),
        )
    )


def compute_feature_depth(hits: DataFrame, features: DataFrame) -> DataFrame:
    """Compute ``n_covered_bases``, ``depth_sum``, ``max_depth`` and ``peak_pos`` for each ``row_no`` that has hits.

    Coverage is computed once per strand and once for both strands combined, as intervals of constant depth.
    Features are joined to those intervals rather than to individual positions or hits.
    """
    hits_with_track = hits.withColumn(
        "track", F.explode(F.array("strand", F.lit(_BOTH_STRANDS)))
    )
    coverage = compute_coverage(hits_with_track, ["seqname", "track"]).withColumn(
        "strand", F.nullif("track", F.lit(_BOTH_STRANDS))
    )
    features_with_track = features.withColumn(
        "own_track", F.coalesce("strand", F.lit(_BOTH_STRANDS))
    )
    overlap_start = F.greatest("start_pos", "other_start")
    return (
        sweep_join(coverage, features_with_track)
        .filter("track = own_track")
        .groupBy("row_no")
        .agg(
            F.sum(overlap_length()).alias("n_covered_bases"),
            F.sum(F.col("depth") * overlap_length()).alias("depth_sum"),
            F.max("depth").alias("max_depth"),
            F.max_by(overlap_start, F.struct("depth", -overlap_start)).alias(
                "peak_pos"
            ),
        )
    )
