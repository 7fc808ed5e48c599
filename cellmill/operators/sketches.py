"""Approximate statistics for unaligned reads, computed with fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
_PERCENTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def estimate_complexity(reads: DataFrame) -> DataFrame:
    """Estimate the distinct inserts, raw barcodes and raw molecules per run. Duplicate rows do not affect the result."""

    def estimate_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HYPERLOGLOG_BITS))

    return reads.groupBy("run_id").agg(
        estimate_distinct("insert_seq").alias("est_inserts"),
        estimate_distinct("cr").alias("est_barcodes"),
        estimate_distinct(F.xxhash64("cr", "ur", "insert_seq")).alias("est_molecules"),
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of the rows, with an ``estimate`` of their row count.

    Values below half of ``min_share`` are never reported, and the estimation error is less than a quarter of
    ``min_share``. Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    return (
        df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("n_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= 0.75 * min_share * F.col("n_rows"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def estimate_depth_percentiles(
    reads: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the read count per raw barcode ``cr`` in each run. The barcode count is exact."""
    depths = reads.filter(F.col("cr").isNotNull()).groupBy("run_id", "cr").count()
    estimates = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        depths.groupBy("run_id")
        .agg(
            F.count("*").alias("n_barcodes"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("depths"),
        )
        .select("*", F.explode("depths").alias("percentile", "est_depth"))
        .select("run_id", "percentile", "n_barcodes", "est_depth")
    )
