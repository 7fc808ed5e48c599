"""Marker gene detection on sparse counts using the Wilcoxon rank-sum test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.columns import fraction_of_group_total
from cellmill.operators.joins import cross_join_options
from cellmill.operators.ordering import with_running_aggregates
from cellmill.workspace import checkpoint

# Each gene's values are ranked in log-scale blocks that each span a factor of 2^(1/64).
_BLOCKS_PER_DOUBLING = 64


def run_rank_sum_tests(cell_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Run a one-vs-rest test per gene and ``cell_type`` on the gene's fraction of each labelled cell's molecules.

    Returns the number of expressing cells in both groups, the type's ``mean_share``, the ``auc`` and the
    tie-corrected ``z_score``, which is null if all values are equal. The result is empty with fewer than two types.

    Only distinct nonzero values are ranked. A gene's zeros form one tie group whose rank is derived from its size.
    """
    labelled = cell_counts.join(labels, list(CELL_KEY)).withColumn(
        "share", fraction_of_group_total("n_molecules", CELL_KEY)
    )
    entries = checkpoint(labelled.select(*CELL_KEY, "cell_type", "gene_id", "share"))
    type_sizes = checkpoint(
        entries.groupBy("cell_type").agg(F.count_distinct(*CELL_KEY).alias("n_cells"))
    )
    n_total = float(type_sizes.agg(F.sum("n_cells")).first()[0] or 0)

    tie_groups = checkpoint(
        entries.groupBy("gene_id", "share", "cell_type")
        .count()
        .groupBy("gene_id", "share")
        .agg(
            F.sum("count").alias("n_tied"),
            F.collect_list(F.struct("cell_type", "count")).alias("by_type"),
        )
    )
    gene_stats = tie_groups.groupBy("gene_id").agg(
        F.sum("n_tied").alias("n_positive"),
        F.sum(F.pow("n_tied", 3) - F.col("n_tied")).alias("ties"),
        (F.max("n_tied") < n_total).alias("varies"),
    )
    block = F.floor(_BLOCKS_PER_DOUBLING * F.log2("share"))
    ranked = with_running_aggregates(
        tie_groups,
        ["gene_id"],
        ["share"],
        sums={"n_up_to": F.col("n_tied")},
        block_of=block,
    )
    nonzero_stats = (
        ranked.select("*", F.inline("by_type"))
        .groupBy("gene_id", "cell_type")
        .agg(
            F.sum("count").alias("n_expressing"),
            F.sum(F.expr("count * share")).alias("shares"),
            F.sum(F.expr("count * (n_up_to - (n_tied - 1) / 2)")).alias("ranks"),
        )
    )

    n_group = F.col("n_cells")
    n_rest = n_total - F.col("n_cells")
    n_zeros = n_total - F.col("n_positive")
    n_expressing = F.col("n_expressing")
    n_pairs = n_group * n_rest
    rank_sum = (
        F.col("ranks")
        + n_expressing * n_zeros
        + (n_group - n_expressing) * (n_zeros + 1) / 2
    )
    u_statistic = rank_sum - n_group * ((n_group + 1) / 2)
    tie_correction = (F.col("ties") + F.pow(n_zeros, 3) - n_zeros) / max(
        n_total * (n_total - 1), 1
    )
    z_score = (u_statistic - n_pairs / 2) / F.sqrt(
        n_pairs / 12 * (n_total + 1 - tie_correction)
    )
    return (
        cross_join_options(gene_stats, type_sizes.filter(n_rest > 0))
        .join(nonzero_stats, ["gene_id", "cell_type"], "left")
        .fillna(0, ["n_expressing", "shares", "ranks"])
        .select(
            "cell_type",
            "gene_id",
            n_expressing,
            (F.col("n_positive") - n_expressing).alias("n_expressing_rest"),
            (F.col("shares") / n_group).alias("mean_share"),
            (u_statistic / n_pairs).alias("auc"),
            F.when(F.col("varies"), z_score).alias("z_score"),
        )
    )
