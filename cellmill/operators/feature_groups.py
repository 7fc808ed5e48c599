"""Group genes that share too many reads to be quantified separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.components import connected_components
from cellmill.operators.genes import explode_weighted_genes
from cellmill.operators.joins import LookupTable, lookup_join
from cellmill.workspace import checkpoint

FEATURE_KEY = ("round_name", "gene_id")


def aggregate_gene_sets(reads: DataFrame) -> DataFrame:
    """Aggregate ``assign_by_priority`` output into distinct gene sets, with ``set_id`` and read count ``n_shared``."""
    gene_sets = reads.groupBy("round_name", "gene_ids").agg(
        F.count("*").alias("n_shared")
    )
    return checkpoint(gene_sets.withColumn("set_id", F.monotonically_increasing_id()))


def explode_multi_gene_sets(gene_sets: DataFrame) -> DataFrame:
    """Return one row per gene for each set with more than one gene."""
    return (
        gene_sets.filter(F.size("gene_ids") > 1)
        .withColumn("gene_id", F.explode("gene_ids"))
        .drop("gene_ids")
    )


def group_genes(gene_sets: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each gene's ``n_reads``, and the ``group_id`` and ``n_genes`` of its group within its round.

    Two genes have an edge if they share at least ``threshold`` of the rarer gene's reads, and groups are the
    connected components. To avoid k^2 pairs for a family of k copies, each gene in a set is first paired only
    with the set's rarest gene, which is enough to connect the family. Exact counts are then needed only between
    genes in different components, and only for genes with enough remaining reads to reach the threshold.
    """
    genes = gene_sets.withColumn("gene_id", F.explode("gene_ids")).groupBy(*FEATURE_KEY)
    node = F.concat_ws("/", *FEATURE_KEY)
    totals = LookupTable(
        genes.agg(F.sum("n_shared").alias("n_reads")).withColumn("node", node),
        FEATURE_KEY,
    )
    members = totals.join_to(explode_multi_gene_sets(gene_sets), "inner")

    initial_edges = checkpoint(_find_edges_to_rarest_gene(members, threshold))
    components = LookupTable(connected_components(initial_edges), ["node"])
    cross_edges = checkpoint(
        _find_cross_component_edges(_with_component(members, components), threshold)
    )
    if not cross_edges.isEmpty():
        components = LookupTable(
            connected_components(initial_edges.union(cross_edges)), ["node"]
        )

    genes = _with_component(totals.table, components)
    groups = genes.groupBy("component").agg(
        F.min("gene_id").alias("group_id"), F.count("*").alias("n_genes")
    )
    return lookup_join(genes, groups, ["component"], "inner").select(
        *FEATURE_KEY, "n_reads", "group_id", "n_genes"
    )


def count_groups(reads: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute ``n_molecules`` per cell and group, splitting each deduplicated read equally among its genes."""
    reads_with_groups = lookup_join(
        explode_weighted_genes(reads), groups.drop("n_reads"), FEATURE_KEY, "inner"
    )
    return reads_with_groups.groupBy(
        *CELL_KEY, "round_name", "group_id", "n_genes"
    ).agg(F.sum("weight").alias("n_molecules"))


def _find_edges_to_rarest_gene(members: DataFrame, threshold: float) -> DataFrame:
    """Find edges that meet the threshold counting only the sets in which one of the two genes is the rarest."""
    genes = members.select("set_id", "n_shared", F.struct("n_reads", "node").alias("b"))
    return _links(
        genes.withColumn("a", F.min("b").over(Window.partitionBy("set_id"))).filter(
            "a != b"
        ),
        threshold,
    )


def _find_cross_component_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Find enough cross-component edges to merge all connected components, using only sets that span components.

    Candidate generation skips a gene's largest sets as long as their combined reads stay below the threshold; those
    sets are only checked for candidates found elsewhere. Among genes with identical sets, only the rarest is probed.
    """
    set_window = Window.partitionBy("set_id")
    is_spanning = F.min("component").over(set_window) != F.max("component").over(
        set_window
    )
    with_set_stats = members.withColumns(
        {"set_size": F.count("*").over(set_window), "is_spanning": is_spanning}
    )
    gene = F.struct("n_reads", "node", "component")
    spanning = checkpoint(
        with_set_stats.filter("is_spanning").select(
            "set_id", "set_size", "n_shared", gene.alias("a")
        )
    )

    totals_by_size = spanning.groupBy("a", "set_size").agg(
        F.sum("n_shared").alias("n_shared"),
        F.bit_xor(F.xxhash64("set_id")).alias("sets"),
    )
    size_desc_window = Window.partitionBy("a").orderBy(F.desc("set_size"))
    probe_genes = (
        totals_by_size.withColumn("n_shared", F.sum("n_shared").over(size_desc_window))
        .groupBy("a")
        .agg(
            F.max(
                F.when(_meets_shared_read_threshold(threshold), F.col("set_size"))
            ).alias("reach"),
            F.bit_xor("sets").alias("sets"),
        )
        .filter("reach is not null")
        .groupBy("sets")
        .agg(F.min("a").alias("a"), F.max("reach").alias("reach"))
    )
    probe_sets = lookup_join(spanning, probe_genes, ["a"], "inner")
    set_members = spanning.select("set_id", F.col("a").alias("b"))
    candidates = (
        probe_sets.filter("set_size <= reach")
        .join(set_members, "set_id")
        .filter("b > a and b.component != a.component")
    )
    candidate_counts = checkpoint(
        candidates.groupBy("a", "b").agg(F.sum("n_shared").alias("n_shared"))
    )
    large_set_counts = (
        candidate_counts.drop("n_shared")
        .join(probe_sets.filter("set_size > reach"), "a")
        .join(set_members, ["set_id", "b"])
    )
    return _links(
        candidate_counts.union(large_set_counts.select(*candidate_counts.columns)),
        threshold,
    )


def _meets_shared_read_threshold(threshold: float) -> Column:
    return F.col("n_shared") >= threshold * F.col("a.n_reads")


def _links(pairs: DataFrame, threshold: float) -> DataFrame:
    pair_counts = pairs.groupBy("a", "b").agg(F.sum("n_shared").alias("n_shared"))
    return pair_counts.filter(_meets_shared_read_threshold(threshold)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")
    )


def _with_component(genes: DataFrame, components: LookupTable) -> DataFrame:
    return components.join_to(genes).withColumn(
        "component", F.coalesce("component", "node")
    )
