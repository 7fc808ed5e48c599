"""Jobs that count deduplicated reads across all RNA classes and miRNA variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.communities import find_communities
from cellmill.operators.feature_groups import (
    count_groups,
    aggregate_gene_sets,
    group_genes,
)
from cellmill.operators.genes import (
    records_to_placements,
    assign_by_priority,
    explode_weighted_genes,
)
from cellmill.operators.hits import original_orientation_columns
from cellmill.operators.isomirs import count_variants
from cellmill.operators.joins import LookupTable
from cellmill.operators.libraries import get_library_columns, unpack_library_key
from cellmill.operators.umis import deduplicate, get_read_positions
from cellmill.plans.inputs import DEEP_TABLES, Inputs
from cellmill.sources.folders import write_delimited
from cellmill.sources.matrix import MATRIX_FILE, write_matrices
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir


def assign_by_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reads to genes by priority: small RNAs first, then exons of long genes, then their introns."""
    assigned = explode_weighted_genes(
        _assign_reads_by_priority(Inputs(spark, data_dir))
    )
    return assigned.select("read_id", "gene_id", *CELL_KEY, "round_name", "weight")


def group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group genes that share enough reads to be counted as a single feature."""
    return group_genes(
        aggregate_gene_sets(_assign_reads_by_priority(Inputs(spark, data_dir)))
    )


def feature_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the groups from ``group_features`` into map-equation communities of the shared-read graph.

    This corrects chaining, where a single edge connects two otherwise largely unrelated gene families.
    """
    return _build_gene_communities(Inputs(spark, data_dir))


def deep_feature_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``feature_communities`` for the deeply sequenced libraries, where gene families form long chains."""
    return _build_gene_communities(Inputs(spark, data_dir, stored_as=DEEP_TABLES))


def count_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate reads, assign them by priority, group genes that share reads, and count molecules per cell and group.

    Writes per-sample ``matrices``, with features named ``round:group``, and ``group_members``.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "count_feature_matrix")
    records = inputs.table("sam_alignments")
    return run_feature_branch(
        records,
        deduplicate(get_read_positions(records)),
        inputs.table("gene_annotation"),
        out,
    )


def run_feature_branch(
    records: DataFrame, molecules: DataFrame, annotation: DataFrame, out: str
) -> DataFrame:
    """Run the ``count_feature_matrix`` steps on the given alignment records and their ``deduplicate`` output."""
    assigned = (
        assign_by_priority(records_to_placements(records), annotation)
        .drop(*CELL_KEY)
        .join(molecules, "read_id")
    )
    reads = checkpoint(assigned.select(*CELL_KEY, "round_name", "gene_ids"))
    groups = checkpoint(group_genes(aggregate_gene_sets(reads)))

    def write_counts() -> DataFrame:
        counts = checkpoint(count_groups(reads, groups))
        features = unpack_library_key(counts).withColumn(
            "feature", F.concat_ws(":", "round_name", "group_id")
        )
        write_matrices(
            features,
            f"{out}/matrices",
            get_library_columns(counts),
            "feature",
            {MATRIX_FILE: "n_molecules"},
        )
        return counts

    def write_group_members() -> None:
        write_delimited(
            groups, f"{out}/group_members", order=["round_name", "group_id", "gene_id"]
        )

    return run_concurrently(records.sparkSession, write_counts, write_group_members)[0]


def count_isomir_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate reads, annotate miRNA variants, and count each cell's molecules per variant and per miRNA.

    Writes per-sample ``isomir_matrices``, with features named ``mirna:sequence``, and ``mirna_matrices``.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "count_isomir_matrix")
    molecules = deduplicate(
        get_read_positions(inputs.table("sam_alignments"), carry=["seq"])
    )
    return run_isomir_branch(molecules, inputs.isomir_templates(), out)


def run_isomir_branch(
    molecules: DataFrame, templates: LookupTable, out: str
) -> DataFrame:
    """Run the ``count_isomir_matrix`` steps on deduplicated reads that have a ``seq`` column."""
    by_insert = molecules.filter(F.col("seq").isNotNull()).groupBy(
        *CELL_KEY, original_orientation_columns()["seq"].alias("insert_seq")
    )
    counts = checkpoint(
        count_variants(
            checkpoint(by_insert.agg(F.count("*").alias("n_molecules"))), templates
        )
    )
    library_columns = get_library_columns(counts)
    variants = unpack_library_key(counts).withColumn(
        "isomir", F.concat_ws(":", "mirna_id", "insert_seq")
    )
    mirnas = unpack_library_key(
        counts.groupBy(*CELL_KEY, "mirna_id").agg(F.max("n_mirna").alias("n_mirna"))
    )
    run_concurrently(
        molecules.sparkSession,
        lambda: write_matrices(
            variants,
            f"{out}/isomir_matrices",
            library_columns,
            "isomir",
            {MATRIX_FILE: "n_isomir"},
        ),
        lambda: write_matrices(
            mirnas,
            f"{out}/mirna_matrices",
            library_columns,
            "mirna_id",
            {MATRIX_FILE: "n_mirna"},
        ),
    )
    return counts


def _build_gene_communities(inputs: Inputs) -> DataFrame:
    gene_sets = aggregate_gene_sets(_assign_reads_by_priority(inputs))
    return find_communities(gene_sets, group_genes(gene_sets).drop("n_genes"))


def _assign_reads_by_priority(inputs: Inputs) -> DataFrame:
    return assign_by_priority(
        records_to_placements(inputs.table("sam_alignments")),
        inputs.table("gene_annotation"),
    )
