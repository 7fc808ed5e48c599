"""Incremental updates to a stored count matrix as libraries are resequenced for additional depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import CELL_KEY
from cellmill.operators.counting import filter_single_gene_reads
from cellmill.operators.genes import records_to_placements, assign_reads, get_gene_spans
from cellmill.operators.umis import count_clusters
from cellmill.sources.ledger import Commit, KeyedTable, Ledger
from cellmill.workspace import checkpoint

_COUNTS_KEY = (*CELL_KEY, "gene_id")
_COUNTS_SCHEMA = """
    sample_id string, cb string, gene_id string, n_reads bigint, n_molecules bigint,
    first_batch int, last_batch int, umis array<string>"""


def merge_delivery(
    records: DataFrame, batch_no: int, annotation: DataFrame, store_dir: str
) -> None:
    """Upsert counts from the alignment records of batch ``batch_no``, skipping batches that are already committed.

    Resequenced molecules must not be double-counted, and a new UMI can merge two existing clusters. Each row
    therefore stores its raw UMIs, and only the rows affected by the batch are reclustered.
    """
    table = _open_count_table(records.sparkSession, store_dir)

    def upsert_counts(commit: Commit) -> None:
        reads = assign_reads(
            records_to_placements(records), get_gene_spans(annotation)
        ).filter(has_usable_tags())
        grouped_reads = filter_single_gene_reads(reads).groupBy(*_COUNTS_KEY)
        updates = grouped_reads.agg(
            F.count("*").alias("n_reads"), F.collect_set("ur").alias("umis")
        )
        updates = checkpoint(
            updates.withColumns(
                {"first_batch": F.lit(batch_no), "last_batch": F.lit(batch_no)}
            )
        )
        merged = (
            updates.unionByName(table.read(matching=updates).drop("n_molecules"))
            .groupBy(*_COUNTS_KEY)
            .agg(
                F.sum("n_reads").alias("n_reads"),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_list("umis")))).alias(
                    "umis"
                ),
            )
        )
        table.upsert(
            commit, merged.withColumn("n_molecules", count_clusters(F.col("umis")))
        )

    table.ledger.commit_once(f"delivery-{batch_no}", upsert_counts)


def load_merged_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load cumulative read and molecule counts per cell and gene, with the first and last contributing batch."""
    return _open_count_table(spark, store_dir).read().drop("umis")


def _open_count_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(Ledger(spark, store_dir), "counts", _COUNTS_SCHEMA, _COUNTS_KEY)
