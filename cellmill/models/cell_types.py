"""Multinomial naive Bayes cell type classifier, with training and prediction implemented as joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.joins import LookupTable, cross_join_options
from cellmill.workspace import checkpoint


@dataclass(frozen=True)
class CellTypeModel:
    """A fitted model: cell and molecule counts per type (``types``) and per-gene molecule counts by type (``genes``)."""

    types: DataFrame
    genes: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, labels: DataFrame) -> CellTypeModel:
        """Train on the cells in ``labels``, which must have one ``cell_type`` per cell."""
        training = checkpoint(
            counts.join(labels.select(*CELL_KEY, "cell_type"), list(CELL_KEY))
        )
        n_molecules = F.sum("n_molecules").alias("n_molecules")
        types = training.groupBy("cell_type").agg(
            F.count_distinct(*CELL_KEY).alias("n_cells"), n_molecules
        )
        by_type = F.map_from_entries(
            F.collect_list(F.struct("cell_type", "n_molecules"))
        )
        genes = (
            training.groupBy("gene_id", "cell_type")
            .agg(n_molecules)
            .groupBy("gene_id")
            .agg(by_type.alias("by_type"))
        )
        return cls(types, genes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CellTypeModel:
        """Load a model written by ``save``."""
        types = spark.read.schema(
            "cell_type string, n_cells bigint, n_molecules bigint"
        ).parquet(f"{path}/types")
        return cls(
            types,
            spark.read.schema("gene_id string, by_type map<string, bigint>").parquet(
                f"{path}/genes"
            ),
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables."""
        self.types.write.parquet(f"{path}/types")
        self.genes.write.parquet(f"{path}/genes")

    def predict(self, counts: DataFrame, smoothing: float = 0.5) -> DataFrame:
        """Return each cell's ``predicted_type`` and its posterior probability as ``confidence``.

        Both are null if the model is empty. Genes absent from the training data are uninformative and are ignored.
        """
        if self.types.isEmpty():
            null_predictions = {
                "predicted_type": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
            return counts.select(*CELL_KEY).distinct().withColumns(null_predictions)

        # Score each type as if all of the cell's genes were unseen in training, then add a correction per seen gene.
        gene_lookup = LookupTable(self.genes, ["gene_id"])
        features = checkpoint(
            gene_lookup.join_to(counts).select(*CELL_KEY, "n_molecules", "by_type")
        )
        corrections = (
            features.select("*", F.explode("by_type").alias("cell_type", "n_seen"))
            .groupBy(*CELL_KEY, "cell_type")
            .agg(
                F.sum(
                    F.col("n_molecules") * F.log1p(F.col("n_seen") / smoothing)
                ).alias("bonus")
            )
        )
        n_known = F.sum(
            F.when(F.col("by_type").isNotNull(), F.col("n_molecules")).otherwise(0)
        )
        candidates = cross_join_options(
            features.groupBy(*CELL_KEY).agg(n_known.alias("n_known")), self.types
        )
        unseen_log_prob = F.log(
            smoothing / (F.col("n_molecules") + smoothing * gene_lookup.n_rows)
        )
        score = (
            F.log("n_cells")
            + F.col("n_known") * unseen_log_prob
            + F.coalesce("bonus", F.lit(0.0))
        )
        score_gap = F.max(score).over(Window.partitionBy(*CELL_KEY)) - score
        return (
            candidates.join(corrections, [*CELL_KEY, "cell_type"], "left")
            .withColumn("shortfall", score_gap)
            .groupBy(*CELL_KEY)
            .agg(
                F.min_by("cell_type", F.struct("shortfall", "cell_type")).alias(
                    "predicted_type"
                ),
                (1 / F.sum(F.exp(-F.col("shortfall")))).alias("confidence"),
            )
        )


def get_consensus_labels(labels: DataFrame) -> DataFrame:
    """Return the barcodes whose manual labels all agree on ``cell_type``."""
    grouped = labels.groupBy(*CELL_KEY).agg(
        F.min("cell_type").alias("cell_type"), F.max("cell_type").alias("other")
    )
    return grouped.filter(F.col("cell_type") == F.col("other")).drop("other")
