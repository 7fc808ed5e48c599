"""Jobs that identify and annotate cell populations among the called cells of all samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.models.cell_types import CellTypeModel, get_consensus_labels
from cellmill.models.kmeans import fit_clusters
from cellmill.models.markers import run_rank_sum_tests
from cellmill.models.pca import fit_principal_axes, project
from cellmill.models.profiles import ExpressionProfiles
from cellmill.operators.cells import CELL_KEY, filter_to_cells
from cellmill.plans.inputs import Inputs
from cellmill.sources.folders import write_delimited, write_parquet
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir


def cell_principal_components(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int = 10,
) -> DataFrame:
    """Project the cells onto their top principal components, for plotting and batch-effect checks.

    Writes ``gene_loadings`` (each gene's mean and loadings) and ``explained_variance``.
    """
    out = resolve_output_dir(spark, out_dir, "cell_principal_components")
    profiles = ExpressionProfiles(
        filter_to_cells(*Inputs(spark, data_dir).called_counts())
    )
    axes = fit_principal_axes(profiles, n_components)
    variances = spark.createDataFrame(
        pa.table({"component": np.arange(n_components) + 1, "variance": axes.variances})
    )
    explained_variance = variances.withColumn(
        "share", F.try_divide("variance", F.lit(axes.total_variance))
    )
    run_concurrently(
        spark,
        lambda: write_parquet(axes.genes, f"{out}/gene_loadings"),
        lambda: write_delimited(
            explained_variance, f"{out}/explained_variance", order=["component"]
        ),
    )
    return project(profiles, axes)


def cluster_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_clusters: int = 5
) -> DataFrame:
    """Cluster the cells by small-RNA expression profile to find populations without labels.

    Writes ``cluster_profiles``: each cluster's cell count and mean expression per gene.
    """
    clustering = fit_clusters(
        ExpressionProfiles(filter_to_cells(*Inputs(spark, data_dir).called_counts())),
        n_clusters,
    )
    write_parquet(
        clustering.means,
        f"{resolve_output_dir(spark, out_dir, 'cluster_cells')}/cluster_profiles",
    )
    return clustering.cells


def find_marker_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small-RNA markers for each cell type, using a rank-sum test against all other labelled cells."""
    inputs = Inputs(spark, data_dir)
    return run_rank_sum_tests(
        filter_to_cells(*inputs.called_counts()),
        get_consensus_labels(inputs.table("cell_labels")),
    )


def classify_cell_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on manually labelled cells and predict the type of every cell.

    Labelled cells whose barcode ends in T (about a quarter) are held out as the test set. Writes the test set's
    ``accuracy`` and ``confusion`` matrix, and the ``model``, which ``CellTypeModel.load`` reads for later libraries.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "classify_cell_types")
    counts = checkpoint(
        filter_to_cells(*inputs.called_counts()).select(
            *CELL_KEY, "gene_id", "n_molecules"
        )
    )
    train_test_split = F.when(F.col("cb").endswith("T"), "test").otherwise("train")
    labels = get_consensus_labels(inputs.table("cell_labels")).withColumn(
        "label_use", train_test_split
    )
    CellTypeModel.fit(counts, labels.filter("label_use = 'train'")).save(f"{out}/model")

    predictions = CellTypeModel.load(spark, f"{out}/model").predict(counts)
    cells = checkpoint(
        predictions.join(
            labels.withColumnRenamed("cell_type", "given_type"), list(CELL_KEY), "left"
        )
        .fillna({"label_use": "unlabelled"})
        .select(*CELL_KEY, "given_type", "label_use", "predicted_type", "confidence")
    )
    test_cells = cells.filter("label_use = 'test'")
    confusion_key = ["given_type", "predicted_type"]
    accuracy = test_cells.selectExpr(
        "count(*) as n_cells", "avg(int(given_type = predicted_type)) as accuracy"
    )
    confusion = test_cells.groupBy(*confusion_key).agg(F.count("*").alias("n_cells"))
    run_concurrently(
        spark,
        lambda: write_delimited(accuracy, f"{out}/accuracy"),
        lambda: write_delimited(confusion, f"{out}/confusion", order=confusion_key),
    )
    return cells
