"""Two-component Gaussian mixture model of ln(molecules per barcode) that separates cells from empty droplets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import join_group_summary

COMPONENTS = ("empty", "cell")
ITERATIONS = 30
MIN_VARIANCE = 0.05


def fit_mixture(totals: DataFrame) -> DataFrame:
    """Estimate the ``weight``, ``typical_umis`` and ``log_variance`` of both components for each sample.

    The fit only needs a histogram of ``n_umis``. N molecules allow at most sqrt(2N) distinct values,
    so the histogram is small for any sample. Samples with only one distinct value produce no rows.
    """
    histograms = totals.groupBy("sample_id", "n_umis").count()
    schema = "sample_id string, component string, weight double, typical_umis double, log_variance double"
    return histograms.groupBy("sample_id").applyInArrow(_fit_sample, schema)


def with_cell_probability(totals: DataFrame, mixture: DataFrame) -> DataFrame:
    """Add the posterior probability ``p_cell`` to every barcode; it is null for samples without a fitted model."""
    parameters = F.struct(
        "weight",
        F.log("typical_umis").alias("mean"),
        F.col("log_variance").alias("variance"),
    )
    sample_params = mixture.groupBy("sample_id").agg(
        *(
            F.max(F.when(F.col("component") == name, parameters)).alias(name)
            for name in COMPONENTS
        )
    )

    def log_density(name: str) -> Column:
        component = F.col(name)
        deviation = F.log("n_umis") - component["mean"]
        return F.log(
            component["weight"] / F.sqrt(component["variance"])
        ) - deviation**2 / (2 * component["variance"])

    p_cell = 1 / (1 + F.exp(log_density("empty") - log_density("cell")))
    joined = join_group_summary(
        totals, sample_params, ["sample_id"], spread_by="cb", how="left"
    )
    return joined.select(*totals.columns, p_cell.alias("p_cell"))


def _fit_sample(histogram: pa.Table) -> pa.Table:
    if len(histogram) < len(COMPONENTS):
        return pa.table({})
    histogram = histogram.sort_by("n_umis")
    x = np.log(histogram["n_umis"].to_numpy())[:, None]
    n_barcodes = histogram["count"].to_numpy()[:, None]
    mean = np.array([x.min(), x.max()])
    variance = np.ones(2)
    weight = np.full(2, 0.5)
    for _ in range(ITERATIONS):
        log_density = np.log(weight / np.sqrt(variance)) - (x - mean) ** 2 / (
            2 * variance
        )
        soft_counts = n_barcodes * np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        component_sizes = soft_counts.sum(axis=0)
        weight = component_sizes / n_barcodes.sum()
        mean = (soft_counts * x).sum(axis=0) / component_sizes
        variance = np.maximum(
            (soft_counts * (x - mean) ** 2).sum(axis=0) / component_sizes, MIN_VARIANCE
        )
    parameters = {
        "component": COMPONENTS,
        "weight": weight,
        "typical_umis": np.exp(mean),
        "log_variance": variance,
    }
    return pa.table(
        {"sample_id": histogram["sample_id"][: len(COMPONENTS)], **parameters}
    )
