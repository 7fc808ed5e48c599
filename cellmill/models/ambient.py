"""Rescue of low-count cells whose expression profile differs from the ambient RNA.

Follows Lun et al. (2019): a sample's ambient profile is estimated from its lowest-count barcodes. Barcodes below
the count threshold are tested by the likelihood of their counts as a multinomial draw from that profile.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.columns import fraction_of_group_total
from cellmill.operators.joins import join_group_summary, lookup_join
from cellmill.workspace import checkpoint, store

# Added to every gene's ambient count so that genes not seen in empty droplets have a nonzero probability.
PSEUDOCOUNT = 0.5

_SIMULATIONS_PER_TASK = 1000
_DRAWS_PER_BATCH = 2**20
_TIE_TOLERANCE = 1e-6
# A barcode's p-value is precise enough once this many simulations are at least as extreme (Besag and Clifford 1991).
_EARLY_STOP_EXCEEDANCES = 10


def rescue_cells(
    counts: DataFrame,
    barcodes: DataFrame,
    n_simulations: int = 10_000,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Test the non-cell barcodes from ``call_cells_by_threshold`` and record each cell's calling method in ``called_by``.

    Barcodes with more UMIs than the sample's empty droplets get a Monte Carlo ``p_value`` and a Benjamini-Hochberg
    ``q_value``, and are called as cells at the given false discovery rate. Each starts with ``n_simulations``
    simulations, and more are run while its p-value is too small to resolve. ``counts`` should be materialized.
    """
    if n_simulations < 1 or false_discovery_rate <= 0:
        raise ValueError(
            "The number of simulations and the false discovery rate must be positive."
        )
    barcodes = checkpoint(barcodes)
    barcode_flags = _flag_ambient_barcodes(barcodes).select(
        *CELL_KEY, "n_umis", "is_ambient", "is_cell"
    )
    molecules = counts.select(*CELL_KEY, "gene_id", "n_molecules").join(
        barcode_flags, list(CELL_KEY)
    )
    profile = checkpoint(_compute_ambient_profile(molecules))

    n = F.col("n_molecules")
    log_likelihood = F.sum(n * F.log("share") - _log_factorial(n)).alias("fit")
    candidates = lookup_join(
        molecules.filter("not is_cell and not is_ambient"),
        profile,
        ["sample_id", "gene_id"],
        "inner",
    )
    log_likelihoods = checkpoint(
        candidates.groupBy(*CELL_KEY, "n_umis").agg(log_likelihood)
    )
    tested = _run_adaptive_monte_carlo_test(
        log_likelihoods, profile, n_simulations, false_discovery_rate
    )

    called_by = F.when(F.col("is_cell"), "count").when(
        F.col("q_value") <= false_discovery_rate, "profile"
    )
    return (
        barcodes.join(
            tested.select(*CELL_KEY, "p_value", "q_value"), list(CELL_KEY), "left"
        )
        .select(*CELL_KEY, "n_umis", "p_value", "q_value", called_by.alias("called_by"))
        .withColumn("is_cell", F.col("called_by").isNotNull())
    )


def _flag_ambient_barcodes(barcodes: DataFrame) -> DataFrame:
    """Add ``is_ambient`` to flag the barcodes that can be assumed to be empty droplets.

    Most barcodes below the threshold are empty, so their median UMI count is typical of an empty droplet.
    Barcodes with up to three times that count are ambient, unless they exceed half the cell-calling threshold.
    """
    median_umis = (
        barcodes.filter("not is_cell")
        .groupBy("sample_id")
        .agg(F.median("n_umis").alias("typical_umis"))
    )
    with_median = join_group_summary(
        barcodes, median_umis, ["sample_id"], spread_by="cb"
    )
    return with_median.withColumn(
        "is_ambient", F.expr("n_umis <= least(3 * typical_umis, min_umis / 2)")
    )


def _compute_ambient_profile(molecules: DataFrame) -> DataFrame:
    """Compute each gene's ``share`` of the ambient RNA per sample, omitting samples with no ambient RNA."""
    ambient_count = F.sum(
        F.when(F.col("is_ambient"), F.col("n_molecules")).otherwise(0)
    )
    return (
        molecules.groupBy("sample_id", "gene_id")
        .agg((ambient_count + PSEUDOCOUNT).alias("n"))
        .withColumn("top", F.max("n").over(Window.partitionBy("sample_id")))
        .filter(F.col("top") > PSEUDOCOUNT)
        .select(
            "sample_id",
            "gene_id",
            fraction_of_group_total("n", ["sample_id"]).alias("share"),
        )
    )


def _log_factorial(n: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), n), F.lit(0.0), lambda total, factor: total + F.log(factor)
    )


def _run_adaptive_monte_carlo_test(
    log_likelihoods: DataFrame, profile: DataFrame, n_simulations: int, fdr: float
) -> DataFrame:
    """Add ``p_value`` and ``q_value``, quadrupling the simulation count for barcodes that remain undecided.

    The loop always terminates: with enough simulations, a p-value at its lower bound is significant at any ``fdr``.
    """
    totals = undecided = log_likelihoods.withColumns(
        {"n_as_unlikely": F.lit(0), "n_simulated": F.lit(0)}
    )
    batches = range(-(-n_simulations // _SIMULATIONS_PER_TASK))
    while True:
        batch_counts = _compare_with_simulations(
            undecided.select(*log_likelihoods.columns), profile, batches
        )
        sums = [F.sum(name).alias(name) for name in ("n_as_unlikely", "n_simulated")]
        totals = store(
            totals.unionByName(batch_counts)
            .groupBy(*log_likelihoods.columns)
            .agg(*sums)
        )
        tested = _with_q_values(
            totals.withColumn(
                "p_value", F.expr("(n_as_unlikely + 1) / (n_simulated + 1)")
            )
        )
        undecided = store(
            tested.filter(
                (F.col("n_as_unlikely") < _EARLY_STOP_EXCEEDANCES)
                & (F.col("q_value") > fdr)
            )
        )
        if undecided.isEmpty():
            return tested
        batches = range(batches.stop, 4 * batches.stop)


def _compare_with_simulations(
    candidates: DataFrame, profile: DataFrame, batches: range
) -> DataFrame:
    """Count, per candidate and batch, the simulated empty droplets of equal size with log-likelihood at most its ``fit``."""
    sizes = candidates.groupBy("sample_id").agg(F.collect_set("n_umis").alias("sizes"))
    # Shares are derived from counts, so n ambient molecules give at most sqrt(2n) distinct values.
    by_share = profile.groupBy("sample_id", "share").agg(F.count("*").alias("n_genes"))
    tiers = by_share.groupBy("sample_id").agg(
        F.sort_array(F.collect_list(F.struct("share", "n_genes"))).alias("tiers")
    )
    simulated = (
        sizes.join(tiers, "sample_id")
        .withColumn(
            "batch",
            F.explode(F.sequence(F.lit(batches.start + 1), F.lit(batches.stop))),
        )
        .groupBy("sample_id", "batch")
        .applyInArrow(
            _simulate_log_likelihoods,
            "sample_id string, n_umis bigint, fits array<double>",
        )
    )
    n_exceedances = _count_at_most(F.col("fits"), F.col("fit") + _TIE_TOLERANCE)
    joined = lookup_join(candidates, simulated, ["sample_id", "n_umis"], "inner")
    return joined.select(
        *candidates.columns,
        n_exceedances.alias("n_as_unlikely"),
        F.size("fits").alias("n_simulated"),
    )


def _count_at_most(sorted_values: Column, limit: Column) -> Column:
    """Count how many of one task's sorted log-likelihoods are at most ``limit``, using binary search."""
    steps = F.lit(
        [2**power for power in reversed(range(_SIMULATIONS_PER_TASK.bit_length()))]
    )

    def advance(n: Column, step: Column) -> Column:
        return F.when(F.get(sorted_values, n + step - 1) <= limit, n + step).otherwise(
            n
        )

    return F.aggregate(steps, F.lit(0), advance)


def _with_q_values(tested: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` within each sample.

    The windows run over distinct p-values only, whose number is bounded by the number of simulations.
    """
    sample_window = Window.partitionBy("sample_id")
    scaled = (
        F.col("p_value")
        * F.sum("count").over(sample_window)
        / F.sum("count").over(sample_window.orderBy("p_value"))
    )
    adjusted = (
        tested.groupBy("sample_id", "p_value")
        .count()
        .withColumn("scaled", scaled)
        .select(
            "sample_id",
            "p_value",
            F.min("scaled")
            .over(sample_window.orderBy(F.desc("p_value")))
            .alias("q_value"),
        )
    )
    return lookup_join(tested, adjusted, ["sample_id", "p_value"], "inner")


def _simulate_log_likelihoods(task: pa.Table) -> pa.Table:
    """Simulate empty droplets one molecule at a time, so a cumulative sum gives the log-likelihood at every size."""
    sample_id, batch, sizes = (
        task[column][0].as_py() for column in ("sample_id", "batch", "sizes")
    )
    shares, n_genes = (
        task["tiers"][0].values.field(name).to_numpy() for name in ("share", "n_genes")
    )
    rng = np.random.default_rng([zlib.crc32(sample_id.encode()), batch])

    tier_cdf = np.cumsum(shares * n_genes)[:-1]
    gene_offsets = np.cumsum(n_genes) - n_genes
    chunk_size = max(_DRAWS_PER_BATCH // max(sizes), 1)
    log_likelihoods = []
    for n_done in range(0, _SIMULATIONS_PER_TASK, chunk_size):
        tiers = np.searchsorted(
            tier_cdf,
            rng.random((min(chunk_size, _SIMULATIONS_PER_TASK - n_done), max(sizes))),
        )
        running_counts = _running_gene_counts(
            gene_offsets[tiers] + rng.integers(n_genes[tiers])
        )
        log_likelihoods.append(
            np.cumsum(np.log(shares[tiers] / running_counts), axis=1)[
                :, np.subtract(sizes, 1)
            ]
        )
    return pa.table(
        {
            "sample_id": [sample_id] * len(sizes),
            "n_umis": sizes,
            "fits": list(np.sort(np.vstack(log_likelihoods).T)),
        }
    )


def _running_gene_counts(genes: np.ndarray) -> np.ndarray:
    """Return the running count, starting at 1, of each molecule's gene within its droplet. Each row is one droplet."""
    order = np.argsort(genes, axis=1, kind="stable")
    positions = np.arange(genes.shape[1])
    sorted_genes = np.take_along_axis(genes, order, axis=1)
    run_starts = np.maximum.accumulate(
        positions * (sorted_genes != np.roll(sorted_genes, 1, axis=1)), axis=1
    )
    running_counts = np.empty_like(order)
    np.put_along_axis(running_counts, order, positions - run_starts + 1, axis=1)
    return running_counts
