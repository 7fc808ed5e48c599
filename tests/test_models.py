"""Tests for the cell models against NumPy references, synthetic ground truth and held-out labels."""

import tracemalloc
from math import factorial, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmill.models.ambient import PSEUDOCOUNT, _simulate_log_likelihoods, rescue_cells
from cellmill.models.cell_types import CellTypeModel, get_consensus_labels
from cellmill.models.kmeans import fit_clusters
from cellmill.models.markers import run_rank_sum_tests
from cellmill.models.mixture import fit_mixture, with_cell_probability
from cellmill.models.pca import fit_principal_axes, project
from cellmill.models.profiles import ExpressionProfiles
from cellmill.operators.cells import CELL_KEY, call_cells_by_threshold
from cellmill.plans.cells import call_cells_against_ambient, deep_cells_against_ambient
from cellmill.plans.cells_sql import CELLS_SQL
from cellmill.plans.counts_sql import COUNT_UNIQUE_MATRIX_SQL
from cellmill.plans.features import deep_feature_communities, feature_communities
from cellmill.plans.populations import (
    cell_principal_components,
    classify_cell_types,
    cluster_cells,
)
from tests.compare import read_delimited_rows, rows, run_sql

COUNTS_SCHEMA = "sample_id string, cb string, gene_id string, n_molecules long"


def create_counts_df(spark, matrix):
    entries = [
        ("s", f"{cell:04}", f"g{gene}", int(n))
        for (cell, gene), n in np.ndenumerate(matrix)
        if n
    ]
    return spark.createDataFrame(entries, COUNTS_SCHEMA)


@pytest.fixture(scope="module")
def many_cells(run, spark, samples_root):
    """Return an input directory with enough cells to assess model quality, and its dense profile matrix."""
    data_dir = f"{samples_root}/sf0.1"
    for job in (cell_principal_components, cluster_cells, classify_cell_types):
        run.start(job, spark, data_dir)
    entries = run_sql(
        data_dir,
        f"""SELECT sample_id, cb, gene_id, sqrt(n_molecules / n_umis) AS level
        FROM ({COUNT_UNIQUE_MATRIX_SQL}) JOIN ({CELLS_SQL}) USING (sample_id, cb)""",
    )
    return data_dir, entries.to_pandas().pivot(
        index=list(CELL_KEY), columns="gene_id", values="level"
    ).fillna(0)


def test_principal_components_match_svd_variances_and_are_uncorrelated(
    run, spark, many_cells
):
    data_dir, profiles = many_cells
    job_run = run(cell_principal_components, spark, data_dir)
    scores = job_run.result.to_pandas().pivot(
        index=list(CELL_KEY), columns="component", values="pc_score"
    )
    eigenvalues = np.linalg.svd(profiles - profiles.mean(), compute_uv=False)[
        :10
    ] ** 2 / len(profiles)
    np.testing.assert_allclose((scores**2).mean(), eigenvalues, rtol=0.002)
    np.testing.assert_allclose(scores.corr(), np.eye(10), atol=1e-6)

    model = (
        pq.read_table(job_run.out / "gene_loadings")
        .to_pandas()
        .set_index("gene_id")
        .loc[profiles.columns]
    )
    np.testing.assert_allclose(
        (profiles - model["mean"]) @ np.vstack(model["loadings"]),
        scores.loc[profiles.index],
        atol=1e-9,
    )
    variance_ratios = [
        float(row["share"])
        for row in read_delimited_rows(job_run.out / "explained_variance")
    ]
    np.testing.assert_allclose(
        variance_ratios, eigenvalues / profiles.var(ddof=0).sum(), rtol=0.002
    )


def between_cluster_sum_of_squares(points, labels):
    return sum(
        (labels == label).sum()
        * ((points[labels == label].mean(0) - points.mean(0)) ** 2).sum()
        for label in set(labels)
    )


def nearest(points, centroids):
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def test_kmeans_converges_and_is_comparable_to_random_restarts(run, spark, many_cells):
    data_dir, profiles = many_cells
    job_run = run(cluster_cells, spark, data_dir)
    labels = (
        job_run.result.to_pandas()
        .set_index(list(CELL_KEY))
        .loc[profiles.index, "cluster_no"]
        .to_numpy()
        - 1
    )
    points = profiles.to_numpy()
    sizes = np.bincount(labels)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert len(sizes) == 5 and list(sizes) == sorted(sizes, reverse=True)
    assert (nearest(points, centroids) == labels).mean() >= 0.98

    best_score = 0
    for seed in range(10):
        trial_labels, prev_labels = (
            nearest(
                points, np.random.default_rng(seed).choice(points, 5, replace=False)
            ),
            None,
        )
        while not np.array_equal(trial_labels, prev_labels):
            trial_labels, prev_labels = (
                nearest(
                    points,
                    np.array(
                        [
                            points[trial_labels == label].mean(0)
                            for label in set(trial_labels)
                        ]
                    ),
                ),
                trial_labels,
            )
        best_score = max(
            best_score, between_cluster_sum_of_squares(points, trial_labels)
        )
    assert between_cluster_sum_of_squares(points, labels) >= 0.9 * best_score

    saved_profiles = pq.read_table(job_run.out / "cluster_profiles").to_pandas()
    np.testing.assert_allclose(
        saved_profiles.pivot(index="cluster_no", columns="gene_id", values="mean"),
        centroids,
        atol=1e-12,
    )
    assert list(saved_profiles.groupby("cluster_no")["n_cells"].max()) == list(sizes)


def test_classifier_beats_majority_baseline_on_held_out_cells(run, spark, many_cells):
    job_run = run(classify_cell_types, spark, many_cells[0])
    cells = job_run.result.to_pandas()
    held_out = cells[cells.label_use == "test"]
    majority_type = cells[cells.label_use == "train"].given_type.mode()[0]
    n_errors = (held_out.given_type != held_out.predicted_type).sum()
    assert (
        len(cells) == len(many_cells[1])
        and len(held_out) >= 50
        and cells.confidence.between(0, 1).all()
    )
    assert n_errors <= (held_out.given_type != majority_type).sum() / 4
    assert float(
        read_delimited_rows(job_run.out / "accuracy")[0]["accuracy"]
    ) == pytest.approx(1 - n_errors / len(held_out))
    assert sum(
        int(row["n_cells"]) for row in read_delimited_rows(job_run.out / "confusion")
    ) == len(held_out)
    assert (
        pq.read_table(job_run.out / "model/types")["n_cells"].to_numpy().sum()
        == (cells.label_use == "train").sum()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_model_jobs_handle_edge_cases(run, spark, request, data):
    data_dir = request.getfixturevalue(data)
    jobs = [
        cell_principal_components,
        cluster_cells,
        classify_cell_types,
        call_cells_against_ambient,
        feature_communities,
    ]
    futures = [run.start(job, spark, data_dir) for job in jobs]
    scores, clusters, cell_types, calls, communities = (
        future.result().result for future in futures
    )
    n_cells = run_sql(data_dir, CELLS_SQL).num_rows
    assert (scores.num_rows, clusters.num_rows, cell_types.num_rows) == (
        10 * n_cells,
        n_cells,
        n_cells,
    )
    assert calls["called_by"].to_pylist().count("count") == n_cells
    assert (
        communities.to_pandas()
        .groupby(["round_name", "community_id"])["group_id"]
        .nunique()
        == 1
    ).all()


def test_deep_library_jobs_rescue_cells_and_split_largest_feature_group(
    run, spark, sample_dir
):
    futures = [
        run.start(job, spark, sample_dir)
        for job in (deep_cells_against_ambient, deep_feature_communities)
    ]
    calls, genes = (future.result().result.to_pandas() for future in futures)
    rescued_cells = calls[calls.called_by == "profile"]
    assert len(rescued_cells) > 0 and (rescued_cells.q_value <= 0.01).all()
    largest_group = max(
        (group for _, group in genes.groupby(["round_name", "group_id"])), key=len
    )
    assert 1 < largest_group.community_id.nunique() < len(largest_group) / 2


def test_distinct_profile_count_limits_components_and_clusters(spark):
    profiles = ExpressionProfiles(
        create_counts_df(
            spark, np.array([[1, 1, 0], [3, 3, 0], [7, 7, 0], [0, 1, 4], [0, 2, 8]])
        )
    )
    assert rows(fit_clusters(profiles).cells, "cb", "cluster_no") == [
        (f"{cell:04}", cluster_no) for cell, cluster_no in enumerate([1, 1, 1, 2, 2])
    ]
    scores = rows(
        project(profiles, fit_principal_axes(profiles)), "component", "pc_score"
    )
    assert len(scores) == 50 and {
        component for component, score in scores if score
    } == {1}


def test_pca_and_kmeans_scale_to_300_000_sparse_genes(spark):
    """Each of 300 cells has 1,000 unique genes, plus 1,000 molecules of the marker gene for one of three groups."""
    unique_genes_df = spark.range(300_000).selectExpr(
        "'s'", "string(id % 300)", "concat('own', id)", "1L"
    )
    marker_genes_df = spark.range(300).selectExpr(
        "'s'", "string(id)", "concat('mark', id % 3)", "1000L"
    )
    profiles = ExpressionProfiles(
        unique_genes_df.union(marker_genes_df).toDF(*CELL_KEY, "gene_id", "n_molecules")
    )
    np.testing.assert_allclose(
        fit_principal_axes(profiles, 3).variances,
        [1 / 6 + 1 / 600, 1 / 6 + 1 / 600, 1 / 600],
        rtol=1e-3,
    )
    group_clusters_df = (
        fit_clusters(profiles, 3, n_starts=8)
        .cells.selectExpr("int(cb) % 3", "cluster_no")
        .distinct()
    )
    assert sorted(cluster_no for _, cluster_no in rows(group_clusters_df)) == [1, 2, 3]


def test_classifier_supports_over_1000_cell_types(spark):
    counts_df = (
        spark.range(1100)
        .selectExpr("'s'", "string(id)", "string(id)", "9L")
        .toDF(*CELL_KEY, "gene_id", "n_molecules")
    )
    model = CellTypeModel.fit(
        counts_df, counts_df.select(*CELL_KEY, F.col("cb").alias("cell_type"))
    )
    assert rows(
        model.predict(counts_df).groupBy(F.expr("cb = predicted_type")).count()
    ) == [(True, 1100)]


def test_rank_sums_match_hand_computed_values(spark):
    """Gene g0 has fractions 1/2, 1/2, 0 in type a and 1/2, 1/4 in type b: of 6 pairs, a is higher in 2 and tied in 2."""
    counts_df = create_counts_df(
        spark, np.array([[1, 1], [3, 3], [0, 5], [2, 2], [1, 3], [9, 0]])
    )
    label_rows = [
        ("s", f"{cell:04}", cell_type) for cell, cell_type in enumerate("aaabb")
    ]
    labels_df = spark.createDataFrame(label_rows, [*CELL_KEY, "cell_type"])
    assert rows(run_rank_sum_tests(counts_df, labels_df).where("gene_id = 'g0'")) == [
        ("a", "g0", 2, 2, pytest.approx(1 / 3), 0.5, 0.0),
        ("b", "g0", 2, 2, 0.375, 0.5, 0.0),
    ]
    untied_df, tied_df = (
        labels_df.where(F.col("cb").isin(cells))
        for cells in (["0002", "0003"], ["0001", "0003"])
    )
    assert rows(run_rank_sum_tests(counts_df, untied_df))[0] == (
        "a",
        "g0",
        0,
        1,
        0.0,
        0.0,
        -1.0,
    )
    assert {
        z_score for *_, z_score in rows(run_rank_sum_tests(counts_df, tied_df))
    } == {None}
    assert run_rank_sum_tests(counts_df, labels_df.where("cell_type = 'a'")).isEmpty()


def test_conflicting_labels_are_dropped_and_saved_model_classifies_new_cells(
    spark, tmp_path
):
    raw_labels = [
        ("0000", "a"),
        ("0000", None),
        ("0000", "a"),
        ("0001", "b"),
        ("0002", "a"),
        ("0002", "b"),
        ("0003", None),
    ]
    labels_df = get_consensus_labels(
        spark.createDataFrame(
            [("s", *label) for label in raw_labels], [*CELL_KEY, "cell_type"]
        )
    )
    assert rows(labels_df, "cb", "cell_type") == [("0000", "a"), ("0001", "b")]

    CellTypeModel.fit(
        create_counts_df(spark, np.array([[9, 1], [1, 9], [5, 5]])), labels_df
    ).save(str(tmp_path))
    predictions_df = CellTypeModel.load(spark, str(tmp_path)).predict(
        create_counts_df(spark, np.array([[0, 1, 50], [0, 0, 3]]))
    )
    assert rows(predictions_df, "cb", "predicted_type", "confidence") == [
        ("0000", "b", pytest.approx(9.5 / 11)),
        ("0001", "a", 0.5),
    ]


def test_mixture_model_recovers_simulated_populations(spark):
    rng = np.random.default_rng(1)
    umi_counts = np.exp(
        np.concatenate(
            [rng.normal(np.log(20), 0.4, 1500), rng.normal(np.log(2000), 0.5, 500)]
        )
    )
    data = [("s", str(idx), int(n)) for idx, n in enumerate(umi_counts.round())] + [
        ("flat", "a", 3),
        ("flat", "b", 3),
    ]
    totals_df = spark.createDataFrame(data, [*CELL_KEY, "n_umis"])
    mixture_df = fit_mixture(totals_df)
    assert [row[2:] for row in rows(mixture_df)] == [
        pytest.approx((0.25, 2000, 0.25), rel=0.1),
        pytest.approx((0.75, 20, 0.16), rel=0.1),
    ]
    call_counts_df = (
        with_cell_probability(totals_df, mixture_df)
        .groupBy(F.col("p_cell") > 0.5)
        .count()
    )
    assert rows(call_counts_df) == [(None, 2), (False, 1500), (True, 500)]


def run_cell_rescue(spark, matrix):
    counts_df = create_counts_df(spark, matrix)
    barcodes_df = call_cells_by_threshold(
        counts_df.groupBy(*CELL_KEY).agg(F.sum("n_molecules").alias("n_umis"))
    )
    return rescue_cells(counts_df, barcodes_df).toPandas().sort_values("cb")


@pytest.mark.parametrize("cell_size", [500, 5000])
def test_rescues_small_cells_but_not_large_empty_droplets(spark, cell_size):
    rng = np.random.default_rng(2)
    ambient_profile, cell_profile = rng.dirichlet(np.full(40, 0.5), 2)
    droplet_specs = {
        "cell": (cell_size, ambient_profile, 40),
        "empty": (10, ambient_profile, 300),
        "full": (35, ambient_profile, 150),
        "small": (35, cell_profile, 30),
    }
    result = run_cell_rescue(
        spark, np.vstack([rng.multinomial(*spec) for spec in droplet_specs.values()])
    )
    result["kind"] = np.repeat(
        list(droplet_specs), [n for *_, n in droplet_specs.values()]
    )
    call_counts = pd.crosstab(result.kind, result.called_by.fillna("none"))
    assert (
        call_counts.loc["cell", "count"] == 40
        and call_counts.loc["small", "profile"] == 30
    )
    assert (
        call_counts.loc["empty", "none"] == 300
        and call_counts.loc["full", "profile"] <= 2
    )
    assert result[result.kind == "full"].p_value.mean() == pytest.approx(0.5, abs=0.1)

    tested = result.dropna(subset="p_value").sort_values("p_value")
    scaled_p_values = (
        tested.p_value.to_numpy() * len(tested) / np.arange(1, len(tested) + 1)
    )
    np.testing.assert_allclose(
        tested.q_value, np.minimum.accumulate(scaled_p_values[::-1])[::-1]
    )


def test_runs_enough_simulations_to_rescue_rare_cells_among_many_candidates(spark):
    ambient = np.array([4, 3, 2, 1, 0])
    outlier = (0, 0, 0, 0, 40)
    result = run_cell_rescue(
        spark,
        np.array(
            [
                *[outlier] * 2,
                *[4 * ambient] * 1000,
                *[ambient] * 1100,
                *[100 * ambient] * 31,
            ]
        ),
    )
    assert list(result.called_by[:1002]) == ["profile"] * 2 + [None] * 1000
    assert result.p_value.min() < 1 / 50_000


def test_droplet_simulation_memory_is_bounded_with_300_000_genes():
    tiers = [
        {"share": 0.5 / 299_990, "n_genes": 299_990},
        {"share": 0.05, "n_genes": 10},
    ]
    tracemalloc.start()
    simulated = _simulate_log_likelihoods(
        pa.table(
            {"sample_id": ["s"], "batch": [1], "sizes": [[1, 3000]], "tiers": [tiers]}
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 150 * 2**20
    assert np.mean(
        np.isclose(simulated["fits"][0].as_py(), np.log(0.05))
    ) == pytest.approx(0.5, abs=0.06)


def test_simulated_p_values_match_exact_multinomial_test(spark):
    candidates = [(6, 0, 0), (3, 2, 1), (1, 2, 3)]
    result = run_cell_rescue(
        spark, np.array([*candidates, *[(100, 0, 0)] * 31, *[(3, 1, 0), (2, 2, 1)] * 4])
    )
    ambient_probs = (np.array([20, 12, 4]) + PSEUDOCOUNT) / (36 + 3 * PSEUDOCOUNT)

    def multinomial_pmf(gene_counts):
        return factorial(6) * prod(
            prob**n / factorial(n) for prob, n in zip(ambient_probs, gene_counts)
        )

    outcome_probs = [
        multinomial_pmf((a, b, 6 - a - b)) for a in range(7) for b in range(7 - a)
    ]
    exact_p_values = [
        sum(p for p in outcome_probs if p <= multinomial_pmf(candidate))
        for candidate in candidates
    ]
    np.testing.assert_allclose(result.p_value[:3], exact_p_values, atol=0.015)
