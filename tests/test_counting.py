"""Test UMI clustering, multi-gene counting modes and cell calling."""

from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmill.operators.cells import call_cells_by_threshold
from cellmill.operators.counting import (
    MULTI_GENE_MODES,
    count_matrix,
    count_unique,
    resolve_multi_gene,
)
from cellmill.operators.umis import collapse
from cellmill.plans.counts import quantify_alignments
from cellmill.protocol import CellCallingConfig
from tests.compare import rows

READS_SCHEMA = "cb string, ur string, gene_ids array<string>"

umi_groups = st.lists(
    st.dictionaries(
        st.text("ACGT", min_size=3, max_size=3),
        st.integers(1, 6),
        min_size=1,
        max_size=20,
    ),
    min_size=20,
    max_size=30,
)


def reference_representatives(n_reads, directional):
    """Run a breadth-first search from each UMI in priority order, mapping each UMI to the first root to reach it."""
    representatives = {}
    for root in sorted(n_reads, key=lambda umi: (-n_reads[umi] * directional, umi)):
        visited = [root]
        for umi in visited:
            representatives.setdefault(umi, root)
            neighbours = [
                other
                for other in n_reads
                if sum(a != b for a, b in zip(umi, other)) == 1
            ]
            mergeable = [
                other
                for other in neighbours
                if not directional or n_reads[umi] >= 2 * n_reads[other] - 1
            ]
            visited += [other for other in mergeable if other not in visited]
    return representatives


@pytest.mark.parametrize("method", ["cluster", "directional"])
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(groups=umi_groups)
def test_umi_clusters_match_breadth_first_search(spark, method, groups):
    data = [
        (group_id, umi, n)
        for group_id, group in enumerate(groups)
        for umi, n in group.items()
    ]
    collapsed = collapse(
        spark.createDataFrame(data, "group int, ur string, n_reads long"),
        ["group"],
        method,
    )
    expected = [
        reference_representatives(group, method == "directional") for group in groups
    ]
    assert rows(collapsed, "group", "ur", "ub") == sorted(
        (group_id, umi, expected[group_id][umi]) for group_id, umi, _ in data
    )


def test_umi_mismatch_chain_collapses_unless_method_is_exact(spark):
    umis = spark.createDataFrame(
        [(1, "ACGTACGT"), (1, "CCGTACGT"), (1, "CAGTACGT")], ["group", "ur"]
    )
    assert set(rows(collapse(umis, ["group"]), "ub")) == {("ACGTACGT",)}
    assert len(set(rows(collapse(umis, ["group"], "exact"), "ub"))) == 3
    with pytest.raises(ValueError, match="Unknown UMI method"):
        collapse(umis, ["group"], "fuzzy")


def test_counts_gene_with_every_possible_umi(spark):
    umi = F.translate(F.lpad(F.conv(F.col("id") % 4**8, 10, 4), 8, "0"), "0123", "ACGT")
    reads = spark.range(3 * 4**8).select(
        F.lit("cell").alias("cb"), umi.alias("ur"), F.lit(["g"]).alias("gene_ids")
    )
    assert rows(count_unique(reads, ["cb"])) == [("cell", "g", 3 * 4**8, 4**8, 1)]


def test_multi_gene_molecule_resolves_to_intersection_of_read_genes(spark):
    reads = [
        ("c", "narrowed", ["x", "y"]),
        ("c", "narrowed", ["y", "z"]),
        ("c", "narrowed", []),
        ("c", "disagrees", ["w", "x"]),
        ("c", "disagrees", ["y", "z"]),
        ("c", "counted", ["x", "y"]),
        ("c", "counted", ["z"]),
    ]
    assert rows(
        resolve_multi_gene(spark.createDataFrame(reads, READS_SCHEMA), ["cb"])
    ) == [("c", "narrowed", ["y"], 2)]


def test_multi_gene_modes_match_hand_computed_counts(any_spark):
    distant_umis = ["".join(pair) * 4 for pair in product("ACGT", repeat=2)]
    genes = [["x"]] * 3 + [["y"]] + [["x", "y"]] * 2 + [["v", "w"]]
    reads = any_spark.createDataFrame(
        [("c", umi, gene_ids) for umi, gene_ids in zip(distant_umis, genes)],
        READS_SCHEMA,
    )
    totals = {
        gene: values
        for _, gene, *values in rows(
            count_matrix(reads, ["cb"], list(MULTI_GENE_MODES))
        )
    }
    assert totals["x"] == [
        3,
        4,
        4.5,
        pytest.approx(13 / 3),
        pytest.approx(4.5, abs=0.01),
    ]
    assert totals["y"] == [
        1,
        2,
        1.5,
        pytest.approx(5 / 3),
        pytest.approx(1.5, abs=0.01),
    ]
    assert totals["v"] == totals["w"] == [0, 0.5, 0.5, 0.5, 0.5]


@pytest.mark.parametrize("modes", [[], ["uniform"], ["EM", "EM"], "EM"])
def test_rejects_invalid_modes_before_reading_input(spark, modes):
    with pytest.raises(ValueError, match="Modes must be"):
        quantify_alignments(spark, "/no/such/folder", modes=modes)


@pytest.mark.parametrize(
    ("calling", "threshold"),
    [(CellCallingConfig(), 3), (CellCallingConfig(expected_cells=100), 100)],
)
def test_cell_threshold_ignores_top_barcodes_and_rounds_half_up(
    spark, calling, threshold
):
    umi_counts = [1000] * 30 + [25, 3, 2]
    totals = spark.createDataFrame(
        [("s", str(i), n) for i, n in enumerate(umi_counts)] + [("tiny", "x", 1)],
        ["sample_id", "cb", "n_umis"],
    )
    cell_calls = set(
        rows(
            call_cells_by_threshold(totals, calling),
            "sample_id",
            "n_umis",
            "min_umis",
            "is_cell",
        )
    )
    assert cell_calls == {("s", n, threshold, n >= threshold) for n in umi_counts} | {
        ("tiny", 1, 1, True)
    }
