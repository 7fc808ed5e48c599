"""Tests for connected components, gene groups and map-equation communities."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import pytest

from cellmill.operators.communities import find_communities
from cellmill.operators.components import connected_components
from cellmill.operators.feature_groups import (
    FEATURE_KEY,
    aggregate_gene_sets,
    group_genes,
)
from cellmill.workspace import checkpoint, store
from tests.compare import rows


def group_by_label(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def create_gene_sets_df(spark, reads):
    schema = "round_name string, gene_ids array<string>"
    return aggregate_gene_sets(
        spark.createDataFrame([("small", sorted(genes)) for genes in reads], schema)
    )


def description_length(reads, modules):
    """Evaluate the two-level map equation on the explicit graph of gene pairs."""
    flows = Counter()
    for genes in reads:
        for pair in permutations(genes, 2):
            flows[pair] += 1 / (len(genes) - 1)

    def entropy(*rates):
        return -sum(
            rate / flows.total() * math.log2(rate / sum(rates))
            for rate in rates
            if rate
        )

    exits = [
        sum(flow for (a, b), flow in flows.items() if a in module and b not in module)
        for module in modules
    ]
    visits = [
        [sum(flow for (a, _), flow in flows.items() if a == gene) for gene in module]
        for module in modules
    ]
    return entropy(*exits) + sum(
        entropy(exit_rate, *visit_rates)
        for exit_rate, visit_rates in zip(exits, visits)
    )


@pytest.mark.parametrize("max_edges_per_task", [10**6, 40])
def test_connected_components_of_path_star_and_random_edges(spark, max_edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 300)]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(50)]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), max_edges_per_task
    )
    assert group_by_label(rows(labels)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force_pair_counts(spark):
    rng = random.Random(2)
    reads = [
        {f"g{family}.{rng.randint(0, 5)}" for _ in range(rng.randint(1, 4))}
        for family in range(40)
        for _ in range(9)
    ]
    # Only "a" and "b" share enough reads to be linked, and neither is ever the rarest gene of a read.
    reads += [
        genes
        for i in range(6)
        for genes in [{"a", "b", f"rare{i}"}, {f"rare{i}"}, {f"rare{i}"}]
    ]

    n_reads = Counter(gene for genes in reads for gene in genes)
    pair_counts = Counter(
        pair for genes in reads for pair in combinations(sorted(genes), 2)
    )
    edges = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if 2 * n >= min(n_reads[a], n_reads[b])
    ]
    expected = [
        (gene, n_reads[gene], min(group), len(group))
        for group in reference_components(n_reads, edges)
        for gene in group
    ]
    assert ("b", 6, "a", 2) in expected
    groups = group_genes(create_gene_sets_df(spark, reads))
    assert rows(groups, "gene_id", "n_reads", "group_id", "n_genes") == sorted(expected)


def test_family_too_large_for_pairwise_expansion_forms_one_group(spark):
    family = [f"copy{n:05}" for n in range(30_000)]
    groups = group_genes(create_gene_sets_df(spark, [family, family[::2], family[1:]]))
    assert rows(groups.select("group_id", "n_genes").distinct()) == [
        ("copy00000", len(family))
    ]


def test_large_gene_sets_spanning_families_are_not_expanded_into_pairs(spark):
    pairs = [[f"{side}{n:05}" for side in "ab"] for n in range(15_000)]
    paired_genes = [gene for pair in pairs for gene in pair]
    family = [f"twin{n:05}" for n in range(10_000)]
    # The family's genes are linked only if both shared reads are counted; each of those has a rarer, unlinked gene.
    reads = [
        *pairs,
        *pairs,
        paired_genes,
        [*family, "x"],
        [*family, "y"],
        *[[gene] for gene in [*family, "x", "y"]] * 2,
    ]
    sizes = group_genes(create_gene_sets_df(spark, reads)).groupBy("n_genes").count()
    assert rows(sizes) == [(1, 2), (2, len(paired_genes)), (len(family), len(family))]


@pytest.fixture(scope="module")
def chained_families(spark):
    """Build three families of four genes, chained into one group by two rare genes."""
    families = [[f"{family}{copy}" for copy in range(4)] for family in "abc"]
    reads = [
        genes
        for family in families
        for genes in [family] * 10 + [family[:2], family[1:]]
    ]
    reads += [
        ["a0", "x"],
        ["a0", "x"],
        ["b0", "x"],
        ["b0", "x"],
        ["b1", "y"],
        ["c0", "y"],
        ["alone"],
    ]
    gene_sets = create_gene_sets_df(spark, reads)
    return families, reads, gene_sets, checkpoint(group_genes(gene_sets))


def test_communities_split_chained_families(chained_families):
    families, reads, gene_sets, groups = chained_families
    actual = rows(
        find_communities(gene_sets, groups),
        "gene_id",
        "group_id",
        "community_id",
        "community_size",
    )
    communities = group_by_label((gene, community) for gene, _, community, _ in actual)
    assert {group for _, group, *_ in actual} == {"a0", "alone"}
    assert {(community, size) for *_, community, size in actual} == {
        (min(c), len(c)) for c in communities
    }

    # Each rare gene may join a family or stay separate. The result must minimize description length over these options.
    fixed_labels = [(gene, family[0]) for family in families for gene in family] + [
        ("alone", "alone")
    ]
    options = [
        group_by_label([*fixed_labels, ("x", x), ("y", y)])
        for x, y in product(["a0", "b0", "c0", "x", "y"], repeat=2)
    ]
    options.append(group_by_label((gene, group) for gene, group, *_ in actual))
    assert communities in options[:-1]
    min_length = min(description_length(reads, option) for option in options)
    assert description_length(reads, communities) == pytest.approx(min_length)


def collect_communities(spark, groups, reads):
    members = [("small", gene, min(group)) for group in groups for gene in group]
    communities = find_communities(
        create_gene_sets_df(spark, reads),
        spark.createDataFrame(members, [*FEATURE_KEY, "group_id"]),
    )
    return group_by_label(rows(communities, "gene_id", "community_id"))


@pytest.fixture(scope="module")
def long_chain(spark):
    """Return the genes, reads and communities of a 60-gene path graph that takes several passes to converge."""
    rng = random.Random(3)
    genes = [f"g{n:02}" for n in range(60)]
    reads = [
        genes[i : i + 2] for i in range(59) for _ in range(rng.choice([1, 3, 3, 8]))
    ]
    return genes, reads, collect_communities(spark, [genes], reads)


def test_communities_do_not_depend_on_partitioning(spark_at_scale, long_chain):
    genes, reads, communities = long_chain
    assert communities == collect_communities(
        spark_at_scale, [genes], random.Random(4).sample(reads, len(reads))
    )
    merged = [communities - {a, b} | {a | b} for a, b in combinations(communities, 2)]
    assert description_length(reads, communities) < min(
        description_length(reads, modules) for modules in merged
    )


def test_converged_groups_are_pruned_and_do_not_affect_other_groups(
    spark, long_chain, monkeypatch
):
    genes, reads, chain_communities = long_chain
    pairs = [[f"pair{n:03}{side}" for side in "ab"] for n in range(200)]
    pair_row_counts = []

    def store_spy(df):
        stored = store(df)
        if "gene_id" in stored.columns:
            pair_row_counts.append(stored.filter("gene_id like 'pair%'").count())
        return stored

    monkeypatch.setattr("cellmill.operators.communities.store", store_spy)
    assert collect_communities(
        spark, [genes, *pairs], reads + pairs
    ) == chain_communities | set(map(frozenset, pairs))
    # A pair is written only at the start of the first two iterations and when it merges.
    assert 0 in pair_row_counts and sum(map(bool, pair_row_counts)) == 3
