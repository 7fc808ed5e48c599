"""Community detection within gene groups using the map equation (Rosvall and Bergstrom 2008).

A random walker steps from a gene to one of its shared reads and on to another gene of that read.
Communities are the modules that minimise the description length of its path. The graph is represented as
gene-to-gene-set memberships, from which all flows are derived, so gene pairs are never enumerated.

Every gene starts in its own module. Each pass runs the same few joins and aggregations regardless of group size:
nodes evaluate moves to neighbouring modules, and the best non-conflicting moves are applied. The search alternates
between moving whole modules (merging) and single genes (refinement) until neither reduces the description length.
Each group has its own description length and is dropped once it converges, so later passes process only the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.operators.feature_groups import FEATURE_KEY, explode_multi_gene_sets
from cellmill.operators.joins import LookupTable, lookup_join
from cellmill.workspace import checkpoint, store

_GROUP_KEY = ("round_name", "group_id")
_MODULE_KEY = (*_GROUP_KEY, "module")
_NODE_KEY = (*_MODULE_KEY, "node")
_TARGET_KEY = (*_GROUP_KEY, "target")
# ``step`` is the flow from any gene in a set to each of the set's other genes.
_SET_COLUMNS = ("set_id", "set_size", "step")

# Flows are integer multiples of this unit, so their sums are exact in any order. Lengths are summed as decimals.
_FLOW_UNIT = 2.0**-20
_DESCRIPTION_LENGTH_TYPE = "decimal(28, 6)"


def find_communities(gene_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``community_id`` (the community's minimum gene id) and ``community_size`` to the output of ``group_genes``.

    Each group is a separate network, so a community never spans groups. A group's result is independent
    of the other groups and of how the rows are partitioned.
    """
    groups = checkpoint(groups)
    members = (
        lookup_join(explode_multi_gene_sets(gene_sets), groups, FEATURE_KEY, "inner")
        .withColumn(
            "set_size", F.count("*").over(Window.partitionBy(*_GROUP_KEY, "set_id"))
        )
        .filter(F.col("set_size") > 1)
        .withColumn(
            "step",
            F.ceil(F.expr("n_shared / (set_size - 1)") / _FLOW_UNIT) * _FLOW_UNIT,
        )
        .select(*_GROUP_KEY, "gene_id", F.col("gene_id").alias("module"), *_SET_COLUMNS)
    )
    converged = []
    for node_col in cycle(["module", "gene_id"]):
        unchanged, *changed = _optimise_modules(members, node_col)
        converged.append(unchanged.select(*FEATURE_KEY, "module"))
        if not changed:
            break
        members = reduce(DataFrame.unionByName, changed)

    assigned = groups.join(
        reduce(DataFrame.union, converged).distinct(), list(FEATURE_KEY), "left"
    )
    genes = checkpoint(assigned.withColumn("module", F.coalesce("module", "gene_id")))
    communities = genes.groupBy(*_MODULE_KEY).agg(
        F.min("gene_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(genes, communities, _MODULE_KEY, "inner").select(
        *groups.columns, "community_id", "community_size"
    )


def _optimise_modules(members: DataFrame, node_col: str) -> Iterator[DataFrame]:
    """Run passes with ``node_col`` as the node. Each pass yields the members of the groups it could not improve."""
    assignment = _ModuleAssignment(members)
    while next_assignment := assignment.improved(node_col):
        yield next_assignment.networks.join_to(assignment.members, "left_anti")
        assignment = next_assignment
    yield assignment.members


class _ModuleAssignment:
    """An assignment of genes to modules, with the flows of each module and the description length of each group.

    If ``to_beat`` (a previous assignment's ``networks``) is given, only groups with a lower description length remain.
    """

    def __init__(self, members: DataFrame, to_beat: LookupTable | None = None) -> None:
        self._stored = store(members)
        self._holdings = self._stored.groupBy(*_MODULE_KEY, *_SET_COLUMNS).agg(
            F.count("*").alias("n_held")
        )
        self._modules = LookupTable(
            self._holdings.groupBy(*_MODULE_KEY).agg(
                _aggregate_flows("n_held").alias("home")
            ),
            _MODULE_KEY,
        )
        total_exit_flow = F.sum("home.exits")
        total_module_cost = F.sum(
            _module_cost(F.col("home.exits"), F.col("home.visits")).cast(
                _DESCRIPTION_LENGTH_TYPE
            )
        )
        networks = self._modules.table.groupBy(*_GROUP_KEY).agg(
            total_exit_flow.alias("all_exits"),
            (
                _x_log_x(total_exit_flow).cast(_DESCRIPTION_LENGTH_TYPE)
                + total_module_cost
            ).alias("length"),
        )
        if to_beat:
            previous_lengths = to_beat.table.select(
                *_GROUP_KEY, F.col("length").alias("earlier")
            ).hint("merge")
            networks = (
                networks.join(previous_lengths, list(_GROUP_KEY))
                .filter("length < earlier")
                .drop("earlier")
            )
        self.networks = LookupTable(networks, _GROUP_KEY, exits=F.sum("all_exits"))
        self.members = (
            self.networks.join_to(self._stored, "left_semi")
            if to_beat
            else self._stored
        )

    def improved(self, node_col: str) -> _ModuleAssignment | None:
        """Run one pass with ``node_col`` as the node and return the improved groups, or None if there are none."""
        if not self.networks.figures.exits:
            return None
        moves = LookupTable(
            _select_non_conflicting_moves(store(self._best_moves(node_col))), _NODE_KEY
        )
        if not moves.n_rows:
            return None
        active_groups = moves.table.select(*_GROUP_KEY).distinct()
        members = lookup_join(
            self._stored, active_groups, _GROUP_KEY, "left_semi"
        ).withColumn("node", F.col(node_col))
        reassigned = moves.join_to(members).withColumn(
            "module", F.coalesce("target", "module")
        )
        result = _ModuleAssignment(
            reassigned.select(*self.members.columns), to_beat=self.networks
        )
        return result if result.networks.n_rows else None

    def _best_moves(self, node_col: str) -> DataFrame:
        """Return the best ``target`` and its score ``merit`` for each node that can reduce the description length.

        In each of its sets, a node considers only the other module with the most genes in that set, so a set produces
        one row per node. A node never moves to a smaller module, which could absorb two gene families in one pass.
        """
        # Break ties by lowest visit flow, since a high-flow module mostly belongs to other sets.
        rank_window = Window.partitionBy(*_GROUP_KEY, "set_id").orderBy(
            F.desc("n_held"), "home.visits", "module"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first, second = (
            F.nth_value(F.struct("module", "n_held", "home"), n).over(full_window)
            for n in (1, 2)
        )
        candidate_module = F.when(
            F.row_number().over(rank_window) == 1, second
        ).otherwise(first)
        module_set_counts = self._modules.join_to(self._holdings, "inner").withColumn(
            "other", candidate_module
        )
        nodes = (
            self._stored.withColumn("node", F.col(node_col))
            .groupBy(*_NODE_KEY, "set_id")
            .agg(F.count("*").alias("n_own"))
        )
        nodes = checkpoint(
            self.networks.join_to(nodes, "inner").join(
                module_set_counts, [*_MODULE_KEY, "set_id"]
            )
        )

        node_flows = nodes.groupBy(*_NODE_KEY, "home", "all_exits").agg(
            _aggregate_flows("n_own").alias("own"),
            F.sum(F.expr("step * n_own * (n_held - n_own)")).alias("to_home"),
        )
        neighbours = (
            nodes.groupBy(
                *_NODE_KEY,
                F.col("other.module").alias("target"),
                F.col("other.home").alias("its"),
            )
            .agg(F.sum(F.expr("step * n_own * other.n_held")).alias("to_target"))
            .join(node_flows, list(_NODE_KEY))
            .filter("its.size >= own.size")
        )
        tie_breaker = F.xxhash64(
            F.least("node", "target"), F.greatest("node", "target")
        )
        move = F.struct(
            F.struct(
                _move_gain().cast(_DESCRIPTION_LENGTH_TYPE).alias("gain"),
                tie_breaker.alias("lot"),
            ).alias("merit"),
            "target",
        )
        best_moves = neighbours.groupBy(*_NODE_KEY).agg(F.max(move).alias("move"))
        return best_moves.select(*_NODE_KEY, "move.*").filter("merit.gain > 0")


def _aggregate_flows(gene_count_col: str) -> Column:
    """Aggregate a node's or module's per-set gene counts into exit flow, visit flow and size (the maximum count)."""
    return F.expr(f"""struct(
        sum(step * {gene_count_col} * (set_size - {gene_count_col})) as exits,
        sum(step * {gene_count_col} * (set_size - 1)) as visits,
        max({gene_count_col}) as size)""")


def _move_gain() -> Column:
    """Return the reduction in description length from a move.

    While a node is outside a module, the flow between them counts as exit flow for both, hence the factor of 2.
    """
    node, source, target, total_exit_flow = map(
        F.col, ("own", "home", "its", "all_exits")
    )
    added_exit_flow = 2 * F.col("to_home")
    removed_exit_flow = 2 * F.col("to_target")
    cost_before = (
        _x_log_x(total_exit_flow)
        + _module_cost(source.exits, source.visits)
        + _module_cost(target.exits, target.visits)
    )
    source_cost_after = _module_cost(
        source.exits - node.exits + added_exit_flow, source.visits - node.visits
    )
    target_cost_after = _module_cost(
        target.exits + node.exits - removed_exit_flow, target.visits + node.visits
    )
    return (
        cost_before
        - _x_log_x(total_exit_flow + added_exit_flow - removed_exit_flow)
        - source_cost_after
        - target_cost_after
    )


def _module_cost(exit_flow: Column, visit_flow: Column) -> Column:
    """Return a module's contribution to the map equation, omitting terms that no move changes."""
    return _x_log_x(exit_flow + visit_flow) - 2 * _x_log_x(exit_flow)


def _x_log_x(value: Column) -> Column:
    return F.coalesce(value * F.log(value), F.lit(0.0))


def _select_non_conflicting_moves(moves: DataFrame) -> DataFrame:
    """Select moves so that no module is both a source and a target.

    Each module takes the role it has in its highest-scoring move, so the best move overall is always applied.
    If two modules target each other, the one with more incoming moves becomes the target.
    """
    with_target_counts = lookup_join(
        moves, moves.groupBy(*_TARGET_KEY).count(), _TARGET_KEY, "inner"
    )
    moves_by_module = with_target_counts.withColumn(
        "party", F.explode(F.array("module", "target"))
    ).groupBy(*_GROUP_KEY, "party")
    target_modules = moves_by_module.agg(
        F.max(F.struct("merit", "count", "target"))["target"].alias("target")
    ).filter("party = target")
    target_lookup = LookupTable(target_modules.drop("party"), _TARGET_KEY)
    eligible_moves = moves.join(
        target_lookup.table.withColumnRenamed("target", "module"),
        list(_MODULE_KEY),
        "left_anti",
    )
    return target_lookup.join_to(eligible_moves, "left_semi").drop("merit")
