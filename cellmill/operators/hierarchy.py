"""Resolve GFF3 features to their top-level ancestors by id, regardless of line order.

The algorithm uses pointer jumping. Each active feature tracks its nearest known root and its ``links`` to ancestors
that may lead to a nearer one, and each iteration merges in the state of those ancestors. A link to a resolved
ancestor (one with no links left) is then dropped, and a link to an ancestor with a single link is replaced by that
link. Link lengths therefore double, so a chain of n features takes about log n iterations. Resolved features are
removed from the working set; features that never resolve lead into a cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.functions.attributes import gff3_attribute, gff3_values
from cellmill.operators.joins import LookupTable, lookup_join
from cellmill.workspace import store

PARENT_KEYS = ("Parent", "Derives_from")

_LINE_KEY = ("catalogue", "line_no")
_FEATURE_COLUMNS = (*_LINE_KEY, "feature_id", "n_parents", "n_missing")
# Cap link lengths, which double indefinitely around a cycle. No real chain is this long.
_MAX_LINK_LENGTH = 2**40


def resolve_parents(features: DataFrame) -> DataFrame:
    """Return the ``status``, ``depth``, ``root_line_no`` and ``root_id`` of each feature from ``parse_gff3``.

    Each distinct value of ``Parent`` and ``Derives_from`` references a parent: the first feature in the catalogue with
    that ``ID``. ``n_missing`` counts how many of the ``n_parents`` references match no feature. A feature without
    parent references is a 'root'. A feature with any path to a root is a 'child' of the nearest one, with ties broken
    by file order. The rest have no root and are marked 'cycle' if any path leads into a cycle, or 'orphan' otherwise.
    """
    is_active = F.size("links") > 0
    state = ancestor_state = store(_build_parent_links(features))
    resolved_parts = []
    n_active = state.filter(is_active).count()
    n_changed = 1
    while n_active and n_changed:
        resolved_parts.append(state.filter(~is_active))
        links = state.select(*_FEATURE_COLUMNS, "nearest", F.inline("links"))
        ancestor_keys = links.select(
            "catalogue", F.col("ancestor").alias("line_no")
        ).distinct()
        ancestors = LookupTable(
            ancestor_state.select(*_LINE_KEY, "nearest", "links").join(
                ancestor_keys, list(_LINE_KEY), "left_semi"
            ),
            _LINE_KEY,
        )
        state = store(_follow(links, ancestors))
        # Retain resolved ancestors: a link that was just replaced can point to one that has left the working set.
        ancestor_state = state.unionByName(
            ancestors.table.filter(~is_active), allowMissingColumns=True
        )
        n_active, n_changed = state.agg(
            F.count_if(is_active), F.count_if("has_changed")
        ).first()

    status = (
        F.when(F.col("n_parents") == 0, "root")
        .when(F.col("nearest").isNotNull(), "child")
        .when(is_active, "cycle")
        .otherwise("orphan")
    )
    resolved = reduce(
        DataFrame.union,
        (
            part.select(*_FEATURE_COLUMNS, "nearest", "links")
            for part in [*resolved_parts, state]
        ),
    )
    depth = F.col("nearest.depth").cast("int").alias("depth")
    return resolved.select(
        *_FEATURE_COLUMNS,
        status.alias("status"),
        depth,
        "nearest.root_line_no",
        "nearest.root_id",
    )


def _build_parent_links(features: DataFrame) -> DataFrame:
    attributes = F.col("attributes")
    parent_ids = F.array_distinct(
        F.concat(*(gff3_values(attributes, key) for key in PARENT_KEYS))
    )
    nodes = store(
        features.select(
            *_LINE_KEY,
            gff3_attribute(attributes, "ID").alias("feature_id"),
            parent_ids.alias("names"),
        )
    )
    nodes = nodes.withColumn("n_parents", F.size("names"))
    nodes_by_id = nodes.filter("feature_id is not null").groupBy(
        "catalogue", F.col("feature_id").alias("name")
    )

    link = F.when(
        F.col("ancestor").isNotNull(),
        F.struct("ancestor", F.lit(1).cast("long").alias("length")),
    )
    children = (
        lookup_join(
            nodes.withColumn("name", F.explode("names")).drop("names"),
            nodes_by_id.agg(F.min("line_no").alias("ancestor")),
            ["catalogue", "name"],
        )
        .groupBy(*_LINE_KEY, "feature_id", "n_parents")
        .agg(
            F.count_if(link.isNull()).cast("int").alias("n_missing"),
            F.collect_list(link).alias("links"),
        )
    )
    roots = nodes.filter("n_parents = 0").selectExpr(
        "* except (names)",
        "0 as n_missing",
        "array() as links",
        "named_struct('depth', 0L, 'root_line_no', line_no, 'root_id', feature_id) as nearest",
    )
    return children.unionByName(roots, allowMissingColumns=True)


def _follow(links: DataFrame, ancestors: LookupTable) -> DataFrame:
    """Run one pointer-jumping iteration.

    ``has_changed`` marks features that found a nearer root or dropped a link. If none did, the result has converged.
    """
    keyed_links = links.select(
        "catalogue",
        F.col("ancestor").alias("line_no"),
        F.struct(*links.columns).alias("own"),
    )
    ancestor_root = F.col("nearest")
    n_links = F.size("links")
    length = F.col("own.length")
    nearest = F.least(
        "own.nearest", ancestor_root.withField("depth", ancestor_root["depth"] + length)
    )
    single_link = F.when(n_links == 1, F.get("links", 0))
    updated_links = ancestors.join_to(keyed_links, "inner").select(
        *(F.col(f"own.{column}") for column in _FEATURE_COLUMNS),
        F.coalesce(
            single_link["ancestor"], F.when(n_links > 1, F.col("line_no"))
        ).alias("ancestor"),
        F.least(
            length + F.zeroifnull(single_link["length"]), F.lit(_MAX_LINK_LENGTH)
        ).alias("length"),
        nearest.alias("nearest"),
        ((n_links == 0) | ~nearest.eqNullSafe(F.col("own.nearest"))).alias(
            "has_changed"
        ),
    )
    state_aggregates = F.min("nearest").alias("nearest"), F.bool_or(
        "has_changed"
    ).alias("has_changed")
    link = F.when(F.col("ancestor").isNotNull(), F.struct("ancestor", "length"))
    return (
        updated_links.repartition(*_LINE_KEY)
        .groupBy(*_FEATURE_COLUMNS, "ancestor")
        .agg(*state_aggregates, F.min("length").alias("length"))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(*state_aggregates, F.collect_list(link).alias("links"))
    )
