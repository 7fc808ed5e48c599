"""Tests for parent resolution by ID against a reference that traverses each feature's ancestors."""

import random

import pytest

from cellmill.operators import hierarchy
from cellmill.operators.hierarchy import resolve_parents
from tests.compare import rows

SCHEMA = "catalogue string, line_no long, attributes string"


def reference_resolution(features):
    """Yield the expected row for each feature in ``{line_no: (id, parent_ids)}`` using breadth-first search."""
    line_by_id = {
        feature_id: line
        for line, (feature_id, _) in sorted(features.items(), reverse=True)
    }
    parents = {
        line: {
            line_by_id[parent_id] for parent_id in parent_ids if parent_id in line_by_id
        }
        for line, (_, parent_ids) in features.items()
    }
    for line, (feature_id, parent_ids) in sorted(features.items()):
        frontier, depth = {line}, 0
        while (
            frontier
            and depth <= len(features)
            and not (roots := [node for node in frontier if not features[node][1]])
        ):
            frontier, depth = {
                parent for node in frontier for parent in parents[node]
            }, depth + 1
        status = (
            ("child" if depth else "root")
            if roots
            else ("cycle" if frontier else "orphan")
        )
        root = (
            (depth, min(roots), features[min(roots)][0])
            if roots
            else (None, None, None)
        )
        yield line, feature_id, len(set(parent_ids)), len(set(parent_ids)) - len(
            parents[line]
        ), status, *root


def test_resolve_parents_matches_hand_computed_results(spark):
    cases = {
        "ID=exon;Parent=t2,t1,t1,lost": ("exon", 3, 1, "child", 2, 4, "g,1"),
        "ID=t1;Parent=g%2C1": ("t1", 1, 0, "child", 1, 4, "g,1"),
        "ID=t2;Derives_from=g2": ("t2", 1, 0, "child", 1, 5, "g2"),
        "ID=g%2C1": ("g,1", 0, 0, "root", 0, 4, "g,1"),
        "ID=g2": ("g2", 0, 0, "root", 0, 5, "g2"),
        "ID=g2;Parent=G2": ("g2", 1, 1, "orphan", None, None, None),
        "ID=self;Parent=self": ("self", 1, 0, "cycle", None, None, None),
        "Parent=self,elsewhere": (None, 2, 1, "cycle", None, None, None),
        "Parent=self;Derives_from=t2": (None, 2, 0, "child", 2, 5, "g2"),
        "Name=alone": (None, 0, 0, "root", 0, 10, None),
    }
    features = [
        ("a", line_no, attributes) for line_no, attributes in enumerate(cases, start=1)
    ]
    resolved = resolve_parents(
        spark.createDataFrame([*features, ("b", 1, "ID=elsewhere")], SCHEMA)
    )
    assert [row[2:] for row in rows(resolved.filter("catalogue = 'a'"))] == list(
        cases.values()
    )


def test_random_catalogues_match_breadth_first_search(spark_at_scale):
    rng, parent_counts, features, expected = (
        random.Random(1),
        [0, 1, 1, 1, 1, 2, 3],
        [],
        [],
    )
    for catalogue in map(str, range(10, 50)):
        ids = [f"f{n}" for n in range(rng.randint(2, 40))]
        features_by_line = {
            line: (
                rng.choice([feature_id, feature_id, feature_id, rng.choice(ids)]),
                rng.choices(ids, k=rng.choice(parent_counts)),
            )
            for line, feature_id in enumerate(ids)
        }
        for line, (feature_id, parent_ids) in features_by_line.items():
            features.append(
                (
                    catalogue,
                    line,
                    ";".join(
                        [
                            f"ID={feature_id}",
                            *(f"Parent={parent_id}" for parent_id in parent_ids),
                        ]
                    ),
                )
            )
        expected += [
            (catalogue, *row) for row in reference_resolution(features_by_line)
        ]
    assert (
        rows(resolve_parents(spark_at_scale.createDataFrame(features, SCHEMA)))
        == expected
    )
    assert {row[5] for row in expected} == {"root", "child", "cycle", "orphan"}


def test_long_chains_and_cycles_resolve_in_logarithmic_passes(spark, monkeypatch):
    passes, original_follow = [], hierarchy._follow
    monkeypatch.setattr(
        hierarchy, "_follow", lambda *args: passes.append(1) or original_follow(*args)
    )
    chain_heads = {
        "child": "ID=0",
        "cycle": "ID=0;Parent=250",
        "orphan": "ID=0;Parent=lost",
    }
    features = [
        (status, -n, f"ID={n};Parent={n - 1}" if n else head)
        for status, head in chain_heads.items()
        for n in range(500)
    ]
    resolved = resolve_parents(spark.createDataFrame(features, SCHEMA)).filter(
        "line_no < 0"
    )
    assert rows(resolved, "catalogue", "line_no", "status", "depth") == [
        (status, line_no, status, -line_no if status == "child" else None)
        for status in chain_heads
        for line_no in range(-499, 0)
    ]
    assert len(passes) == pytest.approx(10, abs=1)
