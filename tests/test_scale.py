"""Tests for cluster scalability: broadcast thresholds, skew handling, query plans and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellmill.operators.joins import broadcast_if_small, join_group_summary, lookup_join
from cellmill.plans import alignments, annotation, counts, demux, mapping, reads
from cellmill.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    resolve_output_dir,
    get_shared_dir,
)
from tests.compare import rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark_at_scale):
    """Return a DataFrame where 90% of rows share one join key, and a lookup table covering half of the keys."""
    skewed_df = spark_at_scale.range(30_000).selectExpr(
        "id", "if(id % 10 > 0, 0, nullif(id, 10)) as key"
    )
    return skewed_df, spark_at_scale.range(0, 30_000, 20).selectExpr(
        "id as key", "id + 1 as value"
    )


def test_broadcasts_only_below_size_threshold(spark, spark_at_scale, capsys):
    for session, strategy in [
        (spark, "BroadcastHashJoin"),
        (spark_at_scale, "SortMergeJoin"),
    ]:
        assert strategy in get_query_plan(
            session.range(100).join(broadcast_if_small(session.range(10)), "id"), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert rows(lookup_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(skewed):
    skewed_df, lookup_df = skewed
    for joined in (
        lookup_join(skewed_df, lookup_df, ["key"]),
        join_group_summary(skewed_df, lookup_df, ["key"], spread_by="id", how="left"),
    ):
        partition_sizes = rows(joined.groupBy(F.spark_partition_id()).count(), "count")
        assert max(partition_sizes)[0] < 30_000 / 2


@pytest.mark.parametrize(
    "job",
    [
        demux.demux_stats,
        counts.count_multi_uniform,
        mapping.annotate_isomirs,
        annotation.compare_mirna_catalogues,
    ],
)
def test_similarity_and_range_joins_are_equi_joins(job, spark, awkward_dir, capsys):
    plan = get_query_plan(job(spark, awkward_dir), capsys)
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert operator not in plan


def test_scans_prune_unused_columns(spark, awkward_dir, capsys):
    assert "struct<read_id:bigint,r1:string,r2:string>" in get_query_plan(
        reads.extract_barcodes(spark, awkward_dir), capsys
    )
    assert "qual:string" not in get_query_plan(
        counts.count_unique_matrix(spark, awkward_dir), capsys
    )


def test_hits_per_read_are_limited_before_shuffle(spark, awkward_dir, capsys):
    assert "row_number(), 51, Partial" in get_query_plan(
        alignments.select_best_hits(spark, awkward_dir), capsys
    )


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert resolve_output_dir(spark, "/chosen", "job") == "/chosen"


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
