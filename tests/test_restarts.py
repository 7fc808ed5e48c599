"""Tests for incremental updates and crash recovery of persisted results."""

import shutil

import pytest
from pyspark.sql import functions as F

from cellmill.plans import basecalls, quantify
from cellmill.plans.basecalls_sql import DEMUX_RUN_SQL
from cellmill.plans.catalogues import (
    upsert_feature_updates,
    build_precursor_updates,
    store_named_features,
)
from cellmill.plans.inputs import Inputs
from cellmill.plans.quantify_sql import COMPLETE_RUN_SQL, LAUNCH_RUNS_SQL
from cellmill.plans.runs import RUN_TABLES
from cellmill.plans.topups import load_merged_counts, merge_delivery
from cellmill.sources.features import parse_gff3
from cellmill.sources.ledger import KeyedTable, Ledger
from tests.awkward import EdgeCaseDataGenerator, write_tables
from tests.compare import assert_same_rows, rows, run_sql
from tests.records import create_alignment_records, create_two_gene_annotation
from tests.stops import SimulatedCrash, crash_after


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        Ledger(spark, str(tmp_path)),
        "t",
        "key int, value string",
        ["key"],
        snapshot_every=3,
    )
    assert rows(table.read()) == []
    expected = {}
    for updates in [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "d"}]:
        updates_df = spark.createDataFrame(updates.items(), table.schema)
        table.ledger.commit(
            "edits",
            lambda commit, updates_df=updates_df: table.upsert(commit, updates_df),
        )
        expected |= updates
        assert rows(table.read()) == sorted(expected.items())
    assert rows(
        table.read(matching=spark.createDataFrame([(1,), (3,), (3,)], "key int"))
    ) == [(1, "d"), (3, "c")]
    assert not any("/00000001." in path for path in table.read().inputFiles())


def test_ledger_rejects_concurrent_commits(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another change"):
        ledger.commit("outer", lambda _: ledger.commit("inner", lambda _: None))
    assert [commit.label for commit in Ledger(spark, str(tmp_path)).commits] == [
        "inner"
    ]


def test_upserting_renamed_precursors_is_idempotent(spark, tmp_path):
    feature_types = ["miRNA_primary_transcript", "miRNA", "miRNA_primary_transcript"]
    lines = [
        (i, f"chr1\t.\t{feature_type}\t1\t9\t.\t+\t.\tID=a;Name=b")
        for i, feature_type in enumerate(feature_types)
    ]
    table = store_named_features(
        parse_gff3(spark.createDataFrame(lines, ["line_no", "line_text"])),
        str(tmp_path),
    )
    for _ in range(2):
        upsert_feature_updates(table, build_precursor_updates(table.read()))
        stored = rows(
            table.read(), "line_no", "feature_id", "feature_name", "was_changed"
        )
        assert stored == [
            (0, "a", "b", False),
            (1, "a", "b", False),
            (2, "a_1", "b-1", True),
        ]


def test_top_up_merges_molecules_atomically_and_idempotently(
    spark, tmp_path, monkeypatch
):
    store = str(tmp_path)
    annotation = create_two_gene_annotation(spark)
    initial_df = create_alignment_records(
        spark,
        [(1, 1, "x", "AAAAAACC"), (2, 1, "x", "AAAAAAGG"), (3, 1, "y", "AAAAAAGG")],
    )
    top_up_df = create_alignment_records(spark, [(4, 1, "x", "AAAAAACG")])
    merge_delivery(initial_df, 1, annotation, store)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", crash_after(KeyedTable.upsert))
        merge_delivery(top_up_df, 2, annotation, store)
    assert [row[2:] for row in rows(load_merged_counts(spark, store))] == [
        ("x", 2, 2, 1, 1),
        ("y", 1, 1, 1, 1),
    ]

    for _ in range(2):
        merge_delivery(top_up_df, 2, annotation, store)
    assert [row[2:] for row in rows(load_merged_counts(spark, store))] == [
        ("x", 3, 1, 1, 2),
        ("y", 1, 1, 1, 1),
    ]


def test_incremental_demux_resumes_after_crash_and_processes_late_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    store = str(tmp_path)
    files = inputs.table("basecall_files")
    demux_args = (
        inputs.table("sequencing_runs"),
        inputs.table("sample_manifest"),
        store,
    )
    assert basecalls.demultiplex_incrementally(
        files.filter("lane != 3 or cycle_no != 7"), *demux_args, start_no=1
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(basecalls, "write_parquet", crash_after(basecalls.write_parquet))
        basecalls.demultiplex_incrementally(files, *demux_args, start_no=2)
    assert (
        basecalls.demultiplex_incrementally(
            files, *demux_args, start_no=3, tiles_per_commit=3
        )
        == 4
    )
    assert len(Ledger(spark, store).commits) == 3
    paths_before = sorted(tmp_path.rglob("*"))
    assert not basecalls.demultiplex_incrementally(files, *demux_args, start_no=4)
    assert sorted(tmp_path.rglob("*")) == paths_before

    stored = basecalls.load_incremental_demux(spark, store)
    assert_same_rows(
        stored.drop("stored_by").toArrow(), run_sql(awkward_dir, DEMUX_RUN_SQL)
    )
    assert rows(stored.select(F.col("lane") == 3, "stored_by").distinct()) == [
        (False, 1),
        (True, 3),
    ]


def test_complete_run_reuses_committed_stage_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(quantify, "tag_reads", crash_after(lambda *_, **__: None))
        quantify.complete_run(spark, awkward_dir, str(tmp_path))

    monkeypatch.setattr(
        quantify, "demux_module", lambda *_: pytest.fail("demultiplexed twice")
    )
    expected = run_sql(awkward_dir, COMPLETE_RUN_SQL)
    for _ in range(2):
        assert_same_rows(
            quantify.complete_run(spark, awkward_dir, str(tmp_path)).toArrow(), expected
        )
    quantify.complete_run(spark, awkward_dir, str(tmp_path), mode="EM")
    stages = [
        commit.label.split("-")[:-1] for commit in Ledger(spark, str(tmp_path)).commits
    ]
    assert stages == [["demux"], ["quantify", "Uniform"], ["quantify", "EM"]]


@pytest.mark.parametrize(
    ("job", "sql", "table", "is_early"),
    [
        (
            quantify.complete_run,
            COMPLETE_RUN_SQL,
            "basecall_files",
            "lane = 1 or cycle_no != 7",
        ),
        (quantify.launch_runs, LAUNCH_RUNS_SQL, "sequencing_runs", "run_id != 'plain'"),
    ],
    ids=["late files", "a new run"],
)
def test_restart_with_new_input_matches_full_recompute(
    spark, awkward_dir, tmp_path, job, sql, table, is_early
):
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    results = []
    for predicate in (is_early, f"not ({is_early})"):
        Inputs(spark, awkward_dir).table(table).filter(predicate).write.parquet(
            f"{data_dir}/{table}.parquet", "append"
        )
        results.append(job(spark, str(data_dir), str(tmp_path / "out")).toArrow())
    assert results[0].num_rows < results[1].num_rows
    assert_same_rows(results[1], run_sql(awkward_dir, sql))


@pytest.mark.parametrize(
    "given",
    [
        ["fastq_lines"],
        ["basecall_files", "sample_manifest"],
        ["cluster_reads", "sample_manifest"],
    ],
    ids=["only FASTQ", "only base calls", "only multiplexed reads"],
)
def test_launch_runs_treats_missing_optional_tables_as_empty(spark, tmp_path, given):
    missing_tables = set(RUN_TABLES) - set(given)
    tables = {
        name: table
        for name, table in EdgeCaseDataGenerator(1).tables().items()
        if name not in missing_tables
    }
    reference_dir = write_tables(tmp_path / "all", tables)
    ignore = shutil.ignore_patterns(*(f"{name}.*" for name in missing_tables))
    data_dir = shutil.copytree(reference_dir, tmp_path / "some", ignore=ignore)
    result = quantify.launch_runs(spark, str(data_dir)).toArrow()
    assert_same_rows(result, run_sql(reference_dir, LAUNCH_RUNS_SQL))
    assert sum(result["n_molecules"].to_pylist()) > 0


def test_adding_optional_table_changes_input_fingerprint(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, str(tmp_path), optional=RUN_TABLES)
    initial_fingerprint = inputs.fingerprint(*RUN_TABLES)
    shutil.copy(f"{awkward_dir}/fastq_lines.parquet", tmp_path)
    assert (
        inputs.fingerprint(*RUN_TABLES)
        != initial_fingerprint
        == inputs.fingerprint("cluster_reads")
    )
