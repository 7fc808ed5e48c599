"""Tests for change detection and incremental refresh of the run stores."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmill.cli import main
from cellmill.operators.changes import (
    detect_run_changes,
    compute_run_digests,
    file_digests,
)
from cellmill.plans import refresh
from cellmill.plans.basecalls_sql import DEMUX_RUN_SQL
from cellmill.plans.fastq_sql import MERGE_FASTQ_MATES_SQL
from cellmill.plans.inputs import Inputs
from cellmill.plans.quantify_sql import COMPLETE_RUN_SQL, QUANTIFY_FASTQ_SQL
from cellmill.plans.refresh import FastqRunStore, RunStore
from cellmill.protocol import BarcodeLayout, Protocol
from tests.compare import assert_same_rows, rows, run_sql
from tests.stops import SimulatedCrash, crash_after


class RefreshHarness:
    """Manage a run store and an input directory with one base call Parquet file per run."""

    def __init__(self, spark, source_dir, work_dir):
        self.spark, self.folder = spark, work_dir
        self.data = shutil.copytree(
            source_dir,
            work_dir / "data",
            ignore=shutil.ignore_patterns("basecall_files.*"),
        )
        files = pq.read_table(f"{source_dir}/basecall_files.parquet")
        self.files_of("plain").parent.mkdir()
        for run_id in ("plain", "lenient", "exact", "colliding"):
            pq.write_table(
                files.filter(pc.field("run_id") == run_id), self.files_of(run_id)
            )

    def files_of(self, run_id):
        return self.data / "basecall_files.parquet" / f"{run_id}.parquet"

    def store(self):
        return RunStore(self.spark, str(self.folder / "store"))

    def refresh(self, **options):
        report = self.store().refresh(Inputs(self.spark, str(self.data)), **options)
        return dict(rows(report.filter("change != 'unchanged'")))

    def rewrite(self, table, sql):
        pq.write_table(run_sql(str(self.data), sql), self.data / f"{table}.parquet")

    def assert_as_if_fresh(self):
        assert_same_rows(
            self.store().reads().toArrow(), run_sql(str(self.data), DEMUX_RUN_SQL)
        )
        assert_same_rows(
            self.store().counts().toArrow(), run_sql(str(self.data), COMPLETE_RUN_SQL)
        )


def overwrite_preserving_mtime(path, content):
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_reprocesses_only_changed_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    harness = RefreshHarness(spark, awkward_dir, tmp_path)
    assert harness.store().counts().count() == harness.store().reads().count() == 0
    assert set(harness.refresh().values()) == {"new"}
    harness.assert_as_if_fresh()
    initial_counts = rows(harness.store().counts())
    initial_reads = rows(harness.store().reads())

    # Rename one run's samples, then crash the refresh after its reads have been written.
    rename_expr = "if(run_id = 'lenient', 'new ' || sample_id, sample_id) AS sample_id"
    harness.rewrite(
        "sample_manifest",
        f"SELECT * REPLACE ({rename_expr}) FROM sample_manifest ORDER BY index_seq",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "demux_module", crash_after(refresh.demux_module))
        harness.refresh()
    assert (rows(harness.store().counts()), rows(harness.store().reads())) == (
        initial_counts,
        initial_reads,
    )

    # Temporarily corrupt an unchanged run's file so that the retry fails if it opens the file.
    original_bytes = harness.files_of("plain").read_bytes()
    overwrite_preserving_mtime(harness.files_of("plain"), bytes(len(original_bytes)))
    assert harness.refresh() == {"lenient": "sheet"}
    overwrite_preserving_mtime(harness.files_of("plain"), original_bytes)
    harness.assert_as_if_fresh()
    stored_by = dict(rows(harness.store().runs(), "run_id", "stored_by"))
    assert stored_by == {"plain": 1, "lenient": 3, "exact": 1, "colliding": 1}

    monkeypatch.setattr(
        refresh, "demux_module", lambda *_: pytest.fail("decoded again")
    )
    shutil.copy(harness.files_of("plain"), harness.files_of("plain, delivered again"))
    result_paths = sorted((tmp_path / "store/results").rglob("*"))
    assert harness.refresh() == {}
    assert sorted((tmp_path / "store/results").rglob("*")) == result_paths

    harness.files_of("lenient").unlink()
    harness.rewrite("gene_annotation", "FROM gene_annotation WHERE row_no % 2 = 0")
    changes = harness.refresh(runs_per_commit=3)
    assert changes == {
        "lenient": "withdrawn",
        **dict.fromkeys(["plain", "exact", "colliding"], "targets"),
    }
    harness.assert_as_if_fresh()
    assert [path.rpartition("/")[2][:8] for path in harness.store().superseded()] == [
        "00000002"
    ]


def test_fastq_refresh_reprocesses_only_changed_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ignore = shutil.ignore_patterns(
        "fastq_lines.*", "sequencing_runs.*", "sample_manifest.*"
    )
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "data", ignore=ignore))
    store_dir = str(tmp_path / "store")
    lines = pq.read_table(f"{awkward_dir}/fastq_lines.parquet")
    landing_dir = tmp_path / "data/fastq_lines.parquet"
    path = pc.field("file_path")
    line_no = pc.field("line_no")
    is_plain = pc.starts_with(path, "plain/")
    is_late = pc.ends_with(path, "_002.fastq.gz")

    def write_lines(name, predicate):
        pq.write_table(lines.filter(predicate), landing_dir / f"{name}.parquet")

    def run_refresh(**options):
        report = FastqRunStore(spark, store_dir).refresh(
            Inputs(spark, data_dir), **options
        )
        return dict(rows(report.filter("change != 'unchanged'")))

    landing_dir.mkdir()
    write_lines("plain", is_plain)
    write_lines("early", ~is_plain & ~is_late)
    main(["refresh", data_dir, store_dir, "--fastq", "--result", f"{tmp_path}/report"])
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("0042", "new"),
        ("plain", "new"),
    ]

    # Add late chunks for one run, and corrupt the other run's file to verify that it is not read.
    write_lines("late", ~is_plain & is_late)
    original_bytes = (landing_dir / "plain.parquet").read_bytes()
    overwrite_preserving_mtime(
        landing_dir / "plain.parquet", bytes(len(original_bytes))
    )
    assert run_refresh() == {"0042": "files"}
    overwrite_preserving_mtime(landing_dir / "plain.parquet", original_bytes)
    store = FastqRunStore(spark, store_dir)
    assert_same_rows(
        store.reads().toArrow(), run_sql(awkward_dir, MERGE_FASTQ_MATES_SQL)
    )
    assert_same_rows(store.counts().toArrow(), run_sql(awkward_dir, QUANTIFY_FASTQ_SQL))
    assert rows(store.runs(), "run_id", "stored_by") == [("0042", 2), ("plain", 1)]
    assert RunStore(spark, store_dir).runs().isEmpty()

    # Neither splitting the same lines across Parquet files nor adding a log file counts as a change.
    write_lines("plain", is_plain & (line_no <= 50))
    write_lines("rest", is_plain & (line_no > 50))
    pq.write_table(
        pa.table([["plain/run.log"], [1], ["done"]], schema=lines.schema),
        landing_dir / "log.parquet",
    )
    assert run_refresh() == {}

    for name in ("early", "late"):
        (landing_dir / f"{name}.parquet").unlink()
    monkeypatch.setattr(refresh, "quantify_module", lambda *_: None)
    swapped_protocol = Protocol(barcodes=BarcodeLayout(halves=("r2", "r1")))
    assert run_refresh(protocol=swapped_protocol) == {
        "0042": "withdrawn",
        "plain": "parameters",
    }
    is_full_length = "run_id = 'plain' and length(bc_seq) = 24"
    expected = sorted(
        (bases[8:] + bases[:8],)
        for (bases,) in rows(store.reads().filter(is_full_length), "bc_seq")
    )
    assert (
        expected
        and rows(
            FastqRunStore(spark, store_dir).reads().filter(is_full_length), "bc_seq"
        )
        == expected
    )


def test_detect_run_changes_classifies_each_change_type(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    files, runs, manifest = map(
        inputs.table, ("basecall_files", "sequencing_runs", "sample_manifest")
    )

    def build_digests(files, runs, manifest):
        return compute_run_digests(file_digests(files), runs, manifest).withColumn(
            "targets", F.lit("same")
        )

    def update_run(df, run_id, **exprs):
        return df.withColumns(
            {
                name: F.expr(f"if(run_id = '{run_id}', {v}, {name})")
                for name, v in exprs.items()
            }
        )

    edited_files = update_run(
        files.union(files).withColumn("written_at", F.now()),
        "padded",
        cycle_no="cycle_no ^ 1",
    )
    edited_files = update_run(
        edited_files,
        "gappy",
        file_bytes="if(cycle_no = 3, x'00' || file_bytes, file_bytes)",
    )
    edited_runs = update_run(runs, "plain", sequencer="'nextseq'", started_at="now()")
    edited_runs = update_run(edited_runs, "exact", write_fastq="false")
    edited_manifest = update_run(
        manifest, "lenient", project_id="sample_id", sample_id="project_id"
    )
    current_digests = build_digests(
        edited_files.filter("run_id != 'cased'"), edited_runs, edited_manifest
    )
    changes = detect_run_changes(
        current_digests,
        build_digests(files.filter("run_id != 'ragged'"), runs, manifest),
    )
    assert dict(rows(changes.filter("change != 'unchanged'"), "run_id", "change")) == {
        "padded": "files",
        "gappy": "files",
        "exact": "parameters",
        "lenient": "sheet",
        "cased": "withdrawn",
        "ragged": "new",
    }
