"""Tests for the streaming jobs, restarting the query after each input batch. All reads are synthetic."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmill.plans.inputs import Inputs
from cellmill.sources.tables import SCHEMAS, stream_table
from cellmill.streaming import cells, mates, reads, tiles
from tests.awkward import START
from tests.compare import rows
from tests.records import create_alignment_records, create_two_gene_annotation


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends rows to the landing directory and returns a stream over it."""

    def append_and_stream(session, table, new_rows):
        df = (
            session.createDataFrame(new_rows, SCHEMAS[table])
            if isinstance(new_rows, list)
            else new_rows
        )
        df.write.mode("append").parquet(str(tmp_path / "landing"))
        return stream_table(session, str(tmp_path / "landing"), table)

    return append_and_stream


def read(read_id, run="plain", i1="CCCCCCCC", insert="C" * 20, minutes=0):
    r3 = f"NNNN{insert}AAAA"
    return (
        read_id,
        run,
        1,
        1,
        "A",
        "E",
        i1,
        None,
        "A",
        "E",
        r3,
        "#" + "E" * (len(r3) - 1),
        START + timedelta(minutes=minutes),
    )


def test_tile_is_ready_after_all_files_arrive(spark, awkward_dir, arrive, store):
    inputs = Inputs(spark, awkward_dir)
    files = inputs.table("basecall_files").where("lane = 4")
    for predicate, expected in [
        ("cycle_no != 30", (78, False, None, "missing_cycles")),
        ("cycle_no > 20", (79, True, 200, None)),
    ]:
        batch_df = files.where(predicate).withColumn(
            "file_bytes", F.coalesce("file_bytes", F.lit(b""))
        )
        stream = arrive(spark, "basecall_files", batch_df)
        tiles.track_tiles(
            stream, inputs.table("sequencing_runs"), store
        ).awaitTermination()
        assert rows(
            tiles.load_tiles(spark, store),
            "n_files",
            "is_ready",
            "n_clusters",
            "reason",
        ) == [expected]


def test_reads_are_written_exactly_once_despite_duplicates_and_replay(
    spark, awkward_dir, arrive, store, tmp_path
):
    sheets = Inputs(spark, awkward_dir).sheets()
    first_batch = [
        read(1),
        read(1),
        read(2, i1=None),
        read(3, insert="C"),
        read(4, run="colliding"),
    ]
    reads.demultiplex_stream(
        arrive(spark, "cluster_reads", first_batch), sheets, store
    ).awaitTermination()

    # Simulate a crash after the batch was written but before Spark recorded it in the commit log.
    (tmp_path / "store/_stream/commits/0").unlink()
    (tmp_path / "store/_stream/commits/.0.crc").unlink(missing_ok=True)
    reads.demultiplex_stream(
        arrive(spark, "cluster_reads", [*first_batch, read(5)]), sheets, store
    ).awaitTermination()

    assert rows(reads.load_streamed_reads(spark, store), "read_id", "sample_id") == [
        (1, "0042"),
        (2, "Undetermined"),
        (5, "0042"),
    ]
    assert rows(reads.load_quarantined_reads(spark, store), "read_id", "i1") == [
        (4, "CCCCCCCC")
    ]
    assert len(list(tmp_path.glob("store/*/reads/run=plain/project=2041"))) == 2


def test_late_read_updates_its_event_time_utc_hour(spark_at_scale, arrive, store):
    for batch in [
        [read(1, minutes=0), read(2, minutes=60 * 80)],
        [read(1, minutes=0), read(3, insert="C", minutes=59)],
    ]:
        reads.track_hourly_yield(
            arrive(spark_at_scale, "cluster_reads", batch), store
        ).awaitTermination()
    hourly_yield = (
        reads.load_hourly_yield(spark_at_scale, store)
        .toArrow()
        .sort_by("hour_start")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in hourly_yield] == [
        ("plain", START, 2, 1, 37, 35),
        ("plain", START + timedelta(hours=80), 1, 1, 28, 27),
    ]


def test_running_stream_stays_correct_across_table_snapshot(spark, store, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    session.conf.set("spark.sql.shuffle.partitions", "2")
    input_df = session.createDataFrame(
        [read(n, minutes=10 * n) for n in range(18)], SCHEMAS["cluster_reads"]
    )
    input_df.write.option("maxRecordsPerFile", 1).parquet(str(landing_dir))

    stream = stream_table(session, str(landing_dir), "cluster_reads", files_per_batch=1)
    query = reads.track_hourly_yield(stream, store, interval="10 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert all(
        "rocksdbGetCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    hourly_yield = reads.load_hourly_yield(spark, store)
    assert rows(hourly_yield, "n_reads") == [(6,)] * 3
    assert not any("/00000015." in path for path in hourly_yield.inputFiles())


def test_pairs_mates_across_restarts(spark, arrive, store):
    def make_fastq_rows(segment, chunk, *lines):
        return [
            (f"run/p/s_S1_{segment}_{chunk}.fastq.gz", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]

    first = make_fastq_rows(
        "R1", 2, "@a", "TT", "+", "EE", "@cut", "A"
    ) + make_fastq_rows("R3", 1, "@a", "GG", "+", "EE")
    second = make_fastq_rows("R2", 1, "@a", "CC", "+", "EE") + make_fastq_rows(
        "R1", 1, "@a", "AA", "+", "EE"
    )
    third = make_fastq_rows("R3", 0, "@a", "GT", "+", "EE")
    for batch, expected in [
        (first, (["R2"], None, None)),
        (second, ([], "AACC", "GG")),
        (third, ([], "AACC", "GT")),
    ]:
        mates.pair_mates_stream(
            arrive(spark, "fastq_lines", batch), store
        ).awaitTermination()
        assert rows(
            mates.load_paired_reads(spark, store),
            "missing_segments",
            "bc_seq",
            "cdna_seq",
        ) == [expected]
    assert rows(mates.load_malformed_records(spark, store), "record_no", "reason") == [
        (2, "missing_lines")
    ]
    assert rows(
        spark.read.parquet(f"{store}/0*/completed"), "commit_no", "bc_seq", "cdna_seq"
    ) == [(2, "AACC", "GG")]


def test_late_records_retract_and_update_counted_reads(spark, arrive, store):
    batches = [
        (
            [(1, 1, "x", "ACGTACGT"), (2, 5, "x", "ACGTACGT"), (3, 1, "y", "ACGTACGT")],
            [(3, 2, 2)],
        ),
        (
            [(1, 1, "x", "ACGTACGT"), (2, 4, "x", "TTTTACGT"), (3, 2, "x", None)],
            [(2, 1, 2)],
        ),
        ([(1, 2, "y", None), (2, 3, "x", None)], []),
    ]
    for hits, expected in batches:
        stream = arrive(spark, "sam_alignments", create_alignment_records(spark, hits))
        cells.track_cell_counts(
            stream, create_two_gene_annotation(spark), store
        ).awaitTermination()
        assert (
            rows(
                cells.load_cell_counts(spark, store), "n_reads", "n_genes", "n_raw_umis"
            )
            == expected
        )


def test_redundant_records_do_not_update_umi_state(spark, arrive, store):
    first_batch = [(1, 1, "x", "ACGTACGT"), (2, 1, "x", None)]
    # Duplicates and additional hits in the same gene. The null UMI in read 2's first record is not backfilled.
    second_batch = [*first_batch, (1, 2, "x", "TTTTACGT"), (2, 2, "x", "TTTTACGT")]
    for hits, n_updated in [(first_batch, 2), (second_batch, 0)]:
        stream = arrive(spark, "sam_alignments", create_alignment_records(spark, hits))
        query = cells.track_cell_counts(
            stream, create_two_gene_annotation(spark), store
        )
        query.awaitTermination()
        (progress,) = (
            progress for progress in query.recentProgress if progress.numInputRows
        )
        (agg_state,) = (
            state
            for state in progress.stateOperators
            if state.operatorName == "stateStoreSave"
        )
        assert agg_state.numRowsUpdated == n_updated
        assert rows(
            cells.load_cell_counts(spark, store), "n_reads", "n_genes", "n_raw_umis"
        ) == [(1, 1, 1)]


def test_resumes_from_pandas_serialized_state_with_null_gene_and_barcode():
    columns = ["entry", "read_id", "hit_no", "sample_id", "cb", "gene_id", "ur"]
    state_pdf = pd.DataFrame(
        [(0, 1, 1, "s", None, None, "ACGTACGT")], columns=columns
    ).assign(highest_gene=None)
    serialized_state = pa.ipc.serialize_pandas(
        state_pdf, preserve_index=False
    ).to_pybytes()
    state = SimpleNamespace(exists=True, get=(serialized_state,), update=lambda _: None)
    batch_pdf = pd.DataFrame(
        [(0, 1, 2, "s", "ACGT", "x", None), (0, 2, 1, "s", "ACGT", None, None)],
        columns=columns,
    )
    changes = pd.concat(cells._update_read_state((0,), iter([batch_pdf]), state))
    assert pa.table(changes).to_pylist() == [
        dict(sample_id="s", cb=None, gene_id="x", ur="ACGTACGT", change=1)
    ]


def test_batch_cost_does_not_grow_with_state_size(spark, arrive, store):
    def measure_batch(read_ids):
        umis = (
            f"{read_id // 128:07b}G".replace("0", "A").replace("1", "C")
            for read_id in read_ids
        )
        hits = [(read_id, 1, "x", umi) for read_id, umi in zip(read_ids, umis)]
        query = cells.track_cell_counts(
            arrive(spark, "sam_alignments", create_alignment_records(spark, hits)),
            genes,
            store,
        )
        query.awaitTermination()
        (progress,) = (
            progress for progress in query.recentProgress if progress.numInputRows
        )
        n_state_rows.append([state.numRowsTotal for state in progress.stateOperators])
        return [
            (state.numRowsUpdated, state.customMetrics["rocksdbGetCount"])
            for state in progress.stateOperators
        ]

    genes = create_two_gene_annotation(spark)
    n_state_rows = []
    metrics_before = measure_batch([1])
    _ = measure_batch(range(2000, 16_000))
    metrics_after = measure_batch([2])
    assert metrics_before == metrics_after
    assert n_state_rows[1] == n_state_rows[2]
    # The store has no per-read or per-UMI table for a batch to scan, and its latest commit holds the current totals.
    assert {path.name for path in Path(store).glob("0*/*")} == {"barcodes"}
    assert rows(spark.read.parquet(f"{store}/0*/barcodes"), "n_reads") == [
        (1,),
        (14_001,),
        (14_002,),
    ]
    assert rows(
        cells.load_cell_counts(spark, store), "n_reads", "n_genes", "n_raw_umis"
    ) == [(14_002, 1, 111)]
