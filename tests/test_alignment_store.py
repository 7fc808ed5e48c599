"""Test alignment store queries against filtering a full scan."""

import math
import shutil
from pathlib import Path

import pytest

from cellmill.cli import main
from cellmill.sources import alignment_store
from cellmill.sources.alignment_store import (
    AlignmentStore,
    compact_alignments,
    store_alignments,
    update_alignments,
)
from tests.compare import rows
from tests.stops import SimulatedCrash, crash_after

N_READS, N_FILES = 4000, 36
REGIONS = [
    (1, "chr1", 50_000, 50_400),
    (2, "chr1", 50_300, 50_300),
    (3, "chr2", 1, 30),
    (4, "chr3", 1, 10**9),
]


@pytest.fixture(scope="module")
def records(spark):
    """Create two records per read, each duplicated. Only the first has a barcode, and a few are spliced."""
    hits = spark.range(N_READS).selectExpr(
        "id as read_id", "explode(array(1, 2, 1, 2)) as hit_no"
    )
    return hits.selectExpr(
        "*",
        "concat('s', read_id % 2) as sample_id",
        "int(read_id % 3) as batch_no",
        "if(read_id % 9 = 0, 4, 16 * (hit_no - 1)) as sam_flag",
        "concat('chr', hit_no) as seqname",
        "1 + pmod(hash(read_id), 100000L) as start_pos",
        "if(read_id % 401 = 0, '10M80000N10M', '20M') as cigar",
        *(
            "0 as nm",
            "20 as score",
            "'ACGT' as seq",
            "'EEEE' as qual",
            "'ACGTACGT' as ur",
        ),
        "if(hit_no = 1 and read_id % 7 > 0, concat('cell', read_id % 101), null) as cb",
    )


@pytest.fixture(scope="module")
def store_dir(records, tmp_path_factory):
    folder = tmp_path_factory.mktemp("alignments")
    store_alignments(
        records, str(folder), records_per_file=math.ceil(2 * N_READS / N_FILES)
    )
    return folder


@pytest.fixture(scope="module")
def everything(spark, store_dir):
    return spark.read.parquet(f"{store_dir}/*/records")


def records_in_region(records, seqname, start, end):
    overlapping = records.filter(
        f"seqname = '{seqname}' and start_pos <= {end} and end_pos >= {start}"
    )
    return rows(overlapping, "read_id", "hit_no")


def test_deduplicates_records_and_propagates_read_barcodes(everything):
    expected = [
        (read, hit, f"cell{read % 101}" if read % 7 else None)
        for read in range(N_READS)
        for hit in (1, 2)
    ]
    assert rows(everything, "read_id", "hit_no", "cb") == expected
    assert len(everything.inputFiles()) == N_FILES


def test_queries_match_full_scan_and_prune_files(
    spark, store_dir, everything, tmp_path
):
    def run_queries(folder):
        store = AlignmentStore(spark.newSession(), str(folder))
        return store.region("chr1", 50_000, 50_400), store.cell("s1", "cell5")

    scanned_files = [
        {Path(path).name for path in df.inputFiles()} for df in run_queries(store_dir)
    ]
    assert len(scanned_files[0]) <= N_FILES / 2 and len(scanned_files[1]) <= N_FILES / 3

    # Corrupt all other files so that reading any of them would fail.
    store_copy = shutil.copytree(store_dir, tmp_path / "copy")
    for path in store_copy.glob("*/records/part-*"):
        if path.name not in scanned_files[0] | scanned_files[1]:
            path.write_bytes(b"ruined")
    region, cell = run_queries(store_copy)
    assert rows(region, "read_id", "hit_no") == records_in_region(
        everything, "chr1", 50_000, 50_400
    )
    assert region.filter("start_pos < 40000").count() > 0
    assert rows(cell, "read_id", "hit_no") == [
        (r, hit) for r in range(5, N_READS, 202) if r % 7 for hit in (1, 2)
    ]


def test_batch_queries_match_individual_lookups(any_spark, store_dir, everything):
    store = AlignmentStore(any_spark, str(store_dir))
    regions = store.regions(
        any_spark.createDataFrame(
            REGIONS, "no int, seqname string, start_pos long, end_pos long"
        )
    )
    expected = [
        (region_no, *record)
        for region_no, *locus in REGIONS
        for record in records_in_region(everything, *locus)
    ]
    assert rows(regions, "no", "read_id", "hit_no") == expected

    requests = [("s1", "cell5"), ("s1", "cell5"), ("s1", None), ("s7", "cell5")]
    cells = store.cells(
        any_spark.createDataFrame(requests, "sample_id string, cb string")
    )
    assert rows(cells, "read_id", "hit_no") == rows(
        store.cell("s1", "cell5"), "read_id", "hit_no"
    )
    assert max(len(regions.inputFiles()), len(cells.inputFiles())) < N_FILES


def test_unmatched_query_reads_no_files_and_missing_store_raises(
    spark, store_dir, tmp_path
):
    empty_df = AlignmentStore(spark, str(store_dir)).region("chr3", 1, 10**9)
    assert (empty_df.inputFiles(), empty_df.count()) == ([], 0)
    with pytest.raises(FileNotFoundError, match="no finished alignment store"):
        AlignmentStore(spark, str(tmp_path))


def test_cli_fetches_region(spark, store_dir, everything, tmp_path):
    main(
        [
            "fetch",
            str(store_dir),
            "--region",
            "chr2:700-900",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    fetched = spark.read.parquet(str(tmp_path / "result"))
    assert rows(fetched, "read_id", "hit_no") == records_in_region(
        everything, "chr2", 700, 900
    )


def read_all_records(store):
    return store.open_files(store.index)


def test_incremental_and_late_arriving_batches_match_full_load(
    any_spark, records, everything, tmp_path
):
    records.write.parquet(f"{tmp_path}/given")
    input_df = any_spark.read.parquet(f"{tmp_path}/given")
    folder = f"{tmp_path}/store"

    first = update_alignments(input_df.filter("batch_no = 0"), folder)
    # One library's first-hit records arrive late, so its reads initially have no barcodes.
    second = update_alignments(
        input_df.filter("batch_no = 1 and (sample_id = 's0' or hit_no = 2)"), folder
    )
    assert second.cell("s1", "cell5").filter("batch_no = 1").isEmpty()
    store = update_alignments(input_df.filter("batch_no > 0"), folder)

    assert rows(read_all_records(store), *everything.columns) == rows(everything)
    assert set(read_all_records(first).inputFiles()) < set(
        read_all_records(store).inputFiles()
    )
    assert rows(
        store.region("chr2", 700, 900), "read_id", "hit_no"
    ) == records_in_region(everything, "chr2", 700, 900)
    assert rows(store.cell("s1", "cell5"), "read_id") == [
        (r,) for r in range(5, N_READS, 202) if r % 7 for _ in (1, 2)
    ]

    files = sorted(tmp_path.rglob("*"))
    update_alignments(input_df.distinct().select(*reversed(input_df.columns)), folder)
    assert sorted(tmp_path.rglob("*")) == files


def test_compaction_preserves_records_and_updates_are_atomic(
    spark, records, everything, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    first = update_alignments(records.filter("batch_no = 0"), folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            alignment_store, "write_parquet", crash_after(alignment_store.write_parquet)
        )
        update_alignments(records, folder)
    assert rows(AlignmentStore(spark, folder).index) == rows(first.index)

    fragmented = update_alignments(records, folder)
    main(["compact", folder])
    compacted = compact_alignments(spark, folder)
    assert len(list(tmp_path.glob("_commits/0*"))) == 3
    assert rows(compacted.deliveries.drop("segment")) == rows(
        fragmented.deliveries.drop("segment")
    )
    assert all(
        rows(read_all_records(store), *everything.columns) == rows(everything)
        for store in (compacted, fragmented)
    )
    assert len(compacted.cell("s1", "cell5").inputFiles()) < len(
        fragmented.cell("s1", "cell5").inputFiles()
    )
