"""Tests that per-task memory stays bounded as input grows. All base calls, reads and records are synthetic."""

import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cellmill.functions.arrays import slice_by_size
from cellmill.operators import joins, umis
from cellmill.sources import basecalls
from cellmill.sources.sam import read_sam


def test_slices_are_bounded_and_cover_every_row():
    slices = slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
    assert not list(slice_by_size(np.array([], int), 5))


def test_large_block_batch_is_decoded_in_small_chunks():
    calls = np.random.default_rng(0).integers(0, 256, (100, 81, 1000), np.uint8)
    block_keys = {
        "run_id": ["run"] * 100,
        "lane": [1] * 100,
        "tile": list(range(100)),
        "first_cluster": [1] * 100,
    }
    batch = pa.record_batch(
        block_keys | {"calls": [[file.tobytes() for file in block] for block in calls]}
    )
    chunks = list(basecalls._transpose_blocks(iter([batch[:0], batch])))
    assert max(chunk.nbytes for chunk in chunks) < 2 * 2**20

    decoded, (tiles, clusters) = pa.concat_batches(chunks), np.nonzero(calls[:, 0] & 1)
    assert decoded["tile"].to_pylist() == tiles.tolist()
    assert decoded["cluster_no"].to_pylist() == (clusters + 1).tolist()
    assert (
        b"".join(decoded["qualities"].to_pylist())
        == ((calls[tiles, 1:, clusters] >> 2) + 33).tobytes()
    )


def test_dense_umi_lists_are_clustered_in_bounded_memory():
    dense_umis = ["AAAA" + "".join(bases) for bases in product("ACGT", repeat=4)]
    umi_lists = pa.array(
        [[*dense_umis, "TTTTACGT"], [], ["ACGTACGA", "ACGTACGT"]] * 1500
    )
    tracemalloc.start()
    try:
        n_molecules = umis._cluster_counts(umi_lists)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * 2**20
    assert n_molecules.to_pylist() == [2, 0, 1] * 1500

    expected_labels = [*["AAAAAAAA"] * 256, "TTTTACGT"]
    assert (
        umis._cluster_labels(umi_lists).to_pylist()
        == [expected_labels, [], ["ACGTACGA"] * 2] * 1500
    )
    n_reads = pa.array([[1] * 257, [], [1, 9]] * 1500)
    assert (
        umis._directional_labels(umi_lists, n_reads).to_pylist()
        == [expected_labels, [], ["ACGTACGT"] * 2] * 1500
    )


def test_sam_records_are_sorted_once_in_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "SORTED_BYTES_PER_TASK", 2**16)
    fields = "chr1\t1\t255\t4M\t*\t0\t0\tACGT\tEEEE"
    (tmp_path / "a.sam").write_text(
        "".join(
            f"{name}\t{flag}\t{fields}\n" for name in range(1000) for flag in (256, 0)
        )
    )
    records = read_sam(spark, str(tmp_path))
    records.explain("formatted")
    assert capsys.readouterr().out.count(") Sort\n") == 1

    result = records.select(
        "read_id", "hit_no", "sam_flag", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:3] for row in result) == [
        (name, *hit) for name in range(1000) for hit in ((1, 0), (2, 256))
    ]
    assert max(Counter(row.task for row in result).values()) < 400


def test_decoder_input_batch_size_is_bounded(spark, monkeypatch):
    def report_sizes(batches):
        for batch in batches:
            size_row = batch.select(["run_id", "lane", "tile"])[:1].append_column(
                "cluster_no", pa.array([batch.nbytes])
            )
            yield size_row.append_column("bases", pa.array([b""])).append_column(
                "qualities", pa.array([b""])
            )

    monkeypatch.setattr(basecalls, "_transpose_blocks", report_sizes)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    runs = session.range(1).selectExpr(
        "'run' as run_id", *(f"5 as {name}_cycles" for name in basecalls.SEGMENTS)
    )
    files = session.range(21 * 20).selectExpr(
        "'run' as run_id", "1 as lane", "id div 21 as tile", "int(id % 21) as cycle_no"
    )
    files = files.withColumn(
        "file_bytes", F.expr("binary(repeat('a', 50000 + if(cycle_no = 0, 12, 4)))")
    )
    batch_sizes = [
        row.cluster_no for row in basecalls.decode_clusters(files, runs).collect()
    ]
    assert sum(batch_sizes) > 21 * 20 * 50000
    assert max(batch_sizes) < 5 * 2**20
