"""Test byte-range FASTQ reading against a line-by-line reference. The test files are intentionally corrupted."""

import gzip
import random
import re
import tracemalloc
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill.cli import main
from cellmill.sources.fastq_scan import ByteRange, plan_splits, read_range, scan_fastq
from tests.compare import rows

LINES = [
    b"@r 1",
    b"@",
    b"",
    b"+",
    b"+r",
    b"@+@+",
    b"acGT",
    b"A",
    b"AC1T",
    b"ACG\r",
    b"N" * 70,
]
LINES += ["é?é!".encode(), b"\xff"]
RECORDS = [b"@x\nACGT\n+\n@+@+", b"@\n\n+\n", b"@y z\nA\n+y\n+"] * 3


def reference_records(content):
    raw = content.removesuffix(b"\n").split(b"\n")
    lines = [line.decode(errors="replace") for line in raw]
    offsets = [0, *accumulate(len(line) + 1 for line in raw)]
    return [
        (offset, header, bases, qualities)
        for offset, header, bases, plus, qualities in zip(
            offsets, lines, lines[1:], lines[2:], lines[3:]
        )
        if header[:1] == "@"
        and re.fullmatch("[A-Za-z]*", bases)
        and plus[:1] == "+"
        and len(qualities) == len(bases)
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(LINES + RECORDS), max_size=30),
    st.booleans(),
    st.integers(1, 60),
    st.integers(1, 60),
)
def test_reads_each_record_exactly_once(
    tmp_path_factory, lines, trailing_newline, split_bytes, block_bytes
):
    path = tmp_path_factory.getbasetemp() / "damaged.fastq"
    content = b"\n".join(lines) + b"\n" * trailing_newline
    path.write_bytes(content)
    ranges = [
        byte_range
        for split in plan_splits({f"file:{path}": len(content)}, split_bytes)
        for byte_range in split
    ]
    actual = [
        row
        for byte_range in ranges
        for batch in read_range(byte_range, block_bytes)
        for row in batch.to_pylist()
    ]
    assert [tuple(row.values())[1:] for row in actual] == reference_records(content)


def test_skips_zero_filled_region_in_bounded_memory_and_keeps_long_read(tmp_path):
    content = (
        b"@a\nACG"
        + bytes(2**25)
        + b"\n+\nEE\n@long\n"
        + b"A" * 10**6
        + b"\n+\n"
        + b"#" * 10**6
    )
    (tmp_path / "holed").write_bytes(content)
    tracemalloc.start()
    batches = list(
        read_range(
            ByteRange(f"file:{tmp_path}/holed", 0, len(content)), block_bytes=2**16
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        tuple(row.values())[1:] for batch in batches for row in batch.to_pylist()
    ] == reference_records(content)
    assert peak < 2**25


def test_splits_large_files_and_packs_small_files():
    splits = plan_splits({"a": 30, "b": 0, "c": 250, "d.gz": 500, "e": 10}, 100)
    assert [[(path, start) for path, start, _ in split] for split in splits] == [
        [("a", 0), ("b", 0), ("c", 0)],
        [("c", 70)],
        [("c", 170), ("d.gz", 0)],
        [("e", 0)],
    ]


@pytest.mark.parametrize("split_bytes", [None, 777])
def test_scan_avoids_shuffle_and_is_independent_of_split_size(
    spark, tmp_path, capsys, split_bytes
):
    rng = random.Random(1)
    reads = [
        (f"read{n}", "1:N 0", "ACGTN", "".join(rng.choices("@+", k=5)))
        for n in range(200)
    ]
    content = "".join(
        f"@{name} {comment}\n{bases.lower()}\n+\n{qualities}\n"
        for name, comment, bases, qualities in reads
    )
    (tmp_path / "a b+%41é.fastq").write_text(content)
    (tmp_path / "z.fastq.gz").write_bytes(
        gzip.compress(content[:999].encode()) + gzip.compress(content[999:].encode())
    )
    (tmp_path / "_unfinished").write_text(content)

    records = scan_fastq(spark, str(tmp_path), split_bytes)
    expected = [
        (f"file:{tmp_path}/{name}", *read)
        for name in ("a b+%41é.fastq", "z.fastq.gz")
        for read in reads
    ]
    assert rows(records.drop("byte_offset")) == sorted(expected)
    records.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_cli_scan_matches_hand_computed_summary(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    valid = [
        "@a\ngcnaaaaaaaa\n+\n>?E########",
        "@b\nGCNAAAAAAAA\n+\nEEEEEEEEEEE",
        "@c\n\n+\n",
    ]
    (input_dir / "damaged").write_text(
        "\n".join(["stray", valid[0], "@cut\nAC", valid[1], valid[2], "@d\nAC\n+\nE"])
    )
    (input_dir / "empty").write_text("")
    main(["scan", str(input_dir), "--result", str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (f"file:{input_dir}/damaged", 3, 2, 2, 22, 4, 2, 13, 0, 11),
        (f"file:{input_dir}/empty", 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
