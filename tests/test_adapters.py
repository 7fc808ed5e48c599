"""Test bit-parallel adapter matching against a dynamic programming reference."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from cellmill.cli import main
from cellmill.operators.adapters import find_best_matches
from cellmill.operators.trimming import trim
from cellmill.plans.inputs import Inputs
from cellmill.plans.quantify_sql import QUANTIFY_READS_SQL
from cellmill.protocol import Adapter, Trimming
from tests.compare import assert_same_rows, rows, run_sql


def reference_match(read, adapter):
    """Compute an edit distance table for each start position and return the best-scoring match."""
    matches = []
    error_rate = Fraction(str(adapter.error_rate))
    for start in range(len(read) + 1):
        row = list(range(len(read) - start + 1))
        for m, base in enumerate(adapter.bases, start=1):
            prev_row, row = row, [m]
            for i, read_base in enumerate(read[start:]):
                row.append(
                    min(
                        prev_row[i] + (base != read_base),
                        prev_row[i + 1] + 1,
                        row[i] + 1,
                    )
                )
            is_full_adapter = m == len(adapter.bases)
            errors = min(row) if is_full_adapter else row[-1]
            if (
                is_full_adapter or m >= adapter.min_overlap
            ) and errors <= error_rate * m:
                matches.append((2 * errors - m, start, errors, m))
    _, start, errors, m = min(matches, default=[None] * 4)
    return {"start": start, "adapter_bases": m, "n_errors": errors}


def read_with_adapter(rng, adapter):
    mutated = list(adapter[: rng.choice([None, rng.randint(0, len(adapter))])])
    for _ in range(rng.randint(0, 1 + len(adapter) // 8)):
        pos = rng.randint(0, len(mutated))
        mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
            "ACGTNé", k=rng.randint(0, 1)
        )
    insert = rng.choices("AACGT", k=rng.randint(0, 12))
    trailing_bases = rng.choices("AACG", k=rng.choice([0, 0, 1, 9]))
    return "".join(insert + mutated + trailing_bases)


@pytest.mark.parametrize(
    ("length", "alphabet", "error_rate"),
    [
        *(
            (8, "A", 0.1),
            (12, "A", 0.1),
            (16, "AC", 0.2),
            (10, "ACGT", 0.3),
            (21, "ACGT", 0.1),
            (1, "G", 0),
        ),
        *(
            (5, "AC", 0.5),
            (4, "ACG", 1.5),
            (32, "AC", 0.15),
            (64, "ACGT", 0.1),
            (70, "ACGT", 0.1),
        ),
    ],
)
def test_best_matches_equal_dynamic_programming_reference(length, alphabet, error_rate):
    rng = random.Random(length)
    adapter = Adapter("".join(rng.choices(alphabet, k=length)), error_rate)
    reads = [
        "",
        *(
            read_with_adapter(rng, adapter.bases)
            for _ in range(200 if length < 30 else 12)
        ),
    ]
    assert find_best_matches(pa.array(reads), adapter).to_pylist() == [
        reference_match(read, adapter) for read in reads
    ]


def test_trimming_matches_hand_computed_results(spark):
    cases = {
        "GGGGCTCAAAAAGAAAAAATT": ("CTC", 12, 1),
        "GGGGCTCAAAAAAAAAAATTT": ("CT", 12, 1),
        "GGGGCAAAAAAAAAAATCAAAAAAAAAAAA": ("CAAAAAAAAAAATC", 12, 0),
        "GGGGCTCAAAAGAAAAA": ("CTC", 10, 1),
        "GGGGCTCAAAGAAAAA": ("CTCAAAG", 5, 0),
        "GGGGCTCAA": ("CTCAA", None, None),
        "GG": ("", None, None),
        None: (None, None, None),
    }
    trimmed = trim(
        spark.createDataFrame(list(cases), "string"),
        "value",
        rules=Trimming(adapter=Adapter("A" * 12)),
    )
    actual = rows(trimmed, "value", "insert_seq", "adapter_bases", "n_errors")
    assert {read: tuple(result) for read, *result in actual} == cases


def test_default_adapter_matches_exact_tail_trimming(spark, awkward_dir):
    reads = Inputs(spark, awkward_dir).table("cluster_reads")
    columns = ("r3", "insert_seq", "insert_qual", "tail_found")
    with_adapter = trim(reads, qualities="r3_qual", rules=Trimming(adapter=Adapter()))
    assert rows(with_adapter, *columns) == rows(
        trim(reads, qualities="r3_qual"), *columns
    )


def test_quantify_reads_accepts_adapter_option(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "quantify_reads",
            awkward_dir,
            "--adapter",
            "A" * 8,
            "--result",
            str(tmp_path / "counts"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "counts")).toArrow(),
        run_sql(awkward_dir, QUANTIFY_READS_SQL),
    )


@pytest.mark.parametrize(
    "settings", [("",), ("ACGN",), ("acgt",), ("ACGT", -0.1), ("ACGT", 0.1, 0)]
)
def test_rejects_invalid_adapters(settings):
    with pytest.raises(ValueError):
        Adapter(*settings)
