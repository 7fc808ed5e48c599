"""Tests for trimming, barcode handling and demultiplexing against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from cellmill.operators.barcodes import barcode_read_columns, correct, extract_tags
from cellmill.operators.demux import get_valid_sample_sheets, demultiplex
from cellmill.operators.runs import validate_sample_sheets
from cellmill.operators.trimming import trim, trim_and_filter
from cellmill.plans.quantify import quantify_reads
from cellmill.plans.quantify_sql import QUANTIFY_READS_SQL
from cellmill.protocol import BarcodeLayout, Protocol, Trimming
from cellmill.sources.tables import SCHEMAS
from tests.awkward import EdgeCaseDataGenerator, reverse_complement, write_tables
from tests.compare import assert_same_rows, rows, run_sql


def test_trims_full_poly_a_anywhere_or_partial_poly_a_at_read_end(spark):
    expected_inserts = {
        "CGTAAAAAAAACC": "CGT",
        "CGTAAA": "CGT",
        "CGTAA": "CGTAA",
        "CGAAAAAAATC": "CGAAAAAAATC",
        "AAAAAAAACG": "",
        "CAAACAAAAAAAAAAA": "CAAAC",
    }
    reads = spark.createDataFrame(
        [
            ("AAAA" + seq, "0123456789abcdefghij"[: len(seq) + 4])
            for seq in expected_inserts
        ],
        ["r3", "q"],
    )
    for r3, insert, quality, tail_found in rows(
        trim(reads, qualities="q"), "r3", "insert_seq", "insert_qual", "tail_found"
    ):
        assert (insert, quality, tail_found) == (
            expected_inserts[r3[4:]],
            "456789abcdefghij"[: len(insert)],
            insert != r3[4:],
        )


def test_filters_short_inserts_using_trimming_config(spark):
    reads = spark.createDataFrame(
        [("NNNN" + "C" * 14,), ("NNNN" + "C" * 15,), (None,)], "r3 string"
    )
    assert rows(trim_and_filter(reads), "insert_seq") == [("C" * 15,)]
    assert trim_and_filter(reads, rules=Trimming(leading_bases=0)).count() == 2


def test_extracts_tags_with_custom_barcode_layout(spark):
    reads = spark.createDataFrame(
        [("AACC", "1234", "GGGT", "5678")], ["r1", "r1_qual", "r2", "r2_qual"]
    )
    layout = BarcodeLayout(
        halves=("r2", "r1"),
        reversed_halves=("r2",),
        cb_length=4,
        umi_start=6,
        umi_length=3,
    )
    tagged = extract_tags(reads.withColumns(barcode_read_columns(layout)), layout)
    assert rows(tagged, "bc_seq", "bc_qual", "cr", "ur", "umi_status") == [
        ("ACCCAACC", "87651234", "ACCC", "ACC", "ok")
    ]
    with pytest.raises(ValueError, match="umi_length"):
        BarcodeLayout(umi_length=30)


def test_corrects_barcode_only_to_unique_whitelist_match_seen_in_library(any_spark):
    expected = {
        ("a", "AAAAAAAA"): ("AAAAAAAA", "exact"),
        ("a", "AAAAAACC"): ("AAAAAACC", "exact"),
        ("a", "NAAAAAAA"): ("AAAAAAAA", "corrected"),
        ("a", "AAAAAAAC"): (None, "ambiguous"),
        ("a", "GGGGGGGT"): (None, "no_match"),
        ("a", "TTAAAAAA"): (None, "no_match"),
        ("a", None): (None, "too_short"),
        ("b", "NAAAAAAA"): (None, "no_match"),
    }
    whitelist = any_spark.createDataFrame(
        [("AAAAAAAA",), ("AAAAAACC",), ("GGGGGGGG",)], ["cb"]
    )
    reads = any_spark.createDataFrame(list(expected) * 2, "library string, cr string")
    corrected = rows(
        correct(reads, whitelist, ["library"]), "library", "cr", "cb", "cb_status"
    )
    assert (
        len(corrected) == 2 * len(expected)
        and {row[:2]: row[2:] for row in corrected} == expected
    )


@pytest.mark.parametrize(("allowed", "found"), [(0, [0]), (1, [0, 1]), (2, [0, 1, 2])])
def test_demultiplex_respects_index_mismatch_limit(spark, allowed, found):
    manifest = spark.createDataFrame(
        [("run", 1, "p", "s", "AAAAAA"), ("run", 2, "p", "t", "CCCCCA")],
        SCHEMAS["sample_manifest"],
    )
    runs = spark.createDataFrame(
        [("run", allowed)], "run_id string, barcode_mismatches int"
    )
    indexes = ["AAAAAA", "AAAAAN", "TAAAAN", "TTTAAA", "AAAAA", None]
    reads = spark.createDataFrame(
        [(run, i1) for run in ("run", "other") for i1 in indexes], ["run_id", "i1"]
    )
    assigned = rows(
        demultiplex(reads, get_valid_sample_sheets(manifest, runs)),
        "sample_id",
        "index_mismatches",
    )
    assert assigned == [("Undetermined", None)] * (len(indexes) - len(found)) + [
        ("s", n) for n in found
    ]

    validation_df = validate_sample_sheets(
        manifest, runs.withColumn("barcode_mismatches", F.lit(3))
    )
    assert rows(validation_df, "n_collisions", "status") == [(1, "index_collision")]


def test_custom_protocol_gives_same_counts_for_equivalent_reads(
    spark, awkward_dir, tmp_path
):
    def convert_layout(read):
        *leading_fields, r2, r2_qual, r3, r3_qual, called_at = read
        return (
            *leading_fields,
            r2 and reverse_complement(r2),
            r2_qual,
            r3 and "GG" + r3,
            r3_qual,
            called_at,
        )

    tables = EdgeCaseDataGenerator(1).tables()
    data_dir = write_tables(
        tmp_path,
        tables | {"cluster_reads": list(map(convert_layout, tables["cluster_reads"]))},
    )
    protocol = Protocol(
        Trimming(leading_bases=6), BarcodeLayout(reversed_halves=("r2",))
    )
    counts = quantify_reads(spark, data_dir, protocol=protocol)
    assert_same_rows(counts.toArrow(), run_sql(awkward_dir, QUANTIFY_READS_SQL))
