"""Tests that wide rows containing sequences and quality scores are shuffled no more than necessary."""

import re

import pytest
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.umis import deduplicate, get_read_positions
from cellmill.plans import alignments, counts, features, mapping, small_rna
from cellmill.plans.inputs import Inputs
from cellmill.sources.buckets import checkpoint_bucketed
from cellmill.sources.folders import read_parquet, write_parquet
from cellmill.workspace import checkpoint
from tests.compare import rows
from tests.records import create_alignment_records, create_two_gene_annotation


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture the DataFrames that are checkpointed or written during a test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    return captured_dfs


@pytest.fixture
def session(spark_at_scale):
    """Return a session configured for large tables and isolated from other tests' jobs."""
    isolated_session = spark_at_scale.newSession()
    for name, value in (
        spark_at_scale.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(name, value)
    return isolated_session


@pytest.fixture
def n_shuffles(session, computed, capsys):
    """Return a function that counts the shuffles of a column by a given partition key."""

    def count_shuffles(column, key):
        for df in computed:
            if df.sparkSession is session:
                df.explain("formatted")
        exchange_pattern = rf"\) Exchange\nInput .*\b{column}#.*\nArguments: hashpartitioning\(.*\b{key}#"
        return len(re.findall(exchange_pattern, capsys.readouterr().out))

    return count_shuffles


def test_mirna_records_are_shuffled_by_read_id_once(
    session, awkward_dir, n_shuffles, monkeypatch
):
    monkeypatch.setattr(counts, "write_matrices", lambda *_: None)
    counts.count_mirna_matrix(session, awkward_dir)
    assert n_shuffles("qual", "read_id") == 1


def test_cell_outputs_shuffle_records_and_molecules_once(
    session, awkward_dir, computed, n_shuffles, tmp_path
):
    records = Inputs(session, awkward_dir).table("sam_alignments")
    molecules = checkpoint(get_read_positions(records, carry=["seq", "qual"]))
    barcodes = molecules.select(*CELL_KEY, F.lit(True).alias("is_cell")).distinct()
    computed.clear()
    alignments.write_cell_outputs(records, molecules, barcodes, str(tmp_path))
    assert n_shuffles("qual", "read_id") == 1
    assert n_shuffles("qual", "cb") == 1


def test_small_rna_branches_share_one_shuffle(
    session, awkward_dir, n_shuffles, monkeypatch
):
    for module in (counts, features):
        monkeypatch.setattr(module, "write_matrices", lambda *_: None)
    small_rna.quantify_small_rna(session, awkward_dir)
    assert n_shuffles("qual", "read_id") == 1
    assert n_shuffles("score", "read_id") == 1


def test_bucketed_checkpoint_preserves_nulls_and_duplicates(any_spark):
    data = [(None, ("run", None)), (1, None), (1, None), (2, ("run", "0042"))]
    df = any_spark.createDataFrame(
        data, "read_id long, sample_id struct<run_id string, sample_id string>"
    )
    bucketed_df = checkpoint_bucketed(df, "read_id")
    assert rows(bucketed_df) == data
    assert rows(bucketed_df.groupBy("read_id").count()) == [(None, 1), (1, 2), (2, 1)]
    assert checkpoint_bucketed(df.limit(0), "read_id").isEmpty()


def test_joining_sequences_after_dedup_matches_carrying_them_through(spark):
    # Synthetic cases: a duplicate, a read whose first record has no sequence, one starting at hit 3, and a null UMI.
    hits = [(1, 1, "x", "ACGTACGT")] * 2 + [
        (2, 1, "x", "ACGTACGA"),
        (3, 2, "y", "ACGTACGT"),
        (3, 3, "x", "ACGTACGT"),
    ]
    seq = F.when(
        F.col("hit_no") != 2,
        F.repeat(F.lit("C"), (F.col("read_id") + F.col("hit_no")).cast("int")),
    )
    records = create_alignment_records(
        spark, [*hits, (4, 3, "x", "TTGGTTGG"), (5, 1, "x", None)]
    ).withColumn("seq", seq)
    joined = rows(
        small_rna._with_read_sequences(
            deduplicate(get_read_positions(records)), records
        )
    )
    assert joined == rows(
        deduplicate(get_read_positions(records, carry=["seq", "qual"]))
    )
    assert len(joined) == 3


def test_mirna_branch_writes_only_deduplicated_best_alignments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counts, "write_matrices", lambda *_: None)
    mirna_cols = {
        "feature_type": F.lit("transcript"),
        "transcript_biotype": F.lit("miRNA"),
        "transcript_id": F.lit("m"),
    }
    mirna_annotation = (
        create_two_gene_annotation(spark)
        .filter("gene_id = 'x'")
        .withColumns(mirna_cols)
    )
    hits = [
        (1, 1, "x", None),
        (1, 1, "x", None),
        (1, 2, "y", None),
        (1, 3, "x", None),
        (2, 1, "y", "ACGTACGT"),
    ]
    records = create_alignment_records(spark, hits).withColumn(
        "score", F.when(F.col("hit_no") == 3, 20)
    )
    counts.run_mirna_branch(records, mirna_annotation, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "alignments"))
    assert set(output_df.columns) == {*records.columns, "mirna_ids"}
    assert rows(output_df, "read_id", "hit_no", "mirna_ids") == [
        (1, 1, ["m"]),
        (1, 2, ["m"]),
    ]


def test_barcode_lookup_shuffles_reads_once(session, awkward_dir, n_shuffles):
    mapping.align_and_tag_reads(session, awkward_dir)
    assert n_shuffles("insert_qual", "cr") == 1


def test_alignment_sort_deduplicates_reads_without_extra_shuffle(
    session, awkward_dir, computed, capsys
):
    alignment_keys = rows(
        mapping.align_and_tag_reads(session, awkward_dir), "read_id", "hi"
    )
    assert len(alignment_keys) == len(set(alignment_keys))
    plans = []
    for df in (df for df in computed if df.sparkSession is session):
        df.explain()
        plans.append(capsys.readouterr().out)
    assert not any(
        re.search(r"hashpartitioning\(.*\binsert_qual#", plan) for plan in plans
    )
    (write_plan,) = (
        plan for plan in plans if "rangepartitioning(_run_id_folder" in plan
    )
    assert write_plan.count("Exchange ") == write_plan.count("Sort [") == 1


@pytest.mark.parametrize("order", [["read_id"], []])
def test_distinct_write_drops_only_exact_duplicates(any_spark, tmp_path, order):
    schema = "sample_id string, read_id long, qual string"
    path = str(tmp_path / "table")
    expected = [
        (None, 1, "E"),
        ("", 1, "E"),
        ("0042", None, None),
        ("0042", 1, None),
        ("0042", 1, ""),
        ("0042", 1, "E"),
    ]
    write_parquet(
        any_spark.createDataFrame(expected * 3, schema),
        path,
        ["sample_id"],
        order,
        distinct=True,
    )
    assert rows(read_parquet(any_spark, path, schema, ["sample_id"])) == expected


def test_raw_segments_are_dropped_before_assigning_read_ids(
    spark, awkward_dir, computed, monkeypatch
):
    monkeypatch.setattr(small_rna, "small_rna_module", lambda *_: None)
    small_rna.small_rna_from_basecalls(spark, awkward_dir)
    columns = {
        column
        for df in computed
        if {"read_id", "cluster_no"} <= set(df.columns)
        for column in df.columns
    }
    assert {"bc_seq", "bc_qual", "cdna_seq", "cdna_qual"} <= columns
    assert (
        not {"r1", "r1_qual", "i1", "i1_qual", "r2", "r2_qual", "r3", "r3_qual"}
        & columns
    )
