"""Test quantification of reads with indels on a synthetic library against hand-computed counts."""

import pyarrow.parquet as pq
import pytest

from cellmill.cli import main
from cellmill.plans.mapping import index_genome
from cellmill.plans.quantify import quantify_reads, quantify_with_indels
from cellmill.plans.quantify_sql import QUANTIFY_WITH_INDELS_SQL
from tests.awkward import START, reverse_complement, write_tables
from tests.compare import assert_same_rows, run_sql, table_rows
from tests.test_worked_library import CELL, GENOME, INDEX, build_input_tables

# (UMI, insert). The first two reads are duplicates of one molecule; the last exceeds the maximum gap length.
READS = [
    ("AAAACCCC", GENOME[200:230]),
    ("AAAACCCG", GENOME[200:215] + GENOME[216:230]),
    ("GGGGTTTT", GENOME[240:255] + "A" + GENOME[255:270]),
    ("CACACACA", reverse_complement(GENOME[455:470] + GENOME[473:488])),
    ("TGTGTGTG", GENOME[300:315] + GENOME[321:336]),
]


@pytest.fixture(scope="module")
def lab_dir(tmp_path_factory):
    def build_read(read_id, umi, insert):
        segments = (CELL[:8], INDEX, CELL[8:] + umi, f"GGGG{insert}AAAAAAAACC")
        return (
            read_id,
            "plain",
            1,
            1,
            *(field for bases in segments for field in (bases, "E" * len(bases))),
            START,
        )

    reads = [build_read(read_id, *read_spec) for read_id, read_spec in enumerate(READS)]
    return write_tables(
        tmp_path_factory.mktemp("indels"),
        build_input_tables() | {"cluster_reads": reads},
    )


def test_gapped_reads_are_counted_and_deduplicated(run, spark, lab_dir):
    run.start(quantify_reads, spark, lab_dir)
    counts = run(quantify_with_indels, spark, lab_dir).result
    assert table_rows(
        run(quantify_reads, spark, lab_dir).result, "gene_id", "n_unique"
    ) == [("host", 1)]
    assert table_rows(counts, "gene_id", "n_unique") == [("host", 2), ("ribo", 1)]
    assert_same_rows(counts, run_sql(lab_dir, QUANTIFY_WITH_INDELS_SQL))


def test_cli_applies_max_gap_with_prebuilt_genome_index(spark, lab_dir, tmp_path):
    index_dir = str(tmp_path / "index")
    result_dir = str(tmp_path / "counts")
    index_genome(spark, lab_dir, index_dir)
    main(
        [
            "run",
            "quantify_reads",
            lab_dir,
            "--max-gap",
            "1",
            "--genome-index",
            index_dir,
            "--result",
            result_dir,
        ]
    )
    assert table_rows(pq.read_table(result_dir), "gene_id", "n_unique") == [("host", 2)]


def test_cli_rejects_max_gap_for_unsupported_job(lab_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "quantify_small_rna", lab_dir, "--max-gap", "1"])
    assert "takes no gaps" in capsys.readouterr().err
