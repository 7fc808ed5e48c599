"""Tests that the stored genome index gives the same hits as the FASTA, with no FASTA read and no index shuffle."""

import random
import re
import shutil

import pytest

from cellmill.cli import main
from cellmill.operators.alignment import align_inserts, seed_gaps
from cellmill.operators.gapped import align_with_gaps
from cellmill.operators.seeds import lookup_seed_loci
from cellmill.plans.inputs import Inputs
from cellmill.plans.mapping import align_to_index, index_genome
from cellmill.plans.mapping_sql import ALIGN_READS_SQL
from cellmill.plans.quantify import complete_run
from cellmill.plans.quantify_sql import COMPLETE_RUN_SQL
from cellmill.protocol import AlignmentLimits
from cellmill.sources import genome_index
from cellmill.sources.genome_index import (
    add_contigs,
    open_genome_index,
    write_genome_index,
)
from tests.awkward import reverse_complement
from tests.compare import assert_same_rows, rows, run_sql
from tests.records import create_genome_chunks
from tests.stops import SimulatedCrash, crash_after


@pytest.fixture(scope="module")
def index_dir(spark, awkward_dir, tmp_path_factory):
    """Build an index and copy it to a new path, so that its tables are not registered in any session."""
    build_dir = tmp_path_factory.mktemp("index") / "built"
    index_genome(spark, awkward_dir, str(build_dir))
    return shutil.copytree(build_dir, build_dir.with_name("lab's copy"))


def test_align_to_index_matches_align_reads_and_does_not_modify_index(
    spark_at_scale, awkward_dir, index_dir, tmp_path
):
    mtimes_before = {path: path.stat().st_mtime for path in index_dir.rglob("*")}
    reads = Inputs(spark_at_scale, awkward_dir).table("cluster_reads")
    contigs = rows(align_to_index(reads, str(index_dir), str(tmp_path)))

    expected = run_sql(awkward_dir, ALIGN_READS_SQL)
    assert_same_rows(
        spark_at_scale.read.parquet(f"{tmp_path}/hits").toArrow(), expected
    )
    assert [row[:3] for row in contigs] == [
        ("", 3, 1),
        ("chr1", 1300, 4),
        ("chr10", 1372, 0),
        ("chr2", 1377, 0),
    ]
    assert sum(n_hits for _, _, _, n_hits, *_ in contigs) == expected.num_rows
    assert {
        path: path.stat().st_mtime for path in index_dir.rglob("*")
    } == mtimes_before


def test_quantification_with_index_does_not_require_fasta(
    spark, awkward_dir, index_dir, tmp_path
):
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns("genome_fasta.*")
    )
    counts = complete_run(spark, str(data_dir), genome_index=str(index_dir))
    assert_same_rows(counts.toArrow(), run_sql(awkward_dir, COMPLETE_RUN_SQL))


def test_seed_lookup_shuffles_only_the_query_side(spark_at_scale, index_dir, capsys):
    queries = spark_at_scale.createDataFrame(
        [(1, b"ACGTACGTAC", 20)], "gap int, seed binary, size int"
    )
    lookup_seed_loci(
        open_genome_index(spark_at_scale, str(index_dir)), queries, query_bytes=1
    ).explain()
    plan_nodes = re.findall(
        r"SortMergeJoin|Exchange|Bucketed: \w+", capsys.readouterr().out
    )
    assert plan_nodes[:4] == [
        "SortMergeJoin",
        "Exchange",
        "SortMergeJoin",
        "Bucketed: true",
    ]
    assert plan_nodes[4:] == ["Exchange", "Exchange", "Bucketed: true"]


def test_mammalian_scale_seeds_support_any_insert_length(spark, tmp_path, monkeypatch):
    contig = "".join(random.Random(1).choices("ACGT", k=900))
    monkeypatch.setattr(genome_index, "seed_gaps", lambda *_: seed_gaps(3 * 10**9))
    index = write_genome_index(
        create_genome_chunks(spark, {"c": contig, "gap": "N" * 600}), str(tmp_path)
    )

    def mask_base(bases, pos):
        return f"{bases[:pos]}N{bases[pos + 1 :]}"

    expected = {
        contig[-16:]: (885, "+", 0),
        reverse_complement(contig[100:800]): (101, "-", 0),
    }
    expected |= {mask_base(contig[250:270], pos): (251, "+", 1) for pos in range(20)}
    expected |= {
        mask_base(contig[255 : 255 + size], size - 1): (256, "+", 1)
        for size in (150, 151, 645)
    }
    reads = spark.createDataFrame(
        [*expected, "A" * 20, contig[-20:] + "A"], "string"
    ).toDF("insert_seq")
    hits = align_inserts(reads, index)
    assert {
        insert: tuple(hit)
        for insert, *hit in rows(hits, "insert_seq", "start_pos", "strand", "nm")
    } == expected
    assert index.layers[0].seeds.count() == 4 * (900 - 19) + (900 - 15)


def test_index_build_is_atomic_and_reruns_only_when_sequence_changes(
    spark, tmp_path, monkeypatch
):
    genome = create_genome_chunks(spark, {"c": "ACGT" * 9})
    index_path = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            genome_index, "create_file", crash_after(genome_index.create_file)
        )
        write_genome_index(genome, index_path)
    for invalid_path in (index_path, f"{index_path}/missing"):
        with pytest.raises(FileNotFoundError, match="no finished genome index"):
            open_genome_index(spark, invalid_path)

    original = write_genome_index(genome, index_path)
    files = sorted(tmp_path.rglob("*"))
    assert (
        write_genome_index(
            create_genome_chunks(spark, {"c": "ACGT" * 9}, width=7), index_path
        ).digest
        == original.digest
    )
    assert sorted(tmp_path.rglob("*")) == files
    write_genome_index(create_genome_chunks(spark, {"c": "ACGT" * 8}), index_path)
    assert (
        rows(original.contigs),
        rows(open_genome_index(spark, index_path).contigs),
    ) == ([("c", 36, 0)], [("c", 32, 0)])


def test_rejects_limits_unsupported_by_stored_seeds(spark, index_dir):
    index = open_genome_index(spark, str(index_dir))
    assert index.gaps_for(AlignmentLimits(min_matches=25)) == index.gaps
    with pytest.raises(ValueError, match="would miss hits"):
        index.gaps_for(AlignmentLimits(bases_per_mismatch=18))


# Synthetic contigs. The virus contains two 30-base host segments: one exact and one with a single substitution.
HOST, SPIKE_IN, VIRAL = (
    "".join(random.Random(seed).choices("ACGT", k=400)) for seed in (2, 3, 4)
)
VIRUS = (
    VIRAL + HOST[:30] + HOST[100:115] + reverse_complement(HOST[115]) + HOST[116:130]
)


@pytest.fixture(scope="module")
def layered_dir(spark, tmp_path_factory):
    """Build the host index, then add the virus through the Python API and the spike-in through the CLI."""
    base_dir = tmp_path_factory.mktemp("layered")
    write_genome_index(create_genome_chunks(spark, {"host": HOST}), f"{base_dir}/index")
    add_contigs(create_genome_chunks(spark, {"virus": VIRUS}), f"{base_dir}/index")
    (base_dir / "spike.fa").write_text(f">spike control\n{SPIKE_IN.lower()}\n")
    main(["extend", f"{base_dir}/spike.fa", f"{base_dir}/index"])
    return base_dir / "index"


def test_best_hits_are_selected_across_genome_and_added_contigs(
    spark_at_scale, layered_dir
):
    expected = [
        (HOST[200:222], "host", 201, "+", "22M", 1),
        (HOST[:30], "host", 1, "+", "30M", 2),
        (HOST[:30], "virus", 401, "+", "30M", 2),
        (VIRUS[-30:], "virus", 431, "+", "30M", 1),
        (reverse_complement(SPIKE_IN[50:350]), "spike", 51, "-", "300M", 1),
        (f"{SPIKE_IN[245:257]}NN{SPIKE_IN[257:269]}", "spike", 246, "+", "12M2I12M", 1),
    ]
    reads = spark_at_scale.createDataFrame(
        [insert for insert, *_ in expected], "string"
    ).toDF("insert_seq")
    hits = align_with_gaps(reads, open_genome_index(spark_at_scale, str(layered_dir)))
    assert rows(
        hits, "insert_seq", "seqname", "start_pos", "strand", "cigar", "nh"
    ) == sorted(expected)


def test_layers_are_not_shuffled_and_query_exchange_is_reused(
    spark_at_scale, layered_dir, capsys
):
    queries = spark_at_scale.createDataFrame(
        [(1, b"ACGTACGTAC", 20)], "gap int, seed binary, size int"
    )
    lookup_seed_loci(
        open_genome_index(spark_at_scale, str(layered_dir)), queries, query_bytes=1
    ).explain()
    plan_nodes = " ".join(
        re.findall(
            r"SortMergeJoin|(?<=- )\w*Exchange|Bucketed: \w+", capsys.readouterr().out
        )
    )
    layer_template = (
        "SortMergeJoin Exchange SortMergeJoin Bucketed: true {} Bucketed: true"
    )
    assert plan_nodes == " ".join(
        map(
            layer_template.format,
            ["Exchange Exchange", "ReusedExchange", "ReusedExchange"],
        )
    )


def test_add_contigs_is_atomic_and_idempotent(
    spark, layered_dir, tmp_path, monkeypatch
):
    index_path = str(shutil.copytree(layered_dir, tmp_path / "index"))
    original = open_genome_index(spark, index_path)
    assert (rows(original.contigs), original.n_bases) == (
        [("host", 400, 0), ("spike", 400, 0), ("virus", 460, 0)],
        1260,
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            genome_index, "create_file", crash_after(genome_index.create_file)
        )
        add_contigs(create_genome_chunks(spark, {"plasmid": VIRAL}), index_path)
    with pytest.raises(ValueError, match="already has a contig named 'virus'"):
        add_contigs(
            create_genome_chunks(spark, {"plasmid": VIRAL, "virus": VIRAL}), index_path
        )
    for noop_contigs in ({"virus": VIRUS}, {}):
        assert (
            add_contigs(
                create_genome_chunks(spark, noop_contigs, width=7), index_path
            ).digest
            == original.digest
        )

    rebuilt = write_genome_index(
        create_genome_chunks(spark, {"host": HOST}), index_path
    )
    assert (
        rows(rebuilt.contigs) == [("host", 400, 0)]
        and rebuilt.digest != original.digest
    )
