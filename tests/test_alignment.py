"""Test the seed joins for alignment and isomiR matching against brute-force search."""

import random
from itertools import islice

import pytest
from pyspark.sql import functions as F

from cellmill.operators import alignment
from cellmill.operators.hits import is_within_limits
from cellmill.operators.isomirs import build_templates, match_variants
from cellmill.protocol import AlignmentLimits
from cellmill.sources.fasta import parse_fasta
from cellmill.sources.tables import SCHEMAS
from cellmill.workspace import checkpoint
from tests.awkward import EdgeCaseDataGenerator, reverse_complement
from tests.compare import rows


@pytest.fixture(scope="module")
def lab():
    lab = EdgeCaseDataGenerator(7)
    lab.rows = lab.tables()
    chr1 = lab.contigs["chr1"]
    long_inserts = [
        chr1[200:350],
        chr1[200:351],
        chr1[200:520],
        reverse_complement(chr1[900:]),
        chr1[900:] + "A",
    ]
    long_inserts += [chr1[200:519] + "N", "N" + chr1[201:519] + "N"]
    lab.inserts = sorted(
        {*(lab.insert() for _ in range(250)), *long_inserts, chr1[-16:]}
    )
    return lab


@pytest.fixture(scope="module")
def genome(spark, lab):
    return checkpoint(
        parse_fasta(
            spark.createDataFrame(lab.rows["genome_fasta"], SCHEMAS["genome_fasta"])
        )
    )


def count_mismatches(read, target):
    """Return the number of mismatches, capped at 2."""
    return len(
        list(
            islice(
                (
                    a
                    for a, b in zip(read, target, strict=True)
                    if a != b or a not in "ACGT"
                ),
                2,
            )
        )
    )


@pytest.fixture(scope="module")
def expected_hits(lab):
    expected = []
    for insert in lab.inserts:
        size = len(insert)
        hits = sorted(
            (nm, name, start + 1, start + size, strand)
            for strand, query in [("+", insert), ("-", reverse_complement(insert))]
            for name, contig in lab.contigs.items()
            for start in range(len(contig) - size + 1)
            if size >= 16
            and (nm := count_mismatches(query, contig[start : start + size]))
            <= (size >= 20)
        )
        best = [hit for hit in hits if hit[0] == hits[0][0]]
        if len(best) <= 50:
            expected += [
                (insert, hi, len(best), *locus, nm, size - 2 * nm)
                for hi, (nm, *locus) in enumerate(best, 1)
            ]
    return expected


@pytest.mark.parametrize(
    ("genome_length", "n_seeds"), [(10**6, 2), (10**7, 3), (10**9, 4), (3 * 10**9, 5)]
)
def test_finds_all_hits_with_seeds_for_each_genome_size(
    spark, lab, genome, expected_hits, monkeypatch, genome_length, n_seeds
):
    gaps = alignment.seed_gaps(genome_length)
    assert len(gaps) == n_seeds
    monkeypatch.setattr(alignment, "seed_gaps", lambda *_: gaps)
    reads = spark.createDataFrame(
        [(insert,) for insert in lab.inserts * 2], ["insert_seq"]
    )
    assert (
        rows(alignment.filter_accepted_hits(alignment.align_inserts(reads, genome)))
        == expected_hits
    )
    assert {1, 2, 50} <= {nh for _, _, nh, *_ in expected_hits}


def test_finds_all_hits_when_inserts_exceed_broadcast_limit(
    spark, lab, genome, expected_hits, monkeypatch
):
    monkeypatch.setattr(alignment, "fits_broadcast", lambda *_: False)
    reads = spark.createDataFrame([(insert,) for insert in lab.inserts], ["insert_seq"])
    assert (
        rows(alignment.filter_accepted_hits(alignment.align_inserts(reads, genome)))
        == expected_hits
    )


@pytest.mark.parametrize(
    ("genome_length", "places_per_seed"), [(10**6, 1), (3 * 10**9, 0)]
)
def test_finds_each_hit_exactly_once_with_high_frequency_seeds(
    spark, lab, genome, expected_hits, monkeypatch, genome_length, places_per_seed
):
    gaps = alignment.seed_gaps(genome_length)
    monkeypatch.setattr(alignment, "seed_gaps", lambda *_: gaps)
    monkeypatch.setattr(alignment, "PLACES_PER_SEED", places_per_seed)
    reads = spark.createDataFrame([(insert,) for insert in lab.inserts], ["insert_seq"])
    assert (
        rows(alignment.filter_accepted_hits(alignment.align_inserts(reads, genome)))
        == expected_hits
    )


def test_pruning_high_copy_repeat_preserves_hits(spark, lab, genome, expected_hits):
    tandem_repeat = spark.range(1).selectExpr(
        "0L", "'tandem'", "1L", "80000L", "repeat('ACGTTGCA', 10000)"
    )
    genome_with_repeat = checkpoint(genome.union(tandem_repeat))

    reads = spark.createDataFrame(
        [(insert,) for insert in [*lab.inserts, "ACGTTGCA" * 3]], ["insert_seq"]
    )
    hits = checkpoint(alignment.align_inserts(reads, genome_with_repeat))
    assert rows(alignment.filter_accepted_hits(hits)) == expected_hits
    assert ("ACGTTGCA" * 3, "too_many_loci") in rows(alignment.unmapped(reads, hits))


def test_candidate_count_does_not_grow_with_interspersed_repeat_copies(spark):
    rng = random.Random(1)

    def random_bases(length):
        return "".join(rng.choices("ACGT", k=length))

    element = random_bases(30)
    long_insert = random_bases(140)
    inserts = {
        element[start : start + length]
        for length in range(16, 27)
        for start in range(31 - length)
    }
    inserts = spark.createDataFrame(
        [(insert,) for insert in [*inserts, long_insert]], ["insert_seq"]
    )

    def count_candidates(n_copies):
        lines = [
            ">chr1",
            long_insert,
            *(element + random_bases(40) for _ in range(n_copies)),
        ]
        genome = checkpoint(
            parse_fasta(
                spark.createDataFrame(list(enumerate(lines)), SCHEMAS["genome_fasta"])
            )
        )
        loci = alignment.find_candidate_loci(
            inserts, genome, alignment.seed_gaps(3 * 10**9), AlignmentLimits()
        )
        return {count for _, count in rows(loci.groupBy("insert_seq").count())}

    assert count_candidates(100) == count_candidates(3000) == {1, 51}


def test_inserts_overlapping_repeat_flanks_match_only_their_source_copy(any_spark):
    rng = random.Random(2)
    element, *flanks = ("".join(rng.choices("ACGT", k=30)) for _ in range(3001))
    copies = [element + flank for flank in flanks]
    lines = any_spark.createDataFrame(
        list(enumerate([">chr1", *copies])), SCHEMAS["genome_fasta"]
    )
    inserts = any_spark.createDataFrame(
        [(copy[:50],) for copy in copies], ["insert_seq"]
    )

    gaps = alignment.seed_gaps(3 * 10**9)
    loci = alignment.find_candidate_loci(
        inserts, checkpoint(parse_fasta(lines)), gaps, AlignmentLimits()
    )
    expected = sorted(
        (copy[:50], 60 * copy_no + 1) for copy_no, copy in enumerate(copies)
    )
    assert (
        rows(loci.filter("strand = '+'").select("insert_seq", "start_pos")) == expected
    )


def test_rejects_mismatch_limit_unsupported_by_seeds(spark, genome):
    with pytest.raises(ValueError, match="one mismatch"):
        alignment.align_inserts(
            spark.createDataFrame([("A",)], ["insert_seq"]),
            genome,
            AlignmentLimits(max_mismatches=2),
        )


def test_short_hits_must_be_exact(spark):
    hits = spark.createDataFrame(
        [(15, 0), (16, 0), (19, 1), (20, 1), (40, 2), (40, None)], "length int, nm int"
    )
    assert rows(hits.filter(is_within_limits(F.col("length"), F.col("nm")))) == [
        (16, 0),
        (20, 1),
    ]


def test_isomirs_match_brute_force_template_search(spark, lab, genome):
    templates = []
    for (
        row_no,
        seqname,
        _,
        feature,
        start,
        end,
        strand,
        *_,
        mirna_id,
        _,
        _,
        _,
    ) in lab.rows["gene_annotation"]:
        for shift5, shift3 in [(s5, s3) for s5 in range(-3, 4) for s3 in range(-3, 4)]:
            low, high = (
                (start + shift5, end + shift3)
                if strand == "+"
                else (start - shift3, end - shift5)
            )
            if (
                feature == "transcript"
                and strand
                and mirna_id
                and 1 <= low <= high <= len(lab.contigs[seqname])
            ):
                sequence = lab.contigs[seqname][low - 1 : high]
                templates.append(
                    (
                        row_no,
                        shift5,
                        shift3,
                        mirna_id,
                        sequence if strand == "+" else reverse_complement(sequence),
                    )
                )

    expected = []
    for insert in lab.inserts:
        candidates = []
        for row_no, shift5, shift3, mirna_id, template in templates:
            body = insert[: len(template)]
            addition = insert[len(template) :]
            if (
                len(body) == len(template)
                and len(addition) <= 3
                and (nm := count_mismatches(body, template)) <= 1
            ):
                cost = (
                    abs(shift5) + abs(shift3) + nm + len(addition),
                    nm + len(addition),
                )
                candidates.append(
                    (cost, (insert, row_no, shift5, shift3, mirna_id, nm, addition))
                )
        best = [match for cost, match in candidates if cost == min(candidates)[0]]
        expected += [(*match, 1 / len(best)) for match in best]

    annotation = spark.createDataFrame(
        lab.rows["gene_annotation"], SCHEMAS["gene_annotation"]
    )
    inserts = spark.createDataFrame(
        [(insert,) for insert in lab.inserts], ["insert_seq"]
    )
    assert len(expected) > 20
    assert rows(match_variants(inserts, build_templates(annotation, genome))) == sorted(
        expected
    )
