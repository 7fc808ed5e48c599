"""Tests for single-gap alignment against a brute-force search over every gap and position."""

import random
from functools import reduce
from operator import or_

import pytest

from cellmill.functions.packed import position_bitmask
from cellmill.operators import gapped, gapped_repeats
from cellmill.operators.alignment import filter_accepted_hits
from cellmill.operators.gapped import (
    align_with_gaps,
    cheapest_seeds,
    find_gapped_candidates,
    build_gapped_seeds,
)
from cellmill.protocol import AlignmentLimits, GapLimits
from cellmill.sources.genome_index import write_genome_index
from tests.awkward import reverse_complement
from tests.compare import rows
from tests.records import create_genome_chunks

COLUMNS = (
    "insert_seq",
    "seqname",
    "start_pos",
    "end_pos",
    "strand",
    "cigar",
    "nm",
    "score",
    "nh",
)


def count_mismatches(read, target):
    return sum(a != b or a not in "ACGT" for a, b in zip(read, target, strict=True))


def reference_alignments(query, contig):
    """Yield the start, end, CIGAR, mismatch count and score of each region with a passing alignment."""
    starts = [
        pos
        for pos in range(len(contig) - 4)
        if count_mismatches(query[:4], contig[pos : pos + 4]) <= 1
    ]
    for start, shift in ((start, shift) for start in starts for shift in range(-3, 4)):
        target, n_aligned = contig[start : start + len(query) + shift], len(
            query
        ) + min(shift, 0)
        if (
            len(target) < len(query) + shift
            or count_mismatches(query[-4:], target[-4:]) > 1
        ):
            continue
        nm, n_left = min(
            (
                count_mismatches(
                    query[:n] + query[n - n_aligned :],
                    target[:n] + target[n - n_aligned :],
                ),
                n,
            )
            for n in range(4, n_aligned - 3)
        )
        if nm <= 1 and 20 * nm <= n_aligned and n_aligned - nm >= 16:
            cigar = (
                f"{n_left}M{abs(shift)}{'ID'[shift > 0]}{n_aligned - n_left}M"
                if shift
                else f"{n_aligned}M"
            )
            yield start + 1, start + len(target), cigar, nm, n_aligned - 2 * nm - (
                2 + 2 * abs(shift)
            ) * (shift != 0)


def reference_hits(read, contigs):
    hits = [
        (read, name, start, end, strand, *rest)
        for strand, query in (("+", read), ("-", reverse_complement(read)))
        for name, contig in contigs.items()
        for start, end, *rest in reference_alignments(query, contig)
    ]
    best_hits = [hit for hit in hits if hit[-1] == max(score for *_, score in hits)]
    return [(*hit, len(best_hits)) for hit in best_hits if len(best_hits) <= 50]


@pytest.fixture(scope="module")
def case():
    """Return contigs, reads with simulated indels and substitutions, and their expected hits."""
    rng = random.Random(4)

    def random_dna(length):
        return "".join(rng.choices("ACGT", k=length))

    repeat_unit = random_dna(22)
    homopolymer_region = f"{random_dna(10)}CAAAAAAC{random_dna(10)}"
    contigs = {
        "one": random_dna(240) + homopolymer_region + "N" + random_dna(200),
        "two": (repeat_unit + "GT") * 3 + reverse_complement(repeat_unit),
    }
    contig = contigs["one"]

    def mutate(bases):
        pos = rng.randint(3, len(bases) - 3)
        length = rng.randint(1, 4)
        bases = rng.choice(
            [
                bases[:pos] + random_dna(length) + bases[pos:],
                bases[:pos] + bases[pos + length :],
            ]
        )
        pos = rng.randrange(len(bases))
        bases = rng.choice(
            [bases, bases[:pos] + rng.choice("ACGTN") + bases[pos + 1 :]]
        )
        return rng.choice([str, reverse_complement])(bases)

    fragments = [
        contig[pos : pos + rng.choice([17, 19, 21, 23, 30])]
        for pos in rng.choices(range(440), k=60)
    ]
    reads = {
        mutate(bases)
        for bases in [*fragments, *[contig[:22], contig[-22:], repeat_unit] * 3]
    }
    reads |= {
        homopolymer_region.replace("AAAAAA", "AAAA"),
        homopolymer_region.replace("AAAAAA", "AAAAAAA"),
        contig[:8] + contig[11:19],
        contig[50:70],
    }
    reads |= {contig[20:190] + contig[192:200]}
    return (
        contigs,
        sorted(reads),
        sorted(hit for read in reads for hit in reference_hits(read, contigs)),
    )


def test_hits_match_brute_force(spark, case):
    contigs, reads, expected = case
    hits = align_with_gaps(
        spark.createDataFrame(reads, "string").toDF("insert_seq"),
        create_genome_chunks(spark, contigs),
    )
    assert rows(filter_accepted_hits(hits), *COLUMNS) == expected
    hit_types = {
        (strand, cigar_op, nm)
        for *_, strand, cigar, nm, _, _ in expected
        for cigar_op in "ID"
        if cigar_op in cigar
    }
    assert len(hit_types) == 8


def test_hits_match_using_index_with_long_seeds_and_no_broadcast(
    spark_at_scale, case, tmp_path, monkeypatch
):
    contigs, reads, expected = case
    monkeypatch.setattr(
        gapped,
        "cheapest_seeds",
        lambda span, nm, gaps, *_: build_gapped_seeds(span, 7, nm, gaps),
    )
    index = write_genome_index(
        create_genome_chunks(spark_at_scale, contigs), str(tmp_path)
    )
    hits = align_with_gaps(
        spark_at_scale.createDataFrame(reads, "string").toDF("insert_seq"), index
    )
    assert rows(filter_accepted_hits(hits), *COLUMNS) == expected


def test_no_hits_are_missed_when_every_seed_is_a_hot_key(spark, case, monkeypatch):
    contigs, reads, expected = case
    monkeypatch.setattr(gapped, "PLACES_PER_SEED", 0)
    monkeypatch.setattr(gapped_repeats, "FEW_ROWS", 0)
    hits = align_with_gaps(
        spark.createDataFrame(reads, "string").toDF("insert_seq"),
        create_genome_chunks(spark, contigs),
    )
    assert rows(filter_accepted_hits(hits), *COLUMNS) == expected


def test_reads_overlapping_repeat_flanks_are_not_joined_to_every_copy(spark):
    rng = random.Random(5)
    repeat_unit, *flanks = ("".join(rng.choices("ACGT", k=30)) for _ in range(601))
    copies = [repeat_unit + flank for flank in flanks]
    reads = spark.createDataFrame(
        [copy[:12] + copy[14:42] for copy in copies], "string"
    ).toDF("insert_seq")

    genome = create_genome_chunks(spark, {"c": "".join(copies)})
    candidates = rows(
        find_gapped_candidates(reads, genome, 10**6, AlignmentLimits(), GapLimits()),
        "insert_seq",
        "start_pos",
    )
    assert {
        (copy[:12] + copy[14:42], 60 * copy_no + 1)
        for copy_no, copy in enumerate(copies)
    } <= set(candidates)
    assert len(candidates) < 10 * len(copies)


@pytest.mark.parametrize("n_blocks", [3, 4, 7, 20])
def test_seeds_tolerate_every_gap_and_mismatch_position(n_blocks):
    def to_bitmask(positions):
        return reduce(
            or_,
            (
                position_bitmask(range(pos, pos + 1), gapped._WINDOW_WIDTH)
                for pos in positions
            ),
            0,
        )

    seeds = build_gapped_seeds(20, n_blocks, 1, GapLimits())
    for shift in GapLimits().shifts:
        for n_left, mismatch_pos in (
            (n_left, mismatch_pos)
            for n_left in range(4, 21)
            for mismatch_pos in range(20)
        ):
            left_mask = to_bitmask(pos for pos in range(n_left) if pos != mismatch_pos)
            right_mask = to_bitmask(
                pos + max(shift, 0) for pos in range(n_left, 20) if pos != mismatch_pos
            )
            assert any(
                seed.shift == shift
                and not (seed.before & ~left_mask or seed.after & ~right_mask)
                for seed in seeds
            )


def test_seed_length_grows_with_genome_size_and_read_count():
    def min_seed_length(*sizes):
        return (
            min(
                seed.mask.bit_count()
                for seed in cheapest_seeds(20, 1, GapLimits(), *sizes)
            )
            // 2
        )

    assert (
        min_seed_length(10**5, 10**3)
        < min_seed_length(10**7, 10**6)
        < min_seed_length(3 * 10**9, 10**9)
    )


def test_rejects_gap_penalty_not_above_mismatch_penalty(spark):
    with pytest.raises(ValueError, match="must cost more"):
        align_with_gaps(
            spark.range(0), spark.range(0), gaps=GapLimits(opening_penalty=0)
        )
