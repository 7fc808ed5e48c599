"""Ungapped end-to-end alignment with at most one mismatch, implemented as an equi-join on spaced seeds.

The seed span (20 bases) is the length of the shortest insert allowed a mismatch. The span is split into
blocks, and each seed omits one block. A hit's mismatch falls in at most one block, so at least one
seed matches exactly and no hit is missed. Shorter inserts must match exactly and need only the
seed that omits the last block. Every candidate is then verified over the insert's full length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.dna import mismatches_up_to_one, reverse_complement
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.genome import (
    MAX_WINDOW,
    TILE_LENGTH,
    Genome,
    GenomeIndex,
    describe_contigs,
    fetch_bases,
    genome_length,
    build_genome_tiles,
)
from cellmill.operators.hits import rank_hits, ungapped_score, is_within_limits
from cellmill.operators.joins import (
    LookupTable,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    compute_table_stats,
)
from cellmill.operators.seeds import lookup_seed_loci
from cellmill.operators.trimming import is_long_enough
from cellmill.protocol import AlignmentLimits, Protocol
from cellmill.workspace import checkpoint, run_concurrently

HIT_COLUMNS = ("hi", "nh", "seqname", "start_pos", "end_pos", "strand", "nm", "score")

# Maximum number of rows in the Bloom filter of query seeds, regardless of the number of inserts.
_BLOOM_FILTER_WORDS = 2**21
# Seeds with more loci than this are treated as skewed and joined on finer-grained keys. This does not affect the hits.
PLACES_PER_SEED = 256

_SEED_KEY = ["gap", "seed", "size"]


def align_inserts(
    reads: DataFrame, genome: Genome, limits: AlignmentLimits = AlignmentLimits()
) -> DataFrame:
    """Return the best hits of each distinct ``insert_seq`` on either strand of the genome.

    ``genome`` is a materialized ``parse_fasta`` result or its index. Hits are numbered by contig, position and
    strand. Inserts with too many hits have ``nh`` above ``max_loci``, and those without a passing hit have no rows.
    Sequences are deduplicated before alignment, so a miRNA that makes up a third of the reads is aligned only once.
    """
    if limits.max_mismatches > 1:
        raise ValueError("The seeds find hits with at most one mismatch.")
    length = F.length("insert_seq")
    inserts, n_bases = run_concurrently(
        reads.sparkSession,
        lambda: checkpoint(
            reads.select("insert_seq").filter(length >= limits.min_matches).distinct()
        ),
        lambda: genome_length(genome),
    )
    gaps = (
        genome.gaps_for(limits)
        if isinstance(genome, GenomeIndex)
        else seed_gaps(n_bases, limits)
    )
    candidates = find_candidate_loci(inserts, genome, gaps, limits)
    nm = mismatches_up_to_one(F.col("query"), F.left(F.col("window"), length))
    with_mismatches = with_columns_evaluated_once(
        candidates.filter(F.length("window") >= length), nm=nm
    )
    passing = with_mismatches.filter(
        (F.col("nm") >= 0) & is_within_limits(length, F.col("nm"), limits)
    )
    hits = passing.withColumn("score", ungapped_score(length, F.col("nm")))
    return rank_hits(
        hits, "insert_seq", ["seqname", "start_pos", "strand"], limits
    ).select("insert_seq", *HIT_COLUMNS)


def find_candidate_loci(
    inserts: DataFrame, genome: Genome, gaps: list[range], limits: AlignmentLimits
) -> DataFrame:
    """Join materialized inserts to the loci that share a seed, with their bases as ``query`` and ``window``.

    Each locus is first joined only to the distinct lengths of the inserts with its seed. Identical windows of an
    insert's length all align equally well, and ``max_loci + 1`` of them are enough to reject it. Further copies are
    dropped, which avoids joining every insert to every copy of a repeat. Where the copies differ, as they do for
    inserts that extend into a repeat's flanks, an insert is joined only to windows within one mismatch of it.
    """
    length = F.length("insert_seq")
    insert_stats = compute_table_stats(
        inserts, longest=F.coalesce(F.max(length), F.lit(1))
    )
    # Each insert produces one seed row per strand and gap, about three times as wide as the input row.
    query_bytes = 2 * len(gaps) * 3 * insert_stats.n_bytes
    queries = _with_seeds(expand_strands(inserts), "query", gaps).withColumn(
        "size", length
    )
    if isinstance(genome, GenomeIndex):
        loci = lookup_seed_loci(genome, queries, query_bytes)
    else:
        loci = _scan_seed_loci(
            _build_genome_windows(genome, min(insert_stats.longest, MAX_WINDOW)),
            queries,
            gaps,
            query_bytes,
        )

    loci = loci.withColumn("window", F.substring("window", 1, F.col("size")))
    # For inserts longer than MAX_WINDOW the window is only a prefix, so their loci must not be treated as duplicates.
    long_insert_key = F.when(
        F.col("size") > MAX_WINDOW, F.struct("seqname", "start_pos")
    )
    capped_loci = checkpoint(
        limit_repeat_copies(loci, ["gap", "size", "window", long_insert_key], limits)
    )

    candidates = _join_on_seeds(capped_loci, queries, gaps, query_bytes).filter(
        _is_canonical_seed(gaps)
    )
    string_casts = {
        column: F.col(column).cast("string") for column in ("query", "window")
    }
    candidates = candidates.withColumns(
        {**string_casts, "end_pos": F.col("start_pos") + length - 1}
    )
    if insert_stats.longest <= MAX_WINDOW:
        return candidates
    return candidates.filter(length <= MAX_WINDOW).unionByName(
        _extend_windows(candidates.filter(length > MAX_WINDOW), genome)
    )


def limit_repeat_copies(
    loci: DataFrame, partition_by: Sequence[Column | str], limits: AlignmentLimits
) -> DataFrame:
    """Keep at most ``max_loci + 1`` loci per group, enough to detect that a read exceeds the limit.

    Each task drops the excess rows before the shuffle.
    """
    window_spec = Window.partitionBy(*partition_by).orderBy("seqname", "start_pos")
    numbered = loci.withColumn("copy_no", F.row_number().over(window_spec))
    return numbered.filter(F.col("copy_no") <= limits.max_loci + 1).drop("copy_no")


def expand_strands(inserts: DataFrame) -> DataFrame:
    """Return one row per insert and ``strand``, with the plus-strand sequence as the binary column ``query``."""
    normalized = F.regexp_replace("insert_seq", "[^ACGT]", "N")
    both_strands = F.create_map(
        F.lit("+"), normalized, F.lit("-"), reverse_complement(normalized)
    )
    return inserts.select(
        "*",
        F.explode(both_strands.cast("map<string, binary>")).alias("strand", "query"),
    )


def bloom_filter_seeds(
    genome_seeds: DataFrame, queries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most genome seeds that match no query before the shuffle, using a blocked Bloom filter (three bits per key)."""
    word_no = F.pmod(F.hash(*key), F.lit(_BLOOM_FILTER_WORDS))
    bits = F.expr(
        " | ".join(f"shiftleft(1L, hash({salt}, seed))" for salt in (-1, -2, -3))
    )
    words = queries.groupBy(word_no.alias("word_no")).agg(F.bit_or(bits).alias("word"))
    return genome_seeds.join(
        F.broadcast(words),
        (word_no == words.word_no) & (words.word.bitwiseAND(bits) == bits),
        "semi",
    )


def filter_accepted_hits(
    hits: DataFrame, limits: AlignmentLimits = AlignmentLimits()
) -> DataFrame:
    """Filter the output of ``align_inserts`` to inserts that map to at most ``max_loci`` loci."""
    return hits.filter(F.col("nh") <= limits.max_loci)


def with_locus_counts(reads: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``nh`` from ``align_inserts`` to the reads; it is null for reads without a hit."""
    return lookup_join(
        reads, hits.filter(F.col("hi") == 1).select("insert_seq", "nh"), ["insert_seq"]
    )


def unmapped(
    reads: DataFrame, hits: DataFrame, limits: AlignmentLimits = AlignmentLimits()
) -> DataFrame:
    """Return the reads without an accepted alignment, each with its ``reason``."""
    reason = (
        F.when(F.length("insert_seq") < limits.min_matches, "too_short")
        .when(F.col("nh").isNull(), "no_match")
        .when(F.col("nh") > limits.max_loci, "too_many_loci")
    )
    with_reason = with_locus_counts(reads, hits).select(
        *reads.columns, reason.alias("reason")
    )
    return with_reason.filter(F.col("reason").isNotNull())


def compute_mapping_statistics(
    inserts: DataFrame,
    hits: DataFrame,
    library_key: Sequence[str],
    protocol: Protocol = Protocol(),
) -> DataFrame:
    """Compute trimming and alignment statistics per library. ``inserts`` must have ``n_reads`` per insert."""
    is_input = is_long_enough(F.col("insert_seq"), protocol.trimming)
    nh = F.col("nh")
    max_loci = protocol.alignment.max_loci

    def count_reads_where(condition: Column) -> Column:
        return F.sum(F.when(is_input & condition, F.col("n_reads")).otherwise(0))

    n_input = count_reads_where(F.lit(True))
    n_unique = count_reads_where(nh == 1)
    input_bases = F.sum(F.when(is_input, F.length("insert_seq") * F.col("n_reads")))
    return (
        with_locus_counts(inserts, hits)
        .groupBy(*library_key)
        .agg(
            F.sum("n_reads").alias("n_raw"),
            n_input.alias("n_input"),
            n_unique.alias("n_unique"),
            count_reads_where(nh.between(2, max_loci)).alias("n_multi"),
            count_reads_where(nh > max_loci).alias("n_too_many"),
            count_reads_where(nh.isNull()).alias("n_unmapped"),
            F.try_divide(input_bases, n_input).alias("mean_input_length"),
            F.try_divide(n_unique, n_input).alias("unique_share"),
        )
    )


def count_hits_per_contig(hits: DataFrame, genome: Genome) -> DataFrame:
    """Return every contig with its size, hit counts by category and number of distinct hit loci."""
    conditions = {
        "n_hits": "true",
        "n_minus_hits": "strand = '-'",
        "n_unique_hits": "nh = 1",
        "n_exact_hits": "nm = 0",
    }
    hit_counts = hits.groupBy("seqname").agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count_distinct("start_pos", "end_pos", "strand").alias("n_places"),
    )
    return describe_contigs(genome).join(hit_counts, "seqname", "left").fillna(0)


def seed_gaps(n_bases: int, limits: AlignmentLimits = AlignmentLimits()) -> list[range]:
    """Split the seed span into blocks, as 0-based ranges, for a genome of ``n_bases``.

    More blocks give more, but longer, seeds. This uses the fewest blocks for which at most one random match
    per seed is expected: two for a megabase of targets, five for a mammalian genome.
    """
    span = limits.min_length_with_mismatch
    gaps = [range(limits.min_matches), range(limits.min_matches, span)]
    for n_blocks in range(2, span + 1):
        bounds = [block * span // n_blocks for block in range(n_blocks + 1)]
        if bounds[-2] > limits.min_matches:
            break
        gaps = [range(start, stop) for start, stop in zip(bounds, bounds[1:])]
        if 4 ** (span - max(map(len, gaps))) >= n_bases:
            break
    return gaps


def _with_seeds(df: DataFrame, bases: str, gaps: list[range]) -> DataFrame:
    """Explode to one row per seed, with its ``gap`` index. ``bases`` is binary, which is cheaper to slice than a string."""
    span = gaps[-1].stop
    covers_span = F.length(bases) >= span
    prefix = F.substring(bases, 1, span)
    seeds = [
        F.when(covers_span, F.overlay(prefix, F.lit(b""), gap.start + 1, len(gap)))
        for gap in gaps[:-1]
    ]
    return df.select(
        "*",
        F.posexplode(F.array(*seeds, F.substring(bases, 1, gaps[-1].start))).alias(
            "gap", "seed"
        ),
    )


def _build_genome_windows(genome: Genome, window_length: int) -> DataFrame:
    """Return every position outside long assembly gaps, with the ``window`` of bases that starts there."""
    tiles = build_genome_tiles(genome, window_length - 1).filter(
        F.col("bases").rlike("[ACGT]")
    )
    return (
        tiles.withColumn("bases", F.col("bases").cast("binary"))
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(1), F.least(F.length("bases"), F.lit(TILE_LENGTH)))
            ),
        )
        .select(
            "seqname",
            (F.col("tile_no") * TILE_LENGTH + F.col("offset")).alias("start_pos"),
            F.substring("bases", F.col("offset"), window_length).alias("window"),
        )
    )


def _scan_seed_loci(
    windows: DataFrame, queries: DataFrame, gaps: list[range], query_bytes: int
) -> DataFrame:
    """Find the same loci as ``lookup_seed_loci`` without an index, by generating seeds at every position."""
    genome_seeds = _with_seeds(windows, "window", gaps)
    if not fits_broadcast(queries.sparkSession, query_bytes):
        genome_seeds = bloom_filter_seeds(genome_seeds, queries, ["gap", "seed"])
    return genome_seeds.join(
        broadcast_if_small(queries.select(*_SEED_KEY).distinct(), query_bytes),
        ["gap", "seed"],
    )


def _join_on_seeds(
    loci: DataFrame, queries: DataFrame, gaps: list[range], query_bytes: int
) -> DataFrame:
    """Join materialized loci to queries on their seeds, adding leave-one-out join keys for skewed seeds."""
    skewed_counts = (
        loci.groupBy(*_SEED_KEY).count().filter(F.col("count") > PLACES_PER_SEED)
    )
    if skewed_counts.isEmpty():
        return loci.join(broadcast_if_small(queries, query_bytes), _SEED_KEY)

    skewed_seeds = LookupTable(skewed_counts.drop("count"), _SEED_KEY)
    regular_matches = skewed_seeds.join_to(loci, "left_anti").join(
        broadcast_if_small(queries, query_bytes), _SEED_KEY
    )
    skewed_loci = _with_leave_one_out_keys(
        skewed_seeds.join_to(loci, "left_semi"), "window", gaps
    )
    skewed_queries = _with_leave_one_out_keys(
        skewed_seeds.join_to(queries, "left_semi"), "query", gaps
    )
    # Identical sequences match on every leave-one-out key, so deduplicate by keeping only the first.
    is_mismatch = F.substring("query", F.col("left_out"), 1) != F.substring(
        "window", F.col("left_out"), 1
    )
    skewed_matches = skewed_loci.join(
        skewed_queries.hint("merge"), [*_SEED_KEY, "choice_no", "left_out", "rest"]
    )
    return regular_matches.unionByName(
        skewed_matches.filter((F.col("choice_no") == 0) | is_mismatch).select(
            *regular_matches.columns
        )
    )


def _with_leave_one_out_keys(df: DataFrame, bases: str, gaps: list[range]) -> DataFrame:
    """Explode to one row per possible mismatch position, with the window minus that base as ``rest``.

    A mismatch can fall within the seed's gap or, for the last seed, anywhere after the seed.
    """
    first = F.lit([gap.start + 1 for gap in gaps])[F.col("gap")]
    last = F.least(
        F.lit([*(gap.stop for gap in gaps[:-1]), MAX_WINDOW])[F.col("gap")], "size"
    )
    positions = F.sequence(first, F.greatest(first, last))
    exploded = df.select("*", F.posexplode(positions).alias("choice_no", "left_out"))
    return exploded.withColumn(
        "rest",
        F.overlay(F.substring(bases, 1, MAX_WINDOW), F.lit(b""), F.col("left_out"), 1),
    )


def _extend_windows(candidates: DataFrame, genome: Genome) -> DataFrame:
    """Extend ``window`` to a long insert's full length, dropping candidates whose prefix has more than one mismatch."""
    window = F.col("window")
    prefix_matches = candidates.filter(
        mismatches_up_to_one(F.left(F.col("query"), F.length(window)), window) >= 0
    )
    return fetch_bases(prefix_matches.drop("window"), genome).withColumnRenamed(
        "bases", "window"
    )


def _is_canonical_seed(gaps: list[range]) -> Column:
    """Return a predicate that keeps one seed per hit: the one whose gap covers the mismatch, or else the last."""
    span = gaps[-1].stop
    return (F.col("gap") == len(gaps) - 1) | (
        F.substring("query", 1, span) != F.substring("window", 1, span)
    )
