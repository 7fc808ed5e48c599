"""Build the seed table of a persisted genome index and look up query seeds in it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.packed import (
    MAX_PACKED_BASES,
    encode_bases,
    position_bitmask,
    pack_digits,
    encode_unknown_mask,
)
from cellmill.functions.text import matches
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.genome import (
    MAX_WINDOW,
    TILE_LENGTH,
    UNKNOWN_BASE,
    GenomeIndex,
    IndexLayer,
)
from cellmill.operators.joins import broadcast_if_small

# A packed seed reserves its low bits for this many bases and stores the gap number in the bits above them.
MAX_SEED_SPAN = 28


def build_packed_windows(tiles: DataFrame, width: int) -> DataFrame:
    """Return a ``packed`` window of ``width`` bases for every ``start_pos`` outside long assembly gaps.

    ``unknown`` is a bitmask of the bases that are not A, C, G or T or lie past the end of the contig. Tiles must
    overlap enough to hold a full window. Bases are packed into 31-base words, so extracting each window from a
    word costs only a bit shift.
    """
    stride = MAX_PACKED_BASES - width + 1
    n_positions = F.least(F.length("bases"), F.lit(TILE_LENGTH))
    padded = F.rpad("bases", TILE_LENGTH + MAX_PACKED_BASES, UNKNOWN_BASE)
    digits = {
        "packed": encode_bases(padded).cast("binary"),
        "unknown": encode_unknown_mask(padded).cast("binary"),
    }
    word_start = F.col("first")
    window_offset = F.col("step")
    words = {
        name: pack_digits(
            F.substring(name, word_start + 1, MAX_PACKED_BASES).cast("string")
        )
        for name in digits
    }
    windows = (
        F.expr(
            f"shiftright({name}, 2 * ({stride - 1} - step)) & {4**width - 1} as {name}"
        )
        for name in digits
    )
    return (
        tiles.filter(F.col("bases").rlike("[ACGT]"))
        .withColumns(digits | {"last": n_positions - 1})
        .withColumn("first", F.explode(F.sequence(F.lit(0), "last", F.lit(stride))))
        .withColumns(words)
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.lit(stride - 1), F.col("last") - word_start)
                )
            ),
        )
        .select(
            "seqname",
            (F.col("tile_no") * TILE_LENGTH + word_start + window_offset + 1).alias(
                "start_pos"
            ),
            *windows,
        )
    )


def build_genome_seeds(tiles: DataFrame, gaps: list[range]) -> DataFrame:
    """Return ``packed_seed``, ``seqname`` and ``start_pos`` per position and gap, excluding seeds with unknown bases."""
    span = gaps[-1].stop
    if span > MAX_SEED_SPAN:
        raise ValueError(
            f"A stored seed spans at most {MAX_SEED_SPAN} bases, and these limits ask for {span}."
        )

    def build_seed(gap_no: int, gap: range) -> Column:
        prefix_mask = position_bitmask(range(gap.start), span)
        suffix_mask = position_bitmask(range(gap.stop, span), span)
        window = F.col("packed")
        seed_bits = F.shiftright(
            window.bitwiseAND(prefix_mask), 2 * len(gap)
        ) + window.bitwiseAND(suffix_mask)
        return F.when(
            F.col("unknown").bitwiseAND(prefix_mask | suffix_mask) == 0,
            _pack_seed_key(F.lit(gap_no), seed_bits),
        )

    seeds = F.explode(
        F.array(*(build_seed(gap_no, gap) for gap_no, gap in enumerate(gaps)))
    ).alias("packed_seed")
    return (
        build_packed_windows(tiles, span)
        .select(seeds, "seqname", "start_pos")
        .filter("packed_seed is not null")
    )


def lookup_seed_loci(
    index: GenomeIndex, queries: DataFrame, query_bytes: int
) -> DataFrame:
    """Return the loci of each queried ``gap``, ``seed`` and ``size``, with the ``window`` starting at each locus.

    Query seeds are broadcast or shuffled to match the seed table's bucketing, and the matched loci follow the tile
    table's bucketing, so neither index table is ever shuffled. Each layer is joined separately because a union of
    the layers would lose the bucketing.
    """
    seed_string = F.col("seed").cast("string")
    query_seeds = with_columns_evaluated_once(
        queries.groupBy("gap", "seed").agg(F.collect_set("size").alias("sizes")),
        packed_seed=F.when(
            matches(seed_string, "[ACGT]*"),
            _pack_seed_key(
                F.col("gap"), F.zeroifnull(pack_digits(encode_bases(seed_string)))
            ),
        ),
    )
    offset = ((F.col("start_pos") - 1) % TILE_LENGTH).cast("int")
    window = F.substring(F.col("bases").cast("binary"), offset + 1, MAX_WINDOW)

    def lookup_in_layer(layer: IndexLayer) -> DataFrame:
        return (
            layer.seeds.join(
                broadcast_if_small(query_seeds, query_bytes), "packed_seed"
            )
            .withColumn("tile_no", F.expr(f"(start_pos - 1) div {TILE_LENGTH}"))
            .join(
                broadcast_if_small(layer.tiles, layer.tile_bytes),
                ["seqname", "tile_no"],
            )
            .select(
                "gap",
                "seed",
                "seqname",
                "start_pos",
                window.alias("window"),
                F.explode("sizes").alias("size"),
            )
        )

    return reduce(DataFrame.union, map(lookup_in_layer, index.layers))


def _pack_seed_key(gap_no: Column, seed_bits: Column) -> Column:
    return F.shiftleft(gap_no.cast("long"), 2 * MAX_SEED_SPAN) + seed_bits
