"""Join gapped reads to the many near-identical copies of a repeat without a cross join.

For each shift, the paired bases of a read or window are split into blocks. The join key is a hash of those bases with
the gap block and the mismatch block masked out. While a key is still skewed on both sides, those two blocks are split
again, down to single bases if necessary. Rows whose key has no match on the other side are dropped immediately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import LookupTable
from cellmill.protocol import GapLimits
from cellmill.workspace import store

QUERY_COLUMNS = ("insert_seq", "strand", "query")
LOCUS_COLUMNS = ("seqname", "start_pos", "window")

# Stop splitting a key once either side has at most this many rows. The value does not affect the hits.
FEW_ROWS = 8

_BLOCKS_PER_SPLIT = 4


def join_on_blocks(loci: DataFrame, queries: DataFrame, gaps: GapLimits) -> DataFrame:
    """Return candidate pairs of a query (``QUERY_COLUMNS``) and a locus (``LOCUS_COLUMNS``) with the same ``size``.

    The result is a superset of the pairs that align with one gap and one mismatch.
    """
    combined = queries.select("size", *QUERY_COLUMNS).unionByName(
        loci.select("size", *LOCUS_COLUMNS), allowMissingColumns=True
    )
    pending = (
        combined.distinct()
        .withColumn("shift", F.explode(F.lit(gaps.shifts)))
        .withColumn(
            "stretch", F.expr("coalesce(string(query), left(window, size + shift))")
        )
        .withColumns(
            {
                "n_paired": F.expr("size + least(shift, 0)"),
                "gap_block": F.lit(0),
                "mismatch_block": F.lit(0),
            }
        )
    )
    pairs, n_blocks, n_skewed = [], 1, 1
    while n_skewed:
        n_blocks *= _BLOCKS_PER_SPLIT
        keyed = store(_with_block_keys(pending, n_blocks))
        key_stats = keyed.groupBy("key").agg(
            F.least(F.count("query"), F.count("window")).alias("n_fewer"),
            F.max("n_paired").alias("n_bases"),
        )
        is_skewed = (F.col("n_fewer") > FEW_ROWS) & (F.col("n_bases") > n_blocks)
        matched_keys = key_stats.filter("n_fewer > 0").select(
            "key", is_skewed.alias("is_crowded")
        )
        key_lookup = LookupTable(
            matched_keys, ["key"], n_crowded=F.count_if("is_crowded")
        )

        flagged = key_lookup.join_to(keyed, "inner")
        reads, windows = (
            flagged.filter("not is_crowded").select("key", *columns).dropna()
            for columns in (QUERY_COLUMNS, LOCUS_COLUMNS)
        )
        pairs.append(reads.join(windows.hint("merge"), "key").drop("key"))
        pending = flagged.filter("is_crowded").drop("is_crowded")
        n_skewed = key_lookup.figures.n_crowded
    return reduce(DataFrame.union, pairs)


def _with_block_keys(df: DataFrame, n_blocks: int) -> DataFrame:
    """Split the gap and mismatch blocks and add a join ``key`` for each combination.

    Bases before the gap block are aligned from the left end of ``stretch``, and those after it from the right end.
    """
    for block_col in ("gap_block", "mismatch_block"):
        first_subblock = F.col(block_col) * _BLOCKS_PER_SPLIT
        df = df.withColumn(
            block_col,
            F.explode(
                F.sequence(first_subblock, first_subblock + (_BLOCKS_PER_SPLIT - 1))
            ),
        )
    gap_start, gap_stop, mismatch_start, mismatch_stop = (
        F.expr(f"int(bigint({block_col} + {offset}) * n_paired div {n_blocks})")
        for block_col in ("gap_block", "mismatch_block")
        for offset in (0, 1)
    )
    prefix = F.left("stretch", gap_start)
    suffix = F.right("stretch", F.col("n_paired") - gap_stop)
    paired = F.concat(F.rpad(prefix, gap_stop, "?"), suffix)
    masked = F.overlay(
        paired, F.repeat(F.lit("?"), mismatch_stop - mismatch_start), mismatch_start + 1
    )
    return df.withColumn(
        "key", F.xxhash64("shift", "gap_block", "mismatch_block", masked)
    )
