"""Skew-tolerant joins, for data where one key holds a large share of the rows.

Spark estimates table sizes from the input files, which is unreliable after a join or an explode. These
helpers measure a table before broadcasting it, and fall back to a shuffle join if it is too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cellmill.workspace import checkpoint, is_single_machine

BROADCAST_LIMIT_SETTING = "spark.cellmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
SORTED_BYTES_PER_TASK = 64 * 2**20

_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.01
_NUM_SALT_BUCKETS = 64
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def compute_table_stats(df: DataFrame, **aggregates: Column) -> Row:
    """Compute the estimated in-memory size of ``df`` as ``n_bytes``, plus any ``aggregates``, in a single pass."""
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    aliased_aggregates = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return df.agg(
        F.coalesce(F.sum(row_bytes), F.lit(0)).alias("n_bytes"), *aliased_aggregates
    ).collect()[0]


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Check whether a table of ``n_bytes`` is within the broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit, and a sort-merge join hint otherwise.

    Pass ``n_bytes`` if an upper bound is already known; otherwise ``df`` is scanned to estimate its size.
    """
    size = compute_table_stats(df).n_bytes if n_bytes is None else n_bytes
    return (
        F.broadcast(df) if fits_broadcast(df.sparkSession, size) else df.hint("merge")
    )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a lookup ``table`` with few rows per key."""
    return LookupTable(table, on).join_to(df, how)


class LookupTable:
    """A checkpointed table with size statistics, for joining to skewed DataFrames.

    Any extra ``aggregates`` are computed in the same pass as the size and exposed as ``figures``.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], **aggregates: Column
    ) -> None:
        self.on = list(on)
        self.table = checkpoint(table)
        self.figures = compute_table_stats(
            self.table, n_rows=F.count("*"), **aggregates
        )
        self.n_rows = self.figures.n_rows
        self.is_small = fits_broadcast(table.sparkSession, self.figures.n_bytes)

    def join_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table with an inner, left, semi or anti join.

        A small table is broadcast. Otherwise hot keys are salted to spread their rows across all tasks,
        and only the table rows for those keys are replicated. Detecting hot keys takes an extra pass over
        ``df``, so it should be materialized. Detection uses sampling, which does not affect the result.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        n_salts = self._salts_needed(df)
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self.on, "_salt"], how).drop(
            "_salt"
        )

    def _salts_needed(self, df: DataFrame) -> Column:
        """Return the number of salt buckets for each key.

        The hottest key gets enough to reach every task, other hot keys get proportionally fewer, and the rest get 1.
        """
        key_hash = F.xxhash64(*self.on)
        sampled = df.select(key_hash.alias("key")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        hot_key_counts = dict(
            sampled.groupBy("key")
            .count()
            .filter("count > 1")
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        if not hot_key_counts:
            return F.lit(1)
        salts_per_row = max(
            _NUM_SALT_BUCKETS, get_shuffle_partition_count(df.sparkSession)
        ) / max(hot_key_counts.values())
        map_entries = ", ".join(
            f"{key}L, {math.ceil(count * salts_per_row)}"
            for key, count in hot_key_counts.items()
        )
        return F.when(
            key_hash.isin(*hot_key_counts), F.expr(f"map({map_entries})")[key_hash]
        ).otherwise(1)


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a ``summary`` with one row per large group, such as a sample, back to the groups' rows.

    The summary is cheap to replicate, so every group is salted by ``spread_by`` and nothing has to be
    precomputed. Spark switches to a broadcast join if the shuffle statistics show that the summary is small.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS)))
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def cross_join_options(df: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small table of ``options``, such as the cell types to score each row against."""
    return join_group_summary(df, options, [], spread_by=F.struct(*df.columns))


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that Spark should not coalesce.

    On a single machine, the count is capped at the number of cores.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else configured
    )


def estimate_sort_partition_count(df: DataFrame) -> int:
    """Estimate the partition count needed to sort ``df`` with a bounded amount of data per task.

    This scans ``df``, so it should be materialized.
    """
    return max(
        get_shuffle_partition_count(df.sparkSession),
        math.ceil(compute_table_stats(df).n_bytes / SORTED_BYTES_PER_TASK),
    )


def upsert_rows(df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``df``, replacing any rows with the same ``key``."""
    return df.join(updates, list(key), "left_anti").unionByName(updates)
