"""Order-dependent operations that avoid shuffling a whole group into one partition.

A plain window partitioned by file, contig or sample runs each group in a single task. These operators split
each group into blocks, process the blocks in parallel and propagate only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.operators.joins import lookup_join
from cellmill.workspace import checkpoint

# A block holds 2^14 consecutive values of the leading order column.
BLOCK_BITS = 14


def with_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
    block_of: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group; they are null until the first non-null value.

    The first ``order`` column must not be null. It must also be an integer with few rows per value, such as
    a line number or position, unless ``block_of`` provides a block key that is monotonic in the sort order.
    Each block is prefixed with a carry-in row holding the aggregate of all preceding blocks. ``df`` is read
    twice, so it should be materialized or cheap to recompute.
    """
    values = {**(sums or {}), **(maxima or {})}
    agg_functions = {name: F.sum if name in (sums or {}) else F.max for name in values}
    block_key = [*within, "_block"]
    rows = df.withColumns(
        {
            "_block": (
                F.shiftright(order[0], BLOCK_BITS) if block_of is None else block_of
            ),
            **values,
        }
    )

    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        rows.groupBy(*block_key)
        .agg(*(agg_functions[name](name).alias(name) for name in values))
        .withColumns(
            {name: agg_functions[name](name).over(preceding_blocks) for name in values}
        )
        .dropna(how="all", subset=list(values))
    )

    frame_end = Window.currentRow if include_current else -1
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_functions[name](name).over(running_window) for name in values}
        )
        .filter(F.col(order[0]).isNotNull())
        .drop("_block")
    )


def forward_fill(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values``, holding the last non-null value at or before each row."""
    keyed_values = {
        name: F.when(value.isNotNull(), F.struct(*order, value.alias("value")))
        for name, value in values.items()
    }
    return with_running_aggregates(df, within, order, maxima=keyed_values).withColumns(
        {name: F.col(name)["value"] for name in values}
    )


def with_row_numbers(
    df: DataFrame,
    column: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers within each group for any total order, using a range-partitioned sort.

    Sampling the range boundaries takes an extra pass over ``df``, so it should be materialized or end in a shuffle.
    """
    keys = [*within, *order]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), column: F.monotonically_increasing_id()}
        )
    )
    numbered = (
        renumber_across_chunks(indexed, column, within, ["_range"])
        if within
        else _renumber_across_partitions(indexed, column)
    )
    return numbered.drop("_range")


def renumber_across_chunks(
    df: DataFrame, column: str, within: Sequence[str], chunk_key: Sequence[str]
) -> DataFrame:
    """Renumber ``column``, which is consecutive within each chunk, as 1, 2, 3, ... across each group's chunks."""
    keys = [*within, *chunk_key]
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(*chunk_key)
    )
    offsets = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.max(column).alias("_last"))
        .select(*keys, (cumulative_rows - F.col("_last")).alias("_shift"))
    )
    return (
        lookup_join(df, offsets, keys, "inner")
        .withColumn(column, F.col(column) + F.col("_shift"))
        .select(*df.columns)
    )


def _renumber_across_partitions(df: DataFrame, column: str) -> DataFrame:
    """Apply the ``renumber_across_chunks`` logic to a single group, which needs only one offset per partition."""
    partition_stats = sorted(
        df.groupBy("_range").agg(F.count("*"), F.max(column)).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, max_id), cumulative_rows in zip(
        partition_stats, accumulate(n_rows for _, n_rows, _ in partition_stats)
    ):
        offsets[partition_id] = cumulative_rows - max_id
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return df.withColumn(column, F.col(column) + offset)
