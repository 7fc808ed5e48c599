"""Make duplicate names unique by adding numeric suffixes in file order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.text import matches
from cellmill.operators.ordering import with_running_aggregates
from cellmill.workspace import checkpoint


def make_unique(
    df: DataFrame,
    separators: Mapping[str, str],
    within: Sequence[str],
    order: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Append the suffixes 1, 2, ... to duplicate names, skipping any that would collide with an existing name.

    For example, ``a, a, a_1, a`` becomes ``a, a_2, a_1, a_3``; nulls stay null. ``separators`` maps each
    column to its separator, ``within`` and ``order`` together identify a row, and ``among`` filters the
    rows to consider. ``df`` is read several times, so it should be materialized.

    The k-th duplicate gets the k-th unused suffix. The j-th reserved suffix t has ``t - j`` unused suffixes
    below it, so it shifts every duplicate after those up by one. Both counts are running sums, so the
    computation tolerates any amount of skew towards a single name.
    """
    row_key = [*within, *order]
    name_key = [*within, "_column", "_name"]
    parsed_names = F.array(
        *(_describe(column, separator) for column, separator in separators.items())
    )
    names = (df if among is None else df.filter(among)).select(
        *row_key, F.inline(parsed_names)
    )

    occurrences = names.filter(F.col("_name").isNotNull()).select(
        *name_key, *order, F.col(order[0]).alias("_place"), F.lit(True).alias("_is_use")
    )
    reserved_suffixes = (
        names.filter(F.col("_number").isNotNull())
        .select(
            *within,
            "_column",
            F.col("_stem").alias("_name"),
            F.col("_number").alias("_place"),
        )
        .distinct()
        .withColumn("_is_use", F.lit(False))
    )
    combined = occurrences.unionByName(reserved_suffixes, allowMissingColumns=True)
    ranked = with_running_aggregates(
        combined, [*name_key, "_is_use"], ["_place", *order], sums={"_rank": F.lit(1)}
    )

    is_occurrence = F.col("_is_use")
    rank = F.col("_rank")
    duplicate_no = F.when(is_occurrence, rank - 1).otherwise(F.col("_place") - rank + 1)
    duplicates_and_skips = checkpoint(
        ranked.filter(~is_occurrence | (rank > 1))
        .groupBy(*name_key, duplicate_no.alias("_repeat"), "_is_use", *order)
        .agg(F.count_if(~is_occurrence).alias("_skips"))
    )
    suffix = F.col("_repeat") + F.col("_skipped")
    suffixes = (
        with_running_aggregates(
            duplicates_and_skips,
            name_key,
            ["_repeat", "_is_use"],
            sums={"_skipped": F.col("_skips")},
        )
        .filter(is_occurrence)
        .groupBy(*row_key)
        .agg(
            *(
                F.max(F.when(F.col("_column") == column, suffix)).alias(
                    f"_{column}_suffix"
                )
                for column in separators
            )
        )
    )
    unique_names = {
        column: F.coalesce(
            F.concat(
                column, F.lit(separator), F.col(f"_{column}_suffix").cast("string")
            ),
            column,
        )
        for column, separator in separators.items()
    }
    return (
        df.join(suffixes, row_key, "left").withColumns(unique_names).select(*df.columns)
    )


def _describe(column: str, separator: str) -> Column:
    """Return a struct with the name and, if it already has a numeric suffix, the stem and number it reserves."""
    name = F.col(column)
    suffix = F.substring_index(name, separator, -1)
    is_suffixed = name.contains(separator) & matches(suffix, "[1-9][0-9]{0,17}")
    return F.struct(
        F.lit(column).alias("_column"),
        name.alias("_name"),
        F.left(name, F.length(name) - F.length(suffix) - len(separator)).alias("_stem"),
        F.when(is_suffixed, suffix.try_cast("long")).alias("_number"),
    )
