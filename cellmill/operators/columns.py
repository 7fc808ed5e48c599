"""Helpers for adding derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced downstream.

    Spark inlines an expression into every filter that references its column, but not across a generator.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def fraction_of_group_total(value_col: str, group_cols: Sequence[str]) -> Column:
    """Divide ``value_col`` by its group's total. Intended for aggregated tables with few rows per group."""
    return F.try_divide(
        F.col(value_col), F.sum(value_col).over(Window.partitionBy(*group_cols))
    )
