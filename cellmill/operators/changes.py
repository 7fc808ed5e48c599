"""Detect changed sequencing runs by comparing content digests.

Digests are independent of row order and of when and where a file was stored. Duplicate rows do not affect them
either, except in digests of text lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.operators.runs import with_launch_defaults

# The inputs that a run's reads depend on. Its matrices also depend on the ``targets``, which all runs share.
READ_INPUT_COLUMNS = ("files", "sheet", "parameters")
DIGEST_COLUMNS = (*READ_INPUT_COLUMNS, "targets")

_SUM_MODULUS = 2**62


def file_digests(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``run_id`` and a ``digest`` for each base call file."""
    digest = F.xxhash64(
        "lane", "tile", "cycle_no", "file_bytes", F.isnull("file_bytes")
    )
    return files.select(*keep_cols, "run_id", digest.alias("digest"))


def compute_line_digests(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a ``digest`` of the lines, grouped by ``group_cols`` and ``file_path``.

    The digest is a sum of hashes, so no lines are shuffled and ``sum_digests`` gives the same result for any split.
    """
    hashed = lines.withColumn("digest", F.xxhash64("file_path", "line_no", "line_text"))
    return sum_digests(hashed, *group_cols, "file_path")


def sum_digests(digests: DataFrame, *group_cols: str) -> DataFrame:
    """Combine partial digests from ``compute_line_digests`` into one ``digest`` per group."""
    total = F.pmod(F.sum(F.col("digest").cast("decimal(38, 0)")), F.lit(_SUM_MODULUS))
    return digests.groupBy(*group_cols).agg(total.cast("long").alias("digest"))


def content_digest(tables: Mapping[str, DataFrame]) -> str:
    """Compute a single digest over all rows of the given tables."""
    row_hashes = (
        _hash_rows(table.withColumn("table", F.lit(name)))
        for name, table in tables.items()
    )
    return (
        _combine_digests(reduce(DataFrame.union, row_hashes), "digest").first().digest
    )


def compute_group_digests(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a ``digest`` of each group's rows, independent of column order."""
    return _combine_digests(
        _hash_rows(df.select(*sorted(df.columns)), *group_cols), "digest", *group_cols
    )


def compute_run_digests(
    digests: DataFrame, runs: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Compute the ``READ_INPUT_COLUMNS`` digests for each run in the output of ``file_digests``.

    ``sheet`` is null for a run missing from ``manifest``, and ``parameters`` for one missing from ``runs``.
    An omitted parameter hashes the same as its default.
    """
    parameter_hashes = _hash_rows(
        with_launch_defaults(runs).drop("started_at"), "run_id"
    )
    return (
        _combine_digests(digests, "files", "run_id")
        .join(
            _combine_digests(_hash_rows(manifest, "run_id"), "sheet", "run_id"),
            "run_id",
            "left",
        )
        .join(
            _combine_digests(parameter_hashes, "parameters", "run_id"), "run_id", "left"
        )
    )


def detect_run_changes(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``current`` digests, the ``stored`` row as a struct and the ``change`` for every run in either input.

    ``change`` is 'new', 'withdrawn', the first of the ``DIGEST_COLUMNS`` that differs, or 'unchanged'.
    """
    change = F.when(F.col("stored").isNull(), "new").when(
        F.col("files").isNull(), "withdrawn"
    )
    for digest_col in DIGEST_COLUMNS:
        change = change.when(
            ~F.col(digest_col).eqNullSafe(F.col("stored")[digest_col]), digest_col
        )
    joined = current.join(
        stored.select("run_id", F.struct(*stored.columns).alias("stored")),
        "run_id",
        "full",
    )
    return joined.withColumn("change", change.otherwise("unchanged"))


def _hash_rows(df: DataFrame, *keep_cols: str) -> DataFrame:
    # Hash the row as JSON: hashing the columns directly would miss a value moving into an adjacent null column.
    return df.select(
        *keep_cols, F.xxhash64(F.to_json(F.struct(*df.columns))).alias("digest")
    )


def _combine_digests(
    digests: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    distinct_digests = digests.select(*group_cols, "digest").distinct()
    return distinct_digests.groupBy(*group_cols).agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("digest"))).alias(output_col)
    )
