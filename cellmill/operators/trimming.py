"""Trim cDNA reads to their inserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.text import substring_from
from cellmill.operators.adapters import find_adapter
from cellmill.operators.columns import (
    fraction_of_group_total,
    with_columns_evaluated_once,
)
from cellmill.operators.ordering import with_row_numbers
from cellmill.protocol import Trimming


def extract_insert(cdna: Column, rules: Trimming = Trimming()) -> Column:
    """Remove the leading bases and the poly-A tail from a read.

    The tail is the first full-length run of As and everything after it, or else a shorter run at the end of the
    read. Any trailing As of the insert itself are removed with the tail.
    """
    before_full_tail = F.substring_index(
        substring_from(cdna, rules.leading_bases + 1), "A" * rules.tail_length, 1
    )
    ends_in_tail = before_full_tail.endswith("A" * rules.min_tail_overlap)
    return F.when(ends_in_tail, F.rtrim(before_full_tail, F.lit("A"))).otherwise(
        before_full_tail
    )


def is_long_enough(insert: Column, rules: Trimming = Trimming()) -> Column:
    """Check whether an insert meets the minimum length for alignment. Evaluates to false for null."""
    return F.coalesce(F.length(insert) >= rules.min_insert_length, F.lit(False))


def trim(
    reads: DataFrame,
    bases: str = "r3",
    qualities: str | None = None,
    rules: Trimming = Trimming(),
) -> DataFrame:
    """Add ``insert_seq``, ``tail_found`` and, if a quality column is given, ``insert_qual``.

    If an adapter is configured, also add ``adapter_bases`` and ``n_errors``, which describe the adapter match and
    are null if there is none.
    """
    insert_length = F.length("insert_seq")
    derived_columns = {
        "tail_found": insert_length < F.length(bases) - rules.leading_bases
    }
    if qualities:
        derived_columns["insert_qual"] = F.substring(
            qualities, rules.leading_bases + 1, insert_length
        )
    if rules.adapter is None:
        return with_columns_evaluated_once(
            reads, insert_seq=extract_insert(F.col(bases), rules)
        ).withColumns(derived_columns)

    clipped_seq = substring_from(F.col(bases), rules.leading_bases + 1)
    match = find_adapter(clipped_seq, rules.adapter)
    match_columns = {name: match[name] for name in ("adapter_bases", "n_errors")}
    insert = F.coalesce(F.left(clipped_seq, match["start"]), clipped_seq)
    return with_columns_evaluated_once(
        reads, insert_seq=insert, **match_columns
    ).withColumns(derived_columns)


def trim_and_filter(
    reads: DataFrame,
    bases: str = "r3",
    qualities: str | None = None,
    rules: Trimming = Trimming(),
) -> DataFrame:
    """Apply ``trim`` and drop reads whose insert is too short."""
    return trim(reads, bases, qualities, rules).filter(
        is_long_enough(F.col("insert_seq"), rules)
    )


def compute_length_distribution(
    trimmed_reads: DataFrame, rules: Trimming = Trimming()
) -> DataFrame:
    """Count reads per run and insert length. The input must have ``insert_length`` and ``tail_found`` columns."""
    length_counts = trimmed_reads.groupBy("run_id", "insert_length").agg(
        F.count("*").alias("n_reads"), F.count_if("tail_found").alias("n_with_tail")
    )
    is_kept = F.col("insert_length") >= rules.min_insert_length
    return length_counts.withColumns(
        {
            "is_kept": is_kept,
            "run_share": fraction_of_group_total("n_reads", ["run_id"]),
        }
    )


def rank_inserts(trimmed_reads: DataFrame) -> DataFrame:
    """Return each distinct insert with its read count, run count and ``abundance_rank``."""
    insert_counts = trimmed_reads.groupBy("insert_seq").agg(
        F.count("*").alias("n_reads"), F.count_distinct("run_id").alias("n_runs")
    )
    return with_row_numbers(
        insert_counts, "abundance_rank", [F.desc("n_reads"), "insert_seq"]
    )
