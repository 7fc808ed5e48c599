"""FASTQ I/O: label input files by path, assemble their four-line records, and write reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.text import UNPRINTABLE_PATTERN, substring_from, upper_ascii
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.joins import get_shuffle_partition_count
from cellmill.protocol import UNDETERMINED
from cellmill.sources.folders import (
    read_text,
    save_text,
    encode_partition_columns,
    decode_partition_columns,
    write_text,
)
from cellmill.sources.lines import read_lines

# Matches RUN/PROJECT/SAMPLE_S2_R1_001.fastq.gz; the project folder is optional.
_FASTQ_PATH_PATTERN = (
    r"([^/]++)/(?:([^/]++)/)?([^/]+)_S[0-9]+_(R[123])_[0-9]+\.fastq\.gz"
)

RECORD_LINES = ("header", "bases", "plus", "qualities")
_BROKEN_RECORD_COLUMNS = ("file_path", "record_no", "reason", *RECORD_LINES)
_CELL_BARCODE_PREFIX = "CB:Z:"


def read_fastq(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the valid records of plain or gzipped files, numbered by position. ``scan_fastq`` avoids the shuffle."""
    return filter_valid_records(
        assemble_records(read_lines(spark, paths, keep_byte_order_mark=False))
    )


def label_files(df: DataFrame) -> DataFrame:
    """Add ``run_id``, ``project_id``, ``sample_id`` and ``segment``, parsed from a relative ``file_path``.

    Files directly under the run folder get the undetermined project. Rows from index files and any other
    non-read files are dropped.
    """
    # Extract all four labels with one regex match; a non-matching path gives four empty strings.
    labels = F.split(
        F.regexp_replace(
            "file_path", rf"(?s)\A(?:{_FASTQ_PATH_PATTERN}|.*)\z", "$1/$2/$3/$4"
        ),
        "/",
    )
    columns = {
        name: F.col("_labels")[i]
        for i, name in enumerate(("run_id", "project_id", "sample_id", "segment"))
    }
    columns["project_id"] = F.when(columns["project_id"] == "", UNDETERMINED).otherwise(
        columns["project_id"]
    )
    return (
        with_columns_evaluated_once(df, _labels=labels)
        .withColumns(columns)
        .filter(F.col("segment") != "")
        .drop("_labels")
    )


def filter_read_file_lines(lines: DataFrame) -> DataFrame:
    """Filter out lines from index and log files. The filter is applied at the scan."""
    path = F.col("file_path")
    return lines.filter(
        path.endswith(".fastq.gz") & F.substring_index(path, "_", -2).startswith("R")
    )


def assemble_labelled_records(lines: DataFrame) -> DataFrame:
    """Assemble and label the records of the read files in ``lines``."""
    return label_files(assemble_records(filter_read_file_lines(lines)))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group each file's lines into four-line records, with a ``reason`` for invalid ones.

    Grouping uses only the line number, since a quality line can also start with ``@``. A malformed record
    therefore does not affect adjacent records, and a file of any size is distributed across all tasks.
    """
    line_in_record = (F.col("line_no") - 1) % 4
    records = lines.groupBy(
        "file_path", (F.shiftright(F.col("line_no") - 1, 2) + 1).alias("record_no")
    ).agg(
        *(
            F.max(F.when(line_in_record == index, F.col("line_text"))).alias(name)
            for index, name in enumerate(RECORD_LINES)
        )
    )
    return with_invalid_reason(records)


def with_invalid_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the record's validation error, or null if it is valid."""
    header, bases, plus, qualities = map(F.col, RECORD_LINES)
    reason = (
        F.when(
            header.isNull() | bases.isNull() | plus.isNull() | qualities.isNull(),
            "missing_lines",
        )
        .when(~header.startswith("@"), "bad_header")
        .when(~plus.startswith("+"), "bad_separator")
        .when(F.length(bases) != F.length(qualities), "unequal_lengths")
    )
    return records.withColumn("reason", reason)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Parse the valid rows of ``assemble_records`` into ``read_name``, ``read_comment``, ``seq`` and ``qual``."""
    return parse_records(records.filter(F.col("reason").isNull())).drop("broken")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse all records into read fields. For invalid ones, ``broken`` is a struct of their ``broken_records`` row."""
    error_details = F.when(
        F.col("reason").isNotNull(), F.struct(*_BROKEN_RECORD_COLUMNS)
    )
    return records.withColumns(record_fields() | {"broken": error_details}).drop(
        "reason", *RECORD_LINES
    )


def record_fields() -> dict[str, Column]:
    """Return expressions for a record's ``read_name``, ``read_comment``, upper-case ``seq`` and ``qual``."""
    header = F.col("header")
    return {
        "read_name": substring_from(F.substring_index(header, " ", 1), 2),
        "read_comment": F.when(
            header.contains(" "), substring_from(header, F.instr(header, " ") + 1)
        ),
        "seq": upper_ascii(F.col("bases")),
        "qual": F.col("qualities"),
    }


def broken_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their file, position, reason and raw lines."""
    return records.filter(F.col("reason").isNotNull()).select(*_BROKEN_RECORD_COLUMNS)


def format_fastq_record(
    name: Column | str, bases: Column | str, qualities: Column | str
) -> Column:
    """Format a four-line record. Null bases or qualities give an empty read, which keeps mates in sync."""
    body = F.coalesce(F.concat(bases, F.lit("\n+\n"), qualities), F.lit("\n+\n"))
    return F.concat(F.lit("@"), name, F.lit("\n"), body)


def write_fastq(
    reads: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    name: Column,
    segments: Mapping[str, tuple[str, str]],
) -> None:
    """Write gzipped FASTQ partitioned by ``partition_cols`` and segment. ``name`` must be unique within a partition.

    ``segments`` maps each segment name to its bases and qualities columns. Reads are exploded into segments only
    after the shuffle, so part files with the same number contain the same reads in the same order.
    """
    columns = [column for pair in segments.values() for column in pair]
    named_reads = encode_partition_columns(
        reads.select(*partition_cols, name.cast("string").alias("_name"), *columns),
        partition_cols,
    )
    records = [
        F.struct(
            F.lit(segment).alias("segment"),
            format_fastq_record("_name", *pair).alias("value"),
        )
        for segment, pair in segments.items()
    ]
    lines = (
        named_reads.repartitionByRange(
            get_shuffle_partition_count(reads.sparkSession), *partition_cols, "_name"
        )
        .select(*partition_cols, "_name", F.inline(F.array(*records)))
        .sortWithinPartitions(*partition_cols, "segment", "_name")
    )
    save_text(lines.drop("_name"), path, [*partition_cols, "segment"], "gzip")


def count_written_fastq(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_records`` and ``n_bases`` per partition and segment of the output of ``write_fastq``.

    Gzipped files are not splittable and each contains only complete records, so every fourth line in a task
    is a sequence line. This avoids shuffling the lines.
    """
    keys = [*partition_cols, "segment"]
    lines = read_text(spark, path, keys).withColumn(
        "line_in_task", F.monotonically_increasing_id()
    )
    seq_lines = lines.filter(
        F.col("line_in_task") % len(RECORD_LINES) == RECORD_LINES.index("bases")
    )
    return decode_partition_columns(
        _count_records_and_bases(seq_lines.groupBy(*keys), "line_text"), partition_cols
    )


def write_cell_fastq(
    reads: DataFrame, path: str, partition_cols: Sequence[str] = ("sample_id",)
) -> None:
    """Write ``seq`` and ``qual`` as gzipped FASTQ by ``partition_cols``, sorted by cell, with ``cb`` in the comment.

    Unprintable quality characters are replaced with the lowest score, as a line break would shift all later records.
    """
    sanitized_qual = F.regexp_replace("qual", UNPRINTABLE_PATTERN, "!")
    record = format_fastq_record(
        F.concat_ws(f" {_CELL_BARCODE_PREFIX}", "read_id", "cb"), "seq", sanitized_qual
    )
    write_text(
        reads, path, record, partition_cols, ["cb", "read_id"], compression="gzip"
    )


def count_cell_fastq(spark: SparkSession, path: str) -> DataFrame:
    """Compute ``n_records`` and ``n_bases`` per sample and cell of the output of ``write_cell_fastq``."""
    lines = read_text(spark, path, ["sample_id"]).withColumn(
        "line_no", F.monotonically_increasing_id() + 1
    )
    records = filter_valid_records(
        assemble_records(lines.withColumnRenamed("sample_id", "file_path"))
    )
    barcode = substring_from(F.col("read_comment"), len(_CELL_BARCODE_PREFIX) + 1)
    by_cell = records.groupBy(
        F.col("file_path").alias("sample_id"), barcode.alias("cb")
    )
    return decode_partition_columns(
        _count_records_and_bases(by_cell, "seq"), ["sample_id"]
    )


def _count_records_and_bases(grouped: GroupedData, bases_col: str) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("n_records"), F.sum(F.length(bases_col)).alias("n_bases")
    )
