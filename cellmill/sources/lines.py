"""Read text files as DataFrames of numbered lines, the input to the FASTA, FASTQ and catalogue parsers."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.joins import lookup_join, get_shuffle_partition_count
from cellmill.operators.ordering import renumber_across_chunks
from cellmill.sources.folders import (
    part_file_sort_key,
    read_text,
    decode_partition_columns,
)
from cellmill.sources.paths import open_input_stream
from cellmill.workspace import checkpoint


def read_lines(
    spark: SparkSession, paths: str | list[str], keep_byte_order_mark: bool = True
) -> DataFrame:
    """Read plain or gzipped files as ``file_path``, ``line_no`` and ``line_text``, one row per line.

    Directories are searched recursively. Plain files are read in parallel splits, and line numbers do not
    depend on the split boundaries. A gzipped file is not splittable, so it is read by a single task.

    Spark strips a leading byte order mark (BOM), which is what parsers need. To preserve it, tasks read the
    first bytes of every file through Arrow.
    """
    raw_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    numbered_df = _add_line_numbers(
        raw_df.withColumns({"file_path": file_path, "line_text": F.col("value")}),
        ["file_path"],
    )
    return (
        _restore_byte_order_marks(numbered_df) if keep_byte_order_mark else numbered_df
    )


def read_part_lines(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read ``write_text`` output, with ``line_no`` continuing across the part files of each partition."""
    return decode_partition_columns(
        _add_line_numbers(read_text(spark, path, partition_cols), partition_cols),
        partition_cols,
    )


def _add_line_numbers(scan_df: DataFrame, file_key_cols: Sequence[str]) -> DataFrame:
    indexed_df = scan_df.select(
        *file_key_cols,
        F.monotonically_increasing_id().alias("line_no"),
        "line_text",
        part_file_sort_key().alias("_part"),
        F.col("_metadata.file_block_start").alias("_split"),
    )
    return renumber_across_chunks(
        checkpoint(indexed_df), "line_no", file_key_cols, ["_part", "_split"]
    ).drop("_part", "_split")


def _restore_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    files_df = (
        lines_df.select("file_path")
        .distinct()
        .repartition(get_shuffle_partition_count(lines_df.sparkSession))
    )
    bom_df = files_df.withColumn(
        "mark", F.arrow_udf(_read_byte_order_marks, "string")("file_path")
    )
    restored_text = F.when(
        F.col("line_no") == 1, F.concat("mark", "line_text")
    ).otherwise(F.col("line_text"))
    return (
        lookup_join(lines_df, bom_df, ["file_path"])
        .withColumn("line_text", restored_text)
        .drop("mark")
    )


def _read_byte_order_marks(paths: pa.Array) -> pa.Array:
    def read_bom(path: str) -> str:
        with open_input_stream(path) as stream:
            return BOM_UTF8.decode() if stream.read(len(BOM_UTF8)) == BOM_UTF8 else ""

    return pa.array(map(read_bom, paths.to_pylist()), pa.string())
