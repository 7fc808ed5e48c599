"""Read and write Parquet and text output partitioned by run, project or sample.

A large partition is written by several tasks as multiple part files. Where order matters, concatenating
the part files in numeric order gives the logical file. Nothing is overwritten; writing to an existing path
raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmill.functions.text import decode_dir_name, encode_dir_name
from cellmill.operators.joins import get_shuffle_partition_count


def encode_partition_columns(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Encode the partition columns in ``folders`` so that any sample name is safe on any file system."""
    return df.withColumns({name: encode_dir_name(F.col(name)) for name in folders})


def decode_partition_columns(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Decode the partition columns in ``folders`` back to their original values."""
    return df.withColumns({name: decode_dir_name(F.col(name)) for name in folders})


def part_file_sort_key() -> Column:
    """Return a sort key for each row's source file that orders part-100000 after part-99999."""
    file_name = F.col("_metadata.file_name")
    return F.struct(F.length(file_name).alias("length"), file_name.alias("name"))


def write_parquet(
    df: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    order: Sequence[Column | str] = (),
    distinct: bool = False,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write a Parquet table partitioned by the columns in ``folders``.

    With ``distinct``, rows are deduplicated, and ``order`` must be plain expressions without a sort direction.
    ``derive`` adds derived columns after repartitioning, which keeps them out of the shuffle.
    """
    output_df = _repartition_for_write(df, folders, order, distinct=distinct)
    (derive(output_df) if derive else output_df).write.partitionBy(*folders).parquet(
        path
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read ``write_parquet`` output. The explicit schema stops names like ``0042`` from being inferred as numbers."""
    encoded_df = (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
    return decode_partition_columns(encoded_df, folders)


def write_text(
    df: DataFrame,
    path: str,
    line_col: Column,
    folders: Sequence[str] = (),
    order: Sequence[Column | str] = (),
    compression: str | None = None,
) -> None:
    """Write ``line_col`` as one line per row. Without ``folders`` and ``order``, the row order is preserved."""
    save_text(
        _repartition_for_write(df, folders, order, [line_col]),
        path,
        folders,
        compression,
    )


def save_text(
    lines_df: DataFrame, path: str, folders: Sequence[str], compression: str | None
) -> None:
    """Write lines without repartitioning. Above level 4, gzip is much slower on sequence data for little gain."""
    lines_df.write.option("zlib.compress.level", "FOUR").partitionBy(*folders).text(
        path, compression=compression
    )


def read_text(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Read ``write_text`` output into a ``line_text`` column, splitting on line feeds only.

    Partition columns stay encoded to avoid decoding them for every line; apply ``decode_partition_columns`` downstream.
    """
    schema = ", ".join(f"{name} string" for name in ("line_text", *folders))
    lines_df = spark.read.schema(schema).text(path, lineSep="\n")
    # With no input files, Spark would treat the partition columns as data columns.
    return lines_df if lines_df.inputFiles() else lines_df.limit(0)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = "\t",
    folders: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> None:
    """Write a report as delimited text with a header and spreadsheet-compatible quoting."""
    output_df = (
        _repartition_for_write(df, folders, order)
        if folders or order
        else df.hint("rebalance")
    )
    output_df.write.partitionBy(*folders).csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _repartition_for_write(
    df: DataFrame,
    folders: Sequence[str],
    order: Sequence[Column | str],
    output_cols: Sequence[Column] = (),
    distinct: bool = False,
) -> DataFrame:
    """Repartition and sort, then select the encoded partition columns and ``output_cols`` (default: all others)."""
    encoded_cols = {f"_{name}_folder": encode_dir_name(F.col(name)) for name in folders}
    data_cols = [column for column in df.columns if column not in folders]
    output_df = (
        df.distinct() if distinct and not (folders and order) else df
    ).withColumns(encoded_cols)
    if folders and order:
        # An explicit partition count stops Spark from assigning thousands of small files to a single task.
        sort_keys = [*encoded_cols, *order]
        output_df = output_df.repartitionByRange(
            get_shuffle_partition_count(df.sparkSession), *sort_keys
        )
        output_df = (
            _sort_and_deduplicate(output_df, encoded_cols, order, data_cols)
            if distinct
            else output_df.sortWithinPartitions(*sort_keys)
        )
    elif folders:
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        output_df = output_df.hint("rebalance", *encoded_cols)
    elif order:
        output_df = output_df.orderBy(*order)
    partition_cols = [
        F.col(name).alias(folder) for name, folder in zip(encoded_cols, folders)
    ]
    return output_df.select(*partition_cols, *(output_cols or data_cols))


def _sort_and_deduplicate(
    df: DataFrame,
    folders: Iterable[str],
    order: Sequence[Column | str],
    data_cols: Sequence[str],
) -> DataFrame:
    """Sort and deduplicate each range partition. Duplicates share a partition, so a single sort serves both steps."""
    order_cols = {
        f"_order_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order)
    }
    sort_keys = [*folders, *order_cols]
    dedup_window = Window.partitionBy(*sort_keys, *data_cols).orderBy(sort_keys[0])
    flagged_df = df.withColumns(order_cols).withColumn(
        "_is_repeat", F.lag(F.lit(True), default=False).over(dedup_window)
    )
    return flagged_df.filter("not _is_repeat").sortWithinPartitions(*sort_keys)
