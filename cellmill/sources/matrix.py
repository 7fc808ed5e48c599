"""Read and write count matrices as Matrix Market files with feature and barcode lists, one set per library.

Each logical file is a ``file=NAME`` partition directory; concatenating its part files in order gives the contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cellmill.functions.text import escape_separators, percent_decode
from cellmill.operators.joins import LookupTable
from cellmill.operators.ordering import with_row_numbers
from cellmill.sources.folders import write_text
from cellmill.sources.lines import read_part_lines
from cellmill.workspace import run_concurrently

MATRIX_FILE = "matrix.mtx"
FEATURES_FILE = "features.tsv"
BARCODES_FILE = "barcodes.tsv"

_HEADER_LINES = 2


def write_matrices(
    counts_df: DataFrame,
    path: str,
    library_cols: Sequence[str],
    feature_col: str,
    value_cols: Mapping[str, str],
    all_features: DataFrame | None = None,
) -> None:
    """Write each library's counts with features as rows and barcodes (``cb``) as columns.

    ``value_cols`` maps each matrix file name to its value column; these files share the feature and barcode lists
    and omit zeros. By default, each library lists only its own features. If ``all_features`` is given, every library
    uses that list instead, and it is written once, under ``shared``. ``counts_df`` should be materialized.
    """
    if all_features is None:
        feature_lookup = label_lookup = _index_labels(
            counts_df, library_cols, {BARCODES_FILE: "cb", FEATURES_FILE: feature_col}
        )
        n_features = F.max("row")
    else:
        feature_lookup, label_lookup = run_concurrently(
            counts_df.sparkSession,
            lambda: _write_shared_list(all_features, feature_col, f"{path}/shared"),
            lambda: _index_labels(counts_df, library_cols, {BARCODES_FILE: "cb"}),
        )
        n_features = F.lit(feature_lookup.n_rows)
    indexed_df = _place(
        _place(counts_df, feature_lookup, FEATURES_FILE, feature_col, "row"),
        label_lookup,
        BARCODES_FILE,
        "cb",
        "place",
    )

    def format_header(column: str) -> Column:
        field_type = (
            "integer"
            if isinstance(counts_df.schema[column].dataType, IntegralType)
            else "real"
        )
        size_line = F.concat_ws(
            " ", n_features, F.max("place"), F.count_if(F.col(column) != 0)
        )
        return F.concat(
            F.lit(f"%%MatrixMarket matrix coordinate {field_type} general\n"), size_line
        )

    def format_entry(column: str) -> Column:
        return F.when(F.col(column) != 0, F.concat_ws(" ", "row", "place", column))

    headers_df = indexed_df.groupBy(*library_cols).agg(
        *(format_header(column).alias(column) for column in value_cols.values())
    )
    entry_lines = _explode_per_file(
        {file_name: format_entry(column) for file_name, column in value_cols.items()},
        "line",
    )
    lines_df = (
        indexed_df.select(*library_cols, "place", "row", entry_lines)
        .filter(F.col("line").isNotNull())
        .unionByName(
            headers_df.select(*library_cols, _explode_per_file(value_cols, "line")),
            allowMissingColumns=True,
        )
        .unionByName(
            label_lookup.table.withColumn(
                "line", escape_separators(F.col("label"))
            ).drop("label"),
            True,
        )
    )
    write_text(
        lines_df,
        f"{path}/libraries",
        F.col("line"),
        [*library_cols, "file"],
        ["place", "row"],
    )


def read_matrices(
    spark: SparkSession,
    path: str,
    library_cols: Sequence[str],
    file_name: str = MATRIX_FILE,
    shared_features: bool = False,
) -> DataFrame:
    """Read the entries of one matrix file written by ``write_matrices``.

    The result has ``library_cols``, ``feature_no``, ``barcode_no``, ``feature``, ``cb`` and ``value``.
    """
    lines_df = read_part_lines(spark, f"{path}/libraries", [*library_cols, "file"])

    def read_features() -> LookupTable:
        source_df = (
            read_part_lines(spark, f"{path}/shared", ["file"])
            if shared_features
            else lines_df
        )
        return _read_list(source_df, FEATURES_FILE, "feature_no", "feature")

    feature_lookup, barcode_lookup = run_concurrently(
        spark,
        read_features,
        lambda: _read_list(lines_df, BARCODES_FILE, "barcode_no", "cb"),
    )
    fields = F.split("line_text", " ")
    entries_df = lines_df.filter(
        (F.col("file") == file_name) & (F.col("line_no") > _HEADER_LINES)
    ).select(
        *library_cols,
        F.get(fields, 0).try_cast("long").alias("feature_no"),
        F.get(fields, 1).try_cast("long").alias("barcode_no"),
        F.get(fields, 2).try_cast("double").alias("value"),
    )
    return barcode_lookup.join_to(feature_lookup.join_to(entries_df, "inner"), "inner")


def _index_labels(
    counts_df: DataFrame, library_cols: Sequence[str], label_cols: Mapping[str, str]
) -> LookupTable:
    """Build a lookup from each distinct ``label`` to its index (``place``), per library and list file."""
    labels_df = counts_df.select(
        *library_cols, _explode_per_file(label_cols, "label")
    ).distinct()
    indexed_df = with_row_numbers(
        labels_df, "place", ["label"], within=[*library_cols, "file"]
    )
    return LookupTable(indexed_df, [*library_cols, "file", "label"])


def _write_shared_list(
    features_df: DataFrame, feature_col: str, path: str
) -> LookupTable:
    feature_lookup = _index_labels(features_df, [], {FEATURES_FILE: feature_col})
    write_text(
        feature_lookup.table,
        path,
        escape_separators(F.col("label")),
        ["file"],
        ["place"],
    )
    return feature_lookup


def _read_list(
    lines_df: DataFrame, file_name: str, index_col: str, label_col: str
) -> LookupTable:
    library_cols = lines_df.drop("file", "line_no", "line_text").columns
    entry_cols = [
        F.col("line_no").alias(index_col),
        percent_decode(F.col("line_text")).alias(label_col),
    ]
    return LookupTable(
        lines_df.filter(F.col("file") == file_name).select(*library_cols, *entry_cols),
        [*library_cols, index_col],
    )


def _explode_per_file(columns: Mapping[str, Column | str], output_col: str) -> Column:
    """Explode into one row per file, with that file's value in ``output_col``."""
    map_args = [
        arg
        for file_name, column in columns.items()
        for arg in (F.lit(file_name), column)
    ]
    return F.explode(F.create_map(*map_args)).alias("file", output_col)


def _place(
    counts_df: DataFrame,
    label_lookup: LookupTable,
    file_name: str,
    label_col: str,
    index_col: str,
) -> DataFrame:
    keyed_df = counts_df.withColumns(
        {"file": F.lit(file_name), "label": F.col(label_col)}
    )
    return (
        label_lookup.join_to(keyed_df, "inner")
        .withColumnRenamed("place", index_col)
        .drop("file", "label")
    )
