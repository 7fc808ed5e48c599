"""Read sample spreadsheets and the barcode whitelist, and write the sequencer's standard sample sheets."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmill.functions.text import quote_csv_field, strip_whitespace
from cellmill.sources.folders import write_text
from cellmill.sources.tables import SCHEMAS

REQUIRED_COLUMNS = ("project_id", "sample_id", "index_seq")

SHEET_WIDTH = 10

_EMPTY_NAME = "%"

# The first field of each line above the data section of a standard sample sheet.
SHEET_LABELS = (
    "[Header]",
    "IEMFileVersion",
    "Investigator Name",
    "Experiment Name",
    "Date",
    "Workflow",
    "Application",
    "Assay",
    "Description",
    "Chemistry",
    "",
    "[Reads]",
    "",
    "",
    "",
    "[Settings]",
    "",
    "[Data]",
)

# Maps each column of the data section to its source column in the spreadsheet.
SHEET_COLUMNS = {
    "Sample_ID": "sample_id",
    "Sample_Name": None,
    "Sample_Plate": None,
    "Sample_Well": None,
    "I7_Index_ID": None,
    "index": "index_seq",
    "Sample_Project": "project_id",
    "Description": None,
}


def read_manifest(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the ``sample_manifest`` table from UTF-8 spreadsheets named by ``build_spreadsheet_name``.

    Required columns are resolved by name in each file, so column order and extra columns may differ between
    runs. All values are read as strings, so ``0042`` keeps its leading zeros. Empty cells and missing columns
    become null, which invalidates only the affected run.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(paths)
    )
    return files.select("path", "content").mapInArrow(
        _parse_spreadsheets, SCHEMAS["sample_manifest"]
    )


def build_spreadsheet_name(run_id: str) -> str:
    """Return ``RUN_ID.csv``, percent-encoding characters that are unsafe in a file name or would hide the file."""
    escaped = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(run_id, safe=" +")
    )
    return f"{escaped or _EMPTY_NAME}.csv"


def is_incomplete() -> Column:
    """Return whether any required column of a spreadsheet row is null."""
    return F.expr(" or ".join(f"{column} is null" for column in REQUIRED_COLUMNS))


def build_sample_sheets(manifest: DataFrame) -> DataFrame:
    """Build the standard sample sheet, as ``line_no`` and ``line_text``, for each run with no incomplete rows."""
    preamble = [_format_padded_row([label]) for label in SHEET_LABELS] + [
        _format_padded_row(list(SHEET_COLUMNS))
    ]
    fields = [
        quote_csv_field(F.col(column)) if column else F.lit("")
        for column in SHEET_COLUMNS.values()
    ]
    data_line = F.array(
        F.concat_ws(",", *fields, *[F.lit("")] * (SHEET_WIDTH - len(fields)))
    )

    position = F.col("position")
    rows = manifest.withColumns(
        {
            "position": _sheet_row_number(),
            "is_refused": F.max(is_incomplete()).over(Window.partitionBy("run_id")),
        }
    )
    lines = F.when(position == 1, F.concat(F.lit(preamble), data_line)).otherwise(
        data_line
    )
    line_no = F.when(position == 1, F.col("pos") + 1).otherwise(
        position + len(preamble)
    )
    return (
        rows.filter("not is_refused")
        .select("run_id", position, F.posexplode(lines))
        .select("run_id", line_no.alias("line_no"), F.col("col").alias("line_text"))
    )


def write_sample_sheets(sheets: DataFrame, path: str) -> None:
    """Write ``build_sample_sheets`` output as one CSV file per run. Hand-written sheets fit in a single row."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    files = sheets.groupBy("run_id").agg(
        F.array_join(sorted_lines, "\n").alias("content")
    )
    write_text(files, path, F.col("content"), ["run_id"], order=["run_id"])


def read_whitelist(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct barcodes from a plain or gzipped whitelist file."""
    return parse_whitelist(spark.read.text(path).toDF("line_text")).distinct()


def parse_whitelist(lines: DataFrame) -> DataFrame:
    """Return the allowed cell barcodes as ``cb``, trimmed and without blank lines. Duplicates are harmless and kept."""
    return lines.select(strip_whitespace(F.col("line_text")).alias("cb")).filter(
        F.col("cb") != ""
    )


def _parse_spreadsheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"run_id": pa.string(), "row_no": pa.int64()}
        | dict.fromkeys(REQUIRED_COLUMNS, pa.string())
    )
    csv.field_size_limit(sys.maxsize)
    for file in (file for batch in batches for file in batch.to_pylist()):
        name = file["path"].rpartition("/")[2].removesuffix(".csv")
        run_id = "" if name == _EMPTY_NAME else unquote(name)
        reader = csv.DictReader(
            io.StringIO(
                file["content"].decode("utf-8-sig", errors="replace"), newline=""
            )
        )
        rows = [
            {"run_id": run_id, "row_no": row_no}
            | {column: row.get(column) or None for column in REQUIRED_COLUMNS}
            for row_no, row in enumerate(reader, 1)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _sheet_row_number() -> Column:
    return (
        F.row_number().over(Window.partitionBy("run_id").orderBy("row_no")).cast("long")
    )


def _format_padded_row(fields: list[str]) -> str:
    return ",".join(fields + [""] * (SHEET_WIDTH - len(fields)))
