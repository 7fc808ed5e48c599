"""Read and write the four QC report files that the counting step produces for each library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.text import decimal_or_null, decode_dir_name
from cellmill.operators.joins import lookup_join
from cellmill.sources.folders import encode_partition_columns, write_text
from cellmill.sources.lines import read_part_lines

# A report's file name is the sample name followed by one of these suffixes.
SECTION_SUFFIXES = {
    "summary": "_Summary.csv",
    "umi": "_UMIperCellSorted.txt",
    "barcode": "_Barcodes.stats",
    "feature": "_Features.stats",
}


def write_reports(metrics_df: DataFrame, path: str) -> None:
    """Write materialized ``build_report_metrics`` output as four files per library, partitioned by run."""
    suffix_map = F.create_map(
        *(F.lit(item) for pair in SECTION_SUFFIXES.items() for item in pair)
    )
    output_df = metrics_df.withColumn(
        "file", F.concat("sample_id", suffix_map[F.col("section")])
    )
    line = F.concat("metric", _separator(F.col("file")), F.coalesce("value", F.lit("")))
    write_text(output_df, path, line, ["run_id", "file"], ["line_no"])


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_reports`` output with the ``qc_report_lines`` schema and paths of the form RUN/FILE.

    Path components keep their partition directory encoding, since a sample name may contain a slash.
    """
    lines_df = encode_partition_columns(
        read_part_lines(spark, path, ["run_id", "file"]), ["run_id", "file"]
    )
    return lines_df.select(
        F.concat_ws("/", "run_id", "file").alias("file_path"), "line_no", "line_text"
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_reports`` output as one ``metric_value`` per library, ``section`` and ``metric``."""
    lines_df = read_report_lines(spark, path)
    reports_df = (
        lines_df.select("file_path")
        .distinct()
        .select("*", F.inline(F.array(parse_report_name(F.col("file_path")))))
    )
    return parse_metrics(lines_df, reports_df).select(
        decode_dir_name(F.substring_index("file_path", "/", 1)).alias("run_id"),
        decode_dir_name(F.col("sample_id")).alias("sample_id"),
        "section",
        "metric",
        "metric_value",
    )


def parse_report_name(path: Column) -> Column:
    """Parse a report's file name into a struct of ``sample_id`` and ``section``; null for other files."""
    file_name = F.substring_index(path, "/", -1)

    def match_section(section: str, suffix: str) -> Column:
        sample_id = F.left(file_name, F.length(file_name) - len(suffix))
        return F.when(
            file_name.endswith(suffix),
            F.struct(sample_id.alias("sample_id"), F.lit(section).alias("section")),
        )

    return F.coalesce(
        *(
            match_section(section, suffix)
            for section, suffix in SECTION_SUFFIXES.items()
        )
    )


def select_latest_reports(lines_df: DataFrame) -> DataFrame:
    """Return the lexicographically last ``file_path`` and the file count ``n_files`` per sample and section."""
    files_df = (
        lines_df.select("file_path")
        .distinct()
        .withColumn("report", parse_report_name(F.col("file_path")))
    )
    reports_df = files_df.groupBy("report").agg(
        F.max("file_path").alias("file_path"), F.count("report").alias("n_files")
    )
    return reports_df.filter(F.col("n_files") > 0).select(
        "report.*", "file_path", "n_files"
    )


def parse_metrics(lines_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the last value of each metric in each file listed in ``reports_df``; non-numeric values become null."""
    text = F.col("line_text")
    value = F.split_part(text, _separator(F.col("file_path")), F.lit(-1))
    metric = F.trim(F.left(text, F.length(text) - F.length(value) - 1))
    parsed_df = lines_df.select(
        "file_path",
        "line_no",
        metric.alias("metric"),
        decimal_or_null(F.trim(value)).alias("value"),
    )
    latest_df = (
        parsed_df.filter(F.col("metric") != "")
        .groupBy("file_path", "metric")
        .agg(F.max_by("value", "line_no").alias("metric_value"))
    )
    joined_df = lookup_join(latest_df, reports_df, ["file_path"], "inner")
    return joined_df.select(
        "sample_id", "section", "metric", "metric_value", "file_path"
    )


def irregular_samples(reports_df: DataFrame) -> DataFrame:
    """Return one row for each missing or duplicated report section of a sample."""
    counts_by_section = F.map_from_entries(
        F.collect_list(F.struct("section", "n_files"))
    )
    file_counts_df = reports_df.groupBy("sample_id").agg(counts_by_section.alias("n"))
    expected_df = file_counts_df.withColumn(
        "section", F.explode(F.lit(list(SECTION_SUFFIXES)))
    )
    n_files = F.coalesce(F.try_element_at("n", "section"), F.lit(0))
    problem = F.when(n_files == 0, "missing").when(n_files > 1, "repeated")
    return expected_df.select(
        "sample_id", "section", n_files.alias("n_files"), problem.alias("problem")
    ).dropna()


def _separator(file_name: Column) -> Column:
    return F.when(file_name.endswith(".csv"), ",").otherwise("\t")
