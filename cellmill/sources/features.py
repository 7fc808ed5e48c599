"""GFF3 and GTF I/O. Both formats have nine tab-separated fields per feature and differ only in attribute syntax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.attributes import gtf_tokens
from cellmill.functions.text import decimal_or_null, matches, strip_whitespace
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.sources.folders import write_text
from cellmill.sources.lines import read_lines

FIXED_FIELDS = (
    "seqname",
    "source_name",
    "feature_type",
    "start_pos",
    "end_pos",
    "score",
    "strand",
    "phase",
)

# The attributes of an annotation row, in output order.
GTF_ATTRIBUTES = (
    "gene_id",
    "gene_name",
    "gene_biotype",
    "transcript_id",
    "transcript_biotype",
    "transcript_name",
    "exon_id",
)


def read_gff3(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzipped files and parse them with ``parse_gff3``. Each file is a separate ``catalogue``."""
    return parse_gff3(
        read_lines(spark, paths, keep_byte_order_mark=False).withColumnRenamed(
            "file_path", "catalogue"
        )
    )


def read_gtf(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzipped files and parse them with ``parse_gtf``. Each file is a separate ``catalogue``."""
    return parse_gtf(
        read_lines(spark, paths, keep_byte_order_mark=False).withColumnRenamed(
            "file_path", "catalogue"
        )
    )


def parse_gff3(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns for the fixed fields, keeping only valid feature lines.

    The ninth field is left unparsed in ``attributes``, so a job parses only the keys it needs.
    """
    fields = F.col("_fields")
    return (
        _split(lines)
        .filter(_parse_error_reason().isNull())
        .select(
            *(column for column in lines.columns if column != "line_text"),
            fields[0].alias("seqname"),
            F.nullif(fields[1], F.lit(".")).alias("source_name"),
            fields[2].alias("feature_type"),
            fields[3].try_cast("long").alias("start_pos"),
            fields[4].try_cast("long").alias("end_pos"),
            decimal_or_null(fields[5]).alias("score"),
            F.when(fields[6].isin("+", "-"), fields[6]).alias("strand"),
            F.when(fields[7].isin("0", "1", "2"), fields[7].try_cast("int")).alias(
                "phase"
            ),
            fields[8].alias("attributes"),
        )
    )


def parse_gtf(lines: DataFrame) -> DataFrame:
    """Like ``parse_gff3``, but with ``attributes`` tokenized for use with ``gtf_attribute``."""
    features = parse_gff3(lines).withColumnRenamed("attributes", "_text")
    return with_columns_evaluated_once(
        features, attributes=gtf_tokens(F.col("_text"))
    ).drop("_text")


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its ``reason``. Comments and blank lines are ignored."""
    invalid_lines = (
        _split(lines)
        .withColumn("reason", _parse_error_reason())
        .filter(F.col("reason").isNotNull())
    )
    return invalid_lines.filter(strip_whitespace(F.col("line_text")) != "").drop(
        "_fields"
    )


def format_gtf_line() -> Column:
    """Format an annotation row as a GTF line. Null fields become ``.`` and null attributes are omitted."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(".")) for name in FIXED_FIELDS
    ]
    suffixes = dict.fromkeys(GTF_ATTRIBUTES, '";') | {"exon_id": '"'}
    attributes = [
        F.concat(F.lit(f'{name} "'), name, F.lit(suffix))
        for name, suffix in suffixes.items()
    ]
    return F.concat_ws("\t", *fields, F.concat_ws(" ", *attributes))


def write_gtf(
    annotation: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    folders: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write annotation rows as GTF, sorted by ``order_by`` if given and otherwise in their existing order."""
    write_text(annotation, path, format_gtf_line(), folders, order_by, compression)


def _split(lines: DataFrame) -> DataFrame:
    """Drop comments and split each line into ``_fields``, which is null unless there are exactly nine."""
    fields = F.split("line_text", "\t")
    data_lines = lines.filter(~F.col("line_text").startswith("#"))
    return with_columns_evaluated_once(
        data_lines, _fields=F.when(F.size(fields) == len(FIXED_FIELDS) + 1, fields)
    )


def _parse_error_reason() -> Column:
    start = F.col("_fields")[3]
    end = F.col("_fields")[4]
    return (
        F.when(F.col("_fields").isNull(), "not_nine_fields")
        .when(
            ~(matches(start, "[0-9]{1,18}") & matches(end, "[0-9]{1,18}")),
            "bad_position",
        )
        .when(start.try_cast("long") > end.try_cast("long"), "start_after_end")
    )
