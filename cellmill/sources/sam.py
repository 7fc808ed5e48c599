"""Read and write alignment records as SAM text and as coordinate-sorted tables partitioned by sample.

Records follow the ``sam_alignments`` schema. In SAM, the sample ID is stored as the read group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmill.functions.text import (
    UNPRINTABLE_PATTERN,
    escape_separators,
    matches,
    percent_decode,
)
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.hits import SECONDARY_BIT, decode_records, is_hit
from cellmill.operators.joins import lookup_join, estimate_sort_partition_count
from cellmill.operators.ordering import renumber_across_chunks
from cellmill.sources.folders import (
    part_file_sort_key,
    read_parquet,
    write_parquet,
    write_text,
)
from cellmill.sources.ledger import Commit, Ledger
from cellmill.sources.tables import SCHEMAS
from cellmill.workspace import checkpoint, run_concurrently

# Optional SAM tags for the columns that have no mandatory SAM field.
TAGS = {
    "hit_no": "HI:i",
    "sample_id": "RG:Z",
    "batch_no": "XB:i",
    "nm": "nM:i",
    "score": "AS:i",
    "cb": "CB:Z",
    "ur": "UR:Z",
}

_FIRST_GENERATED_ID = -(2**62)


def write_sam(records: DataFrame, path: str, contigs: DataFrame | None = None) -> None:
    """Write stored records as SAM text, partitioned by sample and grouped by read. Null tags are omitted.

    The header lists the contigs referenced by the sample's records. Their ``length`` comes from ``contigs``,
    falling back to the maximum position covered by a record. Unprintable quality strings are omitted.
    """
    max_position = F.greatest(F.max("end_pos"), F.max("named.start_pos"), F.lit(1))
    decoded = decode_records(
        records.filter("seqname is not null").withColumn(
            "named", F.struct("seqname", "start_pos")
        )
    )
    contig_lengths = decoded.groupBy("sample_id", "named.seqname").agg(
        max_position.alias("reach")
    )
    if contigs is not None:
        contig_lengths = contig_lengths.join(contigs, "seqname", "left").withColumn(
            "reach", F.coalesce("length", "reach")
        )

    sample_header = F.concat(
        F.lit("@HD\tVN:1.6\tGO:query\n@RG\tID:"), escape_separators(F.col("sample_id"))
    )
    sq_line = F.concat(
        F.lit("@SQ\tSN:"), _escape_contig_name(), F.lit("\tLN:"), "reach"
    )
    headers = records.select("sample_id", sample_header.alias("header")).distinct()
    headers = headers.unionByName(
        contig_lengths.select("sample_id", "seqname", sq_line.alias("header")),
        allowMissingColumns=True,
    )
    lines = records.unionByName(checkpoint(headers), allowMissingColumns=True)
    write_text(
        lines,
        path,
        F.coalesce("header", _format_sam_line()),
        ["sample_id"],
        ["read_id", "hit_no", "seqname"],
    )


def read_sam(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse SAM text from ``write_sam`` or any aligner into records. Missing fields and tags become null.

    Without a read group, the sample ID defaults to the file name up to '.sam'. Without a hit number, a read's
    records are numbered in file order, primary alignment first. ``NM`` is the fallback for ``nM``, and a barcode
    or UMI of '-' is treated as null.

    A read is identified by its name and sample. The name becomes the ``read_id`` if it is an integer that no other
    sample uses; all other reads get generated IDs descending from -2^62.
    """
    parsed = checkpoint(_scan_sam(spark, paths))
    name_window = Window.partitionBy("name")
    read_window = Window.partitionBy("name", "sample_id").orderBy("is_further", "place")
    numeric_name = F.when(
        matches(F.col("name"), "0|-?[1-9][0-9]*"), F.col("name").try_cast("long")
    )
    is_valid_id = (numeric_name > _FIRST_GENERATED_ID) & (
        F.min("sample_id").over(name_window) == F.max("sample_id").over(name_window)
    )
    key_columns = {
        "read_id": F.when(is_valid_id, numeric_name).otherwise(
            _FIRST_GENERATED_ID - F.first("place.record_no").over(read_window)
        ),
        "hit_no": F.coalesce("hit_no", F.row_number().over(read_window)),
    }
    # Set the partition count explicitly: Spark coalesces by shuffle size, and these rows are far larger in a sort.
    repartitioned = parsed.repartition(estimate_sort_partition_count(parsed), "name")
    flagged = repartitioned.withColumn("is_further", F.col("sam_flag") >= SECONDARY_BIT)
    # A single sort satisfies both windows.
    sorted_records = flagged.sortWithinPartitions(
        "name", "sample_id", "is_further", "place"
    )
    return sorted_records.withColumns(key_columns).select(
        *StructType.fromDDL(SCHEMAS["sam_alignments"]).names
    )


def coordinate_order(is_mapped: Column) -> list[Column]:
    """Return sort keys that order by contig and position, with unmapped records last."""
    contig = F.when(is_mapped, F.col("seqname"))
    return [contig.isNull(), contig, F.when(is_mapped, F.col("start_pos"))]


def store_sorted(records: DataFrame, path: str) -> None:
    """Write distinct records by sample in coordinate order, superseding earlier versions of those samples."""

    def write(commit: Commit) -> None:
        sort_keys = [*coordinate_order(is_hit()), "read_id", "hit_no"]
        samples = records.select(
            "sample_id", F.lit(commit.number).alias("_commit")
        ).distinct()
        run_concurrently(
            records.sparkSession,
            lambda: write_parquet(
                records, f"{commit.path}/records", ["sample_id"], sort_keys
            ),
            lambda: write_parquet(samples, f"{commit.path}/samples"),
        )

    Ledger(records.sparkSession, path).commit("sorted", write)


def load_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest version of each sample's records, with their position in the stored order as ``sort_no``."""
    ledger = Ledger(spark, path)
    commits = ledger.commits
    if not commits:
        raise FileNotFoundError(f"No alignments are stored under {path}")
    position_columns = {
        "_part": part_file_sort_key(),
        "sort_no": F.col("_metadata.row_index"),
    }
    versions = [
        read_parquet(
            spark, f"{commit.path}/records", SCHEMAS["sam_alignments"], ["sample_id"]
        ).withColumns({**position_columns, "_commit": F.lit(commit.number)})
        for commit in commits
    ]
    records = reduce(DataFrame.union, versions)
    if len(commits) > 1:
        samples = ledger.read("samples", "sample_id string, _commit int", commits)
        latest_commits = samples.groupBy("sample_id").agg(
            F.max("_commit").alias("_commit")
        )
        records = lookup_join(
            records, latest_commits, ["sample_id", "_commit"], "left_semi"
        )
    return renumber_across_chunks(records, "sort_no", ["sample_id"], ["_part"]).drop(
        "_part", "_commit"
    )


def _scan_sam(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse each line independently, adding the read ``name`` and ``place``, the line's sort key across all files."""
    text = spark.read.text(paths, recursiveFileLookup=True)
    record_no = F.monotonically_increasing_id().alias("record_no")
    line_position = F.struct(
        "_metadata.file_path", "_metadata.file_block_start", record_no
    )
    lines = text.select("value", "_metadata.file_name", line_position.alias("place"))
    lines = lines.filter(~F.col("value").startswith("@") & (F.col("value") != ""))
    fields = with_columns_evaluated_once(lines, field=F.split("value", "\t", 12))
    tags = {column: _parse_tag_value(tag) for column, tag in TAGS.items()}
    file_name = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))

    def get_field(index: int, absent: str = "*") -> Column:
        return F.nullif(F.get("field", index), F.lit(absent))

    columns = tags | {
        "name": F.coalesce(
            get_field(0), F.concat(F.lit("\t"), F.col("place.record_no").cast("string"))
        ),
        "sample_id": F.coalesce(
            tags["sample_id"], F.regexp_replace(file_name, r"\.sam(\.[a-z0-9]+)?\z", "")
        ),
        "batch_no": F.coalesce(tags["batch_no"], F.lit(1)),
        "sam_flag": get_field(1).try_cast("int"),
        "seqname": percent_decode(get_field(2)),
        "start_pos": get_field(3, absent="0").try_cast("long"),
        "cigar": get_field(5),
        "nm": F.coalesce(tags["nm"], _parse_tag_value("NM:i")),
        "seq": get_field(9),
        "qual": get_field(10),
        "cb": _parse_tag_value(TAGS["cb"], absent="-"),
        "ur": _parse_tag_value(TAGS["ur"], absent="-"),
    }
    tagged = fields.withColumn("tags", F.concat(F.lit("\t"), F.get("field", 11)))
    return tagged.select(
        "place", *(column.alias(name) for name, column in columns.items())
    )


def _escape_contig_name() -> Column:
    return F.replace(escape_separators(F.col("seqname")), F.lit("*"), F.lit("%2A"))


def _format_sam_line() -> Column:
    def fill_null(value: Column, absent: str = "*") -> Column:
        return F.coalesce(value.cast("string"), F.lit(absent))

    qualities = F.when(~F.col("qual").rlike(UNPRINTABLE_PATTERN), F.col("qual"))
    tags = [
        F.concat(
            F.lit(f"{tag}:"),
            escape_separators(F.col(column)) if tag.endswith("Z") else F.col(column),
        )
        for column, tag in TAGS.items()
    ]
    alignment_fields = [
        fill_null(_escape_contig_name()),
        fill_null(F.col("start_pos"), "0"),
        F.lit("255"),
        fill_null(F.col("cigar")),
    ]
    empty_mate_fields = F.lit("*\t0\t0")
    return F.concat_ws(
        "\t",
        "read_id",
        "sam_flag",
        *alignment_fields,
        empty_mate_fields,
        fill_null(F.col("seq")),
        fill_null(qualities),
        *tags,
    )


def _parse_tag_value(tag: str, absent: str | None = None) -> Column:
    tags, prefix = F.col("tags"), f"\t{tag}:"
    text = F.when(
        tags.contains(prefix),
        F.substring_index(F.substring_index(tags, prefix, -1), "\t", 1),
    )
    if absent:
        text = F.nullif(text, F.lit(absent))
    return percent_decode(text) if tag.endswith("Z") else text.try_cast("int")
