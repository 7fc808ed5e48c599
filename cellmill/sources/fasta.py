"""Read FASTA reference sequences as chunks of named contigs with their coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.text import strip_whitespace, upper_ascii
from cellmill.operators.ordering import forward_fill, with_running_aggregates
from cellmill.sources.lines import read_lines
from cellmill.workspace import checkpoint


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Read one plain or gzipped file and parse it with ``parse_fasta``."""
    return parse_fasta(read_lines(spark, path, keep_byte_order_mark=False))


def parse_fasta(lines: DataFrame) -> DataFrame:
    """Return one row per sequence line: ``line_no``, ``seqname``, ``start_pos``, ``end_pos`` and upper-case ``seq``.

    Contigs are never assembled in a single task. A repeated name continues the same contig, and bases
    before the first header are dropped. Spark warns about an unpartitioned window here, but that window
    processes only one header per block of lines and no sequence data.
    """
    text = F.col("text")
    is_header = text.startswith(">")
    stripped = lines.select(
        "line_no", strip_whitespace(F.col("line_text")).alias("text")
    ).filter(text != "")
    header_name = F.when(is_header, F.regexp_extract(text, ">([^ \t]*)", 1))
    with_seqname = forward_fill(stripped, [], ["line_no"], {"seqname": header_name})
    seq_lines = with_seqname.filter(~is_header & F.col("seqname").isNotNull())
    with_end_pos = with_running_aggregates(
        checkpoint(seq_lines),
        ["seqname"],
        ["line_no"],
        sums={"end_pos": F.length(text)},
    )
    start_pos = F.col("end_pos") - F.length(text) + 1
    return with_end_pos.select(
        "line_no",
        "seqname",
        start_pos.alias("start_pos"),
        "end_pos",
        upper_ascii(text).alias("seq"),
    )
