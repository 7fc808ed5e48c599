"""Streaming demultiplexing and hourly yield metrics for reads arriving from a sequencer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmill.functions.dna import count_q30, length_or_zero
from cellmill.operators.demux import SAMPLE, demultiplex
from cellmill.operators.trimming import extract_insert, is_long_enough, trim
from cellmill.sources.folders import write_parquet
from cellmill.sources.ledger import Commit, KeyedTable, Ledger
from cellmill.sources.tables import SCHEMAS
from cellmill.streaming.sink import start_ledger_sink
from cellmill.workspace import checkpoint

_READS_SCHEMA = """
    read_id bigint, run_id string, project_id string, sample_id string,
    insert_seq string, insert_qual string, called_at timestamp"""

_YIELD_SCHEMA = """
    run_id string, hour_start timestamp, n_reads bigint, n_trimmed bigint, cdna_bases bigint, q30_bases bigint"""


def demultiplex_stream(
    reads: DataFrame, sheets: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Demultiplex, trim and deduplicate reads, and write them partitioned by run and project.

    ``sheets`` is the output of ``get_valid_sample_sheets``. Reads from runs without a valid sheet are quarantined
    unchanged, so they can be reprocessed once the sheet is corrected.
    """
    is_quarantined = F.col("project_id").isNull()
    trimmed = trim(
        demultiplex(reads, sheets, keep_other_runs=True), qualities="r3_qual"
    )
    deduplicated = (
        trimmed.filter(is_quarantined | is_long_enough(F.col("insert_seq")))
        .withColumn("untouched", F.when(is_quarantined, F.struct(*reads.columns)))
        .select(
            "read_id", *SAMPLE, "insert_seq", "insert_qual", "called_at", "untouched"
        )
        .dropDuplicates(["read_id"])
    )

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        partition_columns = {"run": F.col("run_id"), "project": F.col("project_id")}
        assigned = (
            batch.filter(~is_quarantined)
            .drop("untouched")
            .withColumns(partition_columns)
        )
        write_parquet(
            assigned,
            f"{commit.path}/reads",
            list(partition_columns),
            ["sample_id", "read_id"],
        )
        write_parquet(
            batch.filter(is_quarantined).select("untouched.*"),
            f"{commit.path}/set_aside",
        )

    return start_ledger_sink(
        deduplicated, Ledger(reads.sparkSession, store_dir), append_batch, interval
    )


def load_streamed_reads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the trimmed reads written by ``demultiplex_stream``, including undetermined reads."""
    return Ledger(spark, store_dir).read("reads", _READS_SCHEMA)


def load_quarantined_reads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the reads that ``demultiplex_stream`` quarantined because their run had no valid sample sheet."""
    return Ledger(spark, store_dir).read("set_aside", SCHEMAS["cluster_reads"])


def track_hourly_yield(
    reads: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain read, usable insert and base quality counts per run and UTC hour. Late rows update their window."""
    metrics = {
        "n_reads": F.lit(1),
        "n_trimmed": is_long_enough(extract_insert(F.col("r3"))).cast("int"),
        "cdna_bases": length_or_zero(F.col("r3")),
        "q30_bases": count_q30(F.col("r3_qual")),
    }
    hourly_yield = (
        reads.withColumns(metrics)
        .select("read_id", "run_id", "called_at", *metrics)
        .dropDuplicates(["read_id"])
        .groupBy("run_id", F.window("called_at", "1 hour"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select("run_id", F.col("window.start").alias("hour_start"), *metrics)
    )
    table = _yield_table(reads.sparkSession, store_dir)
    return start_ledger_sink(hourly_yield, table.ledger, table.upsert, interval)


def load_hourly_yield(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the table maintained by ``track_hourly_yield``."""
    return _yield_table(spark, store_dir).read()


def _yield_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(
        Ledger(spark, store_dir), "hours", _YIELD_SCHEMA, ["run_id", "hour_start"]
    )
