"""Pair read segments incrementally as FASTQ files arrive.

Segments are buffered in Spark's keyed state, and a read is written by the batch that contains its last segment. It
remains in state because a late duplicate record may take precedence; the read is then written again as a revision.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmill.operators.joins import lookup_join
from cellmill.operators.mates import (
    READ_KEY,
    pivot_segments,
    join_mates,
    orphan_reads,
    filter_complete_reads,
)
from cellmill.sources.fastq import (
    RECORD_LINES,
    label_files,
    parse_records,
    filter_read_file_lines,
    with_invalid_reason,
)
from cellmill.sources.folders import write_parquet
from cellmill.sources.ledger import Commit, Ledger
from cellmill.streaming.sink import start_ledger_sink
from cellmill.workspace import checkpoint, run_concurrently

_SEQUENCE_COLUMNS = ("bc_seq", "bc_qual", "cdna_seq", "cdna_qual")
_PAIRED_SCHEMA = ", ".join(
    [*(f"{name} string" for name in (*READ_KEY, *_SEQUENCE_COLUMNS)), "commit_no int"]
)
_PENDING_SCHEMA = ", ".join(
    [*(f"{name} string" for name in READ_KEY), "missing_segments array<string>"]
)
_RECORD_SCHEMA = ", ".join(
    [
        "file_path string",
        "record_no bigint",
        *(f"{name} string" for name in RECORD_LINES),
    ]
)
_LINES_PER_BLOCK = 2**16


def pair_mates_stream(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Pair each micro-batch's records with pending ones, which never expire. Batches must contain whole files.

    Each commit holds the batch's ``completed`` and ``revised`` reads, its ``broken_records``, and the keys of all
    reads that are still ``waiting``. A batch never scans the completed reads of earlier batches.
    """
    ledger = Ledger(lines.sparkSession, store_dir)
    block = F.expr(f"(line_no - 1) div {_LINES_PER_BLOCK}")
    blocks = (
        filter_read_file_lines(lines)
        .withColumn("block", block)
        .groupBy("file_path", "block")
    )
    records = parse_records(
        label_files(
            with_invalid_reason(
                blocks.applyInArrow(_group_lines_into_records, _RECORD_SCHEMA)
            )
        )
    )
    # current_timestamp() is the micro-batch timestamp. Each malformed record passes through as its own group.
    timestamped = records.withColumn("batch", F.current_timestamp())
    pivoted = pivot_segments(
        timestamped,
        [*READ_KEY, "broken"],
        is_from_one_batch=F.min("batch") == F.max("batch"),
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        batch = checkpoint(join_mates(batch))
        pending_reads = _load_pending_reads(ledger)
        reads = batch.filter("broken is null")
        complete_reads = (
            filter_complete_reads(reads)
            .join(pending_reads, list(READ_KEY), "left")
            .withColumn("commit_no", F.lit(commit.number))
        )
        is_new = F.col("is_from_one_batch") | F.col("missing_segments").isNotNull()
        tables = {
            "completed": complete_reads.filter(is_new).select(
                *READ_KEY, *_SEQUENCE_COLUMNS, "commit_no"
            ),
            "revised": complete_reads.filter(~is_new).select(
                *READ_KEY, *_SEQUENCE_COLUMNS, "commit_no"
            ),
            "waiting": pending_reads.join(reads, list(READ_KEY), "left_anti").union(
                orphan_reads(reads)
            ),
            "broken_records": batch.filter("broken is not null").select("broken.*"),
        }
        writes = (
            partial(write_parquet, table, f"{commit.path}/{name}")
            for name, table in tables.items()
        )
        run_concurrently(batch.sparkSession, *writes)

    return start_ledger_sink(pivoted, ledger, write_batch, interval)


def load_paired_reads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load all reads seen so far, with ``missing_segments`` for pending reads and sequences for complete ones.

    Only the few revised reads are aggregated to their latest version; all others are read as stored.
    """
    ledger = Ledger(spark, store_dir)
    latest_revision = F.max_by(
        F.struct(*_SEQUENCE_COLUMNS, "commit_no"), "commit_no"
    ).alias("newest")
    revised = (
        ledger.read("revised", _PAIRED_SCHEMA)
        .groupBy(*READ_KEY)
        .agg(latest_revision)
        .select(*READ_KEY, "newest.*")
    )
    unrevised = lookup_join(
        ledger.read("completed", _PAIRED_SCHEMA),
        revised.select(*READ_KEY),
        READ_KEY,
        "left_anti",
    )
    complete_reads = (
        unrevised.union(revised)
        .withColumn("missing_segments", F.array())
        .drop("commit_no")
    )
    return _load_pending_reads(ledger).unionByName(
        complete_reads, allowMissingColumns=True
    )


def load_malformed_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the file path, record number and rejection reason of every malformed record seen so far."""
    return Ledger(spark, store_dir).read(
        "broken_records", "file_path string, record_no bigint, reason string"
    )


def _load_pending_reads(ledger: Ledger) -> DataFrame:
    return ledger.read("waiting", _PENDING_SCHEMA, ledger.commits[-1:])


def _group_lines_into_records(lines: pa.Table) -> pa.Table:
    """Group a block of FASTQ lines into four-line records. A Spark aggregation would add a second stateful operator."""
    positions, line_offsets = np.divmod(
        lines["line_no"].to_numpy() - 1, len(RECORD_LINES)
    )
    positions, record_indices = np.unique(positions, return_inverse=True)
    row_indices = np.full((len(RECORD_LINES), len(positions)), -1)
    row_indices[line_offsets, record_indices] = np.arange(len(lines))
    columns = {
        name: lines["line_text"].take(pa.array(indices, mask=indices < 0))
        for name, indices in zip(RECORD_LINES, row_indices)
    }
    return pa.table(
        {
            "file_path": pa.repeat(lines["file_path"][0], len(positions)),
            "record_no": positions + 1,
        }
        | columns
    )
