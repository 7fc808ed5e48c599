"""Alignment record store that supports lookups by region or by cell without a full scan or a second copy of the data.

No single sort order serves both kinds of query, so files are clustered along two dimensions. Cells are hashed into
about as many buckets as there are files per bucket, and each bucket is sorted by genomic position. A cell then falls
in one bucket and a region in about one file per bucket, so either query reads about sqrt(n) of the n files. An index
holds the min/max cell key and position of every file. Queries are joined to it first to prune non-overlapping files.

A *delivery* is one ``batch_no`` of one library, and contains all records of its reads. Each commit to the store's
ledger writes a set of deliveries in this layout, as a *segment*. The commit also holds the index of all active
segments, and the digest and segment of every delivery.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.cells import CELL_KEY
from cellmill.operators.changes import compute_group_digests
from cellmill.operators.hits import decode_records, get_first_records
from cellmill.operators.intervals import overlap_join, overlap_semi_join
from cellmill.operators.joins import (
    LookupTable,
    lookup_join,
    get_shuffle_partition_count,
)
from cellmill.sources.folders import write_parquet
from cellmill.sources.ledger import Commit, Ledger
from cellmill.sources.tables import SCHEMAS, empty_table
from cellmill.workspace import checkpoint, run_concurrently

RECORDS_PER_FILE = 2**21
STORED_SCHEMA = (
    f"{SCHEMAS['sam_alignments']}, is_hit boolean, end_pos bigint, strand string"
)
DELIVERY_KEY = ("sample_id", "batch_no")

_COMMIT_LABEL = "alignments"
_INDEX_SCHEMA = """
    segment string, file_name string, seqname string, start_pos bigint, end_pos bigint, first_cell int, last_cell int"""
_DELIVERIES_SCHEMA = "segment string, sample_id string, batch_no int, digest string"
_NUM_CELL_KEYS = 2**24
# Longer hits (e.g. spliced ones) are stored together. Otherwise each would widen the range of the file it starts in.
_LONG_SPAN_THRESHOLD = 2**12


@dataclass(frozen=True)
class _SegmentTables:
    """Metadata tables for a set of segments."""

    index: DataFrame
    deliveries: DataFrame

    @classmethod
    def of(cls, ledger: Ledger, commits: list[Commit]) -> _SegmentTables:
        return cls(
            ledger.read("index", _INDEX_SCHEMA, commits),
            ledger.read("deliveries", _DELIVERIES_SCHEMA, commits),
        )


def store_alignments(
    records: DataFrame, store_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> AlignmentStore:
    """Overwrite the store with the deduplicated, decoded records, each tagged with its read's cell barcode."""
    ledger = Ledger(records.sparkSession, store_dir)
    deliveries = compute_group_digests(records, *DELIVERY_KEY)
    empty_tables = _SegmentTables.of(ledger, [])
    return _commit_segment(
        ledger, empty_tables, _decode_for_storage(records), deliveries, records_per_file
    )


def update_alignments(
    records: DataFrame, store_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> AlignmentStore:
    """Upsert the deliveries in ``records``, creating the store if needed. Other stored deliveries are retained.

    A delivery already stored with the same records, ignoring order and duplicates, is skipped. New deliveries are
    written as a new segment without reading any stored record files. A changed delivery (e.g. with late-arriving
    records) replaces the stored version, and the rest of its segment is rewritten with it.
    """
    ledger = Ledger(records.sparkSession, store_dir)
    if not ledger.commits:
        return store_alignments(records, store_dir, records_per_file)
    store = AlignmentStore(ledger.spark, store_dir)
    changed = compute_group_digests(records, *DELIVERY_KEY).join(
        store.deliveries, [*DELIVERY_KEY, "digest"], "left_anti"
    )
    upserts = LookupTable(changed, DELIVERY_KEY)
    if not upserts.n_rows:
        return store

    stale_segments = (
        upserts.join_to(store.deliveries, "left_semi").select("segment").distinct()
    )
    is_stale = F.col("segment").isin(
        [segment for (segment,) in stale_segments.collect()]
    )
    unchanged_records = upserts.join_to(
        store.open_files(store.index.filter(is_stale)), "left_anti"
    )
    unchanged_deliveries = upserts.join_to(
        store.deliveries.filter(is_stale).drop("segment"), "left_anti"
    )
    return _commit_segment(
        ledger,
        _SegmentTables(
            store.index.filter(~is_stale), store.deliveries.filter(~is_stale)
        ),
        _decode_for_storage(upserts.join_to(records, "left_semi")).unionByName(
            unchanged_records
        ),
        upserts.table.unionByName(unchanged_deliveries),
        records_per_file,
    )


def compact_alignments(
    spark: SparkSession, store_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> AlignmentStore:
    """Compact all segments into one, since queries read files from each segment. Already open stores remain valid."""
    ledger = Ledger(spark, store_dir)
    store = AlignmentStore(spark, store_dir)
    if store.deliveries.select("segment").distinct().count() <= 1:
        return store
    records = store.open_files(store.index)
    deliveries = store.deliveries.drop("segment")
    return _commit_segment(
        ledger, _SegmentTables.of(ledger, []), records, deliveries, records_per_file
    )


class AlignmentStore:
    """The latest committed snapshot of a store, with its ``index`` and ``deliveries``. Readable from any session."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        ledger = Ledger(spark, store_dir)
        commit = ledger.newest(_COMMIT_LABEL)
        if commit is None:
            raise FileNotFoundError(
                f"There is no finished alignment store under {store_dir}"
            )
        self._spark, self._folder = spark, ledger.path
        tables = _SegmentTables.of(ledger, [commit])
        self.index = tables.index
        self.deliveries = tables.deliveries

    def region(self, seqname: str, start_pos: int, end_pos: int) -> DataFrame:
        """Return the hits whose span, including gaps, overlaps a closed interval, for all samples and both strands."""
        overlaps = (
            (F.col("seqname") == seqname)
            & (F.col("start_pos") <= end_pos)
            & (F.col("end_pos") >= start_pos)
        )
        return self.open_files(self.index.filter(overlaps)).filter(overlaps)

    def cell(self, sample_id: str, cb: str) -> DataFrame:
        """Return all records for a cell's reads, including unmapped and secondary records."""
        in_key_range = _cell_key(F.lit(sample_id), F.lit(cb)).between(
            F.col("first_cell"), F.col("last_cell")
        )
        matches_cell = (F.col("sample_id") == sample_id) & (F.col("cb") == cb)
        return self.open_files(self.index.filter(in_key_range)).filter(matches_cell)

    def regions(self, requests: DataFrame) -> DataFrame:
        """Run ``region`` for a materialized table of requests in one scan, passing their extra columns through."""
        ranges = _clear_strand(requests)
        files = overlap_semi_join(
            _clear_strand(self.index.dropna(subset="seqname")),
            ranges,
            ["file_name", "seqname"],
        )
        return overlap_join(self.open_files(files).filter("is_hit"), ranges).drop(
            "other_start", "other_end"
        )

    def cells(self, requests: DataFrame) -> DataFrame:
        """Run ``cell`` for a materialized table of requests in one scan, passing their extra columns through."""

        def to_key_intervals(
            df: DataFrame, min_key: Column, max_key: Column
        ) -> DataFrame:
            bounds = {
                "start_pos": min_key.cast("long"),
                "end_pos": max_key.cast("long"),
            }
            return _clear_strand(
                df.filter(min_key.isNotNull()).withColumns(
                    {"seqname": F.lit(""), **bounds}
                )
            )

        file_ranges = to_key_intervals(
            self.index, F.col("first_cell"), F.col("last_cell")
        )
        files = overlap_semi_join(
            file_ranges,
            to_key_intervals(requests, _cell_key(), _cell_key()),
            ["file_name"],
        )
        return lookup_join(
            self.open_files(files), requests.distinct(), CELL_KEY, "inner"
        )

    def open_files(self, files: DataFrame) -> DataFrame:
        """Scan the files listed in the given ``index`` rows. As with any scan, only file names reach the driver."""
        file_rows = files.select("segment", "file_name").distinct().collect()
        paths = [
            f"{self._folder}/{segment}/records/{file_name}"
            for segment, file_name in file_rows
        ]
        if not paths:
            return empty_table(self._spark, STORED_SCHEMA)
        return self._spark.read.schema(STORED_SCHEMA).parquet(*paths)


def _decode_for_storage(records: DataFrame) -> DataFrame:
    tagged = (
        records.drop("cb")
        .distinct()
        .join(get_first_records(records, ["cb"]), "read_id")
    )
    return decode_records(tagged).drop("match_length")


def _commit_segment(
    ledger: Ledger,
    kept: _SegmentTables,
    decoded: DataFrame,
    deliveries: DataFrame,
    records_per_file: int,
) -> AlignmentStore:
    """Write a new segment and commit a snapshot containing it and the ``kept`` segments."""
    spark, decoded = ledger.spark, checkpoint(decoded)
    n_files = max(
        math.ceil(decoded.count() / records_per_file),
        get_shuffle_partition_count(spark),
    )
    fallback_key = F.pmod(F.hash("read_id"), F.lit(_NUM_CELL_KEYS))
    bucket = F.floor(
        F.coalesce(_cell_key(), fallback_key) / _NUM_CELL_KEYS * math.isqrt(n_files)
    )
    sort_keys = [
        bucket,
        F.col("end_pos") - F.col("start_pos") > _LONG_SPAN_THRESHOLD,
        "seqname",
        "start_pos",
        "read_id",
        "hit_no",
    ]

    def append_segment_rows(
        table: DataFrame, new_rows: DataFrame, commit: Commit
    ) -> DataFrame:
        return table.unionByName(
            new_rows.withColumn("segment", F.lit(commit.name))
        ).hint("rebalance")

    def write_records(commit: Commit) -> None:
        records_dir = f"{commit.path}/records"
        decoded.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        ).write.parquet(records_dir)
        by_file = (
            spark.read.schema(STORED_SCHEMA)
            .parquet(records_dir)
            .groupBy("_metadata.file_name", "seqname")
        )
        index = by_file.agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.min(_cell_key()).alias("first_cell"),
            F.max(_cell_key()).alias("last_cell"),
        )
        write_parquet(
            append_segment_rows(kept.index, index, commit), f"{commit.path}/index"
        )

    def write_segment(commit: Commit) -> None:
        all_deliveries = append_segment_rows(kept.deliveries, deliveries, commit)
        run_concurrently(
            spark,
            lambda: write_records(commit),
            lambda: write_parquet(all_deliveries, f"{commit.path}/deliveries"),
        )

    ledger.commit(_COMMIT_LABEL, write_segment)
    return AlignmentStore(spark, ledger.path)


def _cell_key(sample_id: Column | str = "sample_id", cb: Column | str = "cb") -> Column:
    return F.when(F.isnotnull(cb), F.pmod(F.hash(sample_id, cb), F.lit(_NUM_CELL_KEYS)))


def _clear_strand(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("strand", F.lit(None).cast("string"))
