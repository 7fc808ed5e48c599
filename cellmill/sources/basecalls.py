"""Read and decode base call (BCL) files: one per tile and cycle with a byte per cluster, plus a filter file per tile.

The low two bits of a call encode the base and the upper six the quality; zero is a no-call. In the filter
file, which is treated as cycle 0, an odd byte means that the cluster passed the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.arrays import slice_by_size
from cellmill.functions.text import substring_from
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.joins import LookupTable, broadcast_if_small
from cellmill.workspace import limit_arrow_batch_size

TILE_KEY = ("run_id", "lane", "tile")
SEGMENTS = ("r1", "i1", "r2", "r3")
_SEGMENT_LENGTHS = tuple(f"{segment}_cycles" for segment in SEGMENTS)

FILTER_HEADER_BYTES = 12
CYCLE_HEADER_BYTES = 4
QUALITY_OFFSET = 33

# Decode tiles in blocks of this many clusters, so a task never holds more than one file's worth of a tile.
CLUSTERS_PER_BLOCK = 8192
_MAX_CALLS_PER_BATCH = 2**20
_TILES_PER_FILTER = 1000

_CALL_COUNTS = ("n_a", "n_c", "n_g", "n_t", "n_n", "n_q30")

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_BYTE_TO_QUALITY = _BYTE_VALUES >> 2
_BYTE_TO_BASE = np.frombuffer(b"N" + (b"ACGT" * 64)[1:], dtype=np.uint8)
_BYTE_TO_COUNTS = np.column_stack(
    [
        *(_BYTE_TO_BASE == base for base in b"ACGTN"),
        _BYTE_TO_QUALITY >= 30,
        _BYTE_TO_QUALITY,
    ]
).astype(np.int64)

_BASECALL_PATH_PATTERN = r"([^/]+)/Data/Intensities/BaseCalls/L[0-9]+/(?:C([0-9]+)\.1/)?s_([0-9]+)_([0-9]+)\.(?:bcl|filter)\z"


def read_run_folders(spark: SparkSession, run_dirs: str | list[str]) -> DataFrame:
    """Read run folders of uncompressed per-tile files into the ``basecall_files`` table."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="s_*.{bcl,filter}"
    )
    files = reader.load(run_dirs).filter(F.col("path").rlike(_BASECALL_PATH_PATTERN))
    run_id, cycle_no, lane, tile = (
        F.regexp_extract("path", _BASECALL_PATH_PATTERN, group) for group in range(1, 5)
    )
    return files.select(
        run_id.alias("run_id"),
        lane.try_cast("int").alias("lane"),
        tile.try_cast("long").alias("tile"),
        F.coalesce(cycle_no.try_cast("int"), F.lit(0)).alias("cycle_no"),
        F.col("content").alias("file_bytes"),
        F.col("modificationTime").alias("written_at"),
    )


def validate_tiles(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per tile summarizing the files received, with a ``reason`` if it cannot be decoded.

    A tile is valid once its filter file and all of its run's cycle files are readable and have the same cluster
    count. Duplicate files do not affect any aggregate, so ``files`` may be a streaming DataFrame.
    """
    is_readable = F.col("file_bytes").isNotNull()
    is_filter = F.col("cycle_no") == 0
    file_stats = files.join(_get_run_layouts(runs), "run_id", "left").select(
        *TILE_KEY,
        "n_cycles",
        "written_at",
        F.when(is_readable, F.col("cycle_no")).alias("cycle_no"),
        F.when(
            F.col("cycle_no").between(0, F.col("n_cycles")), _clusters_in_file()
        ).alias("size"),
        F.when(
            is_filter,
            _count_odd_bytes(
                substring_from(F.col("file_bytes"), FILTER_HEADER_BYTES + 1)
            ),
        ).alias("passing"),
    )
    tiles = file_stats.groupBy(*TILE_KEY).agg(
        F.max("n_cycles").alias("n_cycles"),
        F.collect_set("cycle_no").alias("cycles"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("passing").alias("passing"),
        F.max("written_at").alias("last_written_at"),
    )
    reason = (
        F.when(F.col("n_cycles").isNull(), "unknown_run")
        .when(~F.array_contains("cycles", 0), "missing_filter")
        .when(
            F.expr(
                "size(filter(cycles, cycle -> cycle between 1 and n_cycles)) < n_cycles"
            ),
            "missing_cycles",
        )
        .when(F.col("smallest") != F.col("largest"), "unequal_sizes")
    )
    is_valid = F.col("reason").isNull()
    return tiles.withColumn("reason", reason).select(
        *TILE_KEY,
        F.size("cycles").cast("long").alias("n_files"),
        "last_written_at",
        is_valid.alias("is_ready"),
        F.when(is_valid, F.greatest("largest", F.lit(0)).cast("long")).alias(
            "n_clusters"
        ),
        F.when(is_valid, F.col("passing").cast("long")).alias("n_passing"),
        "reason",
    )


def unsound_tiles(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the invalid tiles that ``decode_clusters`` skips, with the reason."""
    return (
        validate_tiles(files, runs)
        .filter("not is_ready")
        .select(*TILE_KEY, "n_files", "reason")
    )


def find_files_without_reads(files: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the files of tiles that produced no decoded ``reads``; only those tiles can be invalid.

    Tiles are matched by key alone. If there are few, a tile filter is pushed down so the scan skips other files' bytes.
    """
    tiles = (
        files.select(*TILE_KEY)
        .distinct()
        .join(reads.select(*TILE_KEY).distinct(), list(TILE_KEY), "left_anti")
    )
    unmatched_tiles = LookupTable(tiles, TILE_KEY)
    if unmatched_tiles.n_rows <= _TILES_PER_FILTER:
        files = files.filter(
            F.col("tile").isin(
                list({row.tile for row in unmatched_tiles.table.collect()})
            )
        )
    return unmatched_tiles.join_to(files, "left_semi")


def decode_clusters(
    files: DataFrame, runs: DataFrame, clusters_per_block: int = CLUSTERS_PER_BLOCK
) -> DataFrame:
    """Return one read per passing cluster of each valid tile, with ``cluster_no`` and its four segments.

    A single shuffle groups the same slice of all of a tile's files. The file size is part of the grouping
    key, so a block is complete if and only if the tile is valid, which avoids a join to a list of valid tiles.
    """
    limit_arrow_batch_size(files.sparkSession)
    block_no = F.col("block_no")
    cycle_no = F.col("cycle_no")
    layouts = _get_run_layouts(runs)
    files_with_size = files.join(layouts, "run_id").withColumn(
        "size", _clusters_in_file()
    )
    file_blocks = files_with_size.filter(
        cycle_no.between(0, F.col("n_cycles")) & (F.col("size") > 0)
    ).withColumn(
        "block_no",
        F.explode(F.expr(f"sequence(0, int((size - 1) div {clusters_per_block}))")),
    )
    calls = F.substring(
        "file_bytes",
        _header_bytes() + block_no * clusters_per_block + 1,
        clusters_per_block,
    )
    # Slice before aggregating; otherwise every block's row would carry the whole file into the aggregation.
    blocks = (
        with_columns_evaluated_once(file_blocks, calls=calls)
        .groupBy(*TILE_KEY, "n_cycles", "size", "block_no")
        .agg(F.sort_array(F.collect_set(F.struct(cycle_no, "calls"))).alias("cycles"))
        .filter(F.size("cycles") == F.col("n_cycles") + 1)
        .select(
            *TILE_KEY,
            (block_no.cast("long") * clusters_per_block + 1).alias("first_cluster"),
            "cycles.calls",
        )
    )
    schema = "run_id string, lane int, tile bigint, cluster_no bigint, bases binary, qualities binary"
    return split_segments(blocks.mapInArrow(_transpose_blocks, schema), layouts)


def split_segments(clusters: DataFrame, runs: DataFrame) -> DataFrame:
    """Split ``bases`` and ``qualities`` into the four segments, using the segment lengths of the cluster's run."""
    columns, start = {}, F.lit(1)
    for segment, length in zip(SEGMENTS, map(F.col, _SEGMENT_LENGTHS)):
        columns[segment] = F.substring("bases", start, length).cast("string")
        columns[f"{segment}_qual"] = F.substring("qualities", start, length).cast(
            "string"
        )
        start += length
    segmented = clusters.join(
        runs.select("run_id", *_SEGMENT_LENGTHS), "run_id"
    ).withColumns(columns)
    return segmented.drop("bases", "qualities", *_SEGMENT_LENGTHS)


def compute_cycle_profile(files: DataFrame) -> DataFrame:
    """Compute base composition and quality per run, lane and cycle, over all calls in all files.

    Calls are counted map-side, so deduplication shuffles only a few numbers per file.
    """
    cycle_files = files.filter(
        (F.col("cycle_no") >= 1) & (F.length("file_bytes") > CYCLE_HEADER_BYTES)
    )
    count_calls_udf = F.arrow_udf(
        _count_calls,
        ", ".join(f"{name} bigint" for name in (*_CALL_COUNTS, "quality_sum")),
    )
    file_counts = cycle_files.select(
        *TILE_KEY, "cycle_no", count_calls_udf("file_bytes").alias("tally")
    )
    n_calls = F.sum(F.expr("n_a + n_c + n_g + n_t + n_n"))
    return (
        file_counts.select(*TILE_KEY, "cycle_no", "tally.*")
        .distinct()
        .groupBy("run_id", "lane", "cycle_no")
        .agg(
            n_calls.alias("n_calls"),
            *(F.sum(name).alias(name) for name in _CALL_COUNTS),
            (F.sum("quality_sum") / n_calls).alias("mean_quality"),
        )
    )


def _get_run_layouts(runs: DataFrame) -> DataFrame:
    """Return each run's segment lengths and total cycles, broadcast if small for joins to files or clusters."""
    n_cycles = sum(F.col(length).cast("long") for length in _SEGMENT_LENGTHS)
    return broadcast_if_small(
        runs.select("run_id", *_SEGMENT_LENGTHS, n_cycles.alias("n_cycles"))
    )


def _header_bytes() -> Column:
    return F.when(F.col("cycle_no") == 0, FILTER_HEADER_BYTES).otherwise(
        CYCLE_HEADER_BYTES
    )


def _clusters_in_file() -> Column:
    return F.length("file_bytes") - _header_bytes()


def _count_odd_bytes(content: Column) -> Column:
    even_bytes = "".join(f"\\x{value:02x}" for value in range(0, 256, 2))
    return F.length(
        F.regexp_replace(F.decode(content, "ISO-8859-1"), f"[{even_bytes}]+", "")
    )


def _transpose_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transpose cycle-by-cluster byte matrices into one row per passing cluster."""
    for batch in _limit_batch_size(batches):
        calls, cluster_numbers, read_lengths = [], [], []
        for block, first_cluster in zip(
            batch["calls"], batch["first_cluster"].to_pylist()
        ):
            matrix = np.frombuffer(b"".join(block.as_py()), np.uint8).reshape(
                len(block), -1
            )
            passing_indices = np.flatnonzero(matrix[0] & 1)
            calls.append(matrix[1:].T[passing_indices].ravel())
            cluster_numbers.append(first_cluster + passing_indices)
            read_lengths.append(len(block) - 1)
        n_passing = [len(block_clusters) for block_clusters in cluster_numbers]
        offsets = np.concatenate(
            [[0], np.cumsum(np.repeat(read_lengths, n_passing))]
        ).astype(np.int32)
        all_calls = np.concatenate(calls)
        tiles = batch.select(TILE_KEY).take(
            np.repeat(np.arange(batch.num_rows), n_passing)
        )
        yield (
            tiles.append_column("cluster_no", pa.array(np.concatenate(cluster_numbers)))
            .append_column(
                "bases", _build_binary_array(offsets, _BYTE_TO_BASE[all_calls])
            )
            .append_column(
                "qualities",
                _build_binary_array(offsets, (all_calls >> 2) + QUALITY_OFFSET),
            )
        )


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by number of calls to bound memory use, since decoding copies the calls several times."""
    for batch in batches:
        n_files = batch["calls"].value_lengths()
        n_clusters = pc.binary_length(pc.list_element(batch["calls"], 0))
        for row_slice in slice_by_size(
            n_files.to_numpy() * n_clusters.to_numpy(), _MAX_CALLS_PER_BATCH
        ):
            yield batch[row_slice]


def _build_binary_array(offsets: np.ndarray, characters: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(characters)],
    )


def _count_calls(files: pa.Array) -> pa.Array:
    histograms = np.zeros((len(files), 256), np.int64)
    for histogram, content in zip(histograms, files):
        histogram += np.bincount(
            np.frombuffer(content.as_buffer(), np.uint8, offset=CYCLE_HEADER_BYTES),
            minlength=256,
        )
    return pa.StructArray.from_arrays(
        list((histograms @ _BYTE_TO_COUNTS).T), [*_CALL_COUNTS, "quality_sum"]
    )
