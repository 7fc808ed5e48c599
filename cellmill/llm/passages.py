"""Shard a corpus so that identical text windows are co-located, and remove the duplicate spans found.

Comparing all pairs of shards is quadratic. Instead, each window is keyed by its *anchor*, the half-length
substring with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken 2003). Identical windows have the same
anchor, and adjacent windows usually share one. A window with a unique anchor cannot be a duplicate. All other
windows are partitioned by their anchor's ``home``, the lowest ID of any text block containing it, so a long
duplicate is shuffled as a single passage. Hashes are used only for partitioning, never to test texts for equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.frames import SaltedGroups, required_partitions, materialize
from cellmill.llm.kernels import Columns, map_text_chunks
from cellmill.llm.texts import TextBuffer, ngram_hashes

COPIES_PER_SHARD = 128

_BLOCK_BITS = 11
_SLICE_SIZE = 2**17


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``width`` symbols over a text. Symbols are words if ``of_words`` is set, otherwise bytes."""

    width: int
    of_words: bool

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ValueError("A window must be at least two symbols wide.")

    def shared_passages(self, documents: DataFrame, copies_per_shard: int) -> DataFrame:
        """Extract passages of candidate duplicate windows. Each candidate window is in exactly one passage.

        Returns ``doc_id``, ``start`` (in symbols), ``passage``, ``home``, ``n_shards`` and ``shard_no``. Identical
        windows have the same ``home`` and ``n_shards``. ``n_shards`` is 1 unless the anchor occurs more than
        ``copies_per_shard`` times, in which case its passages are salted across shards that the caller must compare.
        """
        if copies_per_shard < 2:
            raise ValueError("A shard must hold at least two copies.")
        kernels = _WindowKernels(self.width, self.of_words)
        schema = "anchor bigint, doc_id bigint, start int, n_windows int, n_anchors int"
        runs = materialize(
            map_text_chunks(documents, kernels.anchor_runs, schema, _SLICE_SIZE)
        )
        block_id = F.shiftleft("doc_id", 20).bitwiseXOR(
            F.shiftright("start", _BLOCK_BITS)
        )

        by_anchor = SaltedGroups(runs, ["anchor"], ["doc_id", "start"])
        anchor_stats = by_anchor.totals(
            home=F.min(block_id), n_runs=F.count("*"), n_copies=F.sum("n_anchors")
        )
        shared_anchors = anchor_stats.filter("n_copies > 1").withColumn(
            "n_shards", required_partitions(F.col("n_runs"), copies_per_shard)
        )
        sharded_runs = by_anchor.join(materialize(shared_anchors)).withColumn(
            "shard_no", F.pmod(F.xxhash64(block_id), "n_shards")
        )
        sharded_runs = materialize(
            sharded_runs.select(
                "doc_id", "start", "n_windows", "home", "n_shards", "shard_no"
            )
        )

        schema = "doc_id bigint, start bigint, passage binary, home bigint, n_shards bigint, shard_no bigint"
        return map_text_chunks(
            documents.join(_collect_per_document(sharded_runs, "runs"), "doc_id"),
            kernels.cut_passages,
            schema,
        )

    def remove(self, documents: DataFrame, spans: DataFrame) -> DataFrame:
        """Remove spans (``doc_id``, ``start``, ``stop``, in symbols) from the documents.

        Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_symbols``, ``n_removed`` and the merged ``spans``.
        """
        with_spans = documents.join(
            _collect_per_document(spans.select("doc_id", "start", "stop"), "spans"),
            "doc_id",
            "left",
        )
        schema = """doc_id bigint, kept binary, n_symbols bigint, n_removed bigint,
            spans array<struct<start: bigint, stop: bigint>>"""
        return map_text_chunks(
            with_spans, _WindowKernels(self.width, self.of_words).remove_spans, schema
        )


@dataclass(frozen=True)
class _WindowKernels:
    """Executor-side kernels for ``SlidingWindows``.

    Serializing a method also serializes its class and everything the class references. This class must therefore
    not reference driver-side code that builds or materializes DataFrames, whose locks and sessions cannot be pickled.
    """

    width: int
    of_words: bool

    def anchor_runs(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield runs of consecutive windows sharing an anchor. In periodic text, the anchor can repeat within a run."""
        texts = TextBuffer.of(chunk["text"])
        words = texts.words() if self.of_words else None
        symbols, bounds = (
            (texts.hashes(words), words.bounds)
            if words
            else (texts.array, texts.bounds)
        )
        for offset in range(0, len(symbols) - self.width + 1, _SLICE_SIZE):
            symbol_slice = symbols[offset : offset + _SLICE_SIZE + self.width - 1]
            anchors, doc_indices, starts, n_windows = _winnow(
                symbol_slice, bounds - offset, self.width
            )
            run_bounds = ragged.run_bounds(doc_indices, anchors, starts >> _BLOCK_BITS)
            yield {
                "anchor": anchors[run_bounds[:-1]].view(np.int64),
                "doc_id": chunk["doc_id"].take(doc_indices[run_bounds[:-1]]),
                "start": starts[run_bounds[:-1]],
                "n_windows": ragged.sums(n_windows, run_bounds),
                "n_anchors": np.diff(run_bounds),
            }

    def cut_passages(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Merge adjacent runs assigned to the same shard and extract their text."""
        texts = TextBuffer.of(chunk["text"])
        doc_indices, runs = _flatten_struct_lists(chunk["runs"])
        shard_keys = {name: runs[name] for name in ("home", "n_shards", "shard_no")}
        n_skipped = runs["start"] - ragged.lengths_to_bounds(runs["n_windows"])[:-1]
        passage_bounds = ragged.run_bounds(doc_indices, n_skipped, *shard_keys.values())
        first_runs = passage_bounds[:-1]
        doc_indices = doc_indices[passage_bounds[:-1]]

        words = texts.words() if self.of_words else None
        starts = (words or texts).bounds[doc_indices] + runs["start"][first_runs]
        stops = starts + ragged.sums(runs["n_windows"], passage_bounds) + self.width - 1
        passages = (
            texts.slices(words.starts[starts], words.stops[stops - 1])
            if words
            else texts.slices(starts, stops)
        )
        location = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": runs["start"][first_runs],
        }
        yield location | {"passage": passages} | {
            name: values[first_runs] for name, values in shard_keys.items()
        }

    def remove_spans(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = TextBuffer.of(chunk["text"])
        words = texts.words() if self.of_words else None
        bounds = (words or texts).bounds
        doc_indices, spans = _flatten_struct_lists(chunk["spans"])
        is_removed = ragged.coverage_mask(
            bounds[doc_indices] + spans["start"],
            bounds[doc_indices] + spans["stop"],
            bounds[-1],
        )
        starts, stops = ragged.find_true_runs(is_removed, bounds)
        remaining = (
            texts.without(words.starts[starts], words.stops[stops - 1])
            if words
            else texts.without(starts, stops)
        )
        span_bounds = np.searchsorted(starts, bounds)
        doc_starts = bounds[ragged.parent_indices_at(bounds, starts)]
        yield {
            "doc_id": chunk["doc_id"],
            "kept": remaining.to_arrow(),
            "n_symbols": np.diff(bounds),
            "n_removed": ragged.sums(stops - starts, span_bounds),
            "spans": ragged.to_list_array(
                span_bounds,
                ragged.to_struct_array(
                    start=starts - doc_starts, stop=stops - doc_starts
                ),
            ),
        }


def _winnow(
    symbols: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, document index, start and window count of each run that selects the same n-gram."""
    hashes = ngram_hashes(symbols, width // 2)
    # Replace the low bits of each hash with its position, so the sliding minimum also gives the argmin.
    position_bits = (_SLICE_SIZE + width).bit_length()
    window_mins = (hashes >> position_bits << position_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_compared = 1
    n_candidates = width - width // 2 + 1
    while step := min(n_compared, n_candidates - n_compared):
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        n_compared += step

    is_run_start = np.append(ragged.is_first(window_mins), True)
    is_run_start[
        np.clip(np.concatenate([bounds, bounds - width + 1]), 0, len(window_mins))
    ] = True
    run_bounds = np.flatnonzero(is_run_start)
    doc_indices = ragged.parent_indices_at(bounds, run_bounds[:-1])
    is_within_doc = run_bounds[:-1] + width <= bounds[doc_indices + 1]
    starts = run_bounds[:-1][is_within_doc]
    doc_indices = doc_indices[is_within_doc]
    anchors = hashes[window_mins[starts] & (2**position_bits - 1)]
    return (
        anchors,
        doc_indices,
        starts - bounds[doc_indices],
        np.diff(run_bounds)[is_within_doc],
    )


def _collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect the non-key columns into one sorted array of structs per document, bounded by its text length.

    The result is hinted for a sort-merge join: it grows with the corpus and is far larger than the Parquet size
    Spark would use to decide whether to broadcast it.
    """
    sorted_structs = F.sort_array(F.collect_list(F.struct(*df.drop("doc_id").columns)))
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_structs.alias(output_col))
        .hint("merge")
    )


def _flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    structs = lists.flatten()
    row_indices = ragged.parent_indices(lists.value_lengths().fill_null(0).to_numpy())
    return row_indices, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
