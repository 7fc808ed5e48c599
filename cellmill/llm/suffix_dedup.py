"""Remove long byte strings that occur more than once in a corpus, using one suffix array per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kernels import Columns, map_partitions, map_shards
from cellmill.llm.passages import COPIES_PER_SHARD, SlidingWindows
from cellmill.llm.suffix_array import build_lcp_array, build_suffix_array
from cellmill.llm.texts import TextBuffer, ngram_hashes, mix64

_SHARD_BYTES = 2**19
_BUCKETS_PER_SHARD = 16
_REPORTED = -1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, copies_per_shard: int = COPIES_PER_SHARD
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once, within or across documents.

    Returns ``doc_id``, ``kept`` (the remaining bytes; a removal may split a multi-byte character), ``n_bytes``,
    ``n_removed`` and the maximal removed ``spans``. All occurrences are removed, including the first. They may
    overlap, never cross document boundaries, and are detected against the original input.

    Candidate passages are partitioned into shards, where equal substrings are adjacent in the suffix array. A
    passage with more than ``copies_per_shard`` copies is split across several shards, whose sorted suffixes are
    then merged using binary search. This setting bounds task memory and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Rows with a null ID are dropped, rows are
    deduplicated by ID (keeping the maximum text), other columns are ignored, and empty input gives empty output.
    """
    documents = select_unique_docs(docs)
    windows = SlidingWindows(min_bytes, of_words=False)
    span_schema = "doc_id bigint, start bigint, stop bigint"
    shard_results = materialize(
        map_shards(
            windows.shared_passages(documents, copies_per_shard),
            F.xxhash64("home", "n_shards", "shard_no"),
            partial(_search_shard, width=min_bytes),
            f"{span_schema}, bucket bigint, run binary",
            _SHARD_BYTES,
        )
    )
    runs = (
        shard_results.filter("run IS NOT NULL")
        .select("bucket", "run")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    cross_shard_spans = materialize(
        map_partitions(runs, partial(_merge_buckets, width=min_bytes), span_schema)
    )
    local_spans = shard_results.filter("doc_id IS NOT NULL").select(
        *cross_shard_spans.columns
    )
    return windows.remove(
        documents, local_spans.union(cross_shard_spans)
    ).withColumnRenamed("n_symbols", "n_bytes")


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Yield the duplicate spans within the shard, then sorted runs of substrings that may occur in other shards."""
    encoded = shard["passage"].dictionary_encode()
    texts = TextBuffer.of(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    suffix_array = build_suffix_array(texts.array, width)
    substring_ids = np.cumsum(build_lcp_array(texts.array, suffix_array, width) < width)

    # Identical passages are indexed once, so weight each suffix by its passage's copy count, or zero if too short.
    is_long_enough = ragged.coverage_mask(
        texts.bounds[:-1], texts.bounds[1:] - width + 1, len(suffix_array)
    )
    weights = (
        np.repeat(np.bincount(text_ids), np.diff(texts.bounds)) * is_long_enough
    )[suffix_array]
    valid_suffixes = np.flatnonzero(weights)
    positions = suffix_array[valid_suffixes]
    group_bounds = ragged.run_bounds(substring_ids[valid_suffixes])
    is_duplicate = ragged.sums(weights[valid_suffixes], group_bounds) > 1

    is_duplicate_start = np.zeros(len(suffix_array), bool)
    is_duplicate_start[positions] = np.repeat(is_duplicate, np.diff(group_bounds))
    starts, stops = ragged.find_true_runs(is_duplicate_start, texts.bounds)
    span_bounds = np.searchsorted(starts, texts.bounds)
    n_spans = np.diff(span_bounds)[text_ids]
    rows = ragged.parent_indices(n_spans)
    span_indices = ragged.expand_ranges(span_bounds[text_ids], n_spans)
    shifts = (shard["start"].to_numpy() - texts.bounds[text_ids])[rows]
    yield {
        "doc_id": shard["doc_id"].take(rows),
        "start": starts[span_indices] + shifts,
        "stop": stops[span_indices] + shifts + width - 1,
    }

    metadata = shard.drop_columns("passage").take(
        np.unique(text_ids, return_index=True)[1]
    )
    yield from _partition_sorted_runs(
        texts, metadata, positions[group_bounds[:-1]], is_duplicate, width
    )


def _partition_sorted_runs(
    texts: TextBuffer,
    metadata: pa.RecordBatch,
    positions: np.ndarray,
    is_duplicate: np.ndarray,
    width: int,
) -> Iterator[Columns]:
    """Hash-partition the distinct substrings of multi-shard passages into buckets, preserving suffix order."""
    doc_ids, starts, partition_keys, n_shards = (
        metadata[name].to_numpy() for name in ("doc_id", "start", "home", "n_shards")
    )
    is_multi_shard = np.repeat(n_shards > 1, np.diff(texts.bounds))[positions]
    if not is_multi_shard.any():
        return
    positions = positions[is_multi_shard]
    is_duplicate = is_duplicate[is_multi_shard]
    text_ids = ragged.parent_indices_at(texts.bounds, positions)
    base_buckets = mix64(
        mix64(partition_keys.view(np.uint64)) + n_shards.view(np.uint64)
    ).view(np.int64)
    hashes = ngram_hashes(texts.array, width).view(np.int64)[positions]
    buckets = base_buckets[text_ids] + hashes % (
        n_shards[text_ids] * _BUCKETS_PER_SHARD
    )
    doc_offsets = np.where(
        is_duplicate, _REPORTED, positions - texts.bounds[text_ids] + starts[text_ids]
    )

    substrings = np.ndarray(
        len(texts.data) - width + 1, f"S{width}", texts.data, strides=(1,)
    )
    order = np.argsort(buckets, kind="stable")
    for begin, end in pairwise(ragged.run_bounds(buckets[order])):
        indices = order[begin:end]
        run = np.rec.fromarrays(
            [
                substrings[positions[indices]],
                doc_ids[text_ids[indices]],
                doc_offsets[indices],
            ],
            dtype=_entry_dtype(width),
        )
        yield {"bucket": buckets[indices[:1]], "run": [run.tobytes()]}


def _entry_dtype(width: int) -> np.dtype:
    """Return the dtype for a substring and its only known location. ``start`` is ``_REPORTED`` for known duplicates."""
    return np.dtype([("string", f"S{width}"), ("doc_id", "<i8"), ("start", "<i8")])


def _merge_buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["run"].to_pylist())
    )
    for _, bucket in groupby(rows, itemgetter(0)):
        if duplicates := list(
            _find_duplicate_entries(
                np.frombuffer(bytearray(run), _entry_dtype(width)) for _, run in bucket
            )
        ):
            entries = np.concatenate(duplicates)
            yield {
                "doc_id": entries["doc_id"].copy(),
                "start": entries["start"].copy(),
                "stop": entries["start"] + width,
            }


def _find_duplicate_entries(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge sorted runs and yield the unreported entries whose substring occurs in more than one run.

    Runs of similar length are merged as they arrive, so a substring found in every shard does not accumulate in memory.
    """
    stack: list[np.ndarray] = []
    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield from _merge_last_two_runs(stack)
    while len(stack) > 1:
        yield from _merge_last_two_runs(stack)


def _merge_last_two_runs(stack: list[np.ndarray]) -> Iterator[np.ndarray]:
    incoming, base = stack.pop(), stack.pop()
    rows = np.searchsorted(base["string"], incoming["string"])
    is_duplicate = base["string"][np.minimum(rows, len(base) - 1)] == incoming["string"]
    duplicates = np.concatenate([base[rows[is_duplicate]], incoming[is_duplicate]])
    base["start"][rows[is_duplicate]] = _REPORTED
    stack.append(np.insert(base, rows[~is_duplicate], incoming[~is_duplicate]))
    if len(unreported := duplicates[duplicates["start"] != _REPORTED]):
        yield unreported
