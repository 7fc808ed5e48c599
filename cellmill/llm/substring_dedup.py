"""Remove long word sequences that already occur in an earlier document, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.fm_index import FMIndex
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kernels import Columns, Kernel, map_shards
from cellmill.llm.passages import COPIES_PER_SHARD, SlidingWindows
from cellmill.llm.texts import TextBuffer, ngram_hashes, mix64

_SHARD_BYTES = 3 * 2**20
_BUCKETS_PER_SHARD = 8
_ROUTING_COLUMNS = ["home", "n_shards", "shard_no"]
_RESULT_SCHEMA = """doc_id bigint, start bigint, stop bigint, home bigint, n_shards bigint, shard_no bigint,
    windows array<struct<doc_id: bigint, start: bigint, passage: binary, anchor: bigint>>"""


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, copies_per_shard: int = COPIES_PER_SHARD
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the maximal removed ``spans``, as word
    offsets. Words are split on any run of ASCII whitespace and compared without normalization. Duplicates are
    detected against the original input, and a sequence that repeats only within one document is kept.

    Candidate passages are partitioned into shards. Each shard is indexed and queried with its own passages, and
    every position with a match of at least ``min_words`` in an earlier document is reported. A passage with more
    than ``copies_per_shard`` copies is split across several shards; the first occurrences of its windows in each
    shard are then compared in a further round. This setting bounds task memory and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Rows with a null ID are dropped, rows are
    deduplicated by ID (keeping the maximum text), other columns are ignored, and empty input gives empty output.
    """
    documents = select_unique_docs(docs)
    windows = SlidingWindows(min_words, of_words=True)
    kernels = _DuplicateSearchKernels(min_words, copies_per_shard)

    def search_shards(df: DataFrame, kernel: Kernel) -> DataFrame:
        return materialize(
            map_shards(
                df, F.xxhash64(*_ROUTING_COLUMNS), kernel, _RESULT_SCHEMA, _SHARD_BYTES
            )
        )

    levels = [
        search_shards(
            windows.shared_passages(documents, copies_per_shard), kernels.among_passages
        )
    ]
    while not (
        unresolved := levels[-1]
        .filter("home IS NOT NULL")
        .select(*_ROUTING_COLUMNS, "windows")
    ).isEmpty():
        levels.append(search_shards(unresolved, kernels.among_windows))

    deduplicated = windows.remove(
        documents, reduce(DataFrame.union, levels).filter("doc_id IS NOT NULL")
    )
    text = F.col("kept").cast("string")
    n_words = F.col("n_symbols")
    return deduplicated.select(
        "doc_id", text.alias("text"), n_words.alias("n_words"), "n_removed", "spans"
    )


@dataclass(frozen=True)
class _DuplicateSearchKernels:
    """Kernels that yield a shard's duplicate spans, and the unresolved windows to compare at the next level."""

    width: int
    fan_in: int

    def among_passages(self, shard: pa.RecordBatch) -> Iterator[Columns]:
        yield from self._report(shard, *self._seen_earlier(shard))

    def among_windows(self, shard: pa.RecordBatch) -> Iterator[Columns]:
        """Search each window as its own passage, skipping those whose hash (``anchor``) is unique in the shard."""
        rows = ragged.parent_indices(shard["windows"].value_lengths().to_numpy())
        windows = pa.RecordBatch.from_struct_array(shard["windows"].flatten())
        for name in _ROUTING_COLUMNS:
            windows = windows.append_column(name, shard[name].take(rows))
        _, anchor_ids, n_copies = np.unique(
            windows["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        is_duplicate = np.zeros(len(windows), bool)
        if len(candidates := np.flatnonzero(n_copies[anchor_ids] > 1)):
            is_duplicate[candidates], _ = self._seen_earlier(windows.take(candidates))
        yield from self._report(windows, is_duplicate, np.arange(len(windows) + 1))

    def _seen_earlier(self, passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the windows that occur in an earlier document of the shard, and its per-passage bounds."""
        encoded = passages["passage"].dictionary_encode()
        texts = TextBuffer.of(encoded.dictionary)
        text_ids = encoded.indices.to_numpy()
        words = texts.words()
        symbols = (
            texts.slices(words.starts, words.stops)
            .dictionary_encode()
            .indices.to_numpy()
        )

        # Index and search identical passages only once, under the rank of their earliest document.
        doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
        min_ranks = np.full(len(encoded.dictionary), len(doc_ranks))
        np.minimum.at(min_ranks, text_ids, doc_ranks)
        match_lengths = FMIndex(
            symbols, words.bounds, min_ranks, self.width
        ).matching_statistics(symbols, words.bounds, min_ranks)

        n_windows = np.diff(words.bounds)[text_ids] - self.width + 1
        is_full_match = (
            match_lengths[ragged.expand_ranges(words.bounds[text_ids], n_windows)]
            >= self.width
        )
        return is_full_match | np.repeat(
            doc_ranks > min_ranks[text_ids], n_windows
        ), ragged.lengths_to_bounds(n_windows)

    def _report(
        self, passages: pa.RecordBatch, is_duplicate: np.ndarray, bounds: np.ndarray
    ) -> Iterator[Columns]:
        starts, stops = ragged.find_true_runs(is_duplicate, bounds)
        rows = ragged.parent_indices_at(bounds, starts)
        doc_ids = passages["doc_id"].take(rows)
        shifts = passages["start"].to_numpy()[rows] - bounds[rows]
        yield {
            "doc_id": doc_ids,
            "start": starts + shifts,
            "stop": stops + shifts + self.width - 1,
        }

        is_multi_shard = np.repeat(passages["n_shards"].to_numpy() > 1, np.diff(bounds))
        if len(unresolved := np.flatnonzero(is_multi_shard & ~is_duplicate)):
            rows = ragged.parent_indices_at(bounds, unresolved)
            yield from self._pass_on(passages, rows, unresolved - bounds[rows])

    def _pass_on(
        self, passages: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Columns]:
        """Hash-partition windows for the next level, merging ``fan_in`` shards at a time without growing shard size."""
        texts = TextBuffer.of(passages["passage"])
        words = texts.words()
        first_words = words.bounds[rows] + offsets
        anchors = ngram_hashes(texts.hashes(words), self.width)[first_words]
        doc_ids, starts, partition_keys, n_shards, shard_ids = (
            passages[name].to_numpy()[rows]
            for name in ("doc_id", "start", *_ROUTING_COLUMNS)
        )
        group_hashes = mix64(
            mix64(partition_keys.view(np.uint64)) + n_shards.view(np.uint64)
        )
        n_buckets = np.minimum(n_shards, self.fan_in) * _BUCKETS_PER_SHARD
        partition_keys = (
            group_hashes.view(np.int64)
            + mix64(anchors + group_hashes).view(np.int64) % n_buckets
        )
        n_shards = -(-n_shards // self.fan_in)
        shard_ids = shard_ids // self.fan_in

        order = np.lexsort([shard_ids, partition_keys])
        for begin, end in pairwise(
            ragged.run_bounds(partition_keys[order], shard_ids[order])
        ):
            indices = order[begin:end]
            windows = ragged.to_struct_array(
                doc_id=doc_ids[indices],
                start=starts[indices] + offsets[indices],
                passage=texts.slices(
                    words.starts[first_words[indices]],
                    words.stops[first_words[indices] + self.width - 1],
                ),
                anchor=anchors[indices].view(np.int64),
            )
            route = {
                "home": partition_keys[indices[:1]],
                "n_shards": n_shards[indices[:1]],
                "shard_no": shard_ids[indices[:1]],
            }
            yield route | {
                "windows": ragged.to_list_array(np.array([0, len(indices)]), windows)
            }
