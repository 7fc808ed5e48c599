"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains enough
of them must contain one of the window's rarest few, its *prefix*. Only prefix shingles are joined with the
corpus, and each match identifies one candidate span to verify. The texts are scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.bloom import BloomFilter
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kernels import Columns, map_text_chunks
from cellmill.llm.texts import (
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    ngram_hashes,
    shingles,
)
from cellmill.operators.joins import LookupTable, lookup_join

# Digits, lower-case letters and all non-ASCII characters.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_WORD_BYTES = build_byte_class_table(WORD_CHAR_PATTERN.encode())
_FILTER_BYTES_PER_SHINGLE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_width: int = 3,
    min_percent: int = 100,
) -> DataFrame:
    """Find the words in each document that are covered by a matching window of a ``benchmark`` item.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``), or the whole item if it is shorter.
    It matches an equal-length document span that has at least ``min_percent`` of its shingles at the same offsets;
    100 requires an exact match. Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased.
    Returns ``doc_id``, ``n_words``, ``hit_words`` (0-based word positions) and the sorted ``item_ids``.

    Null and empty texts have no words, and long texts are not truncated. Duplicate item ids are reported once, and
    an item with a null id adds to ``hit_words`` but not ``item_ids``. Documents with a null id are dropped, the rest
    are deduplicated by id (keeping the maximum text), and other columns are ignored. An empty benchmark produces no
    hits, and an empty corpus produces no rows.
    """
    if not 0 < shingle_width <= window or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle must fit in a window, and min_percent must be between 1 and 100."
        )
    documents = select_unique_docs(docs)
    item_windows = materialize(_extract_benchmark_windows(benchmark, window))
    prefixes = materialize(
        _select_prefix_shingles(item_windows, documents, shingle_width, min_percent)
    )

    schema = """doc_id bigint, n_words bigint,
        probes array<struct<shingle: bigint, position: int, context_start: int, context: string>>"""
    find_candidates = partial(
        _find_candidate_shingles,
        wanted=_ShingleFilter(prefixes, shingle_width),
        window=window,
    )
    scanned_docs = materialize(map_text_chunks(documents, find_candidates, schema))
    probes = scanned_docs.select("doc_id", "n_words", F.inline("probes")).withColumn(
        "context", _words(F.col("context"))
    )
    occurrences = materialize(
        _verified(lookup_join(probes, prefixes, ["shingle"], "inner"), shingle_width)
    )

    positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    hits = occurrences.drop("window").unionByName(
        _items_met(occurrences, item_windows), allowMissingColumns=True
    )
    hits_by_doc = hits.groupBy("doc_id")
    hits_by_doc = hits_by_doc.agg(
        F.array_distinct(positions).alias("hit_words"),
        F.collect_set("item_id").alias("item_ids"),
    )
    array_cols = [
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return scanned_docs.join(hits_by_doc, "doc_id", "left").select(
        "doc_id", "n_words", *array_cols
    )


def _items_met(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``item_id`` for each item with a window that occurs in the document.

    Many items can share an instruction, and therefore all its windows. To limit join fan-out, windows are keyed by a
    128-bit digest of their item set, and each document is joined to each item set only once.
    """
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
            for half in ("high", "low")
        )
    )
    item_sets = LookupTable(
        item_windows.groupBy("window").agg(digest.alias("item_set")), ["window"]
    )
    members = (
        item_sets.join_to(item_windows, "inner")
        .select("item_set", "item_id")
        .distinct()
    )
    doc_item_sets = materialize(
        item_sets.join_to(occurrences, "inner").select("doc_id", "item_set").distinct()
    )
    return lookup_join(doc_item_sets, members, ["item_set"], "inner").drop("item_set")


class _ShingleFilter:
    """Bloom prefilter that drops nearly all non-matching shingles before the shuffle."""

    def __init__(self, wanted: DataFrame, width: int) -> None:
        n_shingles, lengths = wanted.agg(
            F.count("*"), F.collect_set(F.least("length", F.lit(width)))
        ).first()
        self._wanted = BloomFilter(
            wanted.select("shingle"), _FILTER_BYTES_PER_SHINGLE * n_shingles
        )
        self._width = width
        self._lengths = lengths or [width]

    def matches(
        self, texts: TextBuffer, words: WordSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start word indices and the hashes of the shingles that pass the filter."""
        word_hashes, candidates = texts.hashes(words), []
        for length in self._lengths:
            hashes = self._hashes(word_hashes, length)
            starts = self._wanted.passing(hashes)
            starts = starts[
                starts + length
                <= words.bounds[ragged.parent_indices_at(words.bounds, starts) + 1]
            ]
            candidates.append((starts, hashes[starts].view(np.int64)))
        starts, hashes = map(np.concatenate, zip(*candidates))
        order = np.argsort(starts, kind="stable")
        return starts[order], hashes[order]

    def _hashes(self, word_hashes: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, as a shingle or, if shorter than a shingle, as a whole item."""
        if length == self._width:
            return ngram_hashes(word_hashes, length)
        starts = np.arange(len(word_hashes) - length + 1)
        ngrams = word_hashes[(starts[:, None] + np.arange(length)).ravel()]
        return shingles(ngrams, length * np.arange(len(starts) + 1), self._width)[0]


def _words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(f"{WORD_CHAR_PATTERN}+"), 0)


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each window's words joined by spaces."""
    words = _words(
        F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.array_size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("words") - window + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _select_prefix_shingles(
    item_windows: DataFrame, documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Select each distinct window's rarest shingles by corpus frequency: one more than a match is allowed to miss."""

    def compute_shingles(chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = TextBuffer.of(chunk["text"])
        words = texts.words()
        hashes, offsets = shingles(texts.hashes(words), words.bounds, width)
        shingle_lists = ragged.to_list_array(offsets, hashes.view(np.int64))
        yield {
            "window": chunk["text"],
            "length": np.diff(words.bounds),
            "shingles": shingle_lists,
        }

    windows = item_windows.select(F.col("window").alias("text")).distinct()
    shingle_sets = materialize(
        map_text_chunks(
            windows,
            compute_shingles,
            "window string, length int, shingles array<bigint>",
        )
    )
    max_missing = F.floor(F.array_size("shingles") * (100 - min_percent) / 100).alias(
        "n_spare"
    )
    window_shingles = shingle_sets.select(
        "window",
        "length",
        max_missing,
        F.posexplode("shingles").alias("offset", "shingle"),
    )

    count_shingles = partial(
        _count_shingles, wanted=_ShingleFilter(window_shingles, width)
    )
    counts = map_text_chunks(
        documents.select("text"), count_shingles, "shingle bigint, n bigint"
    )
    frequencies = materialize(
        counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = lookup_join(window_shingles, frequencies, ["shingle"]).withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    return ranked.filter("rank <= n_spare + 1").select(*window_shingles.columns)


def _count_shingles(chunk: pa.RecordBatch, wanted: _ShingleFilter) -> Iterator[Columns]:
    texts = TextBuffer.of(chunk["text"]).lower()
    hashes, counts = np.unique(
        wanted.matches(texts, texts.words(_WORD_BYTES))[1], return_counts=True
    )
    yield {"shingle": hashes, "n": counts}


def _find_candidate_shingles(
    chunk: pa.RecordBatch, wanted: _ShingleFilter, window: int
) -> Iterator[Columns]:
    """Yield each document's candidate prefix shingles, each with the context words that its window could cover."""
    texts = TextBuffer.of(chunk["text"]).lower()
    words = texts.words(_WORD_BYTES)
    starts, hashes = wanted.matches(texts, words)
    doc_indices = ragged.parent_indices_at(words.bounds, starts)
    doc_starts = words.bounds[doc_indices]
    first_words = np.maximum(starts - window + 1, doc_starts)
    last_words = np.minimum(starts + window, words.bounds[doc_indices + 1]) - 1
    probes = ragged.to_struct_array(
        shingle=hashes,
        position=starts - doc_starts,
        context_start=first_words - doc_starts,
        context=texts.slices(words.starts[first_words], words.stops[last_words]),
    )
    probe_lists = ragged.to_list_array(np.searchsorted(starts, words.bounds), probes)
    yield {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(words.bounds),
        "probes": probe_lists,
    }


def _verified(candidates: DataFrame, width: int) -> DataFrame:
    """Keep the candidates whose span lies within the document and exactly matches enough of the window's shingles."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    aligned = candidates.filter(is_in_bounds).withColumns(
        {
            "start": start,
            "stretch": F.when(
                is_in_bounds,
                F.slice("context", start - F.col("context_start") + 1, length),
            ),
            "wanted": F.split("window", " "),
        }
    )
    shingle_starts = F.sequence(F.lit(1), F.greatest(length - width + 1, F.lit(1)))
    mismatches = F.filter(
        shingle_starts,
        lambda pos: F.slice("stretch", pos, width) != F.slice("wanted", pos, width),
    )
    is_match = (F.col("stretch") == F.col("wanted")) | (
        F.array_size(mismatches) <= F.col("n_spare")
    )
    return aligned.filter(is_match).select("doc_id", "start", "length", "window")
