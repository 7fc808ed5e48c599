"""Group the spelling variants in a vocabulary under their most frequent forms.

A single edit increments at most one of a word's letter counts and decrements at most one. Its neighbours are therefore
within an L1 distance of two and can be found with two k-d tree range queries: one over words of the same length and
one over words a letter shorter. Candidates are then verified against the actual letter order.

The tree for each word length is distributed. Its top levels are built from a sample and partition the words into
*cells*, and each task builds the lower levels for one cell at a time. A word is indexed in one cell (as a *resident*)
and replicated as a query to the other cells within its search range.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import split_batch_by_key, cogroup_sorted_batches
from cellmill.llm import ragged
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kd_tree import KDTree, to_code_points
from cellmill.llm.kernels import Columns, map_partitions
from cellmill.operators.joins import get_shuffle_partition_count

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# A word's role in a cell, and per role the maximum (extra, missing) letters it may have relative to a neighbour.
_RESIDENT, _SAME_LENGTH, _LONGER = range(3)
_SEARCH_RANGES = {_RESIDENT: (1, 1), _SAME_LENGTH: (1, 1), _LONGER: (1, 0)}

_CELL_KEY = ("size", "leaf", "slice")
_LETTERS_PER_TASK = 2**18
_SAMPLED_LETTERS_PER_CELL = 2**10
_MAX_SAMPLED_LETTERS = 2**23
_QUERIES_PER_STEP = 2**10


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters`` in each full text, with A-Z lowercased.

    Null and empty texts produce no words. Rows with a null ID are dropped, rows are deduplicated by ID (keeping the
    maximum text), and other columns are ignored.
    """
    lower_case = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.explode_outer(F.regexp_extract_all(lower_case, F.lit(f"{letters}+"), 0))
    # With a plain explode, Spark would evaluate the regex a second time to filter out texts with no words.
    return (
        select_unique_docs(docs)
        .select("doc_id", words.alias("word"))
        .filter(F.col("word").isNotNull())
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` code points with its count ``n``, if ``n`` >= ``min_count``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, min_ratio: float = 2, letters_per_cell: int = 2**19
) -> DataFrame:
    """Map each ``word`` with count ``n`` to the more frequent word that it is likely a variant of.

    Two words are neighbours if their Levenshtein distance in code points is one; ``n_near`` is a word's neighbour
    count. Its ``form`` is its most frequent neighbour, with ties broken by code point order, provided that
    ``form_n`` >= ``min_ratio`` * ``n``; otherwise both are null. ``root`` is the last word in the chain of forms,
    or the word itself if it has no form. See ``find_near_word_pairs`` for ``letters_per_cell``.

    Counts of duplicate words are summed. Rows with a null, empty or invalid UTF-8 word, or without a positive ``n``,
    are dropped. Words may be of any length, other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, or forms could lead in a circle."
        )
    valid_counts = counts.filter(
        (F.col("word") != "") & F.is_valid_utf8("word") & (F.col("n") > 0)
    )
    vocabulary = materialize(
        valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )

    symmetrize_expr = "inline(array(struct(a, a_n, b, b_n), named_struct('a', b, 'a_n', b_n, 'b', a, 'b_n', a_n)))"
    neighbours = (
        find_near_word_pairs(vocabulary, letters_per_cell)
        .selectExpr(symmetrize_expr)
        .toDF("word", "n", "form", "form_n")
    )
    rank = F.when(
        F.col("form_n") >= F.col("n") * min_ratio,
        F.struct(-F.col("form_n"), "form", "form_n"),
    )
    best_forms = (
        neighbours.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("form").alias("n_near"), F.min(rank).alias("best"))
    )
    with_roots = _propagate_roots(
        materialize(
            best_forms.select("word", "best.form", "n", "n_near", "best.form_n")
        )
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_near_word_pairs(
    vocabulary: DataFrame, letters_per_cell: int = 2**19
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as ``a``, ``a_n``, ``b`` and ``b_n``.

    ``vocabulary`` must be materialized and contain distinct, non-empty words. A task holds about
    ``letters_per_cell`` letters in memory at a time. Neither this setting nor the sampling affects the result.
    """
    words = vocabulary.select("word", "n", F.length("word").alias("length"))
    partition_trees = _build_partition_trees(words, letters_per_cell)
    schema = "word string, n bigint, role tinyint, size int, leaf int, n_slices int"
    routed = map_partitions(
        words, partial(_route_to_cells, tops=partition_trees), schema
    )
    n_cells = sum(
        int(partition_tree.n_slices.sum())
        for partition_tree in partition_trees.values()
    )
    n_tasks = (
        get_shuffle_partition_count(vocabulary.sparkSession)
        + n_cells * letters_per_cell // _LETTERS_PER_TASK
    )

    # One edit leaves half of the shorter word intact, so hash the halves to split cells the tree cannot (e.g. anagrams).
    half_length = F.shiftright("size", 1)
    half_hashes = {
        "head": F.xxhash64(F.left("word", half_length)),
        "tail": F.xxhash64(F.right("word", F.col("size") - half_length)),
    }
    slices = {
        name: F.pmod(value, F.col("n_slices")) for name, value in half_hashes.items()
    }
    cells = (
        routed.withColumn(
            "slice", F.explode(F.array_distinct(F.array(*slices.values())))
        )
        .repartition(n_tasks, *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "role")
        .withColumns(
            {
                name: F.when(slices[name] == F.col("slice"), value)
                for name, value in half_hashes.items()
            }
        )
    )
    return map_partitions(
        cells, _search_cells, "a string, a_n bigint, b string, b_n bigint"
    )


class _PartitionTree(NamedTuple):
    """A k-d tree whose leaves are the cells for one word length, and the number of slices each leaf needs."""

    tree: KDTree
    n_slices: np.ndarray


def _build_partition_trees(
    words: DataFrame, letters_per_cell: int
) -> dict[int, _PartitionTree]:
    """Build a partition tree from a sample for each word length whose words do not fit in one cell."""
    by_length = words.groupBy("length").agg(F.sum("length").alias("n_letters"))
    oversized = dict(by_length.filter(F.col("n_letters") > letters_per_cell).collect())
    if not oversized:
        return {}
    fraction = min(
        1,
        _SAMPLED_LETTERS_PER_CELL / letters_per_cell,
        _MAX_SAMPLED_LETTERS / sum(oversized.values()),
    )
    is_sampled = F.col("length").isin(*oversized) & (
        F.xxhash64("word") / 2.0**64 + 0.5 <= fraction
    )
    sample = words.filter(is_sampled).toArrow().sort_by("length").combine_chunks()

    partition_trees = {}
    for sampled_words in (
        group
        for batch in sample.to_batches()
        for group in split_batch_by_key(batch, ["length"])
    ):
        length = sampled_words["length"][0].as_py()
        leaf_size = max(1, fraction * letters_per_cell / length)
        tree = KDTree(
            to_code_points(sampled_words["word"]), leaf_size, covers_space=True
        )
        partition_trees[length] = _PartitionTree(
            tree, np.ceil(np.bincount(tree.leaves) / leaf_size).astype(np.int64)
        )
    return partition_trees


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], tops: Mapping[int, _PartitionTree]
) -> Iterator[Columns]:
    """Yield a row for each cell that a word is indexed in or queries. Same-length queries go only to later leaves."""
    for words in (
        group
        for batch in batches
        for group in split_batch_by_key(batch.sort_by("length"), ["length"])
    ):
        letters = to_code_points(words["word"])
        length = words["length"][0].as_py()
        primary_cells = _find_cells_in_range(tops.get(length), letters, 0, 0)
        nearby_cells = _find_cells_in_range(
            tops.get(length), letters, *_SEARCH_RANGES[_SAME_LENGTH]
        )
        primary_leaves = primary_cells[1, np.argsort(primary_cells[0])]
        assignments = [
            (_RESIDENT, length, primary_cells),
            (
                _SAME_LENGTH,
                length,
                nearby_cells[:, nearby_cells[1] > primary_leaves[nearby_cells[0]]],
            ),
            (
                _LONGER,
                length - 1,
                _find_cells_in_range(
                    tops.get(length - 1), letters, *_SEARCH_RANGES[_LONGER]
                ),
            ),
        ]
        for role, size, (rows, leaves, n_slices) in assignments:
            cell = {
                "size": np.full(len(rows), size),
                "leaf": leaves,
                "n_slices": n_slices,
            }
            yield {
                "word": words["word"].take(rows),
                "n": words["n"].take(rows),
                "role": [role] * len(rows),
                **cell,
            }


def _find_cells_in_range(
    partition_tree: _PartitionTree | None,
    letters: np.ndarray,
    max_extra: int,
    max_missing: int,
) -> np.ndarray:
    """Return an array with three rows: word index, leaf within that word's range, and the leaf's slice count."""
    if partition_tree is None:
        return np.array(np.broadcast_arrays(np.arange(len(letters)), 0, 1))
    rows, leaves = partition_tree.tree.search(letters, max_extra, max_missing)
    return np.array([rows, leaves, partition_tree.n_slices[leaves]])


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for residents, query_batches in cogroup_sorted_batches(batches, _CELL_KEY, "role"):
        index = _CellIndex(residents)
        for batch in chain([residents], query_batches):
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                queries = batch[start : start + _QUERIES_PER_STEP]
                query_rows, resident_rows = index.near(queries, start)
                a = queries.take(query_rows)
                b = residents.take(resident_rows)
                yield {"a": a["word"], "a_n": a["n"], "b": b["word"], "b_n": b["n"]}


class _CellIndex:
    """A k-d tree of equal-length words. Leaves are indexed by head and tail hash to avoid comparing all anagrams."""

    def __init__(self, residents: pa.RecordBatch) -> None:
        self._letters = to_code_points(residents["word"])
        self._tree = KDTree(self._letters)
        self._by_half = {}
        for half in ("head", "tail"):
            rows, keys = _half_keys(
                residents[half], np.arange(len(residents)), self._tree.leaves
            )
            order = np.argsort(keys)
            bounds = ragged.run_bounds(keys[order])
            self._by_half[half] = keys[order][bounds[:-1]], bounds, rows[order]

    def near(
        self, queries: pa.RecordBatch, first_row: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the (query, resident) pairs at edit distance one.

        All queries must have the same role. Resident queries, which start at ``first_row``, match only later rows.
        """
        role = queries["role"][0].as_py()
        letters = to_code_points(queries["word"])
        leaf_matches = self._tree.search(letters, *_SEARCH_RANGES[role])
        size = self._letters.shape[1]
        pairs = []
        for half in self._by_half:
            query_rows, resident_rows = self._sharing(
                half, *_half_keys(queries[half], *leaf_matches)
            )
            if role == _RESIDENT:
                is_later = resident_rows > first_row + query_rows
                query_rows = query_rows[is_later]
                resident_rows = resident_rows[is_later]
            a = letters[query_rows]
            b = self._letters[resident_rows]
            prefix_len = _common_prefix_length(a[:, :size], b)
            suffix_len = _common_prefix_length(a[:, ::-1][:, :size], b[:, ::-1])
            is_near = prefix_len + suffix_len >= letters.shape[1] - 1
            # To avoid duplicates, emit a pair that matches on both halves only for the head.
            should_emit = is_near & ((prefix_len >= size // 2) == (half == "head"))
            pairs.append((query_rows[should_emit], resident_rows[should_emit]))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _sharing(
        self, half: str, rows: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        index_keys, bounds, resident_rows = self._by_half[half]
        slots = np.searchsorted(index_keys, keys)
        is_match = slots < len(index_keys)
        is_match[is_match] = index_keys[slots[is_match]] == keys[is_match]
        starts = bounds[slots[is_match]]
        stops = bounds[slots[is_match] + 1]
        return (
            np.repeat(rows[is_match], stops - starts),
            resident_rows[ragged.expand_ranges(starts, stops - starts)],
        )


def _half_keys(
    hashes: pa.Array, rows: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows whose half hash belongs to this slice, and join keys that combine that hash with the leaf."""
    in_slice = np.array(hashes.is_valid())[rows]
    return (
        rows[in_slice],
        hashes.fill_null(0).to_numpy()[rows[in_slice]] ^ leaves[in_slice],
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate each root to its variants, one tree level per iteration.

    Counts decrease geometrically with depth, so few iterations are needed. A word can only be the form of its
    direct neighbours, so the join keys are not skewed, regardless of how many words share a root.
    """
    levels = [words.filter(F.col("form").isNull()).withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        forms = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(materialize(words.join(forms.hint("merge"), "form")))
    return reduce(DataFrame.unionByName, levels)
