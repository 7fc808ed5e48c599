"""Alignment of two tokenizations of the same texts, for distillation between models with different vocabularies.

An alignment holds the token ids from both tokenizers (``a_ids`` and ``b_ids``) and the number of tokens on each side of
every group that covers the same bytes (``a_sizes`` and ``b_sizes``). The last tokens of a group end at the same offset,
so at that point both models have seen the same text. This token pair is called a *link*.

The alignment of a very long text would not fit in one row, so it is split into *sections* of complete groups, ordered
by ``section_no``. Section numbers start at 0 and are not contiguous. The column is null for a single-row alignment.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.arrays import list_offsets
from cellmill.llm import ragged
from cellmill.llm.fragments import FRAGMENT_SCHEMA, Fragment, build_fragments
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kernels import (
    Columns,
    map_partitions,
    map_text_chunks,
    iter_text_chunks,
)
from cellmill.llm.texts import TextBuffer
from cellmill.llm.tokenizer_pair import Chunk, TokenizerPair
from cellmill.llm.vocabularies import CACHE_CHUNK_BYTES
from cellmill.operators.joins import broadcast_if_small, get_shuffle_partition_count

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

_PART_SCHEMA = "doc_id bigint, part_no bigint, n_parts bigint"
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_ROW_GROUP_BYTES = 2**23
_BYTES_PER_STEP = 2**18
_GROUPS_PER_STEP = 2**16


def align_tokenizations(
    docs: DataFrame,
    pair: TokenizerPair,
    chunk_bytes: int = 2**15,
    fan_in: int = 16,
    row_bytes: int = 2**21,
) -> DataFrame:
    """Return the materialized alignment of each full text, with its ``doc_id`` and ``section_no``.

    Texts of at most ``chunk_bytes`` are aligned without repartitioning. Longer texts are split into chunks of that size
    and distributed across the cluster; their fragments are then merged in a tree reduction, ``fan_in`` at a time.
    When a text's chunks total more than ``row_bytes``, closed groups are emitted as sections and only the open ends
    move up the tree. Row size then grows only with spans that cannot be split, such as a long run of one letter. These
    three parameters do not affect the resulting groups.

    All four arrays are empty if the text is null, empty or invalid UTF-8, or if either tokenizer cannot round-trip it.
    Rows with a null id are dropped, duplicate ids are deduplicated (keeping the maximum text), and other columns are
    ignored. Empty input produces empty output.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A chunk needs a byte, and a level must compose at least two fragments."
        )
    documents = select_unique_docs(docs).withColumn(
        "text", F.coalesce(F.try_validate_utf8("text"), F.lit(""))
    )
    n_bytes = F.octet_length("text")
    single_chunk_cols = {
        "part_no": F.lit(0),
        "n_parts": F.lit(1),
        "after": F.lit(0),
        "up_to": n_bytes + 1,
    }
    short_fragments = _align_chunks(
        documents.filter(n_bytes <= chunk_bytes).withColumns(single_chunk_cols), pair
    )
    null_section = {"section_no": F.lit(None).cast("long")}
    short_alignments = materialize(
        _fragments_to_alignments(short_fragments), _ROW_GROUP_BYTES
    ).withColumns(null_section)

    split_texts = partial(_split_long_texts, pair=pair, chunk_bytes=chunk_bytes)
    schema = f"{_PART_SCHEMA}, text string, after bigint, up_to bigint"
    chunks = map_text_chunks(
        documents.filter(n_bytes > chunk_bytes), split_texts, schema
    )
    level = _align_chunks(
        chunks.repartition(
            get_shuffle_partition_count(docs.sparkSession), "doc_id", "part_no"
        ),
        pair,
    )
    level = level.withColumns(null_section)
    span_bytes = chunk_bytes
    finished = []
    while True:
        level = materialize(level, _ROW_GROUP_BYTES)
        finished.append(level.filter("n_parts = 1"))
        unfinished = level.filter("n_parts > 1")
        if unfinished.isEmpty():
            return short_alignments.union(
                _fragments_to_alignments(
                    _drop_lossy_sections(reduce(DataFrame.union, finished)),
                    "section_no",
                )
            )
        level = _merge_fragment_level(unfinished, fan_in, span_bytes, row_bytes)
        span_bytes = span_bytes * fan_in


def count_links(alignments: DataFrame) -> DataFrame:
    """Return the link ``count`` per (``a_id``, ``b_id``), with ``is_best`` marking the top count for each ``b_id``.

    In every link, one token is a suffix of the other. The number of distinct pairs is therefore bounded by roughly
    the total length of the tokens in both vocabularies, regardless of corpus size.
    """

    def count_batch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pair_keys, counts = np.unique(_links(*batch.columns), return_counts=True)
            yield {
                "a_id": pair_keys >> 32,
                "b_id": pair_keys & 0xFFFFFFFF,
                "count": counts,
            }

    partial_counts = map_partitions(
        alignments.select(*ALIGNMENT_COLUMNS),
        count_batch_links,
        "a_id int, b_id int, count bigint",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` by looking up each row's links in the ``count_links`` output.

    Pairs tied for the highest count all count as best. Pairs missing from ``counts`` have a count of zero.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    sorted_counts = (
        counts.select(pair_key.alias("pair"), F.col("is_best").cast("long"), "count")
        .toArrow()
        .sort_by("pair")
    )
    lookup_table = np.column_stack(
        [np.append(column, 0) for column in sorted_counts.columns]
    )
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        (lookup_table[:-1, 0].copy(), lookup_table)
    )

    def score(
        a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
    ) -> pa.Array:
        pair_keys, pair_stats = broadcast_lookup.value
        links = pa.array(_links(a_ids, b_ids, a_sizes, b_sizes)).dictionary_encode()
        distinct_keys = links.dictionary.to_numpy()
        bounds = list_offsets(a_sizes)
        matches = pair_stats[np.searchsorted(pair_keys, distinct_keys)]
        matches[matches[:, 0] != distinct_keys] = 0
        n_best, count_sum = (
            ragged.sums(column[links.indices.to_numpy()], bounds)
            for column in matches.T[1:]
        )
        return ragged.to_struct_array(
            n_links=np.diff(bounds), n_best=n_best, count_sum=count_sum
        )

    scores = F.arrow_udf(score, "n_links bigint, n_best bigint, count_sum bigint")(
        *ALIGNMENT_COLUMNS
    )
    return alignments.withColumns({name: scores[name] for name in _SCORE_COLUMNS})


def summarise_alignments(scored: DataFrame) -> DataFrame:
    """Aggregate ``score_links`` output per document: ``n_a``, ``n_b``, ``n_groups``, the scores and ``groups_sha256``.

    The digest is order-dependent, so all sections of a document are streamed through a single task in batches.
    """
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    with_sizes = scored.withColumns(
        {
            name: F.array_size(array_col).cast("long")
            for name, array_col in size_cols.items()
        }
    )
    unsplit_docs = with_sizes.filter("section_no is null")
    sections = with_sizes.filter("section_no is not null")
    totals = sections.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in (*size_cols, *_SCORE_COLUMNS))
    )
    sorted_sections = (
        sections.repartition("doc_id")
        .sortWithinPartitions("doc_id", "section_no")
        .select("doc_id", *ALIGNMENT_COLUMNS)
    )
    digests = map_partitions(
        sorted_sections, _compute_section_digests, "doc_id bigint, groups_sha256 string"
    )
    unsplit_summaries = unsplit_docs.select(
        "doc_id", *size_cols, *_SCORE_COLUMNS, groups_digest().alias("groups_sha256")
    )
    return unsplit_summaries.union(totals.join(digests.hint("merge"), "doc_id"))


def groups_digest() -> Column:
    """Return the hex SHA-256 of an alignment's ids serialized as ``a1,a2|b1;a3|b2,b3``, or "" if it has no groups."""
    return F.arrow_udf(_digests, "string")(*ALIGNMENT_COLUMNS)


def _split_long_texts(
    long: pa.RecordBatch, pair: TokenizerPair, chunk_bytes: int
) -> Iterator[Columns]:
    for doc_id, text in zip(
        long["doc_id"].to_pylist(), long["text"].cast(pa.large_binary()).to_pylist()
    ):
        chunks = list(pair.chunks(text, chunk_bytes))
        n_parts = len(chunks)
        part_cols = {
            "doc_id": [doc_id] * n_parts,
            "part_no": np.arange(n_parts),
            "n_parts": [n_parts] * n_parts,
        }
        yield part_cols | dict(zip(Chunk._fields, map(list, zip(*chunks))))


def _align_chunks(chunks: DataFrame, pair: TokenizerPair) -> DataFrame:
    def align(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = pair.encode(batch["text"])
        # Arrow's memory pool would otherwise retain the memory used by the word cache's lookup tables.
        pa.default_memory_pool().release_unused()
        for rows in iter_text_chunks(batch["text"], _BYTES_PER_STEP):
            fragments = build_fragments(
                pair,
                encoded[rows],
                *(batch[bound][rows].to_numpy() for bound in ("after", "up_to")),
            )
            yield {
                name: batch[name][rows] for name in ("doc_id", "part_no", "n_parts")
            } | fragments

    return map_text_chunks(
        chunks, align, f"{_PART_SCHEMA}, {FRAGMENT_SCHEMA}", CACHE_CHUNK_BYTES
    )


def _merge_fragment_level(
    fragments: DataFrame, fan_in: int, span_bytes: int, row_bytes: int
) -> DataFrame:
    """Merge fragments covering ``span_bytes`` each into their parents, emitting any sections as finished rows."""

    def build_row(
        doc_id: int,
        fragment: Fragment,
        section_no: int | None,
        part_no: int = 0,
        n_parts: int = 1,
    ) -> pa.Table:
        part_cols = {"doc_id": [doc_id], "part_no": [part_no], "n_parts": [n_parts]}
        return pa.table(
            part_cols
            | fragment.to_row()
            | {"section_no": pa.array([section_no], pa.int64())}
        )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        sorted_siblings = siblings.sort_by("part_no")
        doc_id, first_part_no, n_parts = (
            sorted_siblings[name][0].as_py()
            for name in ("doc_id", "part_no", "n_parts")
        )
        parent = Fragment()
        sections = []
        emit_sections = n_parts * span_bytes > row_bytes
        for part_no, fragment in enumerate(
            Fragment.from_rows(sorted_siblings), first_part_no
        ):
            parent += fragment
            if emit_sections and len(parent.a.sizes):
                # The group extending into the first sibling closes at a later level, so reserve the preceding number for it.
                sections.append(
                    build_row(
                        doc_id,
                        parent,
                        section_no=2 * part_no * span_bytes
                        + (part_no == first_part_no),
                    )
                )
                parent = parent.ends()
        parent_row = build_row(
            doc_id,
            parent,
            0 if emit_sections else None,
            first_part_no // fan_in,
            -(-n_parts // fan_in),
        )
        return pa.concat_tables([parent_row, *sections])

    by_parent = fragments.withColumn("parent", F.expr(f"part_no div {fan_in}")).groupBy(
        "doc_id", "parent"
    )
    return by_parent.applyInArrow(
        merge_siblings, f"{_PART_SCHEMA}, {FRAGMENT_SCHEMA}, section_no bigint"
    )


def _drop_lossy_sections(finished: DataFrame) -> DataFrame:
    """Drop all sections after section 0 for texts that were not tokenized losslessly.

    Only the root of a text's merge tree, the empty section 0, has an ``is_lossless`` flag that covers the full text.
    """
    lossy_ids = finished.filter("section_no = 0 and not is_lossless").selectExpr(
        "doc_id as spoilt_id"
    )
    return finished.join(
        broadcast_if_small(lossy_ids),
        F.expr("doc_id = spoilt_id and section_no > 0"),
        "left_anti",
    )


def _fragments_to_alignments(fragments: DataFrame, *kept: str) -> DataFrame:
    """Convert finished fragments to alignments, passing through the ``kept`` columns.

    A full text starts and ends on a group boundary, so all of its groups are closed.
    """
    column_mapping = zip(
        ALIGNMENT_COLUMNS, ("a.closed", "b.closed", "a.sizes", "b.sizes")
    )
    return fragments.selectExpr(
        "doc_id",
        *(
            f"if(is_lossless, {field}, array()) as {name}"
            for name, field in column_mapping
        ),
        *kept,
    )


def _links(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> np.ndarray:
    """Return each group's link packed into an int64, with A's id in the high 32 bits and B's in the low 32 bits."""
    a, b = (
        ids.flatten()
        .to_numpy()[np.cumsum(sizes.flatten().to_numpy()) - 1]
        .astype(np.int64)
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
    )
    return a << 32 | b


class _GroupsHasher:
    """Incremental SHA-256 of a document's ``_serialize_groups`` output, excluding the leading separator."""

    def __init__(self) -> None:
        self._hash = hashlib.sha256()
        self._is_empty = True

    def update(self, serialized: np.ndarray) -> None:
        self._hash.update(serialized[1:] if self._is_empty else serialized)
        self._is_empty = False

    def hex(self) -> str:
        return "" if self._is_empty else self._hash.hexdigest()


def _digests(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> pa.Array:
    hashers = [_GroupsHasher() for _ in range(len(a_sizes))]
    for row, serialized in _serialize_groups(a_ids, b_ids, a_sizes, b_sizes):
        hashers[row].update(serialized)
    return pa.array([hasher.hex() for hasher in hashers], pa.string())


def _compute_section_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    hashers: dict[int, _GroupsHasher] = defaultdict(_GroupsHasher)
    for batch in batches:
        row_hashers = [hashers[doc_id] for doc_id in batch["doc_id"].to_pylist()]
        for row, serialized in _serialize_groups(
            *(batch[name] for name in ALIGNMENT_COLUMNS)
        ):
            row_hashers[row].update(serialized)
    yield {
        "doc_id": list(hashers),
        "groups_sha256": [hasher.hex() for hasher in hashers.values()],
    }


def _serialize_groups(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """Serialize groups in fixed-size batches, prefixing each id with its separator, and yield (row index, bytes)."""
    ids = [column.flatten().to_numpy() for column in (a_ids, b_ids)]
    group_bounds = [
        ragged.lengths_to_bounds(column.flatten().to_numpy())
        for column in (a_sizes, b_sizes)
    ]
    id_strings = pa.array(np.arange(max(side.max(initial=0) for side in ids) + 1)).cast(
        pa.string()
    )
    prefixed_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(separator, id_strings, "") for separator in ",;|"]
    )
    row_bounds = list_offsets(a_sizes)

    for start, stop in pairwise(
        [*range(0, row_bounds[-1], _GROUPS_PER_STEP), row_bounds[-1]]
    ):
        a, b = (side[start : stop + 1] - side[start] for side in group_bounds)
        indices = np.empty(a[-1] + b[-1], np.int32)
        for side, (output_starts, side_bounds) in enumerate(
            [(a[:-1] + b[:-1], a), (a[1:] + b[:-1], b)]
        ):
            indices[ragged.expand_ranges(output_starts, np.diff(side_bounds))] = ids[
                side
            ][group_bounds[side][start] : group_bounds[side][stop]]
            indices[output_starts] += (side + 1) * len(id_strings)
        serialized = TextBuffer.of(prefixed_ids.take(indices))
        offsets = serialized.bounds[(a + b)[np.clip(row_bounds, start, stop) - start]]
        for row in np.flatnonzero(np.diff(offsets)).tolist():
            yield row, serialized.array[offsets[row] : offsets[row + 1]]
