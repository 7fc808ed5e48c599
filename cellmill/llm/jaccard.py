"""Near-duplicate detection by exact Jaccard similarity of word shingles, using a grouped prefix-filter join.

When every set is sorted in the same global order, rarest shingles first, two similar sets must share one of
their first few shingles, the *prefix*. Sets with the same prefix and size behave identically under every filter, so
they are joined as one *group* and expanded to their members afterwards (Bouros, Ge and Mamoulis 2012).

Any order produces the same links, but putting rare shingles first keeps the candidate set small. A table of hashed
counters moves very frequent shingles to the end. Of the rest, those with the lowest hashes are counted exactly and
sorted first by that count. About 1.5 times the prefix length is counted, so the prefix of a document with unique
content contains no shared shingles.

Templated texts have no rare shingles, so their prefixes are not selective. Sets that share a hot token therefore
carry bitmaps, which prune dissimilar pairs inside the join, before they are shuffled or verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.frames import (
    SaltedGroups,
    select_unique_docs,
    required_partitions,
    materialize,
)
from cellmill.llm.kernels import (
    Columns,
    aggregate_array,
    map_shards,
    map_text_chunks,
    iter_text_chunks,
)
from cellmill.llm.set_bitmaps import SetBitmaps
from cellmill.llm.texts import TextBuffer, mix64, shingles
from cellmill.operators.components import connected_components

# A token packs a shingle's hash into the low bits, with its counter's 4-bit frequency level above them.
_HASH_BITS = 59
_MAX_LEVEL = 15
_COUNTED_PREFIX_RATIO = 1.5
_SETS_PER_BLOCK = 256
_HOT_TOKEN_THRESHOLD = 32
_SHARD_BYTES = 2**21


class JaccardJoin:
    """Links documents whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    A shingle is ``width`` consecutive words, or all words of a shorter text, stored as a 64-bit hash. Words are
    split on ASCII whitespace, and A to Z are lowercased. Documents with identical sets are represented by their
    smallest id, the ``member``. ``n_counters`` is the size of the counter table used to detect very frequent
    shingles across the corpus, and does not affect the result.

    Null, empty and blank texts have no shingles and never match. Long texts are compared in full, and the
    ``min_percent`` threshold is inclusive. Rows with a null id are dropped, duplicate ids keep the greatest
    text, other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        min_percent: int = 80,
        n_counters: int = 2**22,
    ) -> None:
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be between 1 and 100."
            )
        self._width = width
        self._min_percent = min_percent
        unique_docs = select_unique_docs(docs)
        signatures = materialize(
            _compute_signatures(unique_docs, width, min_percent, n_counters)
        )

        sizes = signatures.select("doc_id", "size", "n_leading", "set_key")
        by_set = SaltedGroups(sizes, ["set_key"], ["doc_id"]).with_totals(
            member=F.min("doc_id")
        )
        member = F.when(F.col("size") > 0, F.col("member")).otherwise(F.col("doc_id"))
        self._documents = materialize(
            by_set.withColumn("member", member).drop("set_key")
        )

        prefixes = materialize(
            _extract_prefixes(
                signatures, self._documents.filter("doc_id = member"), min_percent
            )
        )
        by_prefix = SaltedGroups(prefixes, ["size", "n_unique", "prefix"], ["member"])
        groups = materialize(
            by_prefix.totals(group=F.min("member"), n_members=F.count("*"))
        )
        self._members = materialize(
            by_prefix.join(groups).select("member", "group", "n_members")
        )
        self._entries = materialize(_add_pivots(_entries(groups, min_percent)))
        candidate_members = self._members.join(
            self._entries.select("group").distinct(), "group"
        ).hint("merge")
        self._texts = materialize(
            unique_docs.withColumnRenamed("doc_id", "member").join(
                candidate_members, "member", "left_semi"
            )
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the ``member`` that represents the document in ``links``."""
        return self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "member"
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets: members ``a`` < ``b``, ``n_common`` and ``n_union``.

        The output is quadratic in the size of a near-duplicate cluster. Use ``components`` if only clusters are needed.
        """
        entries, members = (
            df.withColumn("label", F.col("group"))
            for df in (self._entries, self._members)
        )
        return self._verified(
            self._candidates(
                entries, F.lit(True), F.col("a.group") <= F.col("b.group"), members
            )
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        The first pass compares each set with its group's representative, and each group with the pivot of each of
        its tokens, which connects most of a cluster in linear work. The second pass generates and verifies only
        candidates that are still in different components. No link is lost, and no cluster is expanded into all pairs.
        """
        links = materialize(self._verified(self._pivot_pairs()).select("a", "b"))
        labels = _label_components(links)
        cross_component_links = materialize(
            self._verified(self._pairs_still_apart(labels)).select("a", "b")
        )
        if not cross_component_links.isEmpty():
            labels = _label_components(links.union(cross_component_links))

        by_member = SaltedGroups(self.membership(), ["member"], ["doc_id"])
        labelled = by_member.join(by_member.totals().join(labels, "member"), "left")
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("label", "member").alias("component_id")
        )

    def _pivot_pairs(self) -> DataFrame:
        inter_group_pairs = self._entries.filter("reaches_pivot").select(
            "group", "pivot", "n_sets"
        )
        intra_group_pairs = self._members.select("member", "group", "n_members")
        return (
            intra_group_pairs.union(inter_group_pairs)
            .toDF("a", "b", "n_sets")
            .withColumn("hub", F.col("b"))
        )

    def _pairs_still_apart(self, labels: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. At least one side is outside the component of the token's pivot."""
        members = self._members.join(labels, "member", "left").withColumn(
            "label", F.coalesce("label", "member")
        )
        members = materialize(members)
        group_labels = members.select("group", "label").distinct().hint("merge")
        by_token = SaltedGroups(
            self._entries.join(group_labels, "group"), ["token"], ["group"]
        )
        token_stats = by_token.totals(
            is_mixed=F.min("label") < F.max("label"),
            pivot_label=F.min(F.when(F.col("group") == F.col("pivot"), F.col("label"))),
        )
        entries = materialize(by_token.join(token_stats.filter("is_mixed")))
        # Avoid generating a pair twice when both sides are outside the pivot's component.
        wanted = F.expr("a.label < b.label or (a.label > b.label and not b.probes)")
        return self._candidates(
            entries, F.expr("label != pivot_label"), wanted, members
        )

    def _candidates(
        self, entries: DataFrame, is_probe: Column, wanted: Column, members: DataFrame
    ) -> DataFrame:
        """Join probe entries ``a`` to all entries ``b`` on token, and expand the ``wanted`` pairs to their members."""
        bitmaps, members = self._with_bitmaps(
            members, entries.filter(F.col("n_sets") > _HOT_TOKEN_THRESHOLD)
        )
        group_bitmaps = (
            members.filter("bitmap is not null")
            .groupBy("group", "label")
            .agg(*bitmaps.of_group("bitmap"))
        )
        bitmap_entries = entries.join(
            group_bitmaps.hint("merge"), ["group", "label"], "left"
        ).withColumn("probes", is_probe)
        pairs = _expand_group_pairs(
            _find_candidate_group_pairs(bitmap_entries, wanted, bitmaps), members
        )
        return pairs.filter(bitmaps.may_link("a_set", "b_set")).select(
            "a", "b", "n_sets", "hub"
        )

    def _with_bitmaps(
        self, members: DataFrame, hot_entries: DataFrame
    ) -> tuple[SetBitmaps, DataFrame]:
        """Add ``size`` and ``bitmap`` columns, which are null except for the groups in ``hot_entries``."""
        p90_size = hot_entries.agg(F.approx_percentile("size", 0.9, 100)).first()[0]
        width = self._width
        bitmaps = SetBitmaps.for_size(p90_size or 0, self._min_percent)
        if p90_size is None:
            return bitmaps, members.selectExpr(
                "*", "bigint(null) as size", "cast(null as array<bigint>) as bitmap"
            )

        def build_bitmaps(chunk: pa.RecordBatch) -> Iterator[Columns]:
            hashes, bounds = _build_shingle_sets(chunk["text"], width)
            yield {
                "member": chunk["member"],
                "size": np.diff(bounds),
                "bitmap": bitmaps.of(hashes, bounds),
            }

        hot_members = members.join(
            hot_entries.select("group").distinct().hint("merge"), "group"
        ).hint("merge")
        texts = self._texts.join(hot_members, "member", "left_semi")
        member_bitmaps = map_text_chunks(
            texts, build_bitmaps, "member bigint, size bigint, bitmap array<bigint>"
        )
        return bitmaps, materialize(
            members.join(member_bitmaps.hint("merge"), "member", "left")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs ``a``, ``b`` that meet the similarity threshold.

        Each pair comes from ``n_sets`` sets that share a ``hub``. A hub's pairs are partitioned into square blocks,
        and each text is shuffled once to every block that needs it.
        """
        pairs = candidates.filter("a != b").groupBy(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = pairs.agg(*_hottest_token_aggs())
        grid_size = required_partitions(F.col("n_sets"), _SETS_PER_BLOCK)
        block_coords = F.sort_array(
            F.array(
                F.pmod(F.xxhash64("a"), grid_size), F.pmod(F.xxhash64("b"), grid_size)
            )
        )
        endpoints = pairs.select(
            F.xxhash64("hub", grid_size, block_coords).alias("block"),
            F.explode(F.array("a", "b")),
            "b",
        )
        partners = F.collect_list(F.when(F.col("member") != F.col("b"), F.col("b")))
        block_members = (
            endpoints.toDF("block", "member", "b")
            .groupBy("block", "member")
            .agg(partners.alias("partners"))
        )

        schema = "a bigint, b bigint, n_common bigint, n_union bigint"
        compute_overlaps = partial(_overlaps, width=self._width)
        with_texts = block_members.join(self._texts.hint("merge"), "member")
        overlaps = map_shards(
            with_texts, F.col("block"), compute_overlaps, schema, _SHARD_BYTES
        )
        return overlaps.filter(
            100 * F.col("n_common") >= self._min_percent * F.col("n_union")
        )


def _build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(column).lower()
    words = texts.words()
    return ragged.distinct(*shingles(texts.hashes(words), words.bounds, width))[:2]


def _estimate_frequency_levels(
    docs: DataFrame, width: int, n_counters: int
) -> np.ndarray:
    """Estimate each counter's document frequency on a log scale, after subtracting hash collision noise."""

    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in iter_text_chunks(batch["text"]):
            hashes, _ = _build_shingle_sets(batch["text"][rows], width)
            np.add.at(counters, (hashes % n_counters).view(np.int64), np.float32(1))

    counters = aggregate_array(
        docs.select("text"), update_counters, n_counters, np.float32
    )
    median_count = np.median(counters)
    excess = np.maximum(counters - median_count - 4 * np.sqrt(median_count), 1)
    return np.minimum(np.ceil(np.log2(excess) / 2), _MAX_LEVEL).astype(np.uint8)


def _compute_signatures(
    docs: DataFrame, width: int, min_percent: int, n_counters: int
) -> DataFrame:
    """Compute each document's set size, 128-bit set digest and ``leading`` tokens, which contain its prefix."""
    levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, width, n_counters)
    )

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> Iterator[Columns]:
        hashes, bounds = _build_shingle_sets(chunk["text"], width)
        level = levels.value[(hashes % n_counters).view(np.int64)].astype(np.uint64)
        tokens, token_bounds, _ = ragged.distinct(
            level << _HASH_BITS | hashes >> (64 - _HASH_BITS), bounds
        )
        sizes = np.diff(bounds)
        n_counted = ragged.sums(
            tokens < _counted_hash_threshold(min_percent), token_bounds
        )
        n_leading = np.clip(
            sizes * (100 - min_percent) // 100 + 1, n_counted, np.diff(token_bounds)
        )
        leading = tokens[ragged.expand_ranges(token_bounds[:-1], n_leading)].view(
            np.int64
        )
        digests = np.column_stack(
            [ragged.sums(hashes, bounds), ragged.sums(mix64(hashes), bounds)]
        )
        yield {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "set_key": TextBuffer(
                digests.tobytes(), 16 * np.arange(len(bounds))
            ).to_arrow(),
            "n_leading": n_leading,
            "leading": ragged.to_list_array(
                ragged.lengths_to_bounds(n_leading), leading
            ),
        }

    schema = "doc_id bigint, size bigint, set_key binary, n_leading bigint, leading array<bigint>"
    return map_text_chunks(docs, compute_chunk_signatures, schema)


def _counted_hash_threshold(min_percent: int) -> int:
    return int(
        min(1.0, _COUNTED_PREFIX_RATIO * (100 - min_percent) / 100) * 2**_HASH_BITS
    )


def _extract_prefixes(
    signatures: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Return members whose prefix may be shared: ``n_unique`` tokens found in no other set, followed by ``prefix``."""
    is_counted = F.col("token") < _counted_hash_threshold(min_percent)
    # Window partitions stay small: very frequent tokens are never counted, and uncounted ones are split by doc_id.
    n_documents = F.count("*").over(
        Window.partitionBy("token", F.when(~is_counted, F.col("doc_id")))
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct(~is_counted, "n_documents", "token"))
    )["token"]
    shared_tokens = (
        signatures.select("doc_id", F.explode("leading").alias("token"))
        .withColumn("n_documents", n_documents)
        .filter(~is_counted | (F.col("n_documents") > 1))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
    )
    n_unique = F.col("n_leading") - F.array_size("shared")
    n_remaining = F.floor(F.col("size") * (100 - min_percent) / 100) + 1 - n_unique
    candidates = shared_tokens.join(members.hint("merge"), "doc_id").filter(
        n_remaining > 0
    )
    return candidates.select(
        "member",
        "size",
        n_unique.alias("n_unique"),
        F.slice("shared", 1, n_remaining).alias("prefix"),
    )


def _entries(groups: DataFrame, min_percent: int) -> DataFrame:
    """Explode the groups into inverted index entries, one row per group and prefix token.

    If a token is the first that two sets share, their overlap is bounded by the tokens remaining in either set.
    ``reach`` is the largest partner size that can still meet the threshold, combining the length and positional filters.
    """
    entries = groups.select("*", F.posexplode("prefix").alias("position", "token"))
    n_remaining = F.col("size") - F.col("n_unique") - F.col("position")
    max_partner_size = F.floor(n_remaining * (100 + min_percent) / min_percent) - F.col(
        "size"
    )
    return entries.select(
        "token", "group", "n_members", "size", max_partner_size.alias("reach")
    )


def _add_pivots(entries: DataFrame) -> DataFrame:
    """Keep entries that may match another set with the same token, and add the token's ``n_sets`` and ``pivot``.

    The pivot is the group with the fewest rarer shingles for its size, so it is the likeliest source of near duplicates.
    """
    # Break ties by hash so that all tokens of a cluster choose the same pivot.
    pivot_score = F.shiftleft(
        F.floor(2**20 * F.col("reach") / F.col("size")), 32
    ) + F.hash("group")
    by_token = SaltedGroups(entries, ["token"], ["group"])
    token_stats = by_token.totals(
        n_sets=F.sum("n_members"),
        pivot=F.max_by("group", pivot_score),
        of_pivot=F.struct(
            *(F.max_by(name, pivot_score).alias(name) for name in ("size", "reach"))
        ),
        best=F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")),
    )
    entry = F.struct("size", "reach")
    candidates = by_token.join(
        token_stats.filter("n_sets > 1 AND best.size <= best.reach")
    ).filter(_passes_size_filter(entry, F.col("best")))
    reaches_pivot = _passes_size_filter(entry, F.col("of_pivot")).alias("reaches_pivot")
    return candidates.select(
        "token", "group", "size", "reach", "n_sets", "pivot", reaches_pivot
    )


def _passes_size_filter(a: Column, b: Column) -> Column:
    return (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])


def _hottest_token_aggs() -> list[Column]:
    """Return aggregates that select ``n_sets`` and ``hub`` from the hottest token a pair matched on."""
    return [
        F.max(F.struct("n_sets", "hub"))[name].alias(name) for name in ("n_sets", "hub")
    ]


def _find_candidate_group_pairs(
    entries: DataFrame, wanted: Column, bitmaps: SetBitmaps
) -> DataFrame:
    """Return pairs of labelled groups that share a token and pass the filters. Hot tokens are salted into slices."""
    entry = F.struct("group", "label", "probes", "size", "reach", "ones", "maybe")
    n_slices = required_partitions(F.col("n_sets"), _SETS_PER_BLOCK)
    hub = F.col("pivot").alias("hub")
    all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1))
    hashed_slice = F.pmod(F.xxhash64(entry), n_slices)
    left = entries.filter("probes").select(
        "token", all_slices.alias("slice"), entry.alias("a"), "n_sets", hub
    )
    right = entries.select("token", hashed_slice.alias("slice"), entry.alias("b")).hint(
        "merge"
    )
    is_candidate = (
        wanted
        & _passes_size_filter(F.col("a"), F.col("b"))
        & bitmaps.may_link("a", "b")
    )
    pair_keys = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in "ab"
        for name in ("group", "label")
    ]
    return (
        left.join(right, ["token", "slice"])
        .filter(is_candidate)
        .groupBy(*pair_keys)
        .agg(*_hottest_token_aggs())
    )


def _expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs to member pairs ``a`` and ``b``, with their sizes and bitmaps in ``a_set`` and ``b_set``."""
    set_summary = F.struct(
        "size", F.col("bitmap").alias("ones"), F.col("bitmap").alias("maybe")
    )
    for side in "ab":
        join_keys = [f"{side}_group", f"{side}_label"]
        pairs = pairs.join(
            members.select("group", "label", "member", set_summary).toDF(
                *join_keys, side, f"{side}_set"
            ),
            join_keys,
        )
    return pairs


def _overlaps(shard: pa.RecordBatch, width: int) -> Iterator[Columns]:
    members = shard["member"].to_pylist()
    shingle_sets = {}
    for rows in iter_text_chunks(shard["text"]):
        hashes, bounds = _build_shingle_sets(shard["text"][rows], width)
        shingle_sets.update(zip(members[rows], np.split(hashes, bounds[1:-1])))
    a_ids = np.repeat(members, shard["partners"].value_lengths().to_numpy()).tolist()
    b_ids = shard["partners"].flatten().to_pylist()
    pairs = [(shingle_sets[a], shingle_sets[b]) for a, b in zip(a_ids, b_ids)]
    n_common = np.array(
        [
            np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
            for a, b in pairs
        ]
    )
    n_total = np.array([len(a) + len(b) for a, b in pairs])
    yield {"a": a_ids, "b": b_ids, "n_common": n_common, "n_union": n_total - n_common}


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked ``member`` with the smallest member of its connected component as ``label``."""
    components = SaltedGroups(
        materialize(connected_components(links)), ["component"], ["node"]
    )
    return materialize(
        components.with_totals(label=F.min("node")).select(
            F.col("node").alias("member"), "label"
        )
    )
