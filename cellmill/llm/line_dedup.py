"""Exact and near-duplicate line removal using a deletion-neighbourhood join in Spark SQL.

A *variant* of a line is produced by splitting it at ``max_edits`` positions and deleting at most one
character at each. Two lines are within the edit distance if and only if they share a variant, so each
line is compared only with the earliest line for each of its variants, and pairs are never enumerated.

For one edit, a line of n characters has 2n + 1 variants, very few of which are shared. Deleting whole
blocks first narrows down where a line can differ from another. Rows store that substring as ``core``
and a hash of the surrounding text as ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.llm.frames import SaltedGroups, select_unique_docs, materialize

_LINE_KEY = ["doc_id", "line_no"]
_LENGTH_BUCKET_WIDTH = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines`` (zero-based). Lines are split on
    line feeds and ordered by ``doc_id``, then by position. Matching runs on the original input, so a removed line
    still causes its later near-duplicates to be removed. Blank lines are always kept. Any line length is supported
    for up to one edit. Larger values generate about (2n)^max_edits variants per line and only suit short lines.

    A null text stays null and has no lines; an empty text has one blank line. Rows with a null ID are dropped, and
    duplicate IDs keep the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative.")
    unique_docs = select_unique_docs(docs)
    lines = unique_docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.btrim("line", F.lit(" \t\r")) != "")

    fingerprints = materialize(
        lines.select(
            *_LINE_KEY,
            F.unhex(F.md5("line")).alias("digest"),
            _head_tail_hashes("line").alias("halves"),
        )
    )
    digest_groups = SaltedGroups(fingerprints, ["digest"], _LINE_KEY)
    distinct_lines = materialize(
        digest_groups.totals(
            first=F.min(F.struct(*_LINE_KEY, "halves")), n_copies=F.count("*")
        )
    )
    duplicate_groups = distinct_lines.filter("n_copies > 1").withColumn(
        "first", F.col("first").dropFields("halves")
    )
    duplicates = (
        digest_groups.join(duplicate_groups)
        .filter(_is_later_line("first"))
        .select(*_LINE_KEY)
    )

    if max_edits:
        cores = _extract_cores(lines, distinct_lines.select("first.*"), max_edits)
        duplicates = duplicates.union(_find_near_duplicates(cores, max_edits))
    return _remove_lines(unique_docs, materialize(duplicates))


def _head_tail_hashes(line_col: str) -> Column:
    """Hash a line's prefix and suffix. Lines that are one edit apart share at least one of these hashes.

    The width depends on the length bucket of the longer line, which is either this line or one character longer.
    """

    def hash_ends(length: Column) -> Column:
        width = (
            F.floor(length / _LENGTH_BUCKET_WIDTH) * (_LENGTH_BUCKET_WIDTH // 2)
        ).cast("int")
        return F.array(
            F.xxhash64(F.lit(0), F.left(line_col, width)),
            F.xxhash64(F.lit(1), F.right(line_col, width)),
        )

    length = F.length(line_col)
    both_bucket_hashes = F.concat(hash_ends(length), hash_ends(length + 1))
    return F.when(
        (length + 1) % _LENGTH_BUCKET_WIDTH == 0, both_bucket_hashes
    ).otherwise(hash_ends(length))


def _extract_cores(
    lines: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Narrow each distinct line to candidate substrings (cores) outside which it may match another line."""
    full_lines = lines.select(
        *_LINE_KEY, F.lit(0).alias("context"), F.col("line").alias("core")
    )
    if max_edits > 1:
        return materialize(
            full_lines.join(distinct_lines.hint("merge"), _LINE_KEY, "left_semi")
        )

    blocking_keys = distinct_lines.select(*_LINE_KEY, F.explode("halves").alias("half"))
    candidates = materialize(
        SaltedGroups(blocking_keys, ["half"], _LINE_KEY).shared().select(*_LINE_KEY)
    )
    cores = materialize(
        full_lines.join(candidates.hint("merge"), _LINE_KEY, "left_semi")
    )
    cores = cores.withColumn(
        "span", F.explode(F.array(F.length("core"), F.length("core") + 1))
    )
    # Both passes, and the variant generation after them, each fan out by the cube root of the line length.
    for exponent in (2 / 3, 1 / 2):
        blocks = _generate_block_deletions(
            cores, F.ceil(F.pow("span", exponent)).cast("int")
        )
        cores = materialize(SaltedGroups(blocks, ["context"], _LINE_KEY).shared())
    return cores


def _generate_block_deletions(cores: DataFrame, width: Column) -> DataFrame:
    """Explode each core into blocks. Each block becomes the new core, and the rest is hashed into the context.

    ``span`` is the length of the core in the longer line of a pair. The suffix after a block is measured
    from the end, so it matches in both lines even if one is missing a character within the block.
    """
    blocks = cores.withColumns({"width": width, "n_chars": F.length("core")})
    blocks = blocks.withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.col("span") - 1, "width"))
    )
    prefix_len, span = F.col("before"), F.col("span")
    suffix_len = F.greatest(span - prefix_len - F.col("width"), F.lit(0))
    return blocks.select(
        *_LINE_KEY,
        F.xxhash64(
            "context",
            span,
            prefix_len,
            F.left("core", prefix_len),
            F.right("core", suffix_len),
        ).alias("context"),
        F.substr(
            "core", prefix_len + 1, F.col("n_chars") - prefix_len - suffix_len
        ).alias("core"),
        (span - prefix_len - suffix_len).alias("span"),
    )


def _find_near_duplicates(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines that share a variant with an earlier line and are within ``max_edits`` of it."""
    variants = cores.withColumns({"variant": F.col("context"), "rest": F.col("core")})
    for _ in range(max_edits):
        # Even values of ``cut`` split between two characters; odd values delete a character.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), 2 * F.length("rest")))
        )
        prefix = F.left("rest", F.shiftright("cut", 1))
        suffix = F.substr("rest", F.shiftright(F.col("cut") + 1, 1) + 1)
        variants = variants.withColumns(
            {"variant": F.xxhash64("variant", prefix), "rest": suffix}
        )
    hashed_variants = variants.select(
        *_LINE_KEY, "context", "core", F.xxhash64("variant", "rest").alias("variant")
    )

    candidates = SaltedGroups(hashed_variants, ["variant"], _LINE_KEY).shared(
        first=F.min(F.struct(*_LINE_KEY, "context", "core"))
    )
    is_match = (F.col("context") == F.col("first.context")) & (
        F.levenshtein("core", "first.core") <= max_edits
    )
    return candidates.filter(_is_later_line("first") & is_match).select(*_LINE_KEY)


def _is_later_line(other_col: str) -> Column:
    return F.struct(*_LINE_KEY) > F.struct(
        *(f"{other_col}.{name}" for name in _LINE_KEY)
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    joined = docs.join(removed_by_doc.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return joined.select(
        "doc_id",
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        "removed_lines",
    )
