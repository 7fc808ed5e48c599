"""Incremental exact deduplication of a corpus ingested in batches."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.llm.frames import SaltedGroups, select_unique_docs, materialize
from cellmill.sources.buckets import BucketedTable
from cellmill.sources.ledger import Ledger
from cellmill.sources.paths import list_names

_SCHEMA = "digest binary, keep_id bigint"
_LAYOUT_PATTERN = re.compile(r"(\d+)-buckets")


class DigestIndex:
    """Maps the SHA-256 digest of every text seen so far to its canonical document.

    The index is a Parquet table under ``path``, bucketed and sorted by digest, and persists across sessions.
    It is never shuffled: each batch is repartitioned to match its buckets and sort-merge joined against it.
    ``n_buckets`` is fixed by the first batch and defaults to the session's shuffle partitions. Size it for about
    40 bytes per text; ``compact`` can change it later. Only one job at a time may add to or compact an index.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self._spark, self._path = spark, path
        stored_n_buckets = next(
            (
                int(match[1])
                for match in map(_LAYOUT_PATTERN.fullmatch, list_names(spark, path))
                if match
            ),
            None,
        )
        n_buckets = (
            stored_n_buckets
            or n_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._first_table = self._table_at(f"{path}/{n_buckets}-buckets", n_buckets)

    @property
    def n_buckets(self) -> int:
        """The current number of buckets."""
        return self._table().n_buckets

    def entries(self) -> DataFrame:
        """Return the current index entries, with columns ``digest`` and ``keep_id``."""
        return self._table().read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a sort-merge anti-join. Input digests must be unique."""
        return self._merged(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which of its documents to keep.

        Returns ``doc_id``, ``keep_id`` (the canonical document for the text), ``group_size`` (the number of
        documents in this batch with that text), ``kept`` and ``digest``. An indexed text retains its canonical
        document; for a new text, the document with the largest id is kept. The operation is idempotent: adding a
        batch again appends only missing digests and returns the same result, so a failed job is safe to retry.

        Texts are compared in full without normalization, and null is treated as empty. Rows with a null id are
        dropped, duplicate ids keep the greatest text, other columns are ignored, and empty input gives empty output.
        """
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        by_digest = SaltedGroups(
            materialize(
                select_unique_docs(docs).select("doc_id", digest.alias("digest"))
            ),
            ["digest"],
            ["doc_id"],
        )
        digest_stats = materialize(
            by_digest.totals(largest_id=F.max("doc_id"), group_size=F.count("*"))
        )

        self._table().write(
            self.unseen(
                digest_stats.select("digest", F.col("largest_id").alias("keep_id"))
            )
        )

        matched_docs = by_digest.join(self._merged(digest_stats, "inner"))
        is_kept = F.col("doc_id") == F.col("keep_id")
        return matched_docs.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def compact(self, n_buckets: int | None = None) -> str:
        """Compact the files appended by each batch into one sorted file per bucket.

        Pass ``n_buckets`` to rebucket an index that has grown too large. The new files are committed atomically,
        so an interrupted run leaves the index unchanged. Returns the directory of the old files, which are
        retained for active readers and can be deleted once those finish.
        """
        old_table = self._table()
        n_buckets = n_buckets or old_table.n_buckets
        ledger = Ledger(self._spark, self._path)
        ledger.commit(
            f"{n_buckets}-buckets",
            lambda commit: self._table_at(commit.path, n_buckets).write(
                old_table.read()
            ),
        )
        return old_table.path

    def _table(self) -> BucketedTable:
        """Resolve the current table on every call, so appends never go to a table that compaction has replaced."""
        compactions = Ledger(self._spark, self._path).commits
        if not compactions:
            return self._first_table
        return self._table_at(
            compactions[-1].path,
            int(_LAYOUT_PATTERN.fullmatch(compactions[-1].label)[1]),
        )

    def _table_at(self, table_path: str, n_buckets: int) -> BucketedTable:
        return BucketedTable(self._spark, table_path, _SCHEMA, ["digest"], n_buckets)

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        table = self._table()
        return digests.repartition(table.n_buckets, "digest").join(
            table.read().hint("merge"), "digest", how
        )
