"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import fits_broadcast, compute_table_stats
from cellmill.workspace import store, with_default_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_N_SALTS = 64


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row with the greatest text.

    Ids are usually unique, so checking that column first avoids shuffling the texts. If the duplicate ids are small
    enough to broadcast, only their rows are shuffled. Shuffled rows are materialized, as callers read them repeatedly.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_counts = valid_docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_counts.isEmpty():
        return valid_docs
    duplicate_ids = materialize(duplicate_counts.select("doc_id"))
    if not fits_broadcast(
        docs.sparkSession, compute_table_stats(duplicate_ids).n_bytes
    ):
        return _keep_max_text_per_id(valid_docs)
    join_condition = valid_docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs, duplicate_docs = (
        valid_docs.join(F.broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(_keep_max_text_per_id(duplicate_docs))


def _keep_max_text_per_id(docs: DataFrame) -> DataFrame:
    max_text_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return materialize(
        docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")
    )


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with ``dedup_by_doc_id``."""
    return dedup_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def materialize(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with with_default_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(df, row_group_bytes)


def required_partitions(n_rows: Column, rows_per_partition: int) -> Column:
    """Return the smallest power-of-two partition count that gives at most ``rows_per_partition`` rows each."""
    return F.pow(2, F.ceil(F.log2(F.ceil(n_rows / rows_per_partition)))).cast("long")


class SaltedGroups:
    """Aggregates rows by key and joins the result back with salting, avoiding the skew of a window over a hot key.

    Each row gets one of 64 salts. The aggregation records each key's salts in a bitmask, so the aggregates
    of a hot key are replicated across all salts while those of a single-row key are not replicated. Both
    sides of the join are then plain shuffles, which adaptive query execution can split further. The aggregates
    grow with the corpus and are never broadcast. The input is read twice, so it should be materialized.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], spread_by: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._rows = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(_N_SALTS)))

    def totals(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per key. The result may be filtered, extended or materialized before ``join``."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._rows.groupBy(*self._key).agg(
            F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"), *agg_exprs
        )

    def join(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-key ``totals`` back to the input rows."""
        used_salts = F.filter(
            F.sequence(F.lit(0), F.lit(_N_SALTS - 1)),
            lambda salt: F.getbit("_salts", salt) == 1,
        )
        salted_totals = totals.withColumn("_salt", F.explode(used_salts)).drop("_salts")
        return self._rows.join(
            salted_totals.hint("merge"), [*self._key, "_salt"], how
        ).drop("_salt")

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Return all rows with their group's aggregates."""
        return self.join(self.totals(**aggregates))

    def shared(self, **aggregates: Column) -> DataFrame:
        """Return the rows whose key occurs more than once, with their group's aggregates."""
        return self.join(
            self.totals(_n_rows=F.count("*"), **aggregates)
            .filter("_n_rows > 1")
            .drop("_n_rows")
        )
