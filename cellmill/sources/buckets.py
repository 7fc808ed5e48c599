"""Parquet tables that are bucketed and sorted by a key, so that a join on that key never shuffles them."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmill.sources.paths import qualify_path
from cellmill.workspace import resolve_output_dir


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet directory with its schema and bucketing spec.

    Spark reads bucketing metadata only from the catalog. Each session therefore registers the directory as an
    external table, under a name derived from its location, so no shared metastore is needed.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    n_buckets: int

    def write(self, df: DataFrame) -> None:
        """Append rows to the table, writing one file per bucket."""
        table_name = self._register()
        df.select(self.spark.table(table_name).columns).repartition(
            self.n_buckets, *self.key
        ).write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Read all rows, including those appended by other sessions."""
        table_name = self._register()
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _register(self) -> str:
        location = qualify_path(self.spark, self.path)
        key = ", ".join(self.key)
        table_name = f"cellmill_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"""
        )
        return table_name


def checkpoint_bucketed(df: DataFrame, *key: str) -> DataFrame:
    """Like ``checkpoint``, but later joins, aggregations and windows on ``key`` need no shuffle.

    There is one bucket per shuffle partition, so all such tables are co-partitioned, and data that is already
    partitioned by ``key`` is written without another shuffle.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = BucketedTable(
        spark, resolve_output_dir(spark, None, "buckets"), schema, key, n_buckets
    )
    table.write(df)
    return table.read()
