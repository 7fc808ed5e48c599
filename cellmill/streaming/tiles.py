"""Monitor incoming base call files to track which tiles are complete and ready to demultiplex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmill.sources.basecalls import TILE_KEY, validate_tiles
from cellmill.sources.ledger import KeyedTable, Ledger
from cellmill.streaming.sink import start_ledger_sink

_SCHEMA = """
    run_id string, lane int, tile bigint, n_files bigint, last_written_at timestamp,
    is_ready boolean, n_clusters bigint, n_passing bigint, reason string"""


def track_tiles(
    files: DataFrame, runs: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``validate_tiles`` results into a table. State holds a few aggregates per tile, never file content."""
    table = _tile_table(files.sparkSession, store_dir)
    return start_ledger_sink(
        validate_tiles(files, runs), table.ledger, table.upsert, interval
    )


def load_tiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the status of every tile seen so far, with a ``reason`` for those that are not ready."""
    return _tile_table(spark, store_dir).read()


def _tile_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(Ledger(spark, store_dir), "tiles", _SCHEMA, TILE_KEY)
