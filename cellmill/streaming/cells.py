"""Running totals per barcode over streaming alignments, for an early estimate of cell yield.

A read's records may span micro-batches, so a late record can add a second gene to a counted read or,
if it has a lower hit number, change the read's tags. Each batch therefore retracts the previous contribution
of its reads and adds the current one. Reads, UMIs and genes are kept in Spark's keyed state, so a batch touches
only its own keys however long the stream has run. The resulting deltas are added to the stored barcode totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import CELL_KEY
from cellmill.operators.genes import records_to_placements, get_gene_spans
from cellmill.operators.intervals import overlap_join
from cellmill.sources.ledger import Commit, KeyedTable, Ledger
from cellmill.streaming.sink import start_ledger_sink
from cellmill.workspace import checkpoint, with_default_setting

_COUNT_COLUMNS = ("n_reads", "n_genes", "n_raw_umis")
_UMI_KEY = (*CELL_KEY, "gene_id", "ur")
_HIT_COLUMNS = ("read_id", "hit_no", *_UMI_KEY)
# A read has exactly one gene if its min and max gene IDs are equal, so only those two are stored.
_READ_STATE_SCHEMA = pa.schema(
    {"read_id": pa.int64(), "hit_no": pa.int32()}
    | dict.fromkeys([*_UMI_KEY, "highest_gene"], pa.string())
)

# Number of consecutive read IDs that share a state key and are updated together.
_READS_PER_STATE_KEY = 1024
# Spark rejects chained stateful operators because a watermark could drop rows between them. This query has none.
_CORRECTNESS_CHECK_SETTING = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)


def track_cell_counts(
    records: DataFrame,
    annotation: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running counts of single-gene reads, genes and raw UMIs per barcode.

    Batches are identified by timestamp, so on restart the clock must not be behind the last batch's timestamp.
    """
    gene_hits = overlap_join(
        records_to_placements(records), get_gene_spans(annotation), keep_unmatched=True
    ).selectExpr(f"read_id div {_READS_PER_STATE_KEY} as entry", *_HIT_COLUMNS)
    schema = "sample_id string, cb string, gene_id string, ur string, change bigint"
    deltas = gene_hits.groupBy("entry").applyInPandasWithState(
        _update_read_state, schema, "reads binary", "append", "NoTimeout"
    )

    # Apply each delta to its UMI and its gene (null ur). With one row per key and batch, max_by gets the current delta.
    keyed_deltas = deltas.where(has_usable_tags()).withColumn(
        "ur", F.explode(F.array("ur", F.lit(None)))
    )
    net_deltas = (
        keyed_deltas.mapInArrow(_pre_aggregate_batches, schema)
        .repartition(*_UMI_KEY)
        .mapInArrow(_aggregate_partition, schema)
    )
    running_totals = (
        net_deltas.withColumn("batch", F.current_timestamp())
        .groupBy(*_UMI_KEY)
        .agg(F.sum("change").alias("now"), F.max_by("change", "batch").alias("change"))
    )
    barcode_table = _barcode_table(records.sparkSession, store_dir)

    def upsert(commit: Commit, batch: DataFrame) -> None:
        barcode_deltas = checkpoint(_compute_barcode_deltas(batch))
        combined = barcode_deltas.unionByName(
            barcode_table.read(matching=barcode_deltas)
        )
        barcode_table.upsert(
            commit,
            combined.groupBy(*CELL_KEY).agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            ),
        )

    with with_default_setting(
        records.sparkSession, _CORRECTNESS_CHECK_SETTING, "false"
    ):
        return start_ledger_sink(running_totals, barcode_table.ledger, upsert, interval)


def load_cell_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the current totals for barcodes with at least one usable single-gene read."""
    return _barcode_table(spark, store_dir).read().where(F.col("n_reads") > 0)


def _barcode_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    schema = (
        "sample_id string, cb string, n_reads bigint, n_genes bigint, n_raw_umis bigint"
    )
    return KeyedTable(Ledger(spark, store_dir), "barcodes", schema, CELL_KEY)


def _update_read_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new hits into the reads of one state key and yield the read count delta for each UMI.

    The state stays in Arrow, because converting it to Python strings would dominate the run time.
    """
    stored_reads = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _READ_STATE_SCHEMA.empty_table()
    )
    previous_reads = reads = stored_reads.select(_READ_STATE_SCHEMA.names).cast(
        _READ_STATE_SCHEMA
    )
    for hits in batches:
        columns = {
            name: pa.array(hits[name], _READ_STATE_SCHEMA.field(name).type)
            for name in _HIT_COLUMNS
        }
        reads = _deduplicate_reads(
            pa.concat_tables(
                [reads, pa.table(columns | {"highest_gene": columns["gene_id"]})]
            )
        )
    deltas = pa.concat_tables(
        [_umi_count_deltas(previous_reads, -1), _umi_count_deltas(reads, 1)]
    )
    for net_deltas in _aggregate_partition(deltas.to_batches()):
        yield net_deltas.to_pandas(use_threads=False)
    state.update((_serialize(reads),))


def _deduplicate_reads(rows: pa.Table) -> pa.Table:
    """Return one row per read, with the tags of its first hit and the min and max gene ID across all its hits."""
    keep_nulls = pc.ScalarAggregateOptions(skip_nulls=False)
    tag_aggregations = [
        (name, "first", keep_nulls) for name in ("hit_no", *CELL_KEY, "ur")
    ]
    aggregations = [*tag_aggregations, ("gene_id", "min"), ("highest_gene", "max")]
    reads = (
        rows.sort_by("hit_no")
        .group_by("read_id", use_threads=False)
        .aggregate(aggregations)
    )
    return reads.rename_columns(
        {f"{name}_{func}": name for name, func, *_ in aggregations}
    ).select(_READ_STATE_SCHEMA.names)


def _umi_count_deltas(reads: pa.Table, delta: int) -> pa.Table:
    single_gene_reads = reads.select(_UMI_KEY).filter(
        pc.equal(reads["gene_id"], reads["highest_gene"])
    )
    return single_gene_reads.append_column(
        "change", pa.repeat(delta, len(single_gene_reads))
    )


def _serialize(reads: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, reads.schema) as writer:
        writer.write_table(reads)
    return sink.getvalue().to_pybytes()


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to reduce the shuffle volume of highly expressed genes (hot keys)."""
    for batch in batches:
        yield from _aggregate_partition([batch])


def _aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum deltas by key within one partition of a micro-batch. A Spark aggregation would add a stateful operator.

    Keys whose deltas sum to zero are dropped, so their state is neither read nor written.
    """
    if buffered_batches := list(batches):
        sums = (
            pa.Table.from_batches(buffered_batches)
            .group_by(_UMI_KEY, use_threads=False)
            .aggregate([("change", "sum")])
        )
        nonzero_sums = sums.filter(pc.not_equal(sums["change_sum"], 0))
        yield from nonzero_sums.select([*_UMI_KEY, "change_sum"]).rename_columns(
            [*_UMI_KEY, "change"]
        ).to_batches()


def _compute_barcode_deltas(running_totals: DataFrame) -> DataFrame:
    """Compute a batch's deltas to each barcode's totals. A gene or UMI is counted while it has at least one read."""

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    is_gene = F.col("ur").isNull()
    presence_delta = F.expr("int(now > 0) - int(now - change > 0)")
    return running_totals.groupBy(*CELL_KEY).agg(
        sum_if(F.col("change"), is_gene).alias("n_reads"),
        sum_if(presence_delta, is_gene).alias("n_genes"),
        sum_if(presence_delta, ~is_gene).alias("n_raw_umis"),
    )
