"""Cells as a sparse matrix of expression profiles, with the products that the models need.

Whatever has a row per gene or per cell is a table with an array column ``vector``, so a model grows with the
annotation without ever being collected. Only matrices as wide and high as those vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import to_list_array
from cellmill.operators.cells import CELL_KEY
from cellmill.operators.columns import fraction_of_group_total
from cellmill.operators.joins import LookupTable
from cellmill.workspace import checkpoint


class GeneVectors(LookupTable):
    """A stored matrix of genes by ``width`` columns, and the ``squared_lengths`` of those columns."""

    def __init__(self, table: DataFrame, width: int) -> None:
        super().__init__(
            table,
            ["gene_id"],
            squares=_aggregate_elementwise("sum(vector[{0}] * vector[{0}])", width),
        )
        self.width = width
        self.squared_lengths = np.nan_to_num(np.array(self.figures.squares, float))


class ExpressionProfiles:
    """Each cell's ``sqrt(n_molecules / n_umis)`` per gene, which evens out depth and counting noise.

    Only the ``entries`` above zero exist, and a product costs in proportion to them.
    """

    def __init__(self, cell_counts: DataFrame) -> None:
        level = F.sqrt(fraction_of_group_total("n_molecules", CELL_KEY)).alias("level")
        self.entries = checkpoint(cell_counts.select(*CELL_KEY, "gene_id", level))

    def times(self, genes: GeneVectors) -> DataFrame:
        """Per cell, the dot products of its profile with the columns. Genes that the matrix lacks count as zero."""
        return _sum_weighted_vectors(genes.join_to(self.entries), CELL_KEY, genes.width)

    def transposed_times(self, cells: DataFrame, width: int) -> DataFrame:
        """Per gene that the given cells have, the sums of its levels weighted by their ``vector``."""
        return _sum_weighted_vectors(
            self.entries.join(cells, list(CELL_KEY)), ["gene_id"], width
        )

    def draw_distinct(self, n_cells: int, seed: int) -> list[tuple]:
        """Up to ``n_cells`` cells with different profiles, picked by hash so that row order plays no role."""
        lots = self.entries.groupBy(*CELL_KEY).agg(
            F.bit_xor(F.xxhash64(F.lit(seed), "gene_id", "level")).alias("lot")
        )
        drawn = (
            lots.groupBy("lot")
            .agg(F.min(F.struct(*CELL_KEY)).alias("cell"))
            .orderBy("lot")
            .take(n_cells)
        )
        return [tuple(row.cell) for row in drawn]


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Each row's vector multiplied by a small matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(_to_numpy_matrix(vectors, len(matrix)) @ matrix)

    return F.arrow_udf(multiply, "array<double>")(vector)


def compute_gram_matrix(table: DataFrame, width: int) -> np.ndarray:
    """The dot product of every two columns of a table's ``vector``."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            rows = _to_numpy_matrix(batch["vector"], width)
            products += rows.T @ rows
        yield pa.record_batch(
            {"row": np.arange(width), "vector": _to_list_array(products)}
        )

    def per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            np.add.at(
                sums, batch["row"].to_numpy(), _to_numpy_matrix(batch["vector"], width)
            )
        own = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"row": own, "vector": _to_list_array(sums[own])})

    schema = "row bigint, vector array<double>"
    rows = (
        table.select("vector")
        .mapInArrow(per_partition, schema)
        .repartition("row")
        .mapInArrow(per_row, schema)
    )
    collected = rows.toArrow()
    result = np.zeros((width, width))
    result[collected["row"].to_numpy()] = _to_numpy_matrix(
        collected["vector"].combine_chunks(), width
    )
    return result


def array_literal(values: np.ndarray) -> Column:
    """Numbers as one array constant. Unlike an array of constants, it leaves the generated code as it is."""
    return F.from_json(F.lit(str(values.astype(float).tolist())), "array<double>")


def _sum_weighted_vectors(
    entries: DataFrame, key: Sequence[str], width: int
) -> DataFrame:
    return entries.groupBy(*key).agg(
        _aggregate_elementwise("coalesce(sum(level * vector[{0}]), 0)", width).alias(
            "vector"
        )
    )


def _aggregate_elementwise(aggregate: str, width: int) -> Column:
    return F.expr(f"array({', '.join(map(aggregate.format, range(width)))})")


def _to_numpy_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
