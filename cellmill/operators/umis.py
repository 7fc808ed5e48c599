"""UMI-based deduplication: collapse PCR duplicates and sequencing errors into unique molecules.

Each cell and gene has at most 4^8 distinct UMIs, regardless of its read count. Reads are therefore first
aggregated to distinct UMIs, and each group is then clustered in memory, with many groups per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import (
    slice_by_size,
    list_offsets,
    min_ancestor_labels,
    parent_indices,
    to_list_array,
)
from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.hits import decode_records, get_first_records
from cellmill.protocol import BarcodeLayout

METHODS = ("cluster", "directional", "exact")

POSITION_KEY = ("sample_id", "cb", "seqname", "strand", "five_prime")

_UMI_BATCH_SIZE = 2**16


def collapse(
    umis: DataFrame, group_cols: Sequence[str], method: str = "cluster"
) -> DataFrame:
    """Add the representative UMI as ``ub`` to a DataFrame with one row per group and raw UMI (``ur``).

    * 'cluster' merges connected components at Hamming distance 1, represented by their alphabetically first UMI.
    * 'directional' merges a neighbour into a UMI only if it has at most about half that UMI's ``n_reads``, which
      keeps distinct molecules with similar UMIs separate in highly expressed genes (Smith, Heger and Sudbery 2017).
    * 'exact' does not merge UMIs.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown UMI method {method!r}; choose from {', '.join(METHODS)}."
        )
    if method == "exact":
        return umis.withColumn("ub", F.col("ur"))
    member_struct = F.struct(
        "ur", *(column for column in umis.columns if column not in (*group_cols, "ur"))
    )
    groups = umis.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(member_struct)).alias("member")
    )
    if method == "cluster":
        labels = F.arrow_udf(_cluster_labels, "array<string>")("member.ur")
    else:
        labels = F.arrow_udf(_directional_labels, "array<string>")(
            "member.ur", "member.n_reads"
        )
    labelled = groups.withColumn("ub", labels).select(
        *group_cols, F.inline(F.arrays_zip("member", "ub"))
    )
    return labelled.select(*group_cols, "member.*", "ub")


def count_clusters(sorted_umis: Column) -> Column:
    """Count the molecules in a sorted array of distinct UMIs, using the 'cluster' method of ``collapse``."""
    return F.arrow_udf(_cluster_counts, "long")(sorted_umis)


def get_read_positions(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each read's tags and the 5' position of its first record, plus the extra columns in ``carry``."""
    five_prime = F.when(F.col("strand") == "-", F.col("end_pos")).otherwise(
        F.col("start_pos")
    )
    return get_first_records(
        decode_records(records).withColumn("five_prime", five_prime),
        [*POSITION_KEY, "ur", *carry],
    )


def deduplicate(
    positions: DataFrame, layout: BarcodeLayout = BarcodeLayout()
) -> DataFrame:
    """Reduce ``get_read_positions`` output to the lowest-id read per molecule, adding ``ub`` and ``n_reads``."""
    value_cols = [
        column for column in positions.columns if column not in (*POSITION_KEY, "ur")
    ]
    first_read_aggs = [
        F.min_by(column, "read_id").alias(column) for column in value_cols
    ]
    usable_reads = positions.filter(
        F.col("seqname").isNotNull() & has_usable_tags(layout)
    )
    umis = usable_reads.groupBy(*POSITION_KEY, "ur").agg(
        F.count("*").alias("n_reads"), *first_read_aggs
    )
    return (
        collapse(umis, POSITION_KEY)
        .groupBy(*POSITION_KEY, "ub")
        .agg(F.sum("n_reads").alias("n_reads"), *first_read_aggs)
    )


def _cluster_labels(umis: pa.Array) -> pa.Array:
    return to_list_array(
        list_offsets(umis),
        umis.flatten().take(_find_representatives(_find_cluster_roots, umis)),
    )


def _cluster_counts(umis: pa.Array) -> pa.Array:
    representatives = _find_representatives(_find_cluster_roots, umis)
    root_row_indices = parent_indices(list_offsets(umis))[
        representatives == np.arange(len(representatives))
    ]
    return pa.array(np.bincount(root_row_indices, minlength=len(umis)))


def _directional_labels(umis: pa.Array, read_counts: pa.Array) -> pa.Array:
    return to_list_array(
        list_offsets(umis),
        umis.flatten().take(
            _find_representatives(_find_directional_roots, umis, read_counts)
        ),
    )


def _find_representatives(
    find_roots: Callable[..., np.ndarray], umis: pa.Array, *extra_arrays: pa.Array
) -> np.ndarray:
    """Return the index of each UMI's representative in the flattened array.

    A UMI can have dozens of neighbours, so ``find_roots`` runs on small batches of whole lists to limit memory use.
    """
    offsets = list_offsets(umis)
    representatives = np.empty(offsets[-1], np.int64)
    for batch in slice_by_size(np.diff(offsets), _UMI_BATCH_SIZE):
        start = offsets[batch.start]
        stop = offsets[batch.stop]
        representatives[start:stop] = start + find_roots(
            *(array[batch] for array in (umis, *extra_arrays))
        )
    return representatives


def _find_directional_roots(umis: pa.Array, read_counts: pa.Array) -> np.ndarray:
    n_reads = read_counts.flatten().to_numpy()
    sources, targets = _find_neighbour_pairs(umis)
    can_merge = n_reads[sources] >= 2 * n_reads[targets] - 1
    abundance_order = np.argsort(-n_reads, kind="stable")
    rank = np.argsort(abundance_order)
    root_ranks = min_ancestor_labels(
        len(rank), rank[sources[can_merge]], rank[targets[can_merge]]
    )
    return abundance_order[root_ranks[rank]]


def _find_cluster_roots(umis: pa.Array) -> np.ndarray:
    return min_ancestor_labels(len(umis.flatten()), *_find_neighbour_pairs(umis))


def _find_neighbour_pairs(umis: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened indices of UMI pairs at Hamming distance 1 within each list, in both directions.

    Each UMI is packed into an integer with its list index in the high bits. Masking the differing base makes
    neighbours equal, and since there are only four bases they are at most three positions apart after sorting.
    """
    flat_umis = umis.flatten()
    pairs = [np.empty((2, 0), np.int64)]
    umi_length = len(flat_umis[0].as_py()) if len(flat_umis) else 0
    codes = parent_indices(list_offsets(umis))
    if umi_length:
        packed = flat_umis.cast(pa.binary(umi_length))
        ascii_bytes = np.frombuffer(
            packed.buffers()[1],
            np.uint8,
            len(flat_umis) * umi_length,
            packed.offset * umi_length,
        )
        # Bits 1 and 2 of the ASCII code uniquely identify A, C, G and T.
        for base in (ascii_bytes.reshape(-1, umi_length).T >> 1) & 3:
            codes = codes << 2 | base
    for position in range(umi_length):
        masked_codes = codes | 3 << 2 * position
        order = np.argsort(masked_codes, kind="stable")
        masked_codes = masked_codes[order]
        for step in (1, 2, 3):
            match_indices = np.flatnonzero(masked_codes[step:] == masked_codes[:-step])
            pairs.append(np.stack([order[match_indices], order[match_indices + step]]))
    left, right = np.concatenate(pairs, axis=1)
    return np.concatenate([left, right]), np.concatenate([right, left])
