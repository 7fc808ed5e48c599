"""A broadcast Bloom filter that lets a kernel prefilter join keys without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmill.llm.kernels import aggregate_array
from cellmill.llm.texts import mix64

MAX_FILTER_BYTES = 2**25

_N_PROBES = 3


class BloomFilter:
    """Bloom filter over the 64-bit hashes in the first column of ``keys``, using about ``n_bytes`` (at most 32 MiB).

    There are no false negatives, and an undersized filter only raises the false positive rate. An exact join must
    follow to remove the false positives.
    """

    def __init__(self, keys: DataFrame, n_bytes: int) -> None:
        size = min(MAX_FILTER_BYTES, 2 ** n_bytes.bit_length())

        def insert(bits: np.ndarray, batch: pa.RecordBatch) -> None:
            hashes = batch[0].to_numpy().view(np.uint64)
            for _ in range(_N_PROBES):
                np.bitwise_or.at(bits, *_bit_addresses(hashes, size))
                hashes = mix64(hashes)

        self._bits = keys.sparkSession.sparkContext.broadcast(
            aggregate_array(keys, insert, size, np.uint8, np.bitwise_or)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        bits = self._bits.value
        candidates = np.arange(len(hashes))
        hashes = hashes.view(np.uint64)
        for _ in range(_N_PROBES):
            byte_indices, masks = _bit_addresses(hashes, len(bits))
            hits = np.flatnonzero((bits[byte_indices] & masks) != 0)
            candidates = candidates[hits]
            hashes = mix64(hashes[hits])
        return candidates


def _bit_addresses(hashes: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 3).view(np.int64) & (n_bytes - 1), 1 << (
        hashes.astype(np.uint8) & 7
    )
