"""Test that the Bloom filter has no false negatives, and few false positives when adequately sized."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmill.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    ("n_keys", "n_bytes", "most_passing"),
    [(0, 0, 0), (1000, 2000, 1100), (1000, 1, 10_000)],
)
def test_no_false_negatives_at_any_filter_size(spark, n_keys, n_bytes, most_passing):
    hashes = spark.range(10_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    positives = BloomFilter(
        spark.range(n_keys).select(F.xxhash64("id")), n_bytes
    ).passing(hashes)
    assert (
        np.array_equal(positives[:n_keys], np.arange(n_keys))
        and len(positives) <= most_passing
    )
