"""Path resolution for public tokenizer files, and a cache for per-word computations."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_CHUNK_BYTES = 5 * 2**20
MAX_CACHED_WORDS = 2**20


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under the TOKENIZER_DIR environment variable's directory."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class WordCache:
    """Memoizes an expensive per-word function within a task.

    Caches roughly the first ``max_words`` distinct words seen, which include the frequent ones, and recomputes the rest.
    """

    def __init__(self, max_words: int = MAX_CACHED_WORDS) -> None:
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._values: list[pa.Array] = []

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.LargeBinaryArray
    ) -> pa.Array:
        """Return each word's value, calling ``compute`` on cache misses. It must be the same function in every call."""
        encoded = words.dictionary_encode()
        cache_indices = np.array(
            pc.index_in(encoded.dictionary, self._words).fill_null(-1)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        values = pa.concat_arrays([*self._values, compute(new_words)])
        if len(self._words) < self._max_words:
            self._words, self._values = pa.concat_arrays([self._words, new_words]), [
                values
            ]
        return values.take(cache_indices[encoded.indices.to_numpy()])
