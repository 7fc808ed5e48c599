"""Feature hashing of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmill.llm import ragged
from cellmill.llm.texts import (
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    ngram_hashes,
    split_long_text,
)

# ASCII letters and digits, plus all non-ASCII bytes.
_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_WORD_SEPARATOR_PATTERN = rb"[^0-9A-Za-z\x80-\xFF]"
_CHARACTERS_PER_STEP = 2**19


@dataclass(frozen=True)
class CharNGrams:
    """Extracts character n-grams from lower-cased words padded with a space on each side.

    Each word yields its n-grams of the given ``lengths``, plus the whole word. Short n-grams generalise to inflected
    and misspelt words, while the whole-word feature distinguishes a word from harmless ones with the same n-grams.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    bucket_bits: int = 22

    @property
    def n_buckets(self) -> int:
        return 2**self.bucket_bits

    def present(
        self, column: pa.Array, wanted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct n-gram buckets and their offsets. ``wanted`` is a mask over buckets.

        A single long text is processed in chunks. It is split at word boundaries, so no n-gram is lost.
        """
        distinct_pairs = np.empty(0, np.int64)
        for chunk in split_long_text(column, _WORD_SEPARATOR_PATTERN):
            for pairs in self._occurrences(chunk, wanted):
                distinct_pairs = _dedup_sorted(np.concatenate([distinct_pairs, pairs]))
        return distinct_pairs & (self.n_buckets - 1), np.searchsorted(
            distinct_pairs, np.arange(len(column) + 1) << self.bucket_bits
        )

    def _occurrences(
        self, column: pa.Array, wanted: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Yield the buckets selected by ``wanted``, each with its text index packed into the high bits."""
        texts = TextBuffer.of(pc.utf8_lower(column))
        spans = texts.words(_WORD_BYTES)
        encoded = texts.slices(spans.starts, spans.stops).dictionary_encode()
        words = TextBuffer.of(encoded.dictionary)
        postings = _dedup_sorted(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | ragged.parent_indices(np.diff(spans.bounds))
        )
        posting_offsets = np.searchsorted(postings, np.arange(len(words.bounds)) << 32)
        shifted_text_ids = (postings & 0xFFFFFFFF) << self.bucket_bits

        for word_ids, hashes in self._grams(words):
            buckets = (hashes >> (64 - self.bucket_bits)).view(np.int64)
            if wanted is not None:
                selected = np.flatnonzero(wanted[buckets])
                word_ids = word_ids[selected]
                buckets = buckets[selected]
            n_postings = posting_offsets[word_ids + 1] - posting_offsets[word_ids]
            yield shifted_text_ids[
                ragged.expand_ranges(posting_offsets[word_ids], n_postings)
            ] | np.repeat(buckets, n_postings)

    def _grams(self, words: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and hash of every n-gram, in batches whose size does not grow with word length."""
        n_words = len(words.bounds) - 1
        yield np.arange(n_words), words.hashes(
            WordSpans(words.bounds[:-1], words.bounds[1:], np.array([0, n_words]))
        )

        padded = np.insert(words.array, words.bounds, ord(" ")).tobytes()
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        char_word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
        for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
            word_ids, hashes = [], []
            for length in self.lengths:
                batch_slice = slice(start, start + _CHARACTERS_PER_STEP + length - 1)
                all_hashes = ngram_hashes(code_points[batch_slice], length)
                start_word_ids = char_word_ids[batch_slice][: len(all_hashes)]
                within_word = np.flatnonzero(
                    start_word_ids
                    == char_word_ids[batch_slice][max(length - 2, 0) :][
                        : len(all_hashes)
                    ]
                )
                word_ids.append(start_word_ids[within_word])
                hashes.append(all_hashes[within_word])
            yield np.concatenate(word_ids), np.concatenate(hashes)


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[ragged.is_first(values)]
