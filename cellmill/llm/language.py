"""Language identification with one unigram model per language over a fixed public vocabulary.

A word has many possible segmentations into vocabulary pieces. Its probability in a language is the sum over
all segmentations, computed with the forward algorithm. Piece probabilities are learned by
expectation-maximisation (EM) over the same lattices (Kudo 2018).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.frames import materialize
from cellmill.llm.kernels import (
    Columns,
    aggregate_array,
    apply_to_text,
    map_text_chunks,
    iter_text_chunks,
)
from cellmill.llm.long_words import LongWord
from cellmill.llm.texts import TextBuffer
from cellmill.llm.vocabularies import (
    CACHE_CHUNK_BYTES,
    MAX_CACHED_WORDS,
    WordCache,
    resolve_tokenizer_path,
)

UNDETERMINED_LANGUAGE = "und"

# Longer words are scored as a chain of segments, which gives the same result with fewer steps and less memory.
_LONG_WORD_BYTES = 2**11
# Per-task limits on scores held in memory (one per language) for lattice bytes, the current word batch and the cache.
_MAX_LATTICE_SCORES = 2**19
_WORD_SCORES = 2**22
_MAX_CACHED_SCORES = 2**23
_SMOOTHING = 0.01

# Fields: edge keys (256 * node + byte, where edge i leads to node i + 1), the ID of the piece ending at each edge,
# the piece-to-ID mapping, and the maximum piece length.
Trie = tuple[pd.Index, np.ndarray, dict[bytes, int], int]


def build_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a prefix trie over the vocabulary pieces."""
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    edge_keys = pd.Index(
        [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    )
    edge_piece_ids = np.array(
        [piece_ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32
    )
    return edge_keys, edge_piece_ids, piece_ids, max(map(len, pieces))


class Lattice:
    """The segmentation lattice for a batch of words.

    Nodes are byte boundaries within a word, and each occurrence of a piece is an edge from its start to its end.
    If ``spaced``, each word is prefixed with a space to match word-initial pieces.
    """

    def __init__(self, words: TextBuffer, trie: Trie, spaced: bool = True) -> None:
        n_nodes = np.diff(words.bounds) + 1 + spaced
        bounds = ragged.lengths_to_bounds(n_nodes)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._word_of = ragged.parent_indices(n_nodes)
        # The byte after each node. A word's last node gets a sentinel that matches no trie edge.
        next_bytes = np.full(bounds[-1], -(2**40))
        next_bytes[self._firsts] = ord(" ")
        next_bytes[
            ragged.expand_ranges(self._firsts + spaced, np.diff(words.bounds))
        ] = words.array

        edge_keys, edge_piece_ids, *_ = trie
        starts = np.arange(bounds[-1])
        states = 0
        matches = []
        while len(starts):
            edges = edge_keys.get_indexer(
                256 * states + next_bytes[starts + len(matches)]
            )
            active = np.flatnonzero(edges >= 0)
            starts = starts[active]
            states = edges[active] + 1
            piece_ids = edge_piece_ids[edges[active]]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    piece_ids[terminal],
                )
            )
        self._starts, self._stops, self.pieces = map(np.concatenate, zip(*matches))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log-likelihoods from (pieces, languages) log probabilities."""
        weights = log_probs.take(self.pieces, axis=0)
        return self._sweep(self._firsts, self._starts, self._stops, weights)[
            self._lasts
        ]

    def expected_uses(
        self, log_probs: np.ndarray, languages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index of each edge in ``pieces`` and its posterior probability under that word's language."""
        word_indices = self._word_of[self._starts]
        weights = log_probs[self.pieces, languages[word_indices]].astype(np.float64)[
            :, None
        ]
        forward = self._sweep(self._firsts, self._starts, self._stops, weights)
        backward = self._sweep(self._lasts, self._stops, self._starts, weights)
        log_joint = forward[self._starts] + weights + backward[self._stops]
        return (
            word_indices,
            np.exp(log_joint - forward[self._lasts[word_indices]])[:, 0],
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log of the total probability of all paths to each node, advancing all words one byte per step."""
        totals = np.full((len(self._word_of), weights.shape[1]), -np.inf, weights.dtype)
        totals[origins] = 0
        steps = np.abs(sources - origins[self._word_of[sources]])
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        for begin, end in pairwise(ragged.run_bounds(steps[order])):
            edges = order[begin:end]
            target_nodes = targets[edges]
            path_scores = totals.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            totals[target_nodes] = np.logaddexp(
                totals.take(target_nodes, axis=0), path_scores
            )
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities for each language. The model takes 200 kB per language regardless of corpus size."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically. Rows are scored independently, including duplicates.
        Existing ``lang_pred`` and ``score`` columns are replaced; other columns pass through and are not used.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED_LANGUAGE), "score": F.lit(0.0)}
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.trie, self.log_probabilities)
        )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        log_priors = self.log_priors
        cache = WordCache(min(MAX_CACHED_WORDS, _MAX_CACHED_SCORES // len(labels)))
        batch_size = _WORD_SCORES // len(labels)

        def score_uncached(words: pa.Array) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(
                score_words(words, *broadcast_model.value).ravel(), len(log_priors)
            )

        def predict(column: pa.Array) -> pa.Array:
            (words, bounds), scores = _extract_words(column), np.tile(
                log_priors, (len(column), 1)
            )
            for start in range(0, len(words), batch_size):
                word_batch = words[start : start + batch_size]
                word_scores = (
                    cache.apply(score_uncached, word_batch)
                    .flatten()
                    .to_numpy()
                    .reshape(len(word_batch), -1)
                )
                scores += ragged.sums(
                    word_scores, np.clip(bounds - start, 0, len(word_batch)), np.float64
                )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.array(
                pc.match_substring_regex(column, r"\p{L}").fill_null(False)
            )
            label_indices = np.where(has_letter, scores.argmax(axis=1), len(log_priors))
            return ragged.to_struct_array(
                lang_pred=labels.take(label_indices), score=posterior * has_letter
            )

        prediction = apply_to_text(
            docs, predict, "struct<lang_pred: string, score: double>", CACHE_CHUNK_BYTES
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 2000,
    n_iterations: int = 3,
    max_languages: int = 300,
) -> LanguageModel:
    """Fit a model on a sample of at most ``docs_per_language`` distinct, untruncated texts per ``lang`` value.

    ``vocabulary_path`` is a file of byte pieces in tiktoken format and defaults to the multilingual vocabulary in
    TOKENIZER_DIR. Texts are lowercased. Pieces never cross whitespace, and words may be of any length.
    Rows with a null text or language are skipped and other columns are ignored. Empty input gives a model with no
    languages. The model is broadcast to every executor, so exceeding ``max_languages`` raises ``ValueError``.
    """
    lines = (
        resolve_tokenizer_path(vocabulary_path, "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    pieces = sorted(
        {base64.b64decode(line.split()[0]) for line in lines}
        | {bytes([byte]) for byte in range(256)}
    )
    trie = build_trie(pieces)

    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    labelled = labelled.withColumn("lot", F.xxhash64("text"))
    lang_stats = sorted(
        labelled.groupBy("lang")
        .agg(F.count("*"), F.count_distinct("lot"))
        .take(max_languages + 1)
    )
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; each adds 200 kB to the model."
        )
    text_counts = {language: n_distinct for language, _, n_distinct in lang_stats}
    log_probs = np.full(
        (len(pieces), len(lang_stats)), -np.log(len(pieces)), np.float32
    )
    if lang_stats:
        word_counts = materialize(
            _count_words(_sample_per_language(labelled, text_counts, docs_per_language))
        )
        for _ in range(n_iterations):
            log_probs = _run_em_step(word_counts, trie, log_probs)
    return LanguageModel(
        list(text_counts),
        np.log([n_docs for _, n_docs, _ in lang_stats]),
        log_probs,
        trie,
    )


def score_words(
    words: pa.Array, trie: Trie, log_probs: np.ndarray, spaced: bool = True
) -> np.ndarray:
    """Return a (words, languages) matrix of log-likelihoods, marginalised over all segmentations."""
    scores = np.empty((len(words), log_probs.shape[1]), log_probs.dtype)
    for indices, lattice in _iter_lattices(words, trie, log_probs.shape[1], spaced):
        scores[indices] = lattice.log_likelihoods(log_probs)
    for index, word in _iter_long_words(words, trie):
        segment_scores = score_words(word.stretches, trie, log_probs, spaced=False)
        scores[index] = word.log_likelihood(segment_scores, log_probs)
    return scores


def add_expected_counts(
    piece_counts: np.ndarray,
    batch: pa.RecordBatch,
    trie: Trie,
    log_probs: np.ndarray,
    spaced: bool = True,
) -> None:
    """Add each ``word``'s expected piece counts, weighted by ``count``, to its ``language`` column of ``piece_counts``."""
    words = batch["word"]
    languages = batch["language"].to_numpy()
    counts = batch["count"].to_numpy()
    for indices, lattice in _iter_lattices(words, trie, 1, spaced):
        word_indices, posteriors = lattice.expected_uses(log_probs, languages[indices])
        rows = indices[word_indices]
        np.add.at(
            piece_counts.ravel(),
            lattice.pieces * piece_counts.shape[1] + languages[rows],
            posteriors * counts[rows],
        )
    for index, word in _iter_long_words(words, trie):
        language = languages[index]
        count = counts[index]
        lang_log_probs = log_probs[:, languages[index], None]
        segment_counts, crossing_counts = word.expected_uses(
            score_words(word.stretches, trie, lang_log_probs, spaced=False),
            lang_log_probs,
        )
        piece_counts[:, language] += count * crossing_counts
        segments = {
            "word": word.stretches,
            "language": [language] * len(segment_counts),
            "count": count * segment_counts,
        }
        add_expected_counts(
            piece_counts, pa.record_batch(segments), trie, log_probs, spaced=False
        )


def _extract_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    texts = TextBuffer.of(pc.utf8_lower(column))
    words = texts.words()
    return texts.slices(words.starts, words.stops), words.bounds


def _iter_lattices(
    words: pa.Array, trie: Trie, n_languages: int, spaced: bool
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) for each chunk of words, skipping words longer than ``_LONG_WORD_BYTES``."""
    indices = np.flatnonzero(pc.binary_length(words).to_numpy() <= _LONG_WORD_BYTES)
    short_words = words.take(indices)
    for rows in iter_text_chunks(
        short_words, _MAX_LATTICE_SCORES // max(n_languages, 4)
    ):
        yield indices[rows], Lattice(TextBuffer.of(short_words[rows]), trie, spaced)


def _iter_long_words(words: pa.Array, trie: Trie) -> Iterator[tuple[int, LongWord]]:
    for index in np.flatnonzero(
        pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
    ).tolist():
        yield index, LongWord(words[index].as_py(), *trie[2:])


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hash (``lot``) per ``language`` index.

    Rows are prefiltered by hash, so only about twice that many are shuffled.
    """
    language = (F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    fractions = F.lit([(2 * size + 20) / n for n in text_counts.values()])
    candidates = labelled.where(
        F.col("lot") / 2.0**64 + 0.5 <= F.get(fractions, language)
    ).distinct()
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    return (
        ranked.where(F.col("rank") <= size)
        .repartition("lot")
        .select(language.alias("language"), "text")
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def explode_words(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words, bounds = _extract_words(chunk["text"])
        yield {
            "language": chunk["language"].take(ragged.parent_indices(np.diff(bounds))),
            "word": words,
        }

    return (
        map_text_chunks(sample, explode_words, "language int, word binary")
        .groupBy("language", "word")
        .count()
    )


def _run_em_step(
    word_counts: DataFrame, trie: Trie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, smoothing each language's piece probabilities with a uniform distribution."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast((trie, log_probs))
    piece_counts = aggregate_array(
        word_counts,
        lambda acc, batch: add_expected_counts(acc, batch, *broadcast_model.value),
        log_probs.shape,
    )
    broadcast_model.unpersist()
    probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(piece_counts)).astype(
        np.float32
    )
