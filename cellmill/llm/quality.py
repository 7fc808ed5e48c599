"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so training reduces to fixed-size
normal equations summed across partitions. Isotonic regression calibrates the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.bloom import BloomFilter
from cellmill.llm.frames import materialize
from cellmill.llm.kernels import (
    Columns,
    aggregate_array,
    apply_to_text,
    map_partitions,
    iter_text_chunks,
)
from cellmill.llm.texts import TextBuffer, build_byte_class_table, shingles

N_STATISTICS = 14

# Lowercase and non-ASCII letters, uppercase letters, digits, whitespace, and basic punctuation.
_CHAR_CLASS_PATTERNS = (rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"\s", rb"[.,]")
_CHAR_CLASS_BITS = build_byte_class_table(*_CHAR_CLASS_PATTERNS)
_LINE_BYTES = build_byte_class_table(rb"[^\r\n]")
_SENTENCE_END_BYTES = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD_LENGTH = 3
_MAX_Z_SCORE = 6
_FILTER_BYTES_PER_LABEL = 2
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 2001)


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row per text with its length, character class ratios, and word, line and repetition statistics."""
    texts = TextBuffer.of(column)
    words = texts.words()
    lines = texts.words(_LINE_BYTES)
    char_classes = texts.classes(_CHAR_CLASS_BITS)
    n_bytes, n_words, n_lines = (np.diff(unit.bounds) for unit in (texts, words, lines))
    word_lengths = words.stops - words.starts
    word_hashes = texts.hashes(words)

    def safe_divide(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return counts / np.maximum(totals, 1)

    def duplicate_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return safe_divide(
            np.diff(bounds) - np.diff(ragged.distinct(hashes, bounds)[1]),
            np.diff(bounds),
        )

    class_counts = [
        ragged.sums(char_classes == 1 << bit, texts.bounds, np.int32)
        for bit in range(len(_CHAR_CLASS_PATTERNS))
    ]
    _, vocab_bounds, term_counts = ragged.distinct(word_hashes, words.bounds)
    return np.column_stack(
        [
            np.log1p(n_words),
            *(safe_divide(counts, n_bytes) for counts in class_counts[1:]),
            safe_divide(n_bytes - sum(class_counts), n_bytes),
            np.log1p(safe_divide(ragged.sums(word_lengths, words.bounds), n_words)),
            safe_divide(
                ragged.sums(word_lengths <= _SHORT_WORD_LENGTH, words.bounds), n_words
            ),
            safe_divide(np.diff(vocab_bounds), n_words),
            safe_divide(
                ragged.sums(term_counts * (term_counts - 1), vocab_bounds),
                n_words * (n_words - 1),
            ),
            duplicate_ratio(*shingles(word_hashes, words.bounds, 3)),
            np.log1p(safe_divide(n_words, n_lines)),
            duplicate_ratio(texts.hashes(lines), lines.bounds),
            safe_divide(
                ragged.sums(
                    np.isin(texts.array[lines.stops - 1], _SENTENCE_END_BYTES),
                    lines.bounds,
                ),
                n_lines,
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map. Dot products approximate a Gaussian kernel on z-scores, plus 1 for the intercept."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def probability(self, docs: DataFrame) -> Column:
        """Return a column of ``docs`` with the predicted probability that each row's ``text`` has label 1.

        The score depends only on the full text, so duplicate rows get the same score and other columns,
        null or not, have no effect. Null text is scored as an empty string.
        """

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(compute_text_statistics(texts)) @ self.weights,
                    *self.curve,
                )
            )

        return apply_to_text(docs, score, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_waves: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``bandwidth`` is the kernel width in standard deviations, and ``n_waves`` is the number of random
    frequencies. Calibration uses leave-one-out scores, so no holdout set is needed.

    Null IDs and labels are skipped, multiple labels for a document are averaged, documents are deduplicated,
    and other columns are ignored. If no documents are labelled, every text scores 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels))
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (N_STATISTICS, n_waves)
    )
    features = FourierFeatures(*_compute_mean_and_std(examples), frequencies)
    n_features = 2 * n_waves + 1

    def update_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        design = features(_to_statistics_matrix(batch))
        acc += design.T @ np.column_stack([design, batch["label"].to_numpy()])

    normal_equations = aggregate_array(
        examples, update_normal_equations, (n_features, n_features + 1)
    )
    # Use pinv: the multithreaded LU in inv can hang after a fork, and the driver forks to launch the JVM.
    inverse = np.linalg.pinv(
        normal_equations[:, :-1] + ridge * np.eye(n_features), rcond=0, hermitian=True
    )
    weights = inverse @ normal_equations[:, -1]

    def update_calibration_bins(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        design = features(_to_statistics_matrix(batch))
        label = batch["label"].to_numpy()
        leverage = np.sum(design @ inverse * design, axis=1)
        loo_scores = (design @ weights - leverage * label) / (1 - leverage)
        increments = np.column_stack([np.ones(len(label)), loo_scores, label])
        np.add.at(acc, np.digitize(loo_scores, _CALIBRATION_GRID), increments)

    calibration_bins = aggregate_array(
        examples, update_calibration_bins, (len(_CALIBRATION_GRID) + 1, 3)
    )
    return QualityModel(features, weights, fit_isotonic_curve(calibration_bins))


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) on sorted bins of (count, score sum, label sum).

    Returns the mean score and mean label of each pool, both non-decreasing.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools or [(1, 0.5, 0.5)])
    return score_sums / counts, label_sums / counts


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics`` and ``label`` of each labelled document.

    Statistics are computed before the join to avoid shuffling text, and only for documents that pass a Bloom
    filter of labelled IDs.
    """
    doc_id = F.col("doc_id").cast("long")
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    mean_labels = materialize(
        valid_labels.groupBy(doc_id.alias("doc_id")).agg(
            F.avg("quality").alias("label")
        )
    )
    bloom_filter = BloomFilter(
        mean_labels.select(F.xxhash64(doc_id)),
        _FILTER_BYTES_PER_LABEL * mean_labels.count(),
    )

    def extract_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidates = batch.take(bloom_filter.passing(batch["id_hash"].to_numpy()))
            for chunk in (
                candidates[rows] for rows in iter_text_chunks(candidates["text"])
            ):
                values = compute_text_statistics(chunk["text"]).ravel()
                bounds = N_STATISTICS * np.arange(len(chunk) + 1)
                yield {
                    "doc_id": chunk["doc_id"],
                    "statistics": ragged.to_list_array(bounds, values),
                }

    texts = docs.select(
        doc_id, F.xxhash64(doc_id).alias("id_hash"), F.col("text").cast("string")
    )
    doc_stats = map_partitions(
        texts, extract_statistics, "doc_id bigint, statistics array<double>"
    )
    return (
        doc_stats.join(mean_labels.hint("merge"), "doc_id")
        .distinct()
        .select("statistics", "label")
    )


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = examples.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    mean, std = np.nan_to_num(np.array(list(moments), float))
    # Floor the standard deviation so a near-constant statistic does not turn small differences into large z-scores.
    return mean, np.maximum(std, 0.02)
