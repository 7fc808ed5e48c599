"""Toxicity scoring with a linear classifier over character n-grams (Wang and Manning 2012).

Each feature is an n-gram presence indicator scaled by its naive Bayes log-count ratio. This scaling regularizes
discriminative n-grams far less than uninformative ones, so a few examples are enough to learn an insult.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmill.functions.arrays import list_offsets
from cellmill.llm import ragged
from cellmill.llm.bloom import BloomFilter
from cellmill.llm.char_grams import CharNGrams
from cellmill.llm.frames import materialize
from cellmill.llm.kernels import (
    Columns,
    aggregate_array,
    apply_to_text,
    map_partitions,
    map_text_chunks,
    iter_text_chunks,
)

_EXAMPLES_PER_TASK = 10_000
_FILTER_BYTES_PER_LABEL = 2
_PRIOR_TEXTS = 2
_SPARSE_VECTOR = 0


@dataclass(frozen=True)
class ScaledNGrams:
    """The sorted hash ``buckets`` of the n-grams selected as features, and their log-count ``ratios``."""

    grams: CharNGrams
    buckets: np.ndarray
    ratios: np.ndarray

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the features present in each text, in ascending order, and their per-text bounds."""
        present_buckets, bounds = self.grams.present(column, self._is_feature)
        return np.searchsorted(self.buckets, present_buckets), bounds

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(self.grams.n_buckets, bool)
        mask[self.buckets] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on scaled n-grams. Model size is independent of corpus size."""

    features: ScaledNGrams
    weights: np.ndarray
    intercept: float

    def probability(self, docs: DataFrame) -> Column:
        """Return a column of ``docs`` with the probability that each row's ``text`` is toxic.

        The score depends only on the text, which is never truncated. Duplicate rows get the same score, other columns
        are ignored regardless of name, and empty input produces empty output. A null or empty text has no features,
        so it gets the intercept-only baseline score.
        """
        scaled_weights = self.weights * self.features.ratios

        def score(texts: pa.Array) -> pa.Array:
            feature_indices, bounds = self.features.present(texts)
            log_odds = (
                ragged.sums(scaled_weights[feature_indices], bounds) + self.intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return apply_to_text(docs, score, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grams: CharNGrams = CharNGrams(),
    max_features: int = 8192,
    min_chi_square: float = 25.0,
    penalty: float = 2.0,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on the full text of every document labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Among millions of n-grams, many correlate with the labels by chance. Feature selection therefore keeps the top
    ``max_features`` by chi-square, provided they reach ``min_chi_square`` or, for a small training set, half the
    maximum possible statistic. ``penalty`` is the L2 regularization strength relative to the summed loss. Counts and
    ratios use all examples. The regression needs many passes, so it is fitted on at most ``max_examples``, sampled by hash.

    Null ids and labels are skipped, and null texts are treated as empty. Identical texts are deduplicated into one
    example and labelled by majority vote, with ties counting as toxic. Other columns are ignored. If no n-gram is
    selected, every text scores the smoothed fraction of toxic examples, or 0.5 if there are no examples.
    """
    examples = materialize(_build_training_examples(docs, labels))
    class_sizes = np.array(
        examples.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )
    n_examples = int(class_sizes.sum())
    counts = _count_ngrams(examples, grams)
    buckets = select_top_buckets(
        counts, class_sizes, max_features, min(min_chi_square, n_examples / 2)
    )
    features = ScaledNGrams(
        grams, buckets, log_count_ratios(counts[:, buckets], class_sizes)
    )
    if not len(buckets):
        return ToxicityModel(
            features, np.zeros(0), math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
        )

    vectors = _build_feature_vectors(examples, features, min(n_examples, max_examples))
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=200, tol=1e-7
    )
    model = estimator.fit(vectors)
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute each n-gram's toxic-to-clean log-count ratio from its per-class document frequencies.

    Smoothing adds two pseudo-documents per n-gram, split in proportion to class size, so an unseen n-gram gets 0.
    """
    clean, toxic = counts / np.maximum(class_sizes, 1)[:, None] + _PRIOR_TEXTS / max(
        class_sizes.sum(), 1
    )
    return np.log(toxic / clean)


def select_top_buckets(
    counts: np.ndarray, class_sizes: np.ndarray, limit: int, min_chi_square: float
) -> np.ndarray:
    """Return up to ``limit`` buckets with the highest chi-square of presence versus class, sorted by bucket index."""
    seen = np.flatnonzero(counts.any(axis=0))
    (clean, toxic), (n_clean, n_toxic) = counts[:, seen], class_sizes.astype(np.float64)
    denominator = (
        (clean + toxic) * (n_clean + n_toxic - clean - toxic) * n_clean * n_toxic
    )
    chi_square = (
        (toxic * n_clean - clean * n_toxic) ** 2
        * (n_clean + n_toxic)
        / np.maximum(denominator, 1)
    )
    passing = np.flatnonzero(chi_square >= min_chi_square)
    return np.sort(
        seen[passing[np.argsort(-chi_square[passing], kind="stable")[:limit]]]
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct labelled texts with their ``label`` and sampling hash ``lot``.

    A Bloom filter on the labelled ids ensures that only texts that may have a label are shuffled.
    """
    doc_id = F.col("doc_id").cast("long")
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    doc_labels = materialize(
        valid_labels.groupBy(doc_id.alias("doc_id")).agg(F.avg("toxic").alias("share"))
    )
    bloom_filter = BloomFilter(
        doc_labels.select(F.xxhash64(doc_id)),
        _FILTER_BYTES_PER_LABEL * doc_labels.count(),
    )

    def apply_bloom_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidates = batch.take(bloom_filter.passing(batch["id_hash"].to_numpy()))
            yield {
                "doc_id": candidates["doc_id"],
                "text": candidates["text"].fill_null(""),
            }

    texts = docs.select(
        doc_id, F.xxhash64(doc_id).alias("id_hash"), F.col("text").cast("string")
    )
    joined = map_partitions(
        texts, apply_bloom_filter, "doc_id bigint, text string"
    ).join(doc_labels.hint("merge"), "doc_id")
    examples = joined.groupBy("text").agg(
        (F.avg("share") >= 0.5).cast("int").alias("label")
    )
    return examples.withColumn("lot", F.xxhash64("text"))


def _count_ngrams(examples: DataFrame, grams: CharNGrams) -> np.ndarray:
    """Compute the document frequency of each n-gram bucket, per class."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in iter_text_chunks(batch["text"]):
            buckets, bounds = grams.present(batch["text"][rows])
            class_offsets = np.repeat(
                batch["label"].to_numpy()[rows] * np.int64(grams.n_buckets),
                np.diff(bounds),
            )
            np.add.at(counts.ravel(), class_offsets + buckets, np.uint32(1))

    return aggregate_array(examples, update_counts, (2, grams.n_buckets), np.uint32)


def _build_feature_vectors(
    examples: DataFrame, features: ScaledNGrams, sample_size: int
) -> DataFrame:
    """Build sparse ``features`` vectors for the examples with the lowest ``lot``, sorted by it within partitions.

    Every solver iteration scans all partitions, so the feature indices are first shuffled into a few partitions.
    """
    ratios = features.ratios

    def extract_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        feature_indices, bounds = features.present(chunk["text"])
        yield {
            "lot": chunk["lot"],
            "label": chunk["label"],
            "found": ragged.to_list_array(bounds, feature_indices),
        }

    def build_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            feature_indices = batch["found"].flatten().to_numpy()
            bounds = list_offsets(batch["found"])
            vectors = ragged.to_struct_array(
                type=np.full(len(batch), _SPARSE_VECTOR),
                size=np.full(len(batch), len(ratios)),
                indices=ragged.to_list_array(bounds, feature_indices),
                values=ragged.to_list_array(bounds, ratios[feature_indices]),
            )
            yield {"label": batch["label"], "features": vectors}

    hash_cutoff = (
        examples.select("lot")
        .orderBy("lot")
        .limit(sample_size)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled = map_text_chunks(
        examples.filter(F.col("lot") <= hash_cutoff),
        extract_features,
        "lot long, label int, found array<int>",
    )
    repartitioned = sampled.repartition(
        math.ceil(sample_size / _EXAMPLES_PER_TASK), "lot"
    ).sortWithinPartitions("lot")
    return map_partitions(
        materialize(repartitioned),
        build_sparse_vectors,
        StructType.fromDDL("label double").add("features", VectorUDT()),
    )
