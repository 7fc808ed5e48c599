"""Pack tokenized documents into training sequences, placing similar documents next to each other.

Each document's bag of tokens is feature-hashed and randomly projected to a few dimensions. Documents are sorted
along a Hilbert curve in that space, and the concatenated tokens are split into fixed-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.encoder import Encoder
from cellmill.llm.frames import select_unique_docs, materialize
from cellmill.llm.kernels import Columns, map_partitions, iter_text_chunks
from cellmill.llm.texts import TextBuffer, mix64
from cellmill.llm.vocabularies import CACHE_CHUNK_BYTES, resolve_tokenizer_path
from cellmill.operators.ordering import with_running_aggregates

_HASHED_DIMENSIONS = 256
_KEY_BITS = 60


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
    n_dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them across sequences of ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``token_ids`` (little-endian uint32). Every sequence except
    the last is full. ``tokenizer_path`` points to a ``tokenizers`` library file and defaults to the byte-level
    tokenizer in TOKENIZER_DIR; the tokenizer adds no special tokens.

    A null or empty text yields only ``end_id``, and a long text may span multiple sequences. Ties on the Hilbert
    key are broken by ID. Rows with a null ID are dropped, duplicate IDs are deduplicated (keeping the maximum
    text), other columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(
        resolve_tokenizer_path(tokenizer_path, "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        )
    )
    vocab_size = max(end_id + 1, encoder.n_ids)
    stored_type = np.min_scalar_type(vocab_size - 1)
    projection = np.random.default_rng(seed).normal(
        size=(_HASHED_DIMENSIONS, n_dimensions)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_by_id = (
            mix64(np.arange(vocab_size, dtype=np.uint64)) % _HASHED_DIMENSIONS
        ).astype(np.int32)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_chunks(batch["text"], CACHE_CHUNK_BYTES)
        ):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield {
                "doc_id": chunk["doc_id"],
                "curve_key": _document_hilbert_keys(
                    bucket_by_id[ids], bounds, projection
                ),
                "doc_tokens": np.diff(bounds),
                "ids": TextBuffer(
                    ids.astype(stored_type).tobytes(), bounds * stored_type.itemsize
                ).to_arrow(),
            }

    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    tokenized = materialize(map_partitions(select_unique_docs(docs), tokenize, schema))
    with_offsets = tokenized.select("doc_id", "ids").join(
        _compute_token_offsets(tokenized.drop("ids")), "doc_id"
    )
    schema = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint, token_ids binary"""
    return map_partitions(
        with_offsets,
        partial(_split_into_pieces, stored_type=stored_type, size=sequence_length),
        schema,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``token_ids``. A short sequence is padded
    to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            F.lit(padding_id.to_bytes(4, "little")),
        ).alias("token_ids"),
    )


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of integer coordinates in ``[0, 2**bits)`` (Skilling 2004)."""
    axes = np.array(points.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    gray_code = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | (axis >> level & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


def _document_hilbert_keys(
    token_buckets: np.ndarray, bounds: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key from the hash buckets of its tokens."""
    n_tokens = np.diff(bounds)
    flat_indices = ragged.parent_indices(n_tokens) * _HASHED_DIMENSIONS + token_buckets
    counts = np.bincount(
        flat_indices, minlength=len(n_tokens) * _HASHED_DIMENSIONS
    ).reshape(-1, _HASHED_DIMENSIONS)
    unit_vectors = np.sqrt(counts / n_tokens[:, None])
    bits = _KEY_BITS // projection.shape[1]
    normalized_points = (np.tanh(unit_vectors @ projection) + 1) / 2
    return compute_hilbert_keys(normalized_points * (2**bits - 1), bits)


def _compute_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Return each document's global token offset (``position``) in Hilbert order. Only keys and sizes are sorted."""
    sort_keys = ["curve_key", "doc_id"]
    partitioned = materialize(
        doc_sizes.repartitionByRange(*sort_keys).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    running_totals = with_running_aggregates(
        partitioned,
        [],
        sort_keys,
        sums={"through": F.col("doc_tokens")},
        block_of=F.col("range_no"),
    )
    return running_totals.select(
        "doc_id", (F.col("through") - F.col("doc_tokens")).alias("position")
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], stored_type: np.dtype, size: int
) -> Iterator[Columns]:
    for batch in batches:
        id_buffer = TextBuffer.of(batch["ids"])
        positions = batch["position"].to_numpy()
        doc_tokens = np.diff(id_buffer.bounds) // stored_type.itemsize
        doc_indices, sequence_starts, stops = ragged.cut(
            positions - positions % size, positions + doc_tokens, size
        )
        starts = np.maximum(sequence_starts, positions[doc_indices])
        uint32_bytes = (
            np.frombuffer(id_buffer.data, stored_type).astype("<u4").tobytes()
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts - positions[doc_indices],
            "length": stops - starts,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_starts // size,
            "offset": starts - sequence_starts,
            "token_ids": TextBuffer(
                uint32_bytes, 4 * ragged.lengths_to_bounds(stops - starts)
            ).to_arrow(),
        }
