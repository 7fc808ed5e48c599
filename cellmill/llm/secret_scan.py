"""Secret detection in text, using fixed patterns and a conditional random field (CRF) for secrets they miss."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.functions.arrays import list_offsets
from cellmill.llm import ragged
from cellmill.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from cellmill.llm.kernels import Columns, apply_to_text, map_text_chunks
from cellmill.llm.secret_patterns import PATTERNS, match_patterns
from cellmill.llm.texts import (
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    split_long_text,
)

TAGGED_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGED_KIND)

# Tokenizer character classes: key characters, value delimiters, and all other punctuation.
_TOKEN_CLASSES = build_byte_class_table(
    rb"[\w+/\x80-\xFF-]", rb"""["'`:@,;<>()\[\]{}]""", rb"[!#$%&*.=?\\^|~]"
)
# Character classes that make up a token's shape bitmask, one bit each.
_SHAPE_BITS = build_byte_class_table(
    rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[_+/-]", rb"[\x80-\xFF]"
)
_DELIMITERS = build_byte_class_table(rb"""["':=@,;<>()]""")
# Assignment operators, quotes and line breaks, which are frequent in source code and config files.
_FILE_MARKER_CHARS = (b"=:", b"\"'", b"\n\r")
_LENGTH_BINS = np.searchsorted([2, 4, 8, 12, 16, 20, 28], np.arange(29), "right")
_CLASS_CHANGE_BINS = np.searchsorted([1, 2, 3, 5, 7, 9, 13], np.arange(14), "right")
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1)
_N_FEATURE_TYPES = 16
_FEATURE_BITS = 16
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})


class _Tokens(NamedTuple):
    """Token byte ranges, line boundaries as token indices, and feature IDs with one row per feature type."""

    starts: np.ndarray
    stops: np.ndarray
    lines: np.ndarray
    features: np.ndarray


def fit_secret_tagger(
    examples: DataFrame,
    max_lines: int = 3000,
    max_line_tokens: int = 1000,
    n_passes: int = 40,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Train a CRF secret tagger on texts labeled with ``spans`` (``start`` and ``stop``, in code points).

    Tags and features are extracted on the executors from each full ``text``, as they are at inference time. Each
    line is one sequence. Training uses a hash-based sample of up to ``max_lines`` lines that have at most
    ``max_line_tokens`` tokens. Nulls in either column are treated as empty, and other columns are ignored.
    A tagger trained on no examples predicts no spans.
    """
    lines = map_text_chunks(
        examples.select("text", "spans"),
        _build_training_lines,
        "features array<int>, tags array<tinyint>",
    )
    shuffled_lines = lines.filter(F.array_size("tags") <= max_line_tokens).orderBy(
        F.xxhash64("features"), "tags"
    )
    features, tags = (
        column.combine_chunks()
        for column in shuffled_lines.limit(max_lines).toArrow().columns
    )
    feature_matrix = features.flatten().to_numpy().reshape(-1, _N_FEATURE_TYPES).T
    n_features = _N_FEATURE_TYPES << _FEATURE_BITS
    return fit_crf(
        feature_matrix,
        list_offsets(tags),
        tags.flatten().to_numpy(),
        n_features,
        n_passes,
        penalty,
    )


def scan_secrets(
    docs: DataFrame, tagger: LinearChainCRF, mask: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets``, the spans detected in ``text``, and ``redacted``, the text with them replaced by ``mask``.

    Each span has a ``kind``, and a ``start`` and ``stop`` in code points. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. All pattern matches are reported. A span predicted by the tagger is added unless it is
    contained in a pattern match.

    Null and empty texts have no secrets and are left unchanged. Rows are scanned independently, without
    deduplication, and empty input gives empty output. The decoder breaks ties in the order OUTSIDE, BEGIN, INSIDE.
    Texts are scanned in full. Very long ones are tagged in chunks of whole lines, which gives the same result with
    memory usage that depends on the longest line. Existing ``secrets`` and ``redacted`` columns are overwritten;
    other columns pass through and do not affect the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def scan(column: pa.Array) -> pa.Array:
        spans = {
            row: [match[:3] for match in matches]
            for row, matches in match_patterns(column).items()
        }
        rows, starts, stops = _predict_spans(
            column, LinearChainCRF(*broadcast_model.value)
        )
        for row in np.unique(rows).tolist():
            row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
            spans[row] = spans.get(row, []) + _filter_uncovered_spans(
                starts[row_slice], stops[row_slice], spans.get(row, [])
            )
        sorted_spans = (
            sorted(spans.get(row, []), key=lambda s: (s[1], SECRET_KINDS.index(s[0])))
            for row in range(len(column))
        )
        return pa.array(list(sorted_spans), pa.list_(_SPAN_TYPE))

    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        has_secrets = pc.greater(secrets.value_lengths(), 0)
        rows_to_redact = zip(
            texts.filter(has_secrets).to_pylist(),
            secrets.filter(has_secrets).to_pylist(),
        )
        masked = pa.array(
            [_redact_spans(text, spans, mask) for text, spans in rows_to_redact],
            texts.type,
        )
        return pc.replace_with_mask(texts, has_secrets, masked)

    secrets_col = apply_to_text(
        docs, scan, "array<struct<kind: string, start: bigint, stop: bigint>>"
    )
    redacted_col = F.arrow_udf(redact, "string")(
        F.col("text").cast("string"), "secrets"
    )
    return docs.withColumn("secrets", secrets_col).withColumn("redacted", redacted_col)


def _build_training_lines(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Yield one row per line, with its token ``tags`` and its ``features`` flattened in token-major order."""
    texts = TextBuffer.of(examples["text"])
    spans = examples["spans"]
    character_starts = np.append(np.flatnonzero(texts.array >> 6 != 2), len(texts.data))
    text_offsets = np.repeat(
        np.searchsorted(character_starts, texts.bounds[:-1]),
        np.diff(list_offsets(spans)),
    )
    starts, stops = (
        character_starts[text_offsets + spans.flatten().field(name).to_numpy()]
        for name in ("start", "stop")
    )

    tokens = _tokenize(texts)
    start_tokens = np.searchsorted(tokens.stops, starts, "right")
    stop_tokens = np.searchsorted(tokens.starts, stops)
    start_tokens, stop_tokens = (
        start_tokens[start_tokens < stop_tokens],
        stop_tokens[start_tokens < stop_tokens],
    )
    tags = np.where(
        ragged.coverage_mask(start_tokens, stop_tokens, len(tokens.starts)),
        INSIDE,
        OUTSIDE,
    )
    tags[start_tokens] = BEGIN
    features = ragged.to_list_array(
        _N_FEATURE_TYPES * tokens.lines, tokens.features.T.ravel()
    )
    yield {"features": features, "tags": ragged.to_list_array(tokens.lines, tags)}


def _split(texts: TextBuffer) -> WordSpans:
    """Split texts into token spans: runs of key characters and runs of punctuation."""
    byte_classes = texts.classes(_TOKEN_CLASSES)
    class_changes = (
        np.flatnonzero(np.bitwise_count(byte_classes[1:] | byte_classes[:-1]) > 1) + 1
    )
    starts, stops = ragged.find_true_runs(
        byte_classes > 0, np.concatenate([texts.bounds, class_changes])
    )
    return WordSpans(starts, stops, np.searchsorted(starts, texts.bounds))


def _tokenize(texts: TextBuffer, marker_counts: np.ndarray | None = None) -> _Tokens:
    """Tokenize texts and extract token features. For a chunk, pass the ``_count_file_markers`` of the full text."""
    tokens = _split(texts)
    starts, stops = tokens.starts, tokens.stops
    file_flags = _compute_file_flags(
        _count_file_markers(texts, tokens) if marker_counts is None else marker_counts
    )
    line_bounds = np.union1d(
        tokens.bounds, np.searchsorted(starts, np.flatnonzero(texts.array == ord("\n")))
    )

    def shift_in_line(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at ``offset`` from each token, or 0 if that position is outside the token's line."""
        shifted = np.roll(values, -offset)
        n_padded = np.minimum(np.diff(line_bounds), abs(offset))
        shifted[
            ragged.expand_ranges(
                line_bounds[:-1] if offset < 0 else line_bounds[1:] - n_padded, n_padded
            )
        ] = 0
        return shifted

    class_mask, length_bin, change_bin = _extract_shape_features(texts, tokens)
    shape = class_mask << 3 | length_bin
    adjacent_to_prev = (starts == np.roll(stops, 1)).astype(np.int32)
    adjacent_to_prev[line_bounds[:-1]] = 0
    word_hashes = (
        texts.lower().hashes(_extract_token_suffixes(texts, tokens))
        >> (64 - _FEATURE_BITS)
    ).astype(np.int32)

    # Add run-level features, since a password or address can span several tokens with no whitespace between them.
    run_bounds = np.append(np.flatnonzero(adjacent_to_prev == 0), len(starts))
    run_start_tokens = run_bounds[:-1]
    run_sizes = np.diff(run_bounds)
    run_shapes = np.bitwise_or.reduceat(
        class_mask, run_start_tokens
    ) << 3 | _CLASS_CHANGE_BINS.take(run_sizes, mode="clip")
    run_features = [
        run_shapes,
        *(
            shift_in_line(word_hashes, offset)[run_start_tokens]
            for offset in (-2, 0, 1)
        ),
    ]
    features = [
        shape << 3 | change_bin,
        length_bin << 3 | change_bin,
        class_mask << 1 | adjacent_to_prev,
        shift_in_line(shape + 1, -1) << 1 | adjacent_to_prev,
        shift_in_line((shape + 1) << 1 | adjacent_to_prev, 1),
        np.repeat(file_flags, np.diff(tokens.bounds)) << 3 | length_bin,
        *(shift_in_line(word_hashes, offset) for offset in _CONTEXT_OFFSETS),
        *(np.repeat(values, run_sizes) for values in run_features),
        _find_last_delimiters(
            texts, tokens, np.repeat(starts[run_start_tokens], run_sizes)
        ),
    ]
    feature_ids = np.stack(features, dtype=np.int32)
    feature_ids += np.arange(_N_FEATURE_TYPES, dtype=np.int32)[:, None] << _FEATURE_BITS
    return _Tokens(starts, stops, line_bounds, feature_ids)


def _extract_token_suffixes(texts: TextBuffer, tokens: WordSpans) -> WordSpans:
    """Return the part of each token after its last underscore or hyphen, e.g. PASSWORD for DB_PASSWORD."""
    segment_starts = np.append(
        0, np.flatnonzero((texts.array == ord("_")) | (texts.array == ord("-"))) + 1
    )
    suffix_starts = segment_starts[np.searchsorted(segment_starts, tokens.stops) - 1]
    return tokens._replace(starts=np.maximum(tokens.starts, suffix_starts))


def _find_last_delimiters(
    texts: TextBuffer, tokens: WordSpans, run_starts: np.ndarray
) -> np.ndarray:
    """Encode, for each token, the last delimiter seen so far in its run and whether it is inside the token."""
    positions = np.flatnonzero(texts.classes(_DELIMITERS))
    n_before = np.searchsorted(positions, tokens.stops)
    last_position = np.append(-1, positions)[n_before]
    delimiter = np.append(0, texts.array[positions])[n_before]
    return np.where(
        last_position >= run_starts,
        delimiter << 1 | (last_position >= tokens.starts),
        0,
    )


def _extract_shape_features(
    texts: TextBuffer, tokens: WordSpans
) -> tuple[np.ndarray, ...]:
    """Return each token's character class bitmask, binned length, and binned number of class changes."""
    bits = np.append(texts.classes(_SHAPE_BITS), np.uint8(0))
    class_mask = np.bitwise_or.reduceat(bits, tokens.starts)
    changes_before = np.cumulative_sum(
        bits[1:] != bits[:-1], dtype=np.int32, include_initial=True
    )
    change_bin = _CLASS_CHANGE_BINS.take(
        changes_before[tokens.stops - 1] - changes_before[tokens.starts], mode="clip"
    )
    length_bin = _LENGTH_BINS.take(tokens.stops - tokens.starts, mode="clip")
    return tuple(
        values.astype(np.int32) for values in (class_mask, length_bin, change_bin)
    )


def _count_file_markers(texts: TextBuffer, tokens: WordSpans) -> np.ndarray:
    """Return per-text counts: one row for tokens, then one row for each entry of ``_FILE_MARKER_CHARS``."""
    marker_positions = (
        np.flatnonzero((texts.array == first) | (texts.array == second))
        for first, second in _FILE_MARKER_CHARS
    )
    return np.diff(
        [
            tokens.bounds,
            *(
                np.searchsorted(positions, texts.bounds)
                for positions in marker_positions
            ),
        ]
    )


def _compute_file_flags(marker_counts: np.ndarray) -> np.ndarray:
    """Return a bitmask per text that flags each marker type occurring more than once per ten tokens."""
    n_tokens, *n_markers = marker_counts
    flags = np.zeros(len(n_tokens), np.int32)
    for counts in n_markers:
        flags = flags << 1 | (10 * counts > n_tokens)
    return flags


def _predict_spans(column: pa.Array, tagger: LinearChainCRF) -> np.ndarray:
    """Return the row indices and the start and stop offsets, in code points, of the spans the tagger predicts.

    Lines are independent sequences, so the only context a chunk needs from the full text is its marker counts.
    """
    chunks = [TextBuffer.of(chunk) for chunk in split_long_text(column, b"\n")]
    marker_counts = (
        sum(_count_file_markers(chunk, _split(chunk)) for chunk in chunks)
        if len(chunks) > 1
        else None
    )
    spans, chunk_offset = [], 0
    for chunk in chunks:
        rows, starts, stops = _decode_spans(
            chunk, _tokenize(chunk, marker_counts), tagger
        )
        spans.append([rows, starts + chunk_offset, stops + chunk_offset])
        chunk_offset += np.count_nonzero(chunk.array >> 6 != 2)
    return np.hstack(spans)


def _decode_spans(
    texts: TextBuffer, tokens: _Tokens, tagger: LinearChainCRF
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags = tagger.decode(tokens.features, tokens.lines)
    start_tokens, stop_tokens = ragged.find_true_runs(
        tags != OUTSIDE, np.concatenate([tokens.lines, np.flatnonzero(tags == BEGIN)])
    )
    rows = ragged.parent_indices_at(texts.bounds, tokens.starts[start_tokens])
    continuation_bytes = np.flatnonzero(texts.array >> 6 == 2)
    text_offsets, starts, stops = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            texts.bounds[rows],
            tokens.starts[start_tokens],
            tokens.stops[stop_tokens - 1],
        )
    )
    return rows, starts - text_offsets, stops - text_offsets


def _filter_uncovered_spans(
    starts: np.ndarray, stops: np.ndarray, pattern_spans: list[tuple]
) -> list[tuple]:
    """Return the predicted spans of a text that are not contained in any of ``pattern_spans``."""
    pattern_starts, pattern_stops = np.array(
        [(0, 0), *sorted(span[1:] for span in pattern_spans)]
    ).T
    covered_until = np.maximum.accumulate(pattern_stops)[
        ragged.parent_indices_at(pattern_starts, starts)
    ]
    return [
        (TAGGED_KIND, start, stop)
        for start, stop in np.column_stack([starts, stops])[
            stops > covered_until
        ].tolist()
    ]


def _redact_spans(text: str, spans: Iterable[dict], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], mask]
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])
