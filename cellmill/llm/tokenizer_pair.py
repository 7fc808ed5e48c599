"""Tokenization of the same bytes with both a byte-level BPE tokenizer and a SentencePiece model."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cellmill.llm import ragged
from cellmill.llm.encoder import Encoder, token_to_bytes
from cellmill.llm.texts import TextBuffer
from cellmill.llm.vocabularies import WordCache, resolve_tokenizer_path

_SPACE = ord(" ")
_SENTENCEPIECE_SPACE = "▁"
_CONTINUATION_BYTES = range(0x80, 0xC0)
_IDS_TYPE = pa.list_(pa.int32())


class Tokens(NamedTuple):
    """Flattened tokens of a batch of texts: each token's id, row index, and end byte offset within its text."""

    ids: np.ndarray
    rows: np.ndarray
    ends: np.ndarray


class Chunk(NamedTuple):
    """A byte range of a text, covering the tokens of ``text`` whose end offset is in (``after``, ``up_to``]."""

    text: bytes
    after: int
    up_to: int


class TokenizerPair:
    """A byte-level BPE tokenizer (A) paired with a SentencePiece model (B) that prepends a space to each text.

    The same space is prepended for A, so byte offsets include it. Special tokens are never emitted; their
    strings are encoded as plain text. Paths default to the files in TOKENIZER_DIR. An instance can be serialized
    and sent to executors as long as it has not encoded anything yet.
    """

    def __init__(self, a_path: str | None = None, b_path: str | None = None) -> None:
        config = json.loads(
            resolve_tokenizer_path(a_path, "byte_bpe_50k.json").read_bytes()
        )
        self._a = Encoder(json.dumps(config | {"added_tokens": []}))
        if not self._a.is_plain_byte_level:
            raise ValueError(
                "A must be a byte-level BPE tokenizer that neither normalises text nor adds a space."
            )
        self._b_model = resolve_tokenizer_path(
            b_path, "piece_bpe_32k.model"
        ).read_bytes()
        self._memo = WordCache()

        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        a_vocab = [id_to_bytes.get(token_id, b"") for token_id in range(self._a.n_ids)]
        b_vocab = _get_piece_bytes(SentencePieceProcessor(model_proto=self._b_model))
        self.a_bytes, self.b_bytes = (
            pa.array(tokens, pa.large_binary()) for tokens in (a_vocab, b_vocab)
        )
        self._is_seam = _build_safe_split_table([*a_vocab, *b_vocab])

    def encode(self, column: pa.Array) -> pa.RecordBatch:
        """Return each space-prefixed ``text`` with its token ids ``a`` and ``b``. Word encodings are cached per task."""
        texts = TextBuffer.of(column)
        data = np.insert(texts.array, texts.bounds[:-1], _SPACE)
        bounds = texts.bounds + np.arange(len(texts.bounds))
        spaces = np.flatnonzero(data == _SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._is_seam[data[spaces - 1], _SPACE]
        # Do not split off a trailing space: B emits no token for a lone space.
        is_boundary[bounds[1:] - 1] = False
        is_boundary[bounds] = True
        words = TextBuffer(data.tobytes(), np.flatnonzero(is_boundary))

        first_word_indices = np.searchsorted(words.bounds, bounds)
        ids_by_word = self._memo.apply(self._encode_words, words.to_arrow()).flatten()
        a, b = (
            pa.ListArray.from_arrays(ids.offsets.take(first_word_indices), ids.values)
            for ids in ids_by_word
        )
        return pa.record_batch(
            {"text": TextBuffer(words.data, bounds).to_arrow(), "a": a, "b": b}
        )

    def place(self, encoded: pa.RecordBatch) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return A's and B's tokens with offsets for ``encode`` output, and whether both round-trip each row's text."""
        a, a_is_lossless = _place(encoded["text"], self.a_bytes, encoded["a"])
        b, b_is_lossless = _place(encoded["text"], self.b_bytes, encoded["b"])
        return a, b, a_is_lossless & b_is_lossless

    def chunks(self, text: bytes, size: int) -> Iterator[Chunk]:
        """Split a text into ranges of ``size`` bytes that together yield exactly the tokens of the full text.

        A range may start or end inside a token or character. Each includes context out to the nearest safe split
        points, beyond which the text cannot affect its tokens. Ranges with no safe split point between them are
        merged, since they would all need the same context.
        """
        data = np.frombuffer(text, np.uint8)
        split_points = np.flatnonzero(
            np.concatenate([[True], self._is_seam[data[:-1], data[1:]], [True]])
        )
        chunk_starts = np.arange(0, len(text), size)
        chunk_starts = chunk_starts[
            ragged.is_first(ragged.parent_indices_at(split_points, chunk_starts))
        ]
        for start, stop in pairwise([*chunk_starts.tolist(), len(text)]):
            # Include the character before the split point to absorb the space that ``encode`` prepends.
            context_start = max(
                int(split_points[ragged.parent_indices_at(split_points, start)]) - 1, 0
            )
            while text[context_start] in _CONTINUATION_BYTES:
                context_start -= 1
            context = text[
                context_start : split_points[np.searchsorted(split_points, stop)]
            ]
            yield Chunk(
                context,
                start - context_start + 1 if start else 0,
                stop - context_start + 1,
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words with both tokenizers. The space is stripped for B, which adds its own."""
        stripped_words = [
            word[1:] for word in words.cast(pa.large_string()).to_pylist()
        ]
        b_ids = pa.array(
            self._b.encode(stripped_words, num_threads=1) if stripped_words else [],
            _IDS_TYPE,
        )
        return ragged.to_struct_array(
            a=self._a.encode_words(words).cast(_IDS_TYPE), b=b_ids
        )

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_model)


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(model.vocab_size()))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for piece_id, piece in pieces
    ]


def _build_safe_split_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a table of the adjacent byte pairs between which a text can be split without changing its tokens.

    A pair is unsafe if any token contains it. Splits after whitespace or before an apostrophe are also unsafe,
    because A's pre-tokenizer handles the end of whitespace and the start of a contraction based on context.
    """
    is_safe_split = np.ones((256, 256), bool)
    is_safe_split[
        tuple(zip(*{pair for token in tokens for pair in pairwise(token)}))
    ] = False
    is_safe_split[
        [
            space.encode()[-1]
            for space in filter(str.isspace, map(chr, range(sys.maxunicode)))
        ]
    ] = False
    is_safe_split[:, [ord("'"), *_CONTINUATION_BYTES]] = False
    return is_safe_split


def _place(
    texts: pa.Array, vocabulary: pa.Array, encoded: pa.Array
) -> tuple[Tokens, np.ndarray]:
    ids = encoded.flatten()
    n_ids = encoded.value_lengths().to_numpy()
    decoded = TextBuffer.of(vocabulary.take(ids))
    rows = ragged.parent_indices(n_ids)
    text_bounds = decoded.bounds[ragged.lengths_to_bounds(n_ids)]
    is_lossless = pc.equal(TextBuffer(decoded.data, text_bounds).to_arrow(), texts)
    return Tokens(
        ids.to_numpy(), rows, decoded.bounds[1:] - text_bounds[rows]
    ), np.array(is_lossless)
