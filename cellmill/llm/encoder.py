"""Tokenizing many texts within one task."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cellmill.llm import ragged
from cellmill.llm.texts import TextBuffer
from cellmill.llm.vocabularies import WordCache

# How byte-level tokenizers split a text before merging, and the bytes that stand for themselves in their files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTE_VALUES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTE_VALUES = [
    byte for byte in range(256) if byte not in _PRINTABLE_BYTE_VALUES
]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTE_VALUES} | dict(
    enumerate(_UNPRINTABLE_BYTE_VALUES, start=256)
)

_BYTES_PER_CALL = 2**12


class Encoder:
    """Gives the ids of the tokenizer whose JSON is ``definition``, without adding special tokens.

    A plain byte-level tokenizer never joins a space to a visible character before it. Texts are then cut at
    such spaces, and each distinct word is encoded once. Words in Latin script go through tiktoken with the same
    merges, which is several times faster. Any other tokenizer gets whole texts.

    The libraries are loaded on first use, so an encoder that has not been used can be sent to the tasks.
    """

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        self._definition = definition
        self._memo = WordCache()
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._ranks = (
            _build_merge_ranks(settings["model"])
            if _is_plain_byte_level(settings)
            else None
        )
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1

    @property
    def is_plain_byte_level(self) -> bool:
        return self._ranks is not None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their bounds."""
        texts = TextBuffer.of(column)
        if not self.is_plain_byte_level:
            encoded = [self._encode_whole(text) for text in _to_string_list(texts)]
            return np.concatenate(encoded), ragged.lengths_to_bounds(
                [len(ids) for ids in encoded]
            )
        is_cut = np.append(
            (texts.array == ord(" ")) & np.roll(_is_non_space_char_end(texts.array), 1),
            True,
        )
        is_cut[texts.bounds] = True
        cuts = np.flatnonzero(is_cut)
        ids = self._memo.apply(
            self.encode_words, TextBuffer(texts.data, cuts).to_arrow()
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(cuts, texts.bounds)
        ].astype(np.int64)

    def encode_words(self, column: pa.Array) -> pa.ListArray:
        """The ids of each word on its own, for a plain byte-level tokenizer.

        Words that could have followed each other in a text are encoded together, which saves most calls.
        """
        words = TextBuffer.of(column)
        seams = words.bounds[1:-1]
        is_safe = (words.array[seams] == ord(" ")) & _is_non_space_char_end(
            words.array
        )[seams - 1]
        apart = seams[~is_safe | ragged.is_first(seams // _BYTES_PER_CALL)]
        runs = _to_string_list(
            TextBuffer(words.data, np.concatenate([[0], apart, words.bounds[-1:]]))
        )
        ids = np.concatenate([self._encode_run(run) for run in runs])
        return ragged.to_list_array(
            np.searchsorted(
                ragged.lengths_to_bounds(self._token_sizes[ids]), words.bounds
            ),
            ids,
        )

    def _encode_run(self, text: str) -> np.ndarray:
        # The libraries may follow different versions of Unicode, and tiktoken is slow on a very long word.
        is_ordinary = len(text) <= 2 * _BYTES_PER_CALL and not re.search(
            "[^\0-˿]", text
        )
        if is_ordinary and not any(token in text for token in self._added):
            return self._merger.encode_to_numpy(text, disallowed_special=())
        return self._encode_whole(text)

    def _encode_whole(self, text: str) -> np.ndarray:
        # One text per call keeps the library to the task's own core.
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merges",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        tokens = self._ranks | {
            token.encode(): number for token, number in self._added.items()
        }
        sizes = np.zeros(self.n_ids, np.int64)
        sizes[list(tokens.values())] = [len(token) for token in tokens]
        return sizes


def token_to_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return entry.translate(_CHAR_TO_BYTE).encode("latin-1")


def _to_string_list(texts: TextBuffer) -> list[str]:
    return texts.to_arrow().cast(pa.large_string()).to_pylist()


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not settings.get("normalizer")
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """The id of each byte and merged token, provided that ids rise in the order of the merges and can rank them."""
    tokens = [
        *map(chr, _CHAR_TO_BYTE),
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or np.any(np.diff(ids[256:]) <= 0):
        return None
    return {token_to_bytes(token): number for token, number in zip(tokens, ids)}


def _is_non_space_char_end(data: np.ndarray) -> np.ndarray:
    """Whether a byte ends a character that is certainly not white space: printable ASCII, or U+00C0 to U+07FF."""
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return visible
