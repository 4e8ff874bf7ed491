"""Batch tokenization that encodes each distinct word only once when this gives identical ids."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    buffers_to_strings,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 12 << 20
CALL_BYTES = 64 << 10

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class TextEncoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at the last space or newline before a word and
    at punctuation after a letter, so texts can be split there and the ids cached per word. Texts
    are encoded without splitting for other tokenizers, or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._cuts_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = self._word_starts(texts, data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_strings(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _word_starts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            space_indices = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            is_word_start[space_indices] = ~_MAY_BE_WHITESPACE[data[space_indices + 1]]
            punctuation_indices = np.flatnonzero(
                (data >= ord("!")) & (data <= ord("/"))
            )
            is_word_start[punctuation_indices] = _IS_LETTER[
                data[punctuation_indices - 1]
            ]
            is_word_start[offsets - 1] = False
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_word_start[offsets[row] : offsets[row + 1]] = False
        return is_word_start

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, ID_TYPE), np.empty(0, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, lengths = [self._ids], [self._lengths]
        for batch_slice in slice_texts(new_words, CALL_BYTES):
            batch = new_words[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_indices
