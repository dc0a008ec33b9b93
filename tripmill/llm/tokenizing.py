"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmill.llm.arrays import (
    chunk_slices,
    from_blobs,
    from_lists,
    counts_to_offsets,
    to_blobs,
    to_lists,
)

CACHED_WORDS = 400_000
_CHARACTERS_PER_CALL = 50_000
_WORDS_PER_TEXT = 64
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = " It's 12 o'clock,  Zoë!\tA\nb\r\n\n(c)\x0bd\x0ce\u0301 ΟΔΟΣ 東京 . . U.S. etc... The END, 3.5 "


class BatchTokenizer:
    """Encodes texts to the same ids as the wrapped tokenizer, without special tokens, padding or truncation.

    Many tokenizers ignore case, drop whitespace, and always split at whitespace and before punctuation. A
    text's ids are then the concatenation of its words' ids, so each distinct word is encoded once and cached,
    which is several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._word_ends = [
            id
            for token, id in self._tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = [" ".join([_PROBE_TEXT, *added_tokens])]
        self.works_by_word = self._encode_by_word(pa.array(probe_texts)).equals(
            self._encode_each(probe_texts)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts have no tokens."""
        texts = texts.fill_null("")
        return from_lists(
            self._encode_by_word(texts)
            if self.works_by_word
            else self._encode_each(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        n_cached = len(self._words)
        # Put cached words first so that they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words, word_indices = dict_array.dictionary, dict_array.indices[n_cached:]
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[n_cached:])]
        )
        ids_per_word = self._ids.take(word_indices)
        self._forget_rare_words(word_indices.to_numpy())
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _forget_rare_words(self, word_indices: np.ndarray) -> None:
        previous_counts, self._uses = self._uses, np.bincount(
            word_indices, minlength=len(self._words)
        )
        self._uses[: len(previous_counts)] += previous_counts
        if len(self._words) > CACHED_WORDS:
            keep_idx = np.sort(
                np.argsort(self._uses, kind="stable")[-CACHED_WORDS * 3 // 4 :]
            )
            self._words, self._ids, self._uses = (
                self._words.take(keep_idx),
                self._ids.take(keep_idx),
                self._uses[keep_idx],
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words_np = words.to_numpy(zero_copy_only=False)
        is_alpha = np.array([word.isalpha() for word in words_np], bool)
        parts = [
            self._encode_each(words_np[~is_alpha].tolist()),
            self._encode_together(words_np[is_alpha].tolist()),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as joined text to avoid per-word calls, if the ids can be split at word ends."""
        texts = [
            " ".join(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids, _ = from_lists(self._encode_each(texts if self._word_ends else []))
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            to_lists(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        chunks = [
            pa.array(
                [
                    encoding.ids
                    for encoding in encode(texts[text_slice], add_special_tokens=False)
                ],
                _ID_LIST_TYPE,
            )
            for text_slice in chunk_slices(
                [len(text) for text in texts], _CHARACTERS_PER_CALL
            )
        ]
        return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> BatchTokenizer:
    """Load a tokenizer from its JSON definition, reusing the instance and its word cache across tasks."""
    # Spark gives each task one core, so the library's own threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(definition)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma, so the word has one cache key."""
    data = from_blobs(texts.cast(pa.large_binary()), np.uint8)
    punct_idx = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    punct_idx = punct_idx[
        np.isin(data[punct_idx - 1], list(string.ascii_letters.encode()))
    ]
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    return to_blobs(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    ).view(pa.string())
