"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meteospark.llm.texts import iter_slices

CACHE_BYTES = 32 << 20

# Limit the bytes per call, because the tokenizer holds the text and offsets of all its tokens in memory.
_ENCODE_BATCH_SIZE = 1 << 14

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class CachingTokenizer:
    """Produces the exact token ids of a ``tokenizers`` file, without added special tokens, truncation or padding.

    Byte-level BPE never merges across the last whitespace before a word, or between a letter and a punctuation
    mark. Texts are split at these boundaries and token ids are cached per word. Other tokenizer types receive
    unsplit texts. The file is read at construction time, so executors do not need a copy of it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        self._cuts_words = _splits_at_words(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._opens_word = ~_build_byte_mask(
            [
                *range(0x21),
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens),
            ]
        )
        self._is_mark = _build_byte_mask(
            string.punctuation.encode()
        ) & ~_build_byte_mask(b"".join(added_tokens))
        self._tokenizer = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Texts must not be null."""
        words, word_offsets = self._cut(texts.cast(pa.large_string()))
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        dict_encoded = words.dictionary_encode()
        _release_freed_memory()
        distinct_ids = self._look_up(dict_encoded.dictionary)
        _release_freed_memory()
        token_ids = distinct_ids.take(dict_encoded.indices)
        return token_ids.flatten().to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[word_offsets]
        )

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words. Return a zero-copy view of the words and the index of each text's first word."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_words and len(content):
            curr_bytes, next_bytes = content[:-1], content[1:]
            is_boundary[:-2] = (
                _build_byte_mask(string.whitespace.encode())[curr_bytes]
                & self._opens_word[next_bytes]
            )
            # Trailing whitespace does not start a word, regardless of how the next text begins.
            is_boundary[bounds - 1] = False
            is_boundary[1:-1] |= (
                _build_byte_mask(string.ascii_letters.encode())[curr_bytes]
                & self._is_mark[next_bytes]
            )
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )
        return words, np.searchsorted(splits, bounds)

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding and storing any cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Arrow rebuilds its hash table on every call, so use the smaller array as the build side.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        _release_freed_memory()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_words = words.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
            slices = iter_slices(
                pc.binary_length(new_words).to_numpy(),
                _ENCODE_BATCH_SIZE,
                len(new_words),
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *(self._run(new_words[word_slice]) for word_slice in slices),
                ]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _run(self, words: pa.Array) -> pa.LargeListArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            bounds, pa.array(encoding.ids, pa.uint32())
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _release_freed_memory() -> None:
    """Release the pages Arrow retains from freed hash tables and old caches, as they count against executor memory."""
    pa.default_memory_pool().release_unused()


def _splits_at_words(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    is_standard = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    crosses_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(string.whitespace)
        for token in config["added_tokens"]
    )
    return bool(is_standard) and config["normalizer"] is None and not crosses_boundary


def _build_byte_mask(byte_values: bytes | list[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
