"""Encode texts to the same token ids as a byte-level BPE tokenizer, tokenizing each distinct word only once.

Texts are split only where the pre-tokenizer always splits: before a space that precedes a visible character, before
a newline that follows a visible ASCII character, and between an ASCII letter and a comma or period. Other tokenizer
types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from backshelf.llm.words import utf8_bytes

# Per-worker memory limit for the cache of words and their token ids.
MAX_CACHE_BYTES = 40 * 2**20
CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
WORDS_PER_CALL = 500
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
    is_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= config.items()
    added_tokens_split_safe = all(
        re.fullmatch(r"<[\w|/<>]*", token.content, re.ASCII)
        and not (token.lstrip or token.rstrip)
        for token in added
    )
    if (
        not is_byte_level
        or not added_tokens_split_safe
        or tokenizer.normalizer is not None
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


class WordCachingEncoder:
    """Encode texts with a per-word cache of token ids.

    ``token_byte_lengths`` comes from `get_token_byte_lengths`. The ``cache`` list may outlive the encoder.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        token_byte_lengths: np.ndarray | None,
        cache: list[pa.RecordBatch],
    ):
        self._tokenizer = tokenizer
        self._sizes = token_byte_lengths
        self._remembered = cache

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text. No special tokens are added."""
        if self._sizes is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
                map(len, encoded), np.int64
            )
        data, offsets = utf8_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, ends = utf8_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view("<u4"),
            np.diff(ends[np.searchsorted(split_points, offsets)]) // 4,
        )

    def _ids_of(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of distinct words. The Arrow cache uses far less memory than a dict would."""
        while sum(batch.nbytes for batch in self._remembered) > MAX_CACHE_BYTES:
            # Evict the newest batch first, since words first seen later tend to be rarer.
            self._remembered.pop()
        cache = pa.Table.from_batches(self._remembered, CACHE_SCHEMA)
        word_idx = pc.index_in(cache["word"], words.cast(pa.string()))
        hit_idx = word_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        misses = words.take(miss_idx)
        self._remembered.append(
            pa.record_batch({"word": misses, "ids": self._tokenized(misses)}).cast(
                CACHE_SCHEMA
            )
        )
        ids = pa.concat_arrays(
            [
                *cache["ids"].filter(word_idx.is_valid()).chunks,
                self._remembered[-1]["ids"],
            ]
        )
        return ids.take(np.argsort(np.append(hit_idx, miss_idx))).cast(
            pa.large_binary()
        )

    def _tokenized(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode each batch of words as one sequence, then split the ids per word by cumulative token byte length."""
        batches = (
            words[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), "<u4"
        )
        ends = np.searchsorted(
            np.cumsum(self._sizes[ids]), utf8_bytes(words).offsets, "right"
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)],
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    before = data[:-2]
    current = data[1:-1]
    after = data[2:]
    starts_word = (
        (after > 0x20)
        & (after != ord("<"))
        & ~np.isin(after, UNICODE_SPACE_LEAD_BYTES, kind="sort")
    )
    follows_letter = (before | 0x20 >= ord("a")) & (before | 0x20 <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-2] = (current == ord(" ")) & starts_word
    is_split_point[1:-2] |= (current == ord("\n")) & (before > 0x20) & (before < 0x7F)
    is_split_point[1:-2] |= (
        (current == ord(",")) | (current == ord("."))
    ) & follows_letter
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
