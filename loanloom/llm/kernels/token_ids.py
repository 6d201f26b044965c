"""Encode texts as token ids using a Hugging Face ``tokenizers`` JSON definition."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanloom.llm.common import ragged

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_BATCH = 1_000
# Final UTF-8 bytes of all whitespace characters; the highest whitespace code point is U+3000.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}


class TokenEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    Byte-level BPE never merges a space with a preceding visible character, or punctuation with a
    preceding letter, so texts are split at those boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._parts_words = _build_safe_split_table(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ragged token ids with ``eos_id`` after each text. Nulls are treated as empty."""
        data, text_offsets = ragged.from_binary_array(texts, np.uint8)
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = self._parts_words.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        words = (
            ragged.to_binary_array(data, splits)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = self._encode_words(words.dictionary)
        ids, offsets = ragged.from_binary_array(encoded.take(words.indices), ID_TYPE)
        offsets = offsets[np.searchsorted(splits, text_offsets)]
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, using the cache. ``words`` must be distinct."""
        # Build the hash table on the batch's words rather than the larger cache to keep it small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_misses = np.delete(np.arange(len(words)), batch_indices[cache_hits])
        new_words = words.take(cache_misses)
        new_ids = pa.array(self._ask_tokenizer(new_words), pa.large_binary())
        encoded = pa.concat_arrays([self._ids.take(cache_hits), new_ids])

        if free_slots := MAX_CACHED_WORDS - len(self._words):
            cacheable = pc.less_equal(
                pc.binary_length(new_words), MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(cacheable)[:free_slots]]
            )
            self._ids = pa.concat_arrays(
                [self._ids, new_ids.filter(cacheable)[:free_slots]]
            )
        return encoded.take(
            np.argsort(np.append(batch_indices[cache_hits], cache_misses))
        )

    def _ask_tokenizer(self, words: pa.Array) -> Iterator[bytes]:
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE).tobytes()


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that can be split without changing token ids."""
    safe = np.zeros((256, 256), bool)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    added_bytes = set("".join(token["content"] for token in added_tokens).encode())
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    ):
        safe[0x21:, ord(" ")] = True
        safe[list(_WHITESPACE_LAST_BYTES), ord(" ")] = False
        safe[
            np.ix_(
                list(ascii_letters.encode()),
                list(set(punctuation.encode()) - added_bytes),
            )
        ] = True
    return safe
