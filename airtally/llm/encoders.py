"""Batch text encoding with a tokenizer in the Hugging Face ``tokenizers`` JSON format."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airtally.llm.arrays import to_binary_array, flatten_bytes, to_numpy
from airtally.llm.words import TokenizedTexts

# Each worker's word cache stops growing at about this size. Frequent words tend to be cached early.
_MEMORY_BYTES, _BYTES_PER_ENTRY = 150 << 20, 120
_TEXTS_PER_CALL = 256


class TextEncoder:
    """Encoder for any tokenizer. It does not truncate, pad or add special tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        return _unpack_ids(list(self._packed_ids(texts.to_pylist())))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for batch in _batch_texts(texts):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


class WordEncoder(TextEncoder):
    """Encoder for uncased BPE tokenizers that mark word endings, drop whitespace and split punctuation from letters.

    Each distinct word is encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__(tokenizer_file)
        self._known: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        tokenized = TokenizedTexts.of(_normalize_texts(texts))
        words = to_numpy(tokenized.vocabulary).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        new_entries = dict(self._encode_words([words[index] for index in cache_misses]))
        for index in cache_misses:
            packed[index] = new_entries[words[index]]
        if self._remembered_bytes < _MEMORY_BYTES:
            self._known.update(new_entries)
            self._remembered_bytes += len(new_entries) * _BYTES_PER_ENTRY + 2 * sum(
                map(len, new_entries.values())
            )
        return tokenized.expand(*_unpack_ids(packed))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        mask = np.zeros(self._tokenizer.get_vocab_size(), bool)
        mask[
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        return mask

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield (word, packed ids) pairs. Alphabetic words are joined, encoded, then split after end-of-word tokens."""
        fallback_words = [word for word in words if not word.isalpha()]
        for batch in _batch_texts(list(filter(str.isalpha, words))):
            (packed,) = self._packed_ids([" ".join(batch)])
            end_offsets = 4 + 4 * np.flatnonzero(
                self._ends_word[np.frombuffer(packed, np.uint32)]
            )
            if len(end_offsets) == len(batch):
                yield from zip(
                    batch,
                    [
                        packed[start:stop]
                        for start, stop in pairwise([0, *end_offsets.tolist()])
                    ],
                )
            else:
                fallback_words += batch
        yield from zip(fallback_words, self._packed_ids(fallback_words))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z after whitespace, and insert a space between a-z and a following comma or period."""
    data, offsets = flatten_bytes(texts)
    prev = np.roll(data, 1)
    is_initial_upper = (data >= ord("A")) & (data <= ord("Z")) & (prev <= ord(" "))
    punct_idx = np.flatnonzero(
        ((data == ord(",")) | (data == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    normalized = np.insert(
        data + is_initial_upper * np.uint8(ord("a") - ord("A")), punct_idx, ord(" ")
    )
    return to_binary_array(
        normalized, offsets + np.searchsorted(punct_idx, offsets)
    ).view(pa.large_string())


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )


def _unpack_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pa.array(packed, pa.large_binary()))
    return data.view(np.uint32), offsets // 4
