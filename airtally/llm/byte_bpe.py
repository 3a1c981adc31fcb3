"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.batches import Columns, broadcast_with_code, with_batch_columns
from airtally.llm.documents import valid_utf8_text

# Pre-tokenization pattern used to train the public 50k byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends without looking further ahead, regardless of context.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[A-Za-z0-9ぁ-ゖ一-龥])(?=[!-/:-@、。，])"
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE = regex.compile(r"(?<!\s)(\s{4096,}(?!\S))")

CHUNK_CHARS = 1 << 16


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file, which has one Base64 token and its rank per line."""

    def __init__(self, rank_file: str) -> None:
        self._lines = Path(rank_file).read_bytes()

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Encode a text as token ids. Special token strings are treated as ordinary text."""
        ids = [np.empty(0, np.uint32)]
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            for index, span in enumerate(
                _LONG_WHITESPACE.split(chunk)
                if len(chunk) > 2 * chunk_chars
                else [chunk]
            ):
                encoding = self._unsplit if index % 2 else self._encoding
                ids.append(encoding.encode_to_numpy(span, disallowed_special=()))
        return np.concatenate(ids)

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to bytes. A slice of a text's ids may start or end inside a multi-byte character."""
        return self._encoding.decode_bytes(ids)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._split_by(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by("(?s).+")

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        fields = self._lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters. Its token ids are unaffected."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_texts(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation. Null or empty texts have no tokens.

    Rows are encoded independently, so duplicates are preserved. ``rank_file`` only needs to exist on the driver.
    """
    codec = broadcast_with_code(docs.sparkSession, BytePairCodec(rank_file))

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = [
            codec.value.encode(text, chunk_chars) for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(row) for row in ids])
        return {
            "token_ids": pa.LargeListArray.from_arrays(
                lengths_to_offsets(counts), np.concatenate(ids)
            ),
            "n_tokens": counts,
        }

    return with_batch_columns(
        docs, encode, "token_ids array<int>, n_tokens long", valid_utf8_text()
    )


def decode_ids(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null gives empty bytes; an unknown id raises an error."""
    codec = broadcast_with_code(df.sparkSession, BytePairCodec(rank_file))

    def decode(batch: pa.RecordBatch) -> Columns:
        return {
            "decoded": [
                codec.value.decode(ids.values.to_numpy().tolist())
                for ids in batch["ids"]
            ]
        }

    return with_batch_columns(
        df, decode, "decoded binary", coalesce("token_ids", array()).alias("ids")
    )
