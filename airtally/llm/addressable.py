"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are replaced by their frequency rank, and each rank is split into chunks, least significant bits first. Level 0
stores the first chunk of every token, and each later level stores the next chunk of the tokens that need one. A level's
bitmap marks which tokens continue. The number of set bits before a token, found in constant time with a rank directory,
is its index in the next level. Random access thus takes a few small reads per level and decodes no neighbouring tokens.

The file is little-endian, and every section is padded to a multiple of 8 bytes::

    header     "TOKDAC01", then uint64 counts of documents, tokens, distinct ids and levels
    levels     uint64 bits per chunk and chunk count for each level
    doc_ids    int64 per document, followed by a null bitmap
    bounds     int64 offset of each document's first token, followed by the end offset
    symbols    uint32 token id for each rank
    per level  the chunks, packed low bits first; the bitmap; and for every 512 chunks the uint32 number of preceding
               set bits. The last level has only chunks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
FIRST_CHUNK_BITS, LATER_CHUNK_BITS = 8, 4

_BLOCK_BYTES = 64


def encode_file(
    doc_ids: np.ma.MaskedArray, offsets: np.ndarray, ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the sections of a token file in which document ``i`` has the tokens ``ids[offsets[i]:offsets[i + 1]]``."""
    counts = np.bincount(ids)
    by_frequency = np.argsort(-counts, kind="stable")
    symbols = by_frequency[: np.count_nonzero(counts)]
    values = np.argsort(by_frequency).astype(np.uint32)[ids]

    shapes, levels = [], []
    while len(values):
        bits = LATER_CHUNK_BITS if shapes else FIRST_CHUNK_BITS
        shapes += [bits, len(values)]
        levels.append(_pack_chunks((values & ((1 << bits) - 1)).astype(np.uint8), bits))
        has_next_chunk = values >= 1 << bits
        values = values[has_next_chunk] >> bits
        if len(values):
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            levels += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_BLOCK_BYTES].astype(
                    "<u4"
                ),
            ]

    header = np.array(
        [len(doc_ids), len(ids), len(symbols), len(shapes) // 2, *shapes], "<u8"
    )
    null_bitmap = np.packbits(np.ma.getmaskarray(doc_ids), bitorder="little")
    doc_sections = doc_ids.filled(0).astype("<i8"), null_bitmap, offsets.astype("<i8")
    yield MAGIC
    for section in (header, *doc_sections, symbols.astype("<u4"), *levels):
        yield section.tobytes() + bytes(-section.nbytes % 8)


class _Section(NamedTuple):
    offset: int
    dtype: np.dtype
    length: int


class _Level(NamedTuple):
    bits: int
    n_chunks: int
    chunks: _Section
    bitmap: _Section
    directory: _Section


class TokenFile:
    """Random-access reader for a token file, backed by a ``read_at(n_bytes, offset)`` function."""

    def __init__(self, read_at: Callable[[int, int], bytes]) -> None:
        if read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._read_at, self._end = read_at, len(MAGIC)
        self.n_docs, self.n_tokens, n_symbols, n_levels = self._read(
            self._next("<u8", 4)
        ).tolist()
        shapes = self._read(self._next("<u8", 2 * n_levels)).reshape(-1, 2).tolist()
        self._doc_ids, self._nulls = self._next("<i8", self.n_docs), self._next(
            "u1", -(-self.n_docs // 8)
        )
        self._bounds, self._symbols = self._next("<i8", self.n_docs + 1), self._next(
            "<u4", n_symbols
        )
        self._levels = []
        for bits, n_chunks in shapes:
            chunks = self._next("u1", -(-n_chunks * bits // 8))
            bitmap = self._next(
                "u1", -(-n_chunks // 8) if len(self._levels) < n_levels - 1 else 0
            )
            directory = self._next("<u4", -(-bitmap.length // _BLOCK_BYTES))
            self._levels.append(_Level(bits, n_chunks, chunks, bitmap, directory))

    def __getitem__(self, position: int) -> int:
        """Return the token id at ``position``."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(position)
        rank = shift = 0
        for level in self._levels:
            byte, bit = divmod(position * level.bits, 8)
            rank |= (int(self._read(level.chunks, byte, 1)[0]) >> bit) % (
                1 << level.bits
            ) << shift
            shift += level.bits
            block, bit = divmod(position, 8 * _BLOCK_BYTES)
            if not level.bitmap.length:
                break
            flags = int.from_bytes(
                self._read(level.bitmap, block * _BLOCK_BYTES, bit // 8 + 1).tobytes(),
                "little",
            )
            if not flags >> bit & 1:
                break
            position = (
                int(self._read(level.directory, block, 1)[0])
                + (flags % (1 << bit)).bit_count()
            )
        return int(self._read(self._symbols, rank, 1)[0])

    def ids(self) -> np.ndarray:
        """Decode all token ids in order."""
        ranks = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            chunks = _unpack_chunks(self._read(level.chunks), level.bits)[
                : level.n_chunks
            ]
            high_bits, ranks = ranks, chunks.astype(np.uint32)
            if level.bitmap.length:
                ranks[self._flags(level.bitmap, level.n_chunks)] |= (
                    high_bits << level.bits
                )
        return self._read(self._symbols)[ranks]

    def doc_ids(self) -> np.ma.MaskedArray:
        """Return the document ids in order, with nulls masked."""
        return np.ma.masked_array(
            self._read(self._doc_ids), self._flags(self._nulls, self.n_docs)
        )

    def bounds(self) -> np.ndarray:
        """Return the offset of each document's first token, followed by the total token count."""
        return self._read(self._bounds)

    def _next(self, dtype: str, length: int) -> _Section:
        section = _Section(self._end, np.dtype(dtype), length)
        self._end += -(-length * section.dtype.itemsize // 8) * 8
        return section

    def _read(
        self, section: _Section, first: int = 0, length: int | None = None
    ) -> np.ndarray:
        length = section.length if length is None else length
        size = section.dtype.itemsize
        return np.frombuffer(
            self._read_at(length * size, section.offset + first * size),
            section.dtype,
            length,
        )

    def _flags(self, bitmap: _Section, length: int) -> np.ndarray:
        return np.unpackbits(self._read(bitmap), count=length, bitorder="little").view(
            bool
        )


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    per_byte = 8 // bits
    chunks = np.pad(chunks, (0, -len(chunks) % per_byte))
    return np.bitwise_or.reduce(
        [chunks[i::per_byte] << i * bits for i in range(per_byte)]
    )


def _unpack_chunks(packed: np.ndarray, bits: int) -> np.ndarray:
    return np.stack(
        [(packed >> shift) & ((1 << bits) - 1) for shift in range(0, 8, bits)], axis=1
    ).ravel()
