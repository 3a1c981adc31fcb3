"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.arrays import lengths_to_offsets, concat_ranges, to_numpy


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR). ``texts`` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(word_lists.values), 0)
        encoded = word_lists.values.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            to_numpy(encoded.indices),
            lengths_to_offsets(to_numpy(is_nonempty))[to_numpy(word_lists.offsets)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        words = to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its slice of ``values``, where ``offsets`` delimits one slice per vocabulary word."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.bounds],
        )

    def rewritten(self, rewrite: Callable[[pa.Array], pa.Array]) -> TokenizedTexts:
        """Apply ``rewrite`` to the vocabulary and retokenize. Each word may become zero or more words."""
        replacements = TokenizedTexts.of(rewrite(self.vocabulary))
        return TokenizedTexts(
            replacements.vocabulary,
            *self.expand(replacements.codes, replacements.bounds),
        )
