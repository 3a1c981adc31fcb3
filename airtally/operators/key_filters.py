"""Split rows by key membership without a shuffle, even when the key set is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from airtally.folders import ScratchFolder

# Maximum number of 64-bit words (one per row) that a filter broadcasts. Six million keys set about 25% of the bits.
FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """A Bloom filter on the ``keys`` of ``keys_df``, stored as a table of 64-bit words.

    Each key sets three bits in one word. There are no false negatives, but the false positive rate grows as the filter
    fills, so matches need an exact check afterwards.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], scratch: ScratchFolder
    ) -> None:
        self._keys = list(keys)
        self._types = keys_df.select(*keys).dtypes
        key_hash = xxhash64(*keys)
        one = lit(1).cast("bigint")
        bit_a, bit_b, bit_c = (
            call_function("shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63))
            for shift in (40, 46, 52)
        )
        self._word = pmod(key_hash, lit(FILTER_WORDS))
        self._bits = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
        self._words = scratch.keep(
            keys_df.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Rows with the same key stay together."""
        if df.select(*self._keys).dtypes != self._types:
            raise TypeError(
                f"equal keys hash alike only if their types are equal: {self._keys}"
            )
        might_contain = (self._word == col("_word")) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
        words = broadcast(self._words)
        return df.join(words, might_contain, "left_semi"), df.join(
            words, might_contain, "left_anti"
        )
