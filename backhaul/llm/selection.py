"""Select or exclude documents by key without shuffling the text of the rest of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.sources.workspace import materialize, materialize_with_count

_BITS_PER_KEY = 64
_MAX_BITSET_WORDS = 1 << 22


class KeyFilter:
    """A materialized table of ``keys`` with a single-hash Bloom filter small enough to broadcast.

    The bitset has at most ``_MAX_BITSET_WORDS`` 64-bit words, one per row. With far more keys than
    that, the false positive rate rises, which affects performance but not correctness.
    """

    def __init__(self, keys: DataFrame):
        self.keys, n_keys = materialize_with_count(keys.toDF("key"))
        self._n_cells = min(1 + n_keys * _BITS_PER_KEY // 64, _MAX_BITSET_WORDS)
        word_index, bit_index = self._place(F.col("key"))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        self._cells = materialize(
            self.keys.groupBy(word_index.alias("cell")).agg(
                F.bit_or(mask).alias("bits")
            )
        )

    def suspects(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose key is in ``keys``, plus any false positives."""
        return self._match(df, key, "left_semi")

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows rejected by the Bloom filter, the complement of ``suspects``."""
        return self._match(df, key, "left_anti")

    def _match(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_index, bit_index = self._place(key)
        is_set = (word_index == self._cells["cell"]) & (
            F.bit_get(self._cells["bits"], bit_index) == 1
        )
        return df.join(F.broadcast(self._cells), is_set, how)

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        return F.pmod(F.shiftright(key_hash, 6), self._n_cells), F.pmod(
            key_hash, 64
        ).cast("int")
