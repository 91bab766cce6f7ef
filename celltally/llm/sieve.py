"""Joins and deduplication that use bitmap pre-filters to minimise shuffling of document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.operators.joins import salted_join

# Maximum number of bitmap rows (two integers each), regardless of the number of keys.
_SLOTS = 2**19


class BitmapFilter:
    """A bounded-size, single-hash Bloom filter that tests key membership without shuffling rows.

    There are no false negatives. The false positive rate grows with the number of keys, so
    downstream steps must still match exactly.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        self._slot = F.shiftright(key_hash, 6).bitwiseAND(_SLOTS - 1)
        self._bit = key_hash.bitwiseAND(63).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), self._bit)
        self._bitmap = wanted.groupBy(self._slot.alias("_slot")).agg(
            F.bit_or(mask).alias("_bits")
        )

    def passed(self, df: DataFrame) -> DataFrame:
        return self._probe(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        is_set = (self._slot == F.col("_slot")) & (F.getbit("_bits", self._bit) == 1)
        return df.join(F.broadcast(self._bitmap), is_set, how)


def left_join_sparse(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup matching a minority of rows. Most unmatched rows bypass the shuffle."""
    key_filter = BitmapFilter(lookup, keys)
    joined = salted_join(key_filter.passed(df), lookup, keys, "left")
    return joined.unionByName(key_filter.rejected(df), allowMissingColumns=True)


def deduplicate_by_key(
    df: DataFrame, key_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep one row for each key flagged as `wanted`.

    `key_stats` must hold every key's row count (`copies`) and `wanted` flag. Wanted rows without
    duplicates need no shuffle, and neither do most unwanted rows.
    """
    dedup_filter = BitmapFilter(key_stats.filter("copies > 1 OR NOT wanted"), keys)
    wanted = dedup_filter.passed(key_stats.filter("wanted")).select(*keys)
    candidates = BitmapFilter(wanted, keys).passed(dedup_filter.passed(df))
    deduplicated = candidates.dropDuplicates(list(keys)).join(
        wanted, list(keys), "left_semi"
    )
    return dedup_filter.rejected(df).unionByName(deduplicated)
