"""Skew-aware joins between large fact tables and lookup tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from celltally.functions.columns import nested_lit, or_zero, sum_or_zero
from celltally.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.celltally.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-row and per-field size in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 40
_FIELD_BYTES = 8

# Maximum number of keys to salt. Any remaining key has less than 0.2% of the rows.
_MAX_HOT_KEYS = 500


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of primitive columns fits within `BROADCAST_LIMIT_SETTING`.

    The size is measured from the data because Spark's own estimate is the compressed size for
    Parquet and is unavailable for JDBC tables.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    var_length_cols = (
        field.name
        for field in df.schema
        if field.dataType in (StringType(), BinaryType())
    )
    fixed_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    row_bytes = sum(
        (or_zero(F.octet_length(name)) for name in var_length_cols), fixed_bytes
    )
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= limit


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] = ("id",),
    how: str = "inner",
    recent: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join facts to a lookup table with a skew-aware inner, left, semi or anti join.

    Broadcasts the lookup table if it is small enough, and otherwise uses a salted join.
    A stream can't be scanned for hot keys in advance, so they are taken from its `recent` facts.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, recent() if recent else None)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    Hot keys are detected in `facts`, or in a cheaper, representative `sample_df` if provided.
    """
    num_salts = _compute_salt_count(facts if sample_df is None else sample_df, keys)
    if num_salts is None:
        return facts.join(lookup, list(keys), how)
    # Salt by input partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also spreads duplicate rows.
    salted_facts = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to the number of tasks its rows need.

    A key is hot if it has more rows than the average shuffle partition.
    """
    counts = facts.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    rows_per_task = max(
        1, top_counts.pop(None, 0) / shuffle_partitions(facts.sparkSession)
    )
    return {
        key_hash: math.ceil(count / rows_per_task)
        for key_hash, count in top_counts.items()
        if count > rows_per_task
    }


def _compute_salt_count(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key, or None if there are no hot keys."""
    if not (hot_keys := find_hot_keys(facts, keys)):
        return None
    key_hash = F.xxhash64(*keys)
    num_salts = nested_lit(hot_keys, "map<string, int>")[key_hash.cast("string")]
    return F.when(key_hash.isin(*hot_keys), num_salts).otherwise(1)
