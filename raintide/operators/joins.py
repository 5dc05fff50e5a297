"""Skew-tolerant many-to-one joins, for data in which one hot key may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 2**20

# One salt per bit of a long, so that a set of salts fits in a bit mask.
NUM_SALTS = 64

# Maximum number of 64-bit words in the Bloom filter for a table that is too large to broadcast.
PREFILTER_BITMAP_WORDS = 2**19


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as JSON, is small enough to broadcast.

    Spark's own estimate is based on compressed file sizes and ignores filters.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df``, without a shuffle. False positives may remain.

    Use this only where unmatched rows waste work but do not affect the result. A table too large
    to broadcast is sent as a fixed-size Bloom filter, in which each key sets two bits of one word.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys_df.schema)
    )
    word_index = F.pmod(key_hash, F.lit(PREFILTER_BITMAP_WORDS))
    key_bits = _bit_mask(_salt(key_hash)).bitwiseOR(
        _bit_mask(_salt(F.bitwise_not(key_hash)))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_bits).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(key_bits) == key_bits
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table aggregated on the join key, letting AQE choose the join strategy.

    AQE broadcasts the table if its runtime size allows, and otherwise splits skewed partitions.
    Skew splitting requires both sides to come directly from a shuffle, which an aggregate on the
    join key does not; the rebalance hint restores that.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def _salt(spread_by: Column) -> Column:
    return F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table without relying on AQE, which stateful streams do not support.

    A table too large to broadcast is replicated per salt, and each key's rows are distributed
    across the salts by a hash of ``spread_by``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    replicated_df = lookup_df.withColumn("_salt", F.explode(_all_salts())).hint("merge")
    salted_df = df.withColumn("_salt", _salt(spread_by))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def filter_groups(
    df: DataFrame, key_cols: Sequence[str], having: Column, spread_by: Column
) -> DataFrame:
    """Keep the rows of the groups that satisfy the aggregate condition ``having``.

    The semi join back to the rows is salted. Each group records its rows' salts in a bit mask and
    is replicated for those salts only, so only large groups produce many copies.
    """
    salted_df = df.withColumn("_salt", _salt(spread_by))
    salt_bit = _bit_mask(F.col("_salt"))
    used_salts = F.filter(_all_salts(), lambda salt: F.getbit("_mask", salt) == 1)
    matching_groups = (
        salted_df.groupBy(*key_cols)
        .agg(having.alias("_chosen"), F.bit_or(salt_bit).alias("_mask"))
        .filter("_chosen")
        .select(*key_cols, F.explode(used_salts).alias("_salt"))
    )
    return salted_df.join(matching_groups, [*key_cols, "_salt"], "left_semi").drop(
        "_salt"
    )
