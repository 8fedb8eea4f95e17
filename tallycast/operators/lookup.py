"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallycast.functions.numeric import sum_columns
from tallycast.operators.columns import quoted_col, unique_column_name
from tallycast.workspace import materialize, get_compute_partition_count

# Session config key for the broadcast threshold, in bytes.
BROADCAST_SETTING = "spark.tallycast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Salt at most this many of the most frequent keys. Keys past the limit each hold at most
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2_000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_HOT_ROWS = 100
_SALT_BUCKETS_PER_TASK = 16
_FIELD_BYTES = 16


class Lookup:
    """A materialized lookup table with one row per join key.

    The table is broadcast if its estimated size is within the threshold. Otherwise both sides are
    shuffled, and hot keys are salted to distribute their rows across tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``df`` as a lookup, so size estimation and joins do not recompute it."""
        return cls(materialize(df), keys)

    @cached_property
    def n_bytes(self) -> int:
        row_bytes = sum_columns(
            _estimate_bytes(quoted_col(field.name), field.dataType)
            for field in self.table.schema
        )
        return self.table.agg(F.sum(row_bytes)).first()[0] or 0

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to ``df`` with a left or inner join, without duplicating rows."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        if self.n_bytes <= int(threshold):
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner sort-merge join against a table with one row per key, salting hot keys.

    ``df`` is scanned twice, so it should be materialized or cheap to compute.
    """
    salt = unique_column_name(df, "salt")
    n_salts = _estimate_salt_count(df, keys)
    # Derive the salt from the row's values so that partitioning is deterministic on task retries.
    hashable_columns = (
        quoted_col(field.name) for field in df.schema if _is_hashable(field.dataType)
    )
    salted = df.withColumn(salt, F.pmod(F.hash(*hashable_columns), n_salts))
    replicated = table.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, salt], how).drop(salt)


def _estimate_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate the salt bucket count per key. Sampling affects partitioning, not the join result."""
    key_hash = F.xxhash64(*keys)
    counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLED_HOT_ROWS).orderBy(
        F.desc("count"), "key"
    )
    hot_key_counts = dict(frequent_keys.take(MAX_HOT_KEYS))
    bucket_size = sum(hot_key_counts.values()) / (
        _SALT_BUCKETS_PER_TASK * get_compute_partition_count(df.sparkSession)
    )

    # Round up to powers of four so that keys fall into a few sets, each needing one hash lookup.
    keys_by_salt_count = {}
    for hash_value, count in hot_key_counts.items():
        if count > bucket_size:
            keys_by_salt_count.setdefault(
                4 ** math.ceil(math.log(count / bucket_size, 4)), []
            ).append(hash_value)
    return F.coalesce(
        *(F.when(key_hash.isin(hashes), n) for n, hashes in keys_by_salt_count.items()),
        F.lit(1),
    )


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash the type. Maps and variants are unhashable, even when nested."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, erring on the high side."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum_columns(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _FIELD_BYTES
