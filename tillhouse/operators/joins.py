"""Skew-aware many-to-one joins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import fits_broadcast, with_shuffle_hash_hint
from tillhouse.sources.literals import literal_dataframe

# Each shuffle partition gets several equal-sized salt buckets. A key with more rows than one bucket is hot.
_SALT_BUCKETS_PER_PARTITION = 8
_MIN_SALT_BUCKET_ROWS = 500
# Bounds the size of the broadcast list of hot slots.
_MAX_SALT_BUCKETS = 4096
# Keys are counted by hash slot, so hot key detection collects at most 65,536 counts per column.
_SLOTS_PER_SALT_BUCKET = 16


class KeyDistribution:
    """Lazy row counts per join key hash slot. The ``prefetch_columns`` are counted along with the first request."""

    def __init__(self, rows: DataFrame, *prefetch_columns: str):
        self.rows = rows
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.shares = min(
            num_partitions * _SALT_BUCKETS_PER_PARTITION, _MAX_SALT_BUCKETS
        )
        self._expected = {(name,) for name in prefetch_columns}
        self._counts: dict[tuple[str, ...], dict[int, int]] = {}

    def slot(self, key: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.shares * _SLOTS_PER_SALT_BUCKET))

    def rows_by_slot(self, key: Sequence[str]) -> dict[int, int]:
        if tuple(key) not in self._counts:
            pending_keys = sorted({tuple(key), *self._expected} - self._counts.keys())
            slots_df = self.rows.select(
                F.posexplode(F.array(*map(self.slot, pending_keys)))
            )
            counts = slots_df.groupBy("pos", "col").count().collect()
            for key_index, columns in enumerate(pending_keys):
                self._counts[columns] = {
                    slot: count for pos, slot, count in counts if pos == key_index
                }
        return self._counts[tuple(key)]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | KeyDistribution | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key.

    A small table is broadcast. A large one is pre-filtered before the shuffle if ``rows`` has few keys.
    Unless ``rows`` is small, its keys are counted and hot keys are salted. Spark's built-in skew
    handling is not enough because it skips joins that have an aggregate on one side.
    With no hot keys the join is unsalted, so a side already partitioned by the key is not reshuffled.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        origin: The source of ``rows`` before any upstream joins. Its keys are counted instead, to
            avoid computing those joins twice. It must contain every key in ``rows``. Pass the same
            ``KeyDistribution`` to several lookups to reuse the counts.
    """
    key = [key] if isinstance(key, str) else list(key)
    if how in ("left_semi", "left_anti") and table.columns != key:
        table = table.select(*key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)

    key_stats = (
        origin
        if isinstance(origin, KeyDistribution)
        else KeyDistribution(rows if origin is None else origin)
    )
    if fits_broadcast(key_stats.rows):
        return rows.join(narrowed(table, key_stats.rows.select(*key)), key, how)

    _require_same_types(rows, table, key)
    slot_counts = key_stats.rows_by_slot(key)
    row_count = sum(slot_counts.values())
    table = narrowed(table, key_stats.rows.select(*key), key_count=row_count)

    bucket_size = max(row_count / key_stats.shares, _MIN_SALT_BUCKET_ROWS)
    hot_slots = {
        slot: math.ceil(count / bucket_size)
        for slot, count in slot_counts.items()
        if count > bucket_size
    }
    if not hot_slots:
        return rows.join(with_shuffle_hash_hint(table), key, how)
    hash_columns = [name for name in key_stats.rows.columns if name in rows.columns]
    rows, salted_table = _salt_join_inputs(
        rows, table, key_stats.slot(key), hot_slots, hash_columns
    )
    return rows.join(
        with_shuffle_hash_hint(salted_table, size_of=table), [*key, "_salt"], how
    ).drop("_salt")


def _salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    slot: Column,
    hot_slots: Mapping[int, int],
    hash_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot slot's rows across salt buckets and replicate the matching table rows to every bucket."""
    bucket_counts_df = F.broadcast(
        literal_dataframe(
            rows.sparkSession, hot_slots.items(), "_slot bigint, _shares int"
        )
    )
    # The salt is deterministic so that a retried task assigns the same values. The partition ID
    # spreads out exact duplicates, which would otherwise hash to the same bucket.
    row_salt = F.pmod(F.hash(*hash_columns, F.spark_partition_id()), F.col("_shares"))
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    return tuple(
        df.withColumn("_slot", slot)
        .join(bucket_counts_df, "_slot", "left")
        .fillna({"_shares": 1})
        .withColumn("_salt", salt)
        .drop("_slot", "_shares")
        for df, salt in ((rows, row_salt), (table, exploded_salts))
    )


def _require_same_types(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> None:
    """Raise if the join key types differ, since equal values would hash differently and silently fail to match."""
    for name in key:
        if left_df.schema[name].dataType != right_df.schema[name].dataType:
            raise TypeError(
                f"the key column {name} must have the same type on both sides"
            )
