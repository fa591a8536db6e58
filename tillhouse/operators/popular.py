"""A many-to-one join for data with hot keys, such as bestsellers in sales or regular customers in visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import KeyDistribution, lookup
from tillhouse.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    with_shuffle_hash_hint,
)
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.scratch import materialize

# Estimated broadcast size of a row with a key and one or two values.
_ROW_BYTES = 64


def lookup_with_hot_keys(
    df: DataFrame, table: DataFrame, key: str, origin: KeyDistribution | None = None
) -> DataFrame:
    """Run an inner ``lookup`` where ``df`` is cheap to rescan and ``table`` is narrow and contains all its keys.

    If the table is too large to broadcast, its rows for the most frequent keys are broadcast, up to the
    session's threshold. Only rows with the remaining keys are shuffled, and none of those keys is hot.
    """
    max_hot_keys = get_broadcast_threshold(df.sparkSession) // _ROW_BYTES
    if (
        not max_hot_keys
        or fits_broadcast(table)
        or estimate_size_bytes(df) < estimate_size_bytes(table)
    ):
        return lookup(df, table, key, origin=origin)
    hot_keys_df = (
        df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(max_hot_keys)
        .select(key)
    )
    hot_lookup_df = materialize(table.join(F.broadcast(hot_keys_df), key, "left_semi"))
    cold_df = df.join(F.broadcast(hot_lookup_df), key, "left_anti")
    return union_by_name(
        [
            df.join(F.broadcast(hot_lookup_df), key),
            cold_df.join(with_shuffle_hash_hint(table), key),
        ]
    )
