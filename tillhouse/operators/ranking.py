"""Exact global ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_column: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows, ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, and each partition's running sum is offset by the total of the preceding
    partitions. Spark resamples the range bounds on every evaluation, so the partitioned data is materialized.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    ranges_df = materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition.
    offsets_df = (
        ranges_df.groupBy("_range")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            "_range",
            F.sum("_total").over(preceding_window.orderBy("_range")).alias("_start"),
        )
    )
    running_sum = F.sum("_weight").over(
        preceding_window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        ranges_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            output_column,
            F.coalesce("_start", F.lit(0)) + F.coalesce(running_sum, F.lit(0)),
        )
        .select(*df.columns, output_column)
    )
