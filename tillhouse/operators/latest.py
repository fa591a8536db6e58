"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle (``WindowGroupLimit``), so a skewed group
    sends only a few rows per task to its reducer. A subsequent join on ``group_by`` does not reshuffle the result.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_column} <= {limit}")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_columns`` descending with nulls last."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_columns)
    return top_n_per_group(df, key, order_by, 1, "_rank").drop("_rank")
