"""Foreign key checks against a parent table, optimized for data with few orphan rows."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from tillhouse.sources.scratch import materialize

# Divisor applied to the broadcast threshold when every output would rebroadcast the keys.
_REREAD_PARTS = 8


def find_missing_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``rows`` that are missing from ``table``, which must have one row per key.

    Avoids an anti join, which Spark may push below the ``distinct``, shuffling the key of every row.
    """
    joined_df = (
        rows.select(key)
        .distinct()
        .join(table.selectExpr(key, "true AS _listed"), key, "left")
    )
    return joined_df.filter("_listed IS NULL").select(key)


class KeyMembership:
    """Check which ``rows`` have a ``key`` that exists in ``table``. Null keys never match.

    The keys of a small table are broadcast. For a large table, only the distinct keys of both sides
    are shuffled to find the missing keys. These are usually few enough to broadcast instead, which
    avoids shuffling the rows themselves.

    ``NOT IN`` is unsuitable: inside a ``CASE`` it makes Spark compare every row with every key.

    Args:
        reread: Whether several outputs evaluate the check. If so, only a very small table is broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: DataFrame,
        key: str,
        repeated_keys: bool = False,
        reread: bool = False,
    ):
        self._key = key
        self._listed = table.select(key)
        self._distinct = self._listed.distinct() if repeated_keys else self._listed
        threshold = get_broadcast_threshold(table.sparkSession) // (
            _REREAD_PARTS if reread else 1
        )
        self._lists_unknown = estimate_size_bytes(self._listed) > threshold
        if self._lists_unknown:
            child_keys_df = rows.select(key).dropna()
            # Pre-filtering rescans the child keys, so it only pays off when the parent table is larger.
            should_prefilter = estimate_size_bytes(child_keys_df) < estimate_size_bytes(
                self._listed
            )
            parent_keys_df = (
                narrowed(self._listed, child_keys_df)
                if should_prefilter
                else self._listed
            )
            parent_keys_df = (
                parent_keys_df.distinct() if repeated_keys else parent_keys_df
            )
            missing_keys_df = find_missing_keys(
                child_keys_df,
                parent_keys_df.hint("merge") if reread else parent_keys_df,
                key,
            )
            self._listed = self._distinct = materialize(missing_keys_df)

    @property
    def shuffles_rows(self) -> bool:
        """Whether the check shuffles the rows because neither the parent keys nor the missing keys can be broadcast."""
        return self._lists_unknown and not fits_broadcast(self._listed)

    def flagged(
        self, rows: DataFrame, flag: str, origin: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``flag`` column that is true where the key exists in the table and null otherwise."""
        flagged_df = lookup(
            rows,
            self._distinct.selectExpr(self._key, f"true AS {flag}"),
            self._key,
            "left",
            origin,
        )
        if not self._lists_unknown:
            return flagged_df
        return flagged_df.selectExpr(
            *rows.columns, f"if({self._key} IS NULL OR {flag}, NULL, true) AS {flag}"
        )

    def members(self, rows: DataFrame, origin: DataFrame | None = None) -> DataFrame:
        """Return the ``rows`` whose key exists in the table."""
        if self._lists_unknown:
            return lookup(
                rows.dropna(subset=self._key),
                self._listed,
                self._key,
                "left_anti",
                origin,
            )
        return lookup(rows, self._listed, self._key, "left_semi", origin)
