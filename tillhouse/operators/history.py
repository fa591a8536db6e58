"""Type 2 slowly changing dimensions (SCD2): a change expires the current version and inserts a new one."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.upsert import CHANGE_COLUMN, INSERT, UPDATE

# The only columns that are ever updated on an existing version.
EXPIRY_COLUMNS = ("effective_end_date", "is_current")


@dataclass(frozen=True)
class Scd2Config:
    """Versioning configuration for an SCD2 dimension.

    Attributes:
        tracked: Columns whose changes expire the current version.
        carried: Columns that keep their value from when the version was inserted and never trigger expiry.
        deferred: Apply one action per key per run, so the new version is inserted one run after the expiry.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    deferred: bool = False


def compute_scd2_changes(
    source: DataFrame,
    current: DataFrame,
    config: Scd2Config,
    effective_date: date,
    previous_load_count: int,
) -> DataFrame:
    """Return an update for each version that expires on ``effective_date`` and an insert for each new version.

    Args:
        source: One row per key that may have changed. Nulls fall back to the current version's value.
        current: The dimension's current versions, covering at least the keys in ``source``.
        previous_load_count: Number of previous loads of the dimension that assigned surrogate keys.
    """
    is_new_key = f"stored.{config.surrogate} IS NULL"
    value_exprs = {
        name: f"coalesce(source.{name}, stored.{name})"
        for name in (*config.tracked, *config.carried)
    }
    is_unchanged = " AND ".join(
        f"{value_exprs[name]} <=> stored.{name}" for name in config.tracked
    )
    changed_df = (
        source.alias("source")
        .join(current.alias("stored"), config.key, "left")
        .filter(f"{is_new_key} OR NOT ({is_unchanged})")
        .selectExpr(
            config.key,
            f"stored.{config.surrogate} AS _ending",
            *[f"{expr} AS {name}" for name, expr in value_exprs.items()],
        )
    )
    change_actions = (
        f"array('{UPDATE}')" if config.deferred else f"array('{UPDATE}', '{INSERT}')"
    )
    is_insert = f"{CHANGE_COLUMN} = '{INSERT}'"
    return (
        with_surrogate_keys(changed_df, config.key, "_opening", previous_load_count)
        .selectExpr(
            "*",
            f"explode(if(_ending IS NULL, array('{INSERT}'), {change_actions})) AS {CHANGE_COLUMN}",
        )
        .selectExpr(
            f"if({is_insert}, _opening, _ending) AS {config.surrogate}",
            config.key,
            *[f"if({is_insert}, {name}, NULL) AS {name}" for name in value_exprs],
            f"if({is_insert}, DATE '{effective_date}', NULL) AS effective_start_date",
            f"if({is_insert}, NULL, DATE '{effective_date}') AS effective_end_date",
            f"{is_insert} AS is_current",
            f"if({is_insert}, localtimestamp(), NULL) AS load_timestamp",
            CHANGE_COLUMN,
        )
    )
