"""Incrementally load the customer and product dimensions from the validated tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LOADED_AT
from tillhouse.operators.history import Scd2Config, compute_scd2_changes
from tillhouse.operators.joins import KeyDistribution, lookup
from tillhouse.operators.keys import load_index_from_key, with_surrogate_keys
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.upsert import tag_changes
from tillhouse.sources.runs import Run
from tillhouse.sources.tables import KeyedTable

CUSTOMER_SCD2 = Scd2Config(
    "customer_id", "customer_sk", tracked=("name", "city"), carried=("signup_date",)
)
DEFERRED_CUSTOMER_SCD2 = replace(CUSTOMER_SCD2, deferred=True)
PRODUCT_SCD2 = Scd2Config(
    "product_id", "product_sk", tracked=("product_name", "category", "price")
)


def load_scd2_dimension(
    dimension: KeyedTable, validated: KeyedTable, config: Scd2Config, run: Run
) -> None:
    """Expire and insert SCD2 versions for the keys validated since the dimension's last run."""
    since = dimension.label_before(run.label)
    if config.deferred:
        # Keys expired by the previous run must be reprocessed, even if they have not changed since.
        since = dimension.label_before(since)
    source = validated.changes(run.label, after=since)
    current = narrowed(get_current_versions(dimension, run), source.select(config.key))
    dimension.write(
        run.label,
        compute_scd2_changes(
            source, current, config, run.day, dimension.run_count(run.label)
        ),
    )


def upsert_products(dimension: KeyedTable, validated: KeyedTable, run: Run) -> None:
    """Upsert the SCD1 product dimension, overwriting existing products while preserving their surrogate keys."""
    since = dimension.label_before(run.label)
    new_products = validated.read(run.label, after=since).withColumns(
        {"load_timestamp": F.col(LOADED_AT), "inserted_on": F.lit(run.day)}
    )
    inserts = with_surrogate_keys(
        new_products, "product_id", "product_sk", dimension.run_count(run.label)
    )
    if since is None:
        dimension.insert(run.label, inserts)
    else:
        dimension.write(
            run.label,
            tag_changes(inserts, validated.last_updates(run.label, after=since)),
        )


def get_current_versions(
    dimension: KeyedTable, run: Run, opened_after: str | None = None
) -> DataFrame:
    """Return the current versions as of ``run``, optionally only those inserted after the run ``opened_after``.

    A version is only ever updated to expire it, so current versions have no updates.
    """
    return dimension.never_updated(run.label, opened_after).filter("is_current")


def with_dimension_version(
    facts: DataFrame,
    dimension: KeyedTable,
    config: Scd2Config,
    origin: DataFrame | KeyDistribution | None = None,
) -> DataFrame:
    """Add the business key and ``<entity>_version_start`` of the dimension version each fact references.

    All versions inserted by a load start on that load's date. Facts that already have the business key
    therefore need only one dimension row per load, which is broadcast to avoid shuffling them.
    """
    version_start = F.col("effective_start_date").alias(
        f"{config.key.removesuffix('_id')}_version_start"
    )
    if config.key in facts.columns:
        load_index = load_index_from_key(config.surrogate).alias("_load")
        start_dates = dimension.inserted().select(load_index, version_start).distinct()
        return (
            facts.select("*", load_index)
            .join(F.broadcast(start_dates), "_load")
            .drop("_load")
        )
    versions = dimension.inserted().select(config.surrogate, config.key, version_start)
    return lookup(facts.drop(config.key), versions, config.surrogate, origin=origin)
