"""Compute the validated layer from the full raw history as a single batch, without materialising it.

This is the entry point for reports that run directly on raw tables. The rows match what the quality
stage and the star schema load would write on a first run, but they stay in a single Spark plan, so
each report reads only the feeds and columns that it uses.
"""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.feeds import (
    CUSTOMERS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.functions.money import line_amount
from tillhouse.operators.joins import KeyDistribution, lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import sized
from tillhouse.quality.checks import Batch, get_latest_valid_rows, passes_row_rules
from tillhouse.sources.inputs import read_raw


class FullLoad:
    """Validated tables derived from the raw rows that ``raw_reader`` returns for each feed."""

    def __init__(self, raw_reader: Callable[[Feed], DataFrame]):
        self._raw = cache(raw_reader)
        self._batches: dict[Feed, Batch] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "FullLoad":
        return cls(partial(read_raw, spark, data_dir))

    def batch(self, feed: Feed) -> Batch:
        """Return all raw rows of a feed as a batch to validate against the valid rows of its parents."""
        if feed not in self._batches:
            self._batches[feed] = self._batch_of(feed, self._raw(feed))
        return self._batches[feed]

    def good(self, feed: Feed) -> DataFrame:
        """Return all raw rows of a feed that pass validation, including superseded and duplicate rows."""
        return self.batch(feed).good()

    def checked(self, feed: Feed) -> DataFrame:
        """Return all raw rows of a feed with an ``error_message`` column."""
        return self.batch(feed).checked()

    def keys(self, feed: Feed) -> DataFrame:
        """Return the distinct keys of the validated table, avoiding the sort needed to pick the latest rows."""
        return self.good(feed).select(feed.key).distinct()

    def valid(self, feed: Feed) -> DataFrame:
        return get_latest_valid_rows(self.good(feed), feed)

    def valid_where(self, feed: Feed, condition: Column) -> DataFrame:
        """Return the validated rows that match a selective ``condition`` on columns that are not upper-cased.

        The filter cannot be pushed below deduplication, but only keys with at least one matching
        row need to be deduplicated.
        """
        raw_df = self._raw(feed)
        candidates_df = narrowed(
            raw_df, sized(raw_df.filter(condition).select(feed.key))
        )
        return get_latest_valid_rows(
            self._batch_of(feed, candidates_df).good(), feed
        ).filter(condition)

    @cached_property
    def customers(self) -> DataFrame:
        return self.valid(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.valid(PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.valid(ORDERS)

    @cached_property
    def activity(self) -> DataFrame:
        return self.valid(USER_ACTIVITY)

    @cached_property
    def sales(self) -> DataFrame:
        """Valid order items enriched with customer, order date, category and amount at the current price.

        The enrichment joins double as foreign key checks, so the largest table is joined to each
        parent once instead of twice.
        """
        items = self._raw(ORDER_ITEMS).filter(passes_row_rules(ORDER_ITEMS))
        key_stats = KeyDistribution(items, "order_id", "product_id")
        sales = lookup(
            items,
            self.orders.select("order_id", "customer_id", "order_date"),
            "order_id",
            origin=key_stats,
        )
        sales = lookup(
            sales,
            self.products.select("product_id", "category", "price"),
            "product_id",
            origin=key_stats,
        )
        sales = get_latest_valid_rows(sales, ORDER_ITEMS)
        return sales.withColumn("total_amount", line_amount("quantity", "price")).drop(
            "price", LOADED_AT
        )

    def _batch_of(self, feed: Feed, df: DataFrame) -> Batch:
        return Batch(
            df,
            feed,
            {parent: self.good(parent) for parent in feed.parents},
            repeated_keys=True,
        )
