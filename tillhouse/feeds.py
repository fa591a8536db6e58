"""Definitions of the five source feeds: schemas, validation rules and updatable columns.

These definitions drive ingestion, validation and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.predicates import is_blank, is_missing, is_not_positive

LOADED_AT = "_load_timestamp"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects a row with ``message`` when the ``fails`` predicate is true for ``column``."""

    column: str
    fails: Callable[[str], str]
    message: str

    @property
    def condition(self) -> str:
        return self.fails(self.column)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source dataset delivered by the stores.

    Attributes:
        fields: Source fields in file order. The first is the business key.
        rules: Evaluated in order; the first failure determines the rejection reason.
        updatable: Columns that later runs may update once a key has been validated.
        parents: Feeds referenced by foreign key. The references are checked in order, after ``rules``.
        upper_cased: Columns converted to uppercase once a row passes validation.
    """

    name: str
    fields: Mapping[str, DataType]
    rules: tuple[ValidationRule, ...]
    updatable: tuple[str, ...]
    parents: tuple[Feed, ...] = ()
    upper_cased: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def columns(self) -> list[str]:
        return [*self.fields, LOADED_AT]

    @property
    def schema(self) -> StructType:
        types = {**self.fields, LOADED_AT: TimestampNTZType()}
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    @property
    def recency(self) -> list[str]:
        """Sort columns that determine a key's latest row: load timestamp, then non-key fields as tiebreakers."""
        return [LOADED_AT, *list(self.fields)[1:]]

    @property
    def error_type(self) -> str:
        """The error category recorded in the exception log for this feed's rejected rows."""
        return "NULL/REFERENCE/VALUE" if self.parents else "NULL/VALUE"

    def __repr__(self) -> str:
        return f"Feed({self.name})"


# The rule messages below are written to the exception log, and downstream consumers match on them.
CUSTOMERS = Feed(
    name="customers",
    fields={
        "customer_id": StringType(),
        "name": StringType(),
        "city": StringType(),
        "signup_date": DateType(),
    },
    rules=(
        ValidationRule("customer_id", is_missing, "Missing customer_id"),
        ValidationRule("name", is_blank, "Missing or empty full_name"),
        ValidationRule("city", is_blank, "Missing or empty city"),
        ValidationRule("signup_date", is_missing, "Missing signup_date"),
    ),
    updatable=("name", "city", "signup_date", LOADED_AT),
    upper_cased=("city",),
)

PRODUCTS = Feed(
    name="products",
    fields={
        "product_id": StringType(),
        "product_name": StringType(),
        "category": StringType(),
        "price": DecimalType(10, 2),
    },
    rules=(
        ValidationRule("product_id", is_missing, "Missing product_id"),
        ValidationRule("product_name", is_blank, "Missing product_name"),
        ValidationRule("category", is_blank, "Missing category"),
        ValidationRule("price", is_not_positive, "Price is NULL or <= 0"),
    ),
    updatable=("price", "category"),
    upper_cased=("category",),
)

ORDERS = Feed(
    name="orders",
    fields={
        "order_id": StringType(),
        "customer_id": StringType(),
        "order_date": DateType(),
        "total_amount": DecimalType(10, 2),
    },
    rules=(
        ValidationRule("order_id", is_missing, "Missing order_id"),
        ValidationRule("order_date", is_missing, "Missing order_date"),
        ValidationRule("total_amount", is_not_positive, "total_amount is NULL or <= 0"),
    ),
    updatable=("total_amount",),
    parents=(CUSTOMERS,),
)

ORDER_ITEMS = Feed(
    name="order_items",
    fields={
        "order_item_id": StringType(),
        "order_id": StringType(),
        "product_id": StringType(),
        "quantity": LongType(),
    },
    rules=(
        ValidationRule("order_item_id", is_missing, "Missing order_item_id"),
        ValidationRule("quantity", is_not_positive, "quantity is NULL or <= 0"),
    ),
    updatable=("quantity",),
    parents=(ORDERS, PRODUCTS),
)

USER_ACTIVITY = Feed(
    name="user_activity",
    fields={
        "activity_id": StringType(),
        "customer_id": StringType(),
        "activity_type": StringType(),
        "activity_time": TimestampNTZType(),
    },
    rules=(
        ValidationRule("activity_id", is_missing, "Missing activity_id"),
        ValidationRule("activity_type", is_blank, "Missing activity_type"),
        ValidationRule("activity_time", is_missing, "Missing activity_time"),
    ),
    updatable=("activity_type",),
    parents=(CUSTOMERS,),
)

# Validation order. Feeds in each stage depend only on feeds in earlier stages.
STAGES = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS, USER_ACTIVITY))
FEEDS = tuple(feed for stage in STAGES for feed in stage)


def with_ancestors(feeds: Iterable[Feed]) -> tuple[Feed, ...]:
    """Return ``feeds`` and their transitive dependencies, parents first."""
    required = set(feeds)
    for feed in reversed(FEEDS):
        if feed in required:
            required.update(feed.parents)
    return tuple(feed for feed in FEEDS if feed in required)
