"""Compare sketch estimates with exact results, and market basket analysis with brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillhouse.analytics import queries
from tillhouse.analytics.baskets import mine_frequent_itemsets


def orders_by_product(sales: list[dict]) -> dict[str, set[str]]:
    orders = defaultdict(set)
    for sale in sales:
        orders[sale["product_id"]].add(sale["order_id"])
    return orders


@pytest.mark.parametrize(
    ("query", "definition", "exact_columns"),
    [
        (queries.rolling_engagement, "exact_rolling_engagement", 2),
        (queries.category_reach, "exact_category_reach", 3),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, data_dir, query, definition, exact_columns
):
    actual = sorted(map(tuple, query(spark, data_dir).collect()))
    expected = sorted(
        tuple(row.values())
        for row in run_reference_sql(definition, data_dir).to_pylist()
    )
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for estimates, counts in zip(actual, expected, strict=True):
        assert estimates[exact_columns:] == pytest.approx(
            counts[exact_columns:], rel=0.05, abs=2
        )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_month = defaultdict(list)
    for order in run_reference_sql("valid_orders", data_dir).to_pylist():
        amounts_by_month[order["order_date"].replace(day=1)].append(
            order["total_amount"]
        )
    actual = queries.order_value_percentiles(spark, data_dir).collect()
    assert {row.month_start: row.total_orders for row in actual} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in amounts_by_month[month]
            assert (
                sum(amount < value for amount in amounts_by_month[month])
                <= (quantile + 0.002) * count
            )
            assert (
                sum(amount <= value for amount in amounts_by_month[month])
                >= (quantile - 0.002) * count
            )


def test_frequent_itemsets_match_levelwise_search(spark, data_dir):
    orders = orders_by_product(run_reference_sql("sales_lines", data_dir).to_pylist())
    order_count = len(set().union(*orders.values()))
    min_support_count = max(5, order_count / 1000)
    frequent_items = {
        product: order_ids
        for product, order_ids in orders.items()
        if len(order_ids) >= min_support_count
    }
    itemsets, expected = {
        (product,): order_ids for product, order_ids in frequent_items.items()
    }, []
    while itemsets:
        itemsets = {
            (*products, product): common_order_ids
            for products, itemset_order_ids in itemsets.items()
            for product, order_ids in frequent_items.items()
            if product > products[-1]
            and len(common_order_ids := itemset_order_ids & order_ids)
            >= min_support_count
        }
        expected += [
            (products, len(products), len(order_ids), len(order_ids) / order_count)
            for products, order_ids in itemsets.items()
        ]
    assert expected
    assert_same_rows(queries.frequent_product_sets(spark, data_dir), expected)


def test_affinity_groups_match_brute_force_connected_components(spark, data_dir):
    sales = run_reference_sql("sales_lines", data_dir).to_pylist()
    orders = orders_by_product(sales)
    revenue = Counter()
    for sale in sales:
        revenue[sale["product_id"]] += sale["total_amount"]
    groups = {product: {product} for product in orders}
    for left, right in combinations(orders, 2):
        if len(orders[left] & orders[right]) * 10 >= max(
            30, len(orders[left]), len(orders[right])
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 1
    assert_same_rows(
        queries.product_affinity_groups(spark, data_dir),
        [
            (product, min(group), len(group), sum(map(revenue.get, group)))
            for product, group in groups.items()
        ],
    )


def test_order_containing_every_product_counts_towards_support(spark):
    single_item_orders = spark.range(4 * 900).selectExpr(
        "string(id) AS order_id", "string(id % 900) AS product_id"
    )
    wholesale_order = spark.range(900).selectExpr("'wholesale'", "string(id)")
    two_item_orders = spark.range(8).selectExpr(
        "concat('pair', id DIV 2)", "string(id % 2)"
    )
    itemsets = mine_frequent_itemsets(
        single_item_orders.union(wholesale_order).union(two_item_orders)
    )
    assert_same_rows(itemsets.drop("support"), [(("0", "1"), 2, 5)])
