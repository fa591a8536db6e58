"""Tests for the generic operators: equivalence to reference implementations and handling of data skew."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators import overlap
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import KeyDistribution, lookup
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.membership import KeyMembership
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.sources.literals import literal_dataframe


def create_skewed_df(spark, count=30_000):
    """Create a skewed DataFrame: every third row is a duplicate with key 0, and a tenth of the rest have a null key."""
    return spark.range(count, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_spark, how):
    skewed_df = create_skewed_df(cluster_spark, 3000)
    lookup_df = cluster_spark.range(0, 3000, 2).selectExpr(
        "id AS key", "id * 7 AS value"
    )
    assert_same_rows(
        lookup(skewed_df, lookup_df, "key", how), skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup(
        create_skewed_df(session), session.range(30_000).toDF("key"), "key", "left"
    )
    partition_counts = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 30_000 / 4


def test_small_lookup_prefilters_large_table_with_semi_join(spark):
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(
        literal_dataframe(spark, [(7,), (7,), (-1,), (None,)], "key bigint"),
        lookup_df,
        "key",
        "left",
    )
    assert_same_rows(joined_df, [(7, -7), (7, -7), (-1, None), (None, None)])
    assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)


def test_lookup_rejects_mismatched_join_key_types(cluster_spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(
            cluster_spark.range(5),
            cluster_spark.range(5).selectExpr("int(id) AS id"),
            "id",
        )


def test_narrowed_keeps_all_matches_with_few_false_positives(cluster_spark):
    df = cluster_spark.range(100_000).selectExpr("id", "id DIV 10 AS family")
    ids_df = cluster_spark.range(0, 100_000, 101)
    families_df = cluster_spark.range(7, 9).toDF("family")
    actual_ids = set(narrowed(df, ids_df, families_df).toArrow()["id"].to_pylist())
    expected_ids = {*range(0, 100_000, 101), *range(70, 90)}
    assert expected_ids <= actual_ids
    assert len(actual_ids - expected_ids) < 2000


def test_narrowed_handles_special_characters_and_large_key_ranges(cluster_spark):
    ids = [
        (text,)
        for text in ("", "it's", "a\\", "${x}", "\U0001f600", "\N{FULLWIDTH TILDE}")
    ]
    df = literal_dataframe(cluster_spark, [*ids, ("other",), (None,)], "id string")
    assert_same_rows(
        narrowed(df, literal_dataframe(cluster_spark, [*ids, (None,)], "id string")),
        ids,
    )
    for count in (0, 5000, 30_000):
        assert (
            narrowed(
                cluster_spark.range(100_000), cluster_spark.range(7, 7 + count)
            ).count()
            == count
        )


def test_shared_key_distribution_counts_rows_once(cluster_spark):
    distribution = KeyDistribution(create_skewed_df(cluster_spark), "key", "payload")
    assert max(distribution.rows_by_slot(["key"]).values()) >= 10_000
    distribution.rows = None
    assert sum(distribution.rows_by_slot(["payload"]).values()) == 30_000


def test_membership_check_against_large_table_does_not_shuffle_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    skewed_df = create_skewed_df(session)
    membership = KeyMembership(skewed_df, session.range(29_990).toDF("key"), "key")
    flagged_df = membership.flagged(skewed_df, "known")
    assert "Exchange hashpartitioning" not in get_executed_plan(flagged_df)
    assert_same_rows(
        flagged_df, skewed_df.selectExpr("*", "if(key < 29990, true, NULL)")
    )
    assert_same_rows(membership.members(skewed_df), skewed_df.filter("key < 29990"))


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", None, None),
        (None, 1, 1),
    ]
    latest_df = latest_per_key(
        literal_dataframe(spark, rows, "key string, stamp int, value int"),
        ["key"],
        ["stamp", "value"],
    )
    assert_same_rows(latest_df, [("a", 1, 2), ("b", None, None), (None, 1, 1)])
    assert "1, Partial" in get_executed_plan(latest_df)


def test_surrogate_keys_are_unique_deterministic_and_increase_across_loads(spark):
    def generate_keys(num_partitions: int, prior_loads: int) -> dict[int, int]:
        return dict(
            with_surrogate_keys(
                spark.range(9000).repartition(num_partitions), "id", "sk", prior_loads
            ).collect()
        )

    initial_keys = generate_keys(1, 0)
    assert len(set(initial_keys.values())) == 9000
    assert min(initial_keys.values()) > 0
    assert generate_keys(5, 0) == initial_keys
    assert min(generate_keys(1, 1).values()) > max(initial_keys.values())


def test_exclusive_prefix_sum_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = with_exclusive_prefix_sum(
        session.range(500).repartition(3), ["id"], F.col("id") % 7, "before"
    )
    assert_same_rows(
        result_df,
        zip(
            range(500), accumulate((n % 7 for n in range(499)), initial=0), strict=True
        ),
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(200, 201), (201, 200), (300, 300)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        literal_dataframe(spark, edges, "left int, right int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(61)),
        set(range(100, 140)),
        {200, 201},
        {300},
    ]


def get_actual_and_expected_overlaps(
    spark, group_sizes: list[int]
) -> tuple[list[tuple], list[tuple]]:
    """Generate random groups and return the links Spark finds and all pairs that meet the overlap threshold."""
    rng = Random(3)
    groups = [rng.sample(range(80), size) for size in group_sizes]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        pair
        for pair, count in pair_counts.items()
        if all(count >= max(3, item_counts[item] / 2) for item in pair)
    ]

    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    links_df = overlap.find_overlap_links(
        literal_dataframe(spark, memberships, "group int, item int"),
        lambda count: F.greatest(F.lit(3), F.ceil(count / 2)),
    )
    return list(map(tuple, links_df.collect())), expected


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_overlap_links_match_brute_force_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_BLOCK", 7)
    monkeypatch.setattr(overlap, "_MAX_SET_ASIDE", 3)
    actual, expected = get_actual_and_expected_overlaps(
        spark, [80, 50, 30, 20, 15, 14] + [2, 3, 5, 8] * 30
    )
    assert expected
    assert_same_rows(actual, expected)


def test_linking_to_representatives_preserves_components_with_fewer_links(
    cluster_spark, monkeypatch
):
    monkeypatch.setattr(overlap, "_BLOCK", 25)
    links, all_pairs = get_actual_and_expected_overlaps(
        cluster_spark, [50, 45, 40, 40, 20, 14] + [2, 3, 5] * 15
    )
    assert set(links) < set(all_pairs)
    assert reference_connected_components(links) == reference_connected_components(
        all_pairs
    )


def test_overlap_link_count_is_linear_for_items_sharing_large_groups(spark):
    memberships_df = spark.range(3 * 30_000).selectExpr(
        "id % 3 AS group", "id DIV 3 AS item"
    )
    assert (
        overlap.find_overlap_links(memberships_df, lambda _: F.lit(3)).count() == 29_999
    )


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = [
        ("0.05", 2, "0.03"),
        ("1.00", 3, "0.33"),
        ("49999999.99", 10**10, "0.00"),
        ("5.00", 0, None),
    ]
    df = literal_dataframe(
        spark,
        [(Decimal(amount), count) for amount, count, _ in cases],
        "a decimal(38,2), n bigint",
    )
    assert_same_rows(
        df.select(rounded_ratio(df.a, df.n)),
        [(ratio and Decimal(ratio),) for *_, ratio in cases],
    )
