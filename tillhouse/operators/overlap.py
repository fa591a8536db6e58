"""An exact set-overlap join that avoids enumerating all pairs in large groups.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item that requires t shared groups can
exclude its t - 1 largest, since any match must also share one of the others. Candidate pairs are
generated from the remaining (prefix) groups, and the excluded groups are probed only for those candidates.

Items that reach their required overlap through the same few huge groups all match each other, however
many there are. They are instead linked to a single leader, and only the leader stays in those groups. Any item
they would match through huge groups alone also matches the leader, so the connected components are unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import top_n_per_group
from tillhouse.sources.scratch import materialize

# These tuning constants do not affect connectivity. Groups up to this size are cheaper to self-join than to probe.
_SMALL_GROUP_SIZE = 12
# Maximum number of groups excluded per item. Its other groups generate candidates as usual.
_MAX_SET_ASIDE = 100
# Groups above this size are huge. Their remaining items are joined in pairs of blocks of about this size.
_BLOCK = 1000


def find_overlap_links(
    members: DataFrame, required: Callable[[Column], Column]
) -> DataFrame:
    """Return item pairs (``left`` < ``right``) that share enough groups to meet both items' required overlap.

    Every qualifying pair is either returned directly or connected transitively through returned pairs.

    Args:
        members: Distinct, materialized rows of ``group`` and ``item``.
        required: Maps an item's group count to its minimum overlap, which must be at least 1.
    """
    items_df = (
        members.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .withColumn("required", required(F.col("groups")))
    )
    items_df = items_df.filter(F.col("groups") >= F.col("required"))
    large_groups_df = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > _SMALL_GROUP_SIZE)
    )
    large_group_members_df = materialize(lookup(members, large_groups_df, "group"))

    top_groups_df = top_n_per_group(
        large_group_members_df, ["item"], "size DESC, group", _MAX_SET_ASIDE, "rank"
    )
    rank, group = F.col("rank"), F.col("group")
    items_df = materialize(
        items_df.join(top_groups_df, "item", "left")
        .groupBy(*items_df.columns)
        .agg(
            F.collect_list(F.when(rank < F.col("required"), group)).alias("set_aside"),
            F.sort_array(F.collect_list(F.when(F.col("size") > _BLOCK, group))).alias(
                "huge"
            ),
        )
    )
    items_df = _with_leaders(items_df)

    prefix_df = lookup(members, items_df.drop("huge", "leader"), "item").filter(
        ~F.array_contains("set_aside", group)
    )
    candidates_df = materialize(
        _find_candidate_pairs(
            prefix_df.select(
                "group",
                "item",
                "groups",
                "required",
                F.size("set_aside").alias("unseen"),
            )
        )
    )
    leader_links_df = items_df.dropna(subset="leader").select("leader", "item")
    confirmed_df = candidates_df.filter(F.col("missing") <= 0).select("left", "right")
    return confirmed_df.union(leader_links_df).union(
        _verify_candidate_pairs(
            candidates_df.filter(F.col("missing") > 0), items_df, large_group_members_df
        )
    )


def _with_leaders(items_df: DataFrame) -> DataFrame:
    """Assign a ``leader`` to each eligible item and exclude that item's ``huge`` groups from candidate generation."""
    leader_key = ["huge", "required"]
    # A list that has reached the limit may be truncated.
    eligible_df = items_df.filter(
        F.size("huge").between(F.col("required"), _MAX_SET_ASIDE - 1)
    )
    if eligible_df.isEmpty():
        return items_df.withColumn("leader", F.lit(None))
    leaders_df = eligible_df.groupBy(*leader_key).agg(F.min("item").alias("leader"))
    followers_df = (
        lookup(eligible_df, leaders_df, leader_key)
        .filter("item != leader")
        .select("item", "leader")
    )
    excluded_groups = F.when(F.isnull("leader"), F.col("set_aside")).otherwise(
        F.col("huge")
    )
    return materialize(
        items_df.join(followers_df, "item", "left").withColumn(
            "set_aside", excluded_groups
        )
    )


def _find_candidate_pairs(prefix_df: DataFrame) -> DataFrame:
    """Return pairs that share a prefix group and could still qualify, with their overlap shortfall in ``missing``."""
    prefix_df = materialize(prefix_df)
    block_counts_df = (
        prefix_df.groupBy("group")
        .agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    blocked_df = (
        lookup(prefix_df, block_counts_df, "group", "left")
        .fillna({"blocks": 1})
        .select(
            "group",
            F.struct("item", "groups", "required", "unseen").alias("member"),
            F.pmod(F.xxhash64("item"), F.col("blocks")).alias("own_block"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
        )
    )
    pairs_df = blocked_df.toDF("group", "a", "row", "column").join(
        blocked_df.toDF("group", "b", "column", "row"), ["group", "row", "column"]
    )
    min_overlap = F.greatest("a.required", "b.required")
    return (
        pairs_df.filter(
            (F.col("a.item") < F.col("b.item"))
            & (F.least("a.groups", "b.groups") >= min_overlap)
        )
        .groupBy(F.col("a.item").alias("left"), F.col("b.item").alias("right"))
        .agg(
            (F.max(min_overlap) - F.count("*")).alias("missing"),
            F.max(F.greatest("a.unseen", "b.unseen")).alias("unseen"),
        )
        .filter(F.col("missing") <= F.col("unseen"))
        .drop("unseen")
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, items_df: DataFrame, large_group_members_df: DataFrame
) -> DataFrame:
    """Return the candidate pairs that reach the required overlap once either item's excluded groups are counted."""
    probes_df = candidates_df
    for side in ("left", "right"):
        excluded_groups_df = items_df.select(
            F.col("item").alias(side), F.col("set_aside").alias(f"{side}_aside")
        )
        probes_df = lookup(probes_df, excluded_groups_df, side, origin=candidates_df)
    probes_df = probes_df.select(
        *candidates_df.columns,
        F.explode(F.array_union("left_aside", "right_aside")).alias("group"),
    )
    for side in ("left", "right"):
        probes_df = probes_df.join(
            large_group_members_df.select("group", F.col("item").alias(side)),
            ["group", side],
            "left_semi",
        )
    overlap_counts_df = probes_df.groupBy(*candidates_df.columns).count()
    return overlap_counts_df.filter(F.col("count") >= F.col("missing")).select(
        "left", "right"
    )
