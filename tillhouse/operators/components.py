"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. The hash is reseeded
every iteration, so any graph, even one long chain, shrinks by a constant factor in expectation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``left``-``right`` edges with a representative node of its ``component``."""
    edges = materialize(edges.select("left", "right"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_choose_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))

    labels = mappings.pop()
    while mappings:
        final_labels = labels.toDF("target", "final")
        labels = materialize(
            lookup(mappings.pop(), final_labels, "target", "left").select(
                "node", F.coalesce("final", "target").alias("target")
            )
        )
    return labels.toDF("node", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), side).alias("hash"), F.col(side).alias("node"))
        for side in ("left", "right")
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped_edges = edges
    for side in ("left", "right"):
        remapped_edges = lookup(
            remapped_edges, mapping.toDF(side, f"new_{side}"), side, origin=edges
        )
    return (
        remapped_edges.filter(F.col("new_left") != F.col("new_right"))
        .select(
            F.least("new_left", "new_right").alias("left"),
            F.greatest("new_left", "new_right").alias("right"),
        )
        .distinct()
    )
