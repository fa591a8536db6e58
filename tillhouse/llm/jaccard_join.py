"""An exact similarity join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into a single node.
2. Each node gets signature keys within its size band, and similar nodes are guaranteed to share at least one. The
   first node with a key is that key's leader, and nodes with the same band and leader form a candidate block.
   Most nodes belong to no block.
3. Each block is split into chunks of bounded size, and a tile compares one chunk with itself or another. Within a
   tile, bitmaps give an upper bound on the overlap of two sets, and sorted shingles are intersected only for pairs
   that could still reach the threshold.
4. Tiles return connected components rather than pairs. Comparisons across chunks skip nodes already known to be
   connected, so a large cluster of near-duplicates takes time linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    list_array,
    argsort_rows,
    segment_start_mask,
    struct_array,
    slice_batch_by_bytes,
)
from tillhouse.llm.columns import pack_row, sha256_digest, text_or_empty
from tillhouse.llm.shingles import BAND_MASK, JaccardThreshold, compute_shingle_sets
from tillhouse.llm.tasks import map_text_batches, materialise_step, sanitise_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

TILE_SHINGLES = 1 << 18

# Target maximum number of nodes per tile, however small their shingle sets are.
_TILE_NODES = 1024
_DIGEST_BYTES = 32
_BLOCKING_KEY = ["band", "leader"]


def group_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row.

    The output columns are ``doc_id`` (the key), ``n_shingles``, ``component_id`` and ``representative_id``.

    A document's shingles are its distinct sequences of ``width`` words, with A-Z lowercased; a shorter document
    is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest key in the document's connected component, including its own.
    ``representative_id`` is the smallest key with identical text, which is the id ``find_similar_pairs`` uses.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated. Each
    row is matched on its own text, even if its key is duplicated, and null keys are ignored when choosing a
    component id. Other columns are not read, and empty input produces empty output. ``tile_shingles`` bounds
    per-task memory and does not affect the result.
    """
    join = _JaccardJoin(documents, width, threshold, key, text, tile_shingles)
    return materialise_step(documents.sparkSession, join.grouped_rows).drop(
        "address", "leads"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest key in each ``group_near_duplicates`` cluster, preserving all columns.

    Rows with no words are kept, but rows with the same key and text are still deduplicated.
    """
    join = _JaccardJoin(documents, width, threshold, key, text, tile_shingles)
    canonical_ids = materialise_step(
        documents.sparkSession,
        lambda: join.grouped_rows().filter("leads").select("address").distinct(),
    )
    distinct_rows = pack_row(documents, address=join.address).dropDuplicates(
        ["address"]
    )
    return distinct_rows.join(canonical_ids, "address", "left_semi").select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``left_id`` and ``right_id`` (each text's smallest key).

    Texts are handled as in ``group_near_duplicates``. A cluster of n near-duplicates has about n² / 2 pairs, so
    prefer that function unless you need the pairs themselves.
    """
    return materialise_step(
        documents.sparkSession,
        _JaccardJoin(documents, width, threshold, key, text, tile_shingles).pairs,
    )


@dataclass(frozen=True)
class _JaccardJoin:
    documents: DataFrame
    width: int
    threshold: float
    key: str
    text: str
    tile_shingles: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
            )

    @property
    def similarity(self) -> JaccardThreshold:
        return JaccardThreshold(Fraction(self.threshold).limit_denominator(1_000_000))

    @property
    def address(self) -> Column:
        """A composite join key of text digest and document key, usable even when keys are null or duplicated."""
        return F.concat(
            sha256_digest(text_or_empty(self.text)),
            F.to_json(F.array(self.key)).cast("binary"),
        )

    def grouped_rows(self) -> DataFrame:
        rows, nodes, members, texts = self._circles()
        diagonal_tiles = members.withColumn(
            "tile", F.struct("chunk", F.col("chunk").alias("other_chunk"))
        )
        components = _label_components(
            self._compare(diagonal_tiles, texts, spanning=True), self.tile_shingles
        )

        multi_chunk_members = members.filter("chunks > 1")
        if not multi_chunk_members.isEmpty():
            cross_chunk_edges = self._compare(
                _assign_tiles(
                    self._in_chunks(
                        _mark_largest_component(multi_chunk_members, components)
                    )
                ),
                texts,
                spanning=True,
            )
            merged = lookup(
                components,
                _label_components(cross_chunk_edges, self.tile_shingles).toDF(
                    "label", "final"
                ),
                "label",
                "left",
            )
            components = materialize(
                merged.select("node", F.coalesce("final", "label").alias("label"))
            )

        nodes = nodes.join(components, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        nodes = materialize(
            nodes.withColumn(
                "first", F.col("first").dropFields("address", "n_shingles")
            ).drop("node")
        )
        nodes = lookup(
            nodes,
            materialize(nodes.groupBy("label").agg(F.min("first").alias("head"))),
            "label",
        )
        rows = lookup(
            rows, materialize(nodes.select("digest", "first", "head")), "digest", "left"
        )
        return rows.select(
            "doc_id",
            "n_shingles",
            "address",
            F.coalesce("head.doc_id", "doc_id").alias("component_id"),
            F.coalesce("first.doc_id", "doc_id").alias("representative_id"),
            F.coalesce(F.col("head.row_no") == F.col("row_no"), F.lit(True)).alias(
                "leads"
            ),
        )

    def pairs(self) -> DataFrame:
        _, nodes, members, texts = self._circles()
        edges = materialize(
            self._compare(_assign_tiles(members), texts, spanning=False).distinct()
        )
        edges_with_ids = edges
        for endpoint in ("node", "root"):
            edges_with_ids = lookup(
                edges_with_ids,
                nodes.select("node", "first.doc_id").toDF(endpoint, f"{endpoint}_id"),
                endpoint,
                origin=edges,
            )
        return edges_with_ids.select(
            F.least("node_id", "root_id"), F.greatest("node_id", "root_id")
        ).toDF("left_id", "right_id")

    def _circles(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Build the candidate blocks.

        Return all rows, one node per distinct text with at least one word, the block members, and their texts.
        """
        spark = self.documents.sparkSession
        width = self.width
        similarity = self.similarity

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, width)
            keys = [similarity.meeting_keys(shingles) for shingles in shingle_sets]
            return struct_array(
                n_shingles=_array_lengths(shingle_sets),
                keys=list_array(np.concatenate(keys), _array_lengths(keys)),
            )

        signature = map_text_batches(
            spark,
            compute_signatures,
            "struct<n_shingles: long, keys: array<long>>",
            self.text,
        )
        rows = self.documents.select(F.col(self.key), self.address, signature).toDF(
            "doc_id", "address", "signature"
        )
        rows = rows.select(
            "doc_id",
            "address",
            "signature.*",
            F.monotonically_increasing_id().alias("row_no"),
        )
        rows = materialize(rows).withColumn(
            "digest", F.substring("address", 1, _DIGEST_BYTES)
        )

        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            "row_no",
            "address",
            "n_shingles",
        )
        rows_by_digest = rows.filter("n_shingles > 0").groupBy("digest")
        nodes = materialize(
            rows_by_digest.agg(
                F.min("row_no").alias("node"), F.min(sort_key).alias("first")
            )
        )

        # The first row with a signature key is also the first row with its text, so every leader is a node.
        node_keys = rows.select(
            F.col("row_no").alias("node"), F.explode("keys").alias("key")
        )
        leaders = node_keys.groupBy("key").agg(
            F.min("node").alias("leader"), F.max("node").alias("last")
        )
        leaders = materialize(leaders.filter("leader < last").select("key", "leader"))
        members = materialize(
            lookup(node_keys, leaders, "key")
            .select("node", F.col("key").bitwiseAND(BAND_MASK).alias("band"), "leader")
            .distinct()
            .join(nodes.select("node", "first.n_shingles"), "node")
        )
        members = self._in_chunks(
            members.withColumns({"label": F.col("node"), "settled": F.lit(False)})
        )

        candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.address"
        )
        texts = self.documents.select(self.address, sanitise_text(self.text)).toDF(
            "address", "text"
        )
        texts = materialize(
            texts.dropDuplicates(["address"])
            .join(candidate_nodes, "address")
            .select("node", "text")
        )
        return rows.drop("keys"), nodes, members, texts

    def _in_chunks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each block into tile-sized ``chunks``, with non-``settled`` members in the first ``open_chunks``.

        Single-node blocks, whose keys were shared only by exact duplicates, have nothing to compare and are dropped.
        """
        weight = F.greatest("n_shingles", F.lit(self.tile_shingles // _TILE_NODES))

        def count_chunks(condition: Column) -> Column:
            required_chunks = F.ceil(
                F.sum(F.when(condition, weight).otherwise(0)) / self.tile_shingles
            )
            return F.least(required_chunks, F.count_if(condition))

        is_settled = F.col("settled")
        n_open_chunks = count_chunks(~is_settled)
        n_chunks = count_chunks(~is_settled) + count_chunks(is_settled)
        block_sizes = members.groupBy(*_BLOCKING_KEY).agg(
            F.count("*"), n_open_chunks, n_chunks
        )
        block_sizes = (
            block_sizes.toDF(*_BLOCKING_KEY, "nodes", "open_chunks", "chunks")
            .filter("nodes > 1")
            .drop("nodes")
        )
        member_hash = F.xxhash64("node", *_BLOCKING_KEY)
        chunk_id = F.when(
            is_settled,
            F.col("open_chunks") + F.pmod(member_hash, F.expr("chunks - open_chunks")),
        )
        members_with_sizes = lookup(members, materialize(block_sizes), _BLOCKING_KEY)
        return materialize(
            members_with_sizes.withColumn(
                "chunk", chunk_id.otherwise(F.pmod(member_hash, "open_chunks"))
            )
        )

    def _compare(
        self, tile_members: DataFrame, texts: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compare the texts in each tile, bundling small tiles together, and materialise the ``node``-``root`` edges."""
        (total_shingles,) = tile_members.agg(F.sum("n_shingles")).first()
        # Bundles average a third of a tile, so two full tiles rarely hash to the same bundle.
        bundle_id = F.pmod(
            F.xxhash64("leader", "tile"),
            F.lit(3 * (total_shingles or 0) // self.tile_shingles + 1),
        )
        side = F.signum(
            2 * F.col("chunk") - F.col("tile.chunk") - F.col("tile.other_chunk")
        ).cast("int")
        assignment = F.struct(
            *_BLOCKING_KEY, "tile.chunk", "tile.other_chunk", side.alias("side")
        )
        node_assignments = tile_members.groupBy(
            "node", "label", bundle_id.alias("bundle")
        ).agg(F.collect_list(assignment).alias("seats"))
        width, similarity = self.width, self.similarity

        def find_edges(rows: pa.Table) -> pa.Table:
            return _find_bundle_links(rows, width, similarity, spanning)

        return materialize(
            node_assignments.join(texts, "node")
            .groupBy("bundle")
            .applyInArrow(find_edges, "node long, root long")
        )


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label members by component, marking each block's largest component as ``settled`` (already connected)."""
    labelled_members = materialize(
        members.select(*_BLOCKING_KEY, "node", "n_shingles").join(components, "node")
    )
    component_sizes = labelled_members.groupBy(*_BLOCKING_KEY, "label").count()
    largest_components = component_sizes.groupBy(*_BLOCKING_KEY).agg(
        F.max_by("label", "count").alias("largest")
    )
    return lookup(
        labelled_members, materialize(largest_components), _BLOCKING_KEY
    ).withColumn("settled", F.expr("label = largest"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Explode each member into one row per chunk that it must be compared with.

    ``settled`` members are paired only with the first ``open_chunks`` chunks, and other members with every chunk.
    """
    n_paired_chunks = F.when(F.col("settled"), F.col("open_chunks")).otherwise(
        F.col("chunks")
    )
    chunk_pairs = members.filter("open_chunks > 0").withColumn(
        "faced", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1))
    )
    tile = F.struct(
        F.least("chunk", "faced").alias("chunk"),
        F.greatest("chunk", "faced").alias("other_chunk"),
    )
    return chunk_pairs.withColumn("tile", tile)


def _find_bundle_links(
    rows: pa.Table, width: int, similarity: JaccardThreshold, spanning: bool
) -> pa.Table:
    texts = rows["text"].combine_chunks()
    assignments = rows["seats"].combine_chunks()
    shingle_sets = [
        shingles
        for batch_slice in slice_batch_by_bytes(texts)
        for shingles in compute_shingle_sets(texts[batch_slice], width)
    ]
    row_indices = assignments.value_parent_indices().to_numpy()
    labels = rows["label"].to_numpy()
    *tile_keys, sides = (field.to_numpy() for field in assignments.flatten().flatten())
    order = argsort_rows(*tile_keys, _array_lengths(shingle_sets)[row_indices])
    tile_starts = np.flatnonzero(
        segment_start_mask(*(column[order] for column in tile_keys))
    )

    def find_tile_edges(indices: np.ndarray) -> Iterator[tuple[int, int]]:
        old_labels = labels[row_indices[indices]]
        new_labels = old_labels.copy()
        tile_edges = list(
            similarity.links(
                [shingle_sets[row_index] for row_index in row_indices[indices]],
                new_labels,
                sides[indices],
                spanning,
            )
        )
        return (
            zip(old_labels.tolist(), new_labels.tolist(), strict=True)
            if spanning
            else iter(tile_edges)
        )

    edges = {
        edge
        for start, end in pairwise([*tile_starts, len(order)])
        for edge in find_tile_edges(order[start:end])
    }
    nodes, roots = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "root": roots})


def _label_components(star_edges: DataFrame, task_links: int) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of overlapping star graphs, where each ``root`` is also a node.

    Each node is attached to its smallest root, leaving only edges between roots (bridges). These are merged locally
    in tasks of about ``task_links`` edges, then ``connected_components`` merges the results across tasks.
    """
    min_roots = materialize(star_edges.groupBy("node").agg(F.min("root").alias("hook")))
    bridges = materialize(
        lookup(star_edges, min_roots, "node")
        .filter("root != hook")
        .select("root", "hook")
        .distinct()
    )
    n_tasks = bridges.count() // task_links + 1
    partitioned_bridges = bridges.withColumn(
        "task", F.pmod(F.xxhash64("root", "hook"), F.lit(n_tasks))
    )
    local_components = materialize(
        partitioned_bridges.groupBy("task").applyInArrow(
            _merge_roots, "left long, right long"
        )
    )
    components = (
        connected_components(local_components) if n_tasks > 1 else local_components
    )
    labelled_nodes = lookup(
        min_roots, components.toDF("hook", "component"), "hook", "left"
    )
    return materialize(
        labelled_nodes.select("node", F.coalesce("component", "hook").alias("label"))
    )


def _merge_roots(bridges: pa.Table) -> pa.Table:
    """Map each endpoint in ``bridges`` to the smallest root in its connected component."""
    roots, endpoints = np.unique(
        [bridges["root"].to_numpy(), bridges["hook"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(roots))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return pa.table({"left": roots, "right": roots[parents]})


def _array_lengths(arrays: list[np.ndarray]) -> np.ndarray:
    return np.array([len(array) for array in arrays], np.int64)
