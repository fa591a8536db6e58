from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_matches_reference_sql, assert_same_rows
from tillhouse.llm import jaccard_join, shingles
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.shingles import JaccardThreshold
from tillhouse.sources.literals import literal_dataframe


def make_near_duplicate_texts() -> list[str | None]:
    """Return shuffled texts: a large near-threshold cluster, an edit chain, and a passage's prefixes and extensions."""
    rng = Random(1)

    def replace_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = prose(rng, 1)
        return " ".join(words)

    base_text = prose(rng, 60)
    passage = prose(rng, 50)
    chain = [prose(rng, 40)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 1))
    texts = (
        [replace_words(base_text, rng.randint(0, 4)) for _ in range(150)]
        + chain
        + EDGE_CASE_TEXTS * 2
        + ["X", "x  X", "x x"]
    )
    texts += [
        " ".join(passage.split()[:length])
        for length in (4, 6, 7, 10, 14, 17, 20, 26, 32, 45)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(3, 30))}" for _ in range(30)]
    return rng.sample(texts, len(texts))


def brute_force_jaccard_join(
    texts: list, width: int, threshold: Fraction
) -> tuple[list[tuple], list[tuple]]:
    """Return the similarity graph's edges and each text's index, shingle count and connected component label."""
    word_lists = [split(text, lower=True) for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in word_lists
    ]
    pairs = combinations([n for n in range(len(sets)) if sets[n]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    labels = list(range(len(sets)))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return edges, [(n, len(sets[n]), labels[n]) for n in range(len(sets))]


@pytest.mark.parametrize("threshold", ["3/10", "1/2", "4/5", "9/10", "1"])
def test_sets_at_threshold_share_blocking_key(threshold):
    similarity = JaccardThreshold(Fraction(threshold))
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), 5000]:
        overlap_size = -(-union_size * similarity.threshold // 1)
        for num_left_only in {
            0,
            (union_size - overlap_size) // 2,
            rng.integers(union_size - overlap_size + 1),
        }:
            hashes = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
            left = np.sort(hashes[: num_left_only + overlap_size])
            right = np.sort(hashes[num_left_only:])
            assert np.intersect1d(
                similarity.meeting_keys(left), similarity.meeting_keys(right)
            ).size


@pytest.mark.parametrize("size", [17, 39, 58, 59, 89])
def test_sets_share_blocking_key_after_adversarial_edits(size):
    similarity = JaccardThreshold(Fraction(4, 5))
    original = np.sort(
        np.random.default_rng(size).integers(1 << 64, size=size, dtype=np.uint64)
    )
    keys = similarity.meeting_keys(original)
    retained = set(original)
    added = set()

    def count_shared_keys(shingle_set: set, band: int) -> int:
        candidate_keys = similarity._fullest_parts(
            np.array(sorted(shingle_set)), band, size
        )
        return np.intersect1d(keys, candidate_keys.view(np.int64)).size

    # The edited set has one fewer shingle, so it falls in the previous band when ``size`` is a band's lower bound.
    band = int(np.searchsorted(similarity._band_tops, size - 1))
    num_removals = (size + 4) // 9
    for _ in range(num_removals):
        retained.remove(
            min(
                retained,
                key=lambda shingle: count_shared_keys(retained - {shingle}, band),
            )
        )
    for _ in range(num_removals - 1):
        added.add(
            min(
                set(original ^ 1) - added,
                key=lambda shingle: count_shared_keys(
                    retained | added | {shingle}, band
                ),
            )
        )
    assert Fraction(len(retained), size + len(added)) >= similarity.threshold
    assert np.intersect1d(
        keys, similarity.meeting_keys(np.array(sorted(retained | added)))
    ).size


def test_skips_intersections_for_bitmap_filtered_and_already_connected_pairs(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    overlap_calls = []
    original_overlap = shingles._overlap
    monkeypatch.setattr(
        shingles,
        "_overlap",
        lambda *sets: overlap_calls.append(1) or original_overlap(*sets),
    )
    base_hashes, *unique_hashes = rng.integers(
        1 << 64, size=(201, 100), dtype=np.uint64
    )
    sets = [
        np.sort(np.append(base_hashes[:num_shared], unique_hashes[n][num_shared:]))
        for n, num_shared in enumerate([98, 60] * 100)
    ]
    labels = np.arange(200)
    list(
        JaccardThreshold(Fraction(9, 10)).links(
            sets, labels, np.zeros(200, int), spanning=True
        )
    )
    assert labels.tolist() == [n if n % 2 else 0 for n in range(200)]
    assert len(overlap_calls) == 99


def test_groups_match_brute_force_across_multiple_tiles(cluster_spark):
    texts = make_near_duplicate_texts()
    _, components = brute_force_jaccard_join(texts, 3, Fraction(4, 5))
    groups_df = group_near_duplicates(
        create_documents_df(cluster_spark, texts), width=3, tile_shingles=600
    )
    assert_same_rows(
        groups_df,
        [
            (n, size, label, texts.index(texts[n]) if size else n)
            for n, size, label in components
        ],
    )


def test_merges_connected_components_across_tasks(spark):
    chain_edges = [
        (node, root)
        for node in range(1, 24, 2)
        for root in (node - 1, node + 1)
        if (node, root) != (11, 12)
    ]
    edges_df = literal_dataframe(
        spark,
        chain_edges + [(root, root) for root in range(0, 25, 2)],
        "node long, root long",
    )
    components_df = (
        jaccard_join._label_components(edges_df, task_links=4)
        .groupBy("label")
        .agg(F.array_sort(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        list(range(12)),
        list(range(12, 25)),
    ]


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = make_near_duplicate_texts()
    edges, _ = brute_force_jaccard_join(texts, 2, Fraction(3, 4))
    edges = {tuple(sorted(texts.index(texts[node]) for node in edge)) for edge in edges}
    pairs_df = find_similar_pairs(
        create_documents_df(spark, texts), width=2, threshold=0.75, tile_shingles=600
    )
    assert_same_rows(
        pairs_df, [(left, right) for left, right in edges if left != right]
    )


def test_handles_null_and_duplicate_keys_long_texts_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (3, "a b"),
        (None, "A B"),
        (None, "alone"),
        *[(5, "twice"), (6, None)] * 2,
    ]
    column_names = ("address", "node", "row", "label")
    documents_df = with_conflicting_columns(
        literal_dataframe(spark, rows, "doc_id long, text string"), *column_names
    )
    expected_groups = [
        (7, 149_996, 3),
        (3, 149_997, 3),
        (3, 1, 3),
        (None, 1, 3),
        (None, 1, None),
        *[(5, 1, 5), (6, 0, 6)] * 2,
    ]
    assert_same_rows(
        group_near_duplicates(documents_df).drop("representative_id"), expected_groups
    )
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows], [rows[n] for n in (1, 2, 4, 5, 6)]
    )
    assert_conflicting_columns_preserved(deduplicated_rows, *column_names)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        near_duplicate_groups(spark, corpus_dir), "near_duplicate_groups", corpus_dir
    )
