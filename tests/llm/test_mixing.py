from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    prose,
    split,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm.mixing import (
    compute_capped_targets,
    golden_ratio_stride,
    list_sources,
    mix_sources,
)
from tillhouse.llm.queries import source_mix
from tillhouse.sources.literals import literal_dataframe

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 2, "small": 5, None: 3, "blank": 1}
BLOCK_SIZE = 32


def make_sample_rows() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 200 + ["small"] * 5 + [None] * 90 + ["unweighted"] * 9
    rows = [
        (n, prose(rng, rng.randint(1, 60)), source) for n, source in enumerate(sources)
    ]
    return (
        rows
        + [(900, prose(rng, 3000), None)]
        + [(901 + n, text, "blank") for n, text in enumerate(BLANK_TEXTS)]
    )


@pytest.fixture(scope="module")
def mix(cluster_spark):
    documents_df = with_conflicting_columns(
        literal_dataframe(cluster_spark, make_sample_rows(), SCHEMA),
        "size",
        "identity",
        "row",
        "copies",
    )
    return mix_sources(documents_df, WEIGHTS, block_words=BLOCK_SIZE)


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 400, None: 490}
    weights = {"a": 5, "b": 3, "c": 1, None: 1}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 335,
        None: 335,
    }
    assert compute_capped_targets({"a": 10, "b": 5}, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
    }


@pytest.mark.parametrize("slots", [1, 2, 10, 1000, 30_030, 65_536])
def test_golden_ratio_stride_covers_all_slots_with_low_discrepancy(slots):
    points = np.arange(slots) * golden_ratio_stride(slots) % slots
    assert len(set(points)) == slots
    for bound in (slots // 50, slots // 3):
        assert (
            np.abs(
                np.cumsum(points < bound) - np.arange(1, slots + 1) * bound / slots
            ).max()
            < 6
        )


def test_samples_documents_evenly_to_meet_source_targets(mix):
    usage = mix.usage.collect()
    texts = {doc_id: text for doc_id, text, _ in make_sample_rows()}
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(split(text)) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert (
        targets["blank"],
        targets["unweighted"],
        targets[None] / targets["hot"],
    ) == (0, 0, pytest.approx(1.5))
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        passes = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(passes) <= min(min(passes) + 1, 3)
    assert {row.taken / row.size for row in usage if row.source == "small"} == {3}


def test_fills_slots_and_interleaves_sources_proportionally(mix):
    spans_by_slot = defaultdict(list)
    position_counts = Counter()
    for span in mix.spans.orderBy("slot", "slot_offset").collect():
        assert span.slot_offset == sum(
            previous.n_words for previous in spans_by_slot[span.slot]
        )
        spans_by_slot[span.slot].append(span)
        position_counts.update(
            (span.doc_id, span.pass_no, span.word_offset + n)
            for n in range(span.n_words)
        )
    assert list(spans_by_slot) == list(range(len(spans_by_slot))) and set(
        position_counts.values()
    ) == {1}
    assert all(
        len({span.source for span in spans}) == 1 for spans in spans_by_slot.values()
    )
    for source in ("hot", "small", None):
        source_mask = np.array(
            [spans[0].source == source for spans in spans_by_slot.values()]
        )
        assert {
            sum(span.n_words for span in spans_by_slot[slot])
            for slot in np.flatnonzero(source_mask)[:-1]
        } == {BLOCK_SIZE}
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_document_copies_match_usage_and_usage_ignores_row_order(spark, mix):
    usage = mix.usage.collect()
    documents = mix.documents.collect()
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in usage if row.size}
    )
    assert Counter(row.doc_id for row in documents) == +expected_copies
    assert_conflicting_columns_preserved(documents, "size", "identity", "row", "copies")
    reordered_df = literal_dataframe(
        spark, make_sample_rows()[::-1], SCHEMA
    ).repartition(3)
    assert_same_rows(
        mix_sources(reordered_df, WEIGHTS, block_words=BLOCK_SIZE).usage, usage
    )


def test_handles_duplicate_rows_null_keys_and_empty_input(spark):
    documents_df = literal_dataframe(
        spark,
        [(1, "a b", "é"), (1, "a b", "é"), (None, "c d", "Z"), (2, None, None)],
        SCHEMA,
    )
    assert list_sources(documents_df) == ["Z", "é", None]
    mix = mix_sources(documents_df, {"é": 2, "Z": 1}, share=2)
    assert_same_rows(
        mix.usage.select("doc_id", "taken"), [(1, 4), (1, 4), (None, 4), (2, 0)]
    )
    assert_same_rows(mix.documents.select("doc_id"), [(1,)] * 4 + [(None,)] * 2)
    empty_mix = mix_sources(documents_df.limit(0), {})
    assert (
        empty_mix.spans.collect()
        == empty_mix.usage.collect()
        == empty_mix.documents.collect()
        == []
    )


def test_default_mix_uses_5_2_1_source_weights(spark, corpus_dir):
    usage = source_mix(spark, corpus_dir).collect()
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in usage})
    ]
    assert [target / targets[2] for target in targets[:6]] == pytest.approx(
        [5, 2, 1, 5, 2, 1]
    )
    total_words = sum(
        len(split(row["text"])) for row in stored_rows(corpus_dir, "documents").values()
    )
    assert sum(row.taken for row in usage) == pytest.approx(
        total_words, abs=len(targets) / 2
    )
