import math
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    split,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import run_reference_sql
from tillhouse.llm.elias_fano import EliasFano
from tillhouse.llm.language_model import Settings, score_texts, train_language_model
from tillhouse.llm.ngram_trie import TrieLevel, Trie, write_trie
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.varints import pack_runs, unpack_runs
from tillhouse.sources.literals import literal_dataframe

NUMBERS = st.lists(st.integers(0, 200) | st.integers(0, 1 << 50), max_size=300)


class ReferenceModel:
    """Reference trigram model that applies the same smoothing to raw n-gram counts, one token at a time."""

    def __init__(self, texts, strength=20.0, growth=0.7):
        self.prior = lambda expected_count: strength * (1 + expected_count) ** growth
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.trigrams(text)
            for n in (1, 2, 3)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[(word,)] for word in self.words)

    @staticmethod
    def trigrams(text):
        tokens = ["", "", *split(text, lower=True), ""]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def probability(self, u, v, w):
        counts = self.counts
        p = (counts[(w,)] + 1) / (self.total + len(self.words) + 1)
        prior = self.prior(counts[(v,)])
        p = (counts[v, w] + prior * p) / (counts[(v,)] + prior)
        prior = self.prior(counts[(u,)] * counts[(v,)] / self.total)
        return (counts[u, v, w] + prior * p) / (counts[u, v] + prior) if v else p

    def score(self, text):
        return sum(
            math.log10(self.probability(*ngram)) for ngram in self.trigrams(text)
        )


@settings(deadline=None, database=None)
@given(NUMBERS.filter(len), NUMBERS)
def test_elias_fano_indexing_and_search_match_sorted_array(values, extra_targets):
    values, targets = np.sort(values), np.array(values + extra_targets)
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert EliasFano.encode(np.arange(1, 100_001) * 1024).nbytes * 8 < 100_000 * 12.1


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=5))
def test_varint_runs_round_trip(runs):
    values = np.array(sum(runs, []), np.int64)
    lengths = np.array([len(run) for run in runs], np.int64)
    assert [array.tolist() for array in unpack_runs(pack_runs(values, lengths))] == [
        values.tolist(),
        lengths.tolist(),
    ]


def test_trie_lookup_searches_only_children_of_context(tmp_path):
    levels = [([0, 0], [3, 8], [-1, -2]), ([0, 1, 1], [5, 0, 2], [-10, -20, -30])]
    write_trie(
        str(tmp_path / "trie"), [TrieLevel(*map(np.array, level)) for level in levels]
    )
    paths = np.array([(3, 5), (3, 6), (3, 8), (8, 0), (8, 2), (8, 5), (4, 5), (9, 0)]).T
    values = Trie(str(tmp_path / "trie")).longest_match(paths, np.full(8, 7))
    assert values.tolist() == [-10, -1, -1, -20, -30, -2, 7, 7]


def test_scores_match_reference_model_regardless_of_sharding(cluster_spark):
    rng = Random(1)
    skewed_texts = [
        " ".join(f"{prose(rng, 1)} of the" for _ in range(30)) for _ in range(40)
    ]
    training_texts = (
        [prose(rng, rng.randint(1, 80)) for _ in range(100)]
        + skewed_texts
        + EDGE_CASE_TEXTS * 2
    )
    texts = (
        training_texts[::3]
        + EDGE_CASE_TEXTS
        + [prose(rng, 40), "never OF THE seen words"]
    )
    texts += [prose(rng, 30_000), "ta " * 9000]
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    documents_df = with_conflicting_columns(
        literal_dataframe(cluster_spark, rows, "doc_id long, text string"),
        "key",
        "block",
        "score",
    )

    results = []
    for model_settings in (Settings(), Settings(shard_tokens=1000, block_bytes=5000)):
        model = train_language_model(
            with_conflicting_columns(
                create_documents_df(cluster_spark, training_texts), "word", "id"
            ),
            None,
            model_settings,
        )
        results.append(score_texts(documents_df, model).collect())
    assert len(model.sharding.hot_pairs) and os.path.exists(model.shard_file(5))
    assert Counter(results[0]) == Counter(results[1])
    assert Counter(row.doc_id for row in results[0]) == Counter(
        doc_id for doc_id, _ in rows
    )

    reference = ReferenceModel(training_texts)
    for context in (("of", "the"), ("", ""), ("", "ta"), ("never", "seen")):
        assert sum(
            reference.probability(*context, word)
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)
    for row in results[0]:
        text = dict(rows)[row.doc_id]
        assert row.n_tokens == len(split(text)) + 1
        assert row.n_known == sum(
            reference.counts[(word,)] > 0 for word in [*split(text, lower=True), ""]
        )
        assert row.score == pytest.approx(reference.score(text), abs=row.n_tokens / 256)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, ["two words"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_corpus_counts_match_reference_sql_and_held_out_low_quality_text_scores_lower(
    spark, corpus_dir
):
    scores = {
        row.doc_id: row for row in language_model_scores(spark, corpus_dir).collect()
    }
    expected = run_reference_sql("word_count_scores", corpus_dir).to_pylist()
    assert len(scores) == len(expected)
    for row in expected:
        assert {name: scores[row["doc_id"]][name] for name in row} == pytest.approx(
            row, rel=1e-9
        )

    per_token_scores = {0: [], 1: []}
    for doc_id, label in stored_rows(corpus_dir, "labels").items():
        if scores[doc_id].held_out:
            per_token_scores[label["quality"]].append(
                scores[doc_id].score / scores[doc_id].n_tokens
            )
    assert np.mean(per_token_scores[0]) < np.mean(per_token_scores[1]) < 0
