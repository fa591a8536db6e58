"""End-to-end tests for the built-in queries on edge-case rows and empty tables."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Row, SparkSession

from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    split,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.sources.literals import literal_dataframe

QUERIES = (
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.quality_scores,
    queries.predicted_languages,
    queries.page_texts,
    queries.source_mix,
    queries.quality_rule_verdicts,
    queries.url_verdicts,
    queries.token_round_trip,
)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
}

_random = Random(1)
HIGH_QUALITY_DOCS = [
    (n, prose(_random, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3], "ab"[n % 2])
    for n in range(30)
]
LOW_QUALITY_DOCS = [(100 + n, junk(_random, 80), "xa", "É") for n in range(15)]
DUPLICATE_DOCS = [
    HIGH_QUALITY_DOCS[0],
    (None, *HIGH_QUALITY_DOCS[1][1:]),
    (-1, HIGH_QUALITY_DOCS[3][1].upper(), None, ""),
]
DOCUMENTS = (
    HIGH_QUALITY_DOCS
    + LOW_QUALITY_DOCS
    + DUPLICATE_DOCS
    + [(200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
)
LABELS = [
    (row[0], int(row in HIGH_QUALITY_DOCS))
    for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
] + [(0, 1), (None, 1), (200, None), (999, 0)]
ARTICLE = "<nav><a href='/'>Home</a></nav><article><p>Tea &amp; cake are served\n in the garden.</p></article>"
PAGES = [
    (1, "https://WWW.Example.org/en/12?q=/es/", ARTICLE),
    (1, "https://WWW.Example.org/en/12?q=/es/", ARTICLE),
    (2, "https://notexample.org/es/#top", ""),
    (3, "example.com/de/", None),
    (None, None, None),
]


def run_all_queries(
    spark: SparkSession, data_dir: Path, **tables: list[tuple]
) -> dict[str, list[Row]]:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            literal_dataframe(spark, tables.get(name, []), schema),
            "score",
            "held_out",
            "size",
            "rule",
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        return dict(
            pool.map(
                lambda query: (
                    query.__name__,
                    query(spark.newSession(), str(data_dir)).collect(),
                ),
                QUERIES,
            )
        )


def in_fold(key: int | None, fold: int, of: int) -> bool:
    return key is not None and zlib.crc32(str(key).encode()) % of == fold


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[Row]]:
    return run_all_queries(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        labels=LABELS,
        pages=PAGES,
    )


def test_returns_one_result_per_input_row(results):
    for name, rows in results.items():
        input_rows = PAGES if "page_id" in rows[0] else DOCUMENTS
        assert Counter(row[0] for row in rows) == Counter(
            row[0] for row in input_rows
        ), name


def test_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert run_all_queries(spark, tmp_path) == {query.__name__: [] for query in QUERIES}


def test_applies_url_rules_and_extracts_page_text(results):
    assert Counter(row[1:] for row in results["url_verdicts"]) == {
        ("www.example.org", "/en/12", "example.org/en/1", "block"): 2,
        ("notexample.org", "/es/", "org/", "allow"): 1,
        ("", "", None, "allow"): 2,
    }
    texts = Counter((row.text, row.n_chars) for row in results["page_texts"])
    assert texts == {("Tea & cake are served in the garden.", 36): 2, ("", 0): 3}


def test_word_counts_exclude_held_out_documents(results):
    tokens = {
        doc_id: [*split(text, lower=True), None] for doc_id, text, *_ in DOCUMENTS
    }
    train_counts = Counter(
        token
        for doc_id, *_ in DOCUMENTS
        if not in_fold(doc_id, 2, of=7)
        for token in tokens[doc_id]
    )
    assert any(row.held_out for row in results["language_model_scores"])
    for row in results["language_model_scores"]:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        expected_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            in_fold(row.doc_id, 2, of=7),
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(expected_score)


def test_tokens_decode_to_original_text(results):
    digests = {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text, *_ in DOCUMENTS
    }
    assert {
        row.doc_id: row.decoded_sha256 for row in results["token_round_trip"]
    } == digests


def test_assigns_weights_in_code_point_order_and_caps_sources_at_three_passes(results):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in DOCUMENTS:
        sizes[source] += len(split(text))
    remaining_budget = sizes.total() - 3 * sizes[""] - 3 * sizes[None]
    targets = {
        "": 3 * sizes[""],
        "a": remaining_budget * 2 / 8,
        "b": remaining_budget / 8,
        "É": remaining_budget * 5 / 8,
        None: 3 * sizes[None],
    }
    for row in results["source_mix"]:
        sampled_words[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@pytest.mark.parametrize("query", ["quality_scores", "quality_rule_verdicts"])
def test_keeps_high_quality_and_rejects_low_quality_documents(results, query):
    kept_ids = {row.doc_id for row in results[query] if row.kept}
    assert kept_ids >= {row[0] for row in HIGH_QUALITY_DOCS}
    assert not kept_ids & {row[0] for row in LOW_QUALITY_DOCS}


def test_groups_duplicates_under_min_doc_id(results):
    component_ids = {
        row.doc_id: row.component_id for row in results["near_duplicate_groups"]
    }
    assert component_ids == {doc_id: doc_id for doc_id, *_ in DOCUMENTS} | {
        None: 1,
        3: -1,
    }


def test_predicts_language_for_texts_containing_letters(results):
    predictions = {row.doc_id: row for row in results["predicted_languages"]}
    assert [predictions[doc_id].lang_pred for doc_id, *_ in HIGH_QUALITY_DOCS] == [
        language for _, _, language, _ in HIGH_QUALITY_DOCS
    ]
    for doc_id, text, *_ in DOCUMENTS:
        assert predictions[doc_id].held_out == in_fold(doc_id, 1, of=3)
        assert (predictions[doc_id].lang_pred in LANGUAGES) == any(
            map(str.isalpha, text or "")
        )
