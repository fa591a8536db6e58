from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    junk,
    prose,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_reference_sql
from tillhouse.llm.line_quality import apply_quality_rules, train_line_model
from tillhouse.llm.queries import quality_rule_verdicts, read_table
from tillhouse.sources.literals import literal_dataframe

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    labels_df = read_table(spark, "labels", corpus_dir).filter("doc_id % 2 = 0")
    return train_line_model(read_table(spark, "documents", corpus_dir), labels_df)


def test_text_counts_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        quality_rule_verdicts(spark, corpus_dir).select("doc_id", *COUNT_COLUMNS),
        "text_counts",
        corpus_dir,
    )


def test_predicts_held_out_labels(spark, corpus_dir, model):
    labels = stored_rows(corpus_dir, "labels")
    predictions = (
        apply_quality_rules(read_table(spark, "documents", corpus_dir), model)
        .filter("doc_id % 2 = 1")
        .collect()
    )
    assert not any(row.kept for row in predictions if row.base_failed)
    eval_rows = [
        row for row in predictions if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in eval_rows if labels[row.doc_id]["quality"]]) > 0.98
    )
    assert (
        np.mean([row.kept for row in eval_rows if not labels[row.doc_id]["quality"]])
        < 0.1
    )


def test_text_counts_for_edge_cases_and_rule_thresholds(spark, model):
    def distinct_words(count: int) -> str:
        return "".join(f" {n:02d}" for n in range(count))

    cases = [
        *[(text, 0, 0, 0, 0, 0, True) for text in BLANK_TEXTS * 2],
        ("\U0001f600<é> #\x0bb", 2, 7, 3, 0, 0, True),
        ("a\n \n \na\na\r\nA\na", 5, 5, 0, 2, 0, True),
        ("a a a a a", 5, 5, 0, 0, 0, True),
        ("a a a a a a b", 7, 7, 0, 0, 6, True),
        (distinct_words(9), 9, 18, 0, 0, 0, True),
        (distinct_words(10), 10, 20, 0, 0, 0, False),
        (distinct_words(45) + distinct_words(5), 50, 100, 0, 0, 10, False),
        (distinct_words(44) + distinct_words(5), 49, 98, 0, 0, 10, True),
        ("so long\n" * 20_000, 40_000, 120_000, 0, 19_999, 40_000, True),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [case[0] for case in cases]), "kept", "key"
    )
    rows = apply_quality_rules(documents_df, model).orderBy("doc_id").collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        case[1:] for case in cases
    ]
    assert_conflicting_columns_preserved(rows, "key")
    assert apply_quality_rules(documents_df.limit(0), model).collect() == []


def test_keeps_documents_based_on_content_line_ratio(spark):
    rng = Random(1)

    def generate_lines(generate_text, count: int) -> list[str]:
        return [generate_text(rng, 30).replace("\n", " ") for _ in range(count)]

    train_df = create_documents_df(
        spark,
        [
            "\n".join(generate_lines(prose if n % 2 else junk, 1 + n % 5))
            for n in range(200)
        ],
    )
    labels_df = literal_dataframe(
        spark,
        [(n, n % 2) for n in range(200)] + [(None, 1), (1, None)],
        "doc_id long, quality int",
    )
    texts = [
        "\n".join(generate_lines(junk, 3) + generate_lines(prose, 9)),
        "\n\n".join(generate_lines(prose, 3) + generate_lines(junk, 9)),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts), train_line_model(train_df, labels_df)
    )
    assert result_df.select("line_is_content", "base_failed", "kept").collect() == [
        ([False] * 3 + [True] * 9, False, True),
        ([True] * 3 + [False] * 9, False, False),
    ]

    untrained_model = train_line_model(train_df, labels_df.limit(0))
    assert [
        row.content_share
        for row in apply_quality_rules(
            create_documents_df(spark, texts), untrained_model
        ).collect()
    ] == [1, 1]
