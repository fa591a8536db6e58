from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    junk,
    prose,
    stored_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import read_table, with_quality_scores
from tillhouse.llm.site_quality import score_quality, train_text_classifier
from tillhouse.sources.literals import literal_dataframe

SCHEMA = "doc_id long, text string, host string, path string"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    texts = [(prose if n % 2 else junk)(rng, rng.randint(10, 200)) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [(1, 1), (None, 1), (2, None), (999, 0)]
    return train_text_classifier(
        create_documents_df(spark, texts),
        literal_dataframe(spark, labels, "doc_id long, quality int"),
    )


def test_predicts_held_out_labels(spark, corpus_dir):
    labels_df = read_table(spark, "labels", corpus_dir).filter("doc_id % 2 = 0")
    kept_by_id = dict(
        with_quality_scores(read_table(spark, "documents", corpus_dir), labels_df)
        .select("doc_id", "kept")
        .collect()
    )
    held_out = [
        row for doc_id, row in stored_rows(corpus_dir, "labels").items() if doc_id % 2
    ]
    assert len(kept_by_id) == len(stored_rows(corpus_dir, "documents"))
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if row["quality"]])
        > 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        < 0.1
    )


def test_priors_reflect_site_quality_with_shrinkage_for_sparse_sites(
    cluster_spark, classifier
):
    rng = Random(2)
    site_generators = {
        ("good", "a"): prose,
        ("good", "b"): prose,
        ("bad", "a"): junk,
        ("bad", "b"): junk,
    }
    site_generators |= {("mixed", "blog"): prose, ("mixed", "spam"): junk}
    rows = [
        (None, generate_text(rng, 50), *site)
        for site, generate_text in site_generators.items()
        for _ in range(30)
    ]
    rows += [
        (None, junk(rng, 50), "sparse", "a"),
        (None, prose(rng, 50_000), "good", "a"),
    ]
    eval_sites = [
        ("good", "a"),
        ("bad", "a"),
        ("mixed", "blog"),
        ("mixed", "spam"),
        ("sparse", "a"),
        (None, None),
    ]
    eval_sites += [("good", "unseen"), ("bad", None)]
    text = prose(rng, 30)
    rows += [(n, text, *site) for n, site in enumerate(eval_sites)] + [
        (-1, blank, None, None) for blank in BLANK_TEXTS * 2
    ]

    documents_df = with_conflicting_columns(
        literal_dataframe(cluster_spark, rows, SCHEMA),
        "n",
        "good",
        "vote",
        "row",
        "kept",
    )
    scored_rows = score_quality(documents_df, classifier).collect()
    assert len(scored_rows) == len(rows)
    assert_conflicting_columns_preserved(scored_rows, "n", "good", "vote", "row")
    assert {
        (row.quality_score, row.kept) for row in scored_rows if row.doc_id == -1
    } == {(0.0, False)}

    rows_by_id = {row.doc_id: row for row in scored_rows}
    good, bad, blog, spam, sparse, null_host, unseen_path, null_path = (
        rows_by_id[n].path_prior for n in range(len(eval_sites))
    )
    assert min(good, blog, unseen_path) > 0.9 and max(bad, spam, null_path) < 0.1
    assert bad < sparse < null_host == pytest.approx(0.5, abs=0.05)
    for row in map(rows_by_id.get, range(len(eval_sites))):
        odds = [
            p / (1 - p)
            for p in (
                row.quality_score,
                row.text_score,
                row.path_prior,
                classifier.base_rate,
            )
        ]
        assert odds[0] == pytest.approx(odds[1] * odds[2] / odds[3], rel=1e-6)


def test_untrained_classifier_keeps_non_blank_text_and_handles_empty_input(spark):
    documents_df = create_documents_df(spark, ["some words", None])
    untrained_classifier = train_text_classifier(
        documents_df, literal_dataframe(spark, [], "doc_id long, quality int")
    )
    site_columns = {"host": F.lit("h"), "path": F.lit("p")}
    assert dict(
        score_quality(documents_df, untrained_classifier, **site_columns)
        .select("doc_id", "kept")
        .collect()
    ) == {0: True, 1: False}
    assert (
        score_quality(
            documents_df.limit(0), untrained_classifier, **site_columns
        ).collect()
        == []
    )
