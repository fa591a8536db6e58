from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    BLANK_TEXTS,
    LANGUAGES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    stored_rows,
    with_conflicting_columns,
)
from tillhouse.llm.byte_network import WINDOW, ByteNetwork, init_network
from tillhouse.llm.language_id import identify_languages, train_language_identifier
from tillhouse.llm.queries import predicted_languages
from tillhouse.llm.training import balanced_sample
from tillhouse.sources.literals import literal_dataframe

LABELLED_SCHEMA = "text string, lang string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = [weight.astype(float) for weight in vars(init_network(3, rng)).values()]
    windows = rng.integers(256, size=(5, WINDOW))
    labels = rng.integers(3, size=5)

    def compute_loss(weights: list[np.ndarray]) -> float:
        return -np.log(
            ByteNetwork(*weights).probabilities(windows)[np.arange(5), labels]
        ).mean()

    for weight_index, gradient in enumerate(
        ByteNetwork(*weights).gradients(windows, labels)
    ):
        step = rng.normal(size=gradient.shape) * (gradient != 0) * 1e-7
        perturbed = [
            weight + step if n == weight_index else weight
            for n, weight in enumerate(weights)
        ]
        assert gradient.any()
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    documents = stored_rows(corpus_dir, "documents")
    predictions = predicted_languages(spark, corpus_dir).collect()
    held_out_matches = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert (
        len(predictions)
        == len(documents)
        == pytest.approx(3 * len(held_out_matches), rel=0.15)
    )
    assert np.mean(held_out_matches) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)


def test_sample_is_bounded_balanced_and_independent_of_row_order(cluster_spark):
    rows = (
        [(str(n), "hot") for n in range(3000)]
        + [(str(n), "rare") for n in range(100)]
        + [("x", None)]
    )
    sample, reversed_input_sample = (
        balanced_sample(
            literal_dataframe(cluster_spark, input_rows, LABELLED_SCHEMA), "lang", 100
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert sample == reversed_input_sample and len(sample) == 100
    assert {row.lang for row in sample} == {"hot", "rare"} and 30 < sum(
        row.lang == "rare" for row in sample
    ) < 70


def test_classifies_full_text_and_returns_undetermined_without_letters(spark):
    rng = Random(1)
    training_rows = [
        (prose(rng, 40, language), language) for language in LANGUAGES * 20
    ]
    training_rows += [
        (None, "xa"),
        ("123", "digits"),
        ("no label", None),
        training_rows[0],
    ]
    identifier = train_language_identifier(
        literal_dataframe(spark, training_rows, LABELLED_SCHEMA), steps=150
    )
    assert identifier.languages == LANGUAGES

    cases = [(text, "und") for text in (*BLANK_TEXTS, None, "12 + 3 \U0001f600")]
    cases += [(prose(rng, 6, language).upper(), language) for language in LANGUAGES]
    cases += [(prose(rng, 40_000, "xa") + prose(rng, 100_000, "xb"), "xb")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [text for text, _ in cases]), "lang_pred", "lang"
    )
    rows = identify_languages(documents_df, identifier).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [language for _, language in cases]
    assert (
        rows[0].lang_score == 0
        and 0.7 < rows[-1].lang_score < 0.85 < rows[-2].lang_score
    )
    assert_conflicting_columns_preserved(rows, "lang")
    assert identify_languages(documents_df.limit(0), identifier).collect() == []


def test_returns_undetermined_without_training_data(spark):
    identifier = train_language_identifier(
        literal_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert identify_languages(
        create_documents_df(spark, ["words"]), identifier
    ).collect() == [(0, "words", "und", 0.0)]
