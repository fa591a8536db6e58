from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpora import (
    BLANK_TEXTS,
    LANGUAGES,
    assert_conflicting_columns_preserved,
    junk,
    prose,
    with_conflicting_columns,
)
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = ("kept", "row", "lang_score", "address", "size", "token_ids")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    clean = [
        (n, prose(rng, 200, LANGUAGES[n % 3]), LANGUAGES[n % 3], "abc"[n // 20])
        for n in range(60)
    ]
    clean += [(60, prose(rng, 200), None, None), (None, prose(rng, 200), "xa", "a")]
    low_quality = [(100 + n, junk(rng, 200), "xa", "a") for n in range(30)]
    low_quality += [(130 + n, text, None, None) for n, text in enumerate(BLANK_TEXTS)]
    numeric = [
        (200 + n, " ".join(str(rng.randrange(9999)) for _ in range(200)), None, "a")
        for n in range(3)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "xb", "c"),
        (301, clean[2][1] + " не", "xc", "c"),
    ]
    labels = [(doc_id, 1) for doc_id, *_ in clean[:40] + numeric] + [
        (doc_id, 0) for doc_id, *_ in low_quality[:20]
    ]
    literal_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = with_conflicting_columns(
        literal_dataframe(spark, clean + low_quality + numeric + duplicates, SCHEMA),
        *CONFLICTING_COLUMNS,
    )
    stage_outputs = []
    input_columns = docs.columns
    for _, stage in corpus_pipeline.FILTER_STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())

    for rows, expected in zip(
        stage_outputs,
        (clean + numeric + duplicates, clean + duplicates, clean),
        strict=False,
    ):
        assert Counter(row[:4] for row in rows) == Counter(expected)
    mixed, encoded = stage_outputs[3:]
    assert_conflicting_columns_preserved(mixed, *CONFLICTING_COLUMNS)
    assert Counter(row.source for row in mixed) == {"a": 37, "b": 15, "c": 7, None: 3}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 200 for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    literal_dataframe(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    literal_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
