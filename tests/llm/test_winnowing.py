from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tillhouse.llm.winnowing import (
    GRAM,
    WINDOW,
    fingerprint_documents,
    fingerprint_similarity,
    format_fingerprints,
    shared_fingerprints,
    winnow,
)
from tillhouse.sources.literals import literal_dataframe

SPARK_HASH_SEED = 42


def reference_fingerprints(
    text: str | None, gram: int, window: int
) -> list[tuple[int, int]]:
    """Compute a rolling hash over the tokens and select the rightmost minimum in each window."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % (1 << 64)

    token_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in split(text)
    ]
    if not token_hashes:
        return []
    token_hashes += [0] * (gram - len(token_hashes))
    hashes, state = [], 0
    for position, token_hash in enumerate(token_hashes):
        state = (
            rotate_left(state, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[position - gram], gram)
                if position >= gram
                else 0
            )
        )
        hashes.append(state - (state >> 63 << 64))
    hashes = hashes[gram - 1 :]
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda i: (hashes[i] >> 31, -i)) for positions in windows
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(GRAM, WINDOW), (1, 1), (3, 7)])
def test_fingerprints_match_rolling_hash_reference(spark, gram, window):
    rng = Random(1)
    texts = [*BLANK_TEXTS, None, "same " * 40, "a b " * 30, "é \U0001f600"]
    texts += [prose(rng, length) for length in (*range(1, 16), 200, 30_000)]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "marks", "hash"
    )
    fingerprinted_df = fingerprint_documents(
        documents_df.repartition(2), gram=gram, window=window
    )
    rows = fingerprinted_df.orderBy("doc_id").collect()
    assert [row.marks for row in rows] == [
        reference_fingerprints(text, gram, window) for text in texts
    ]
    assert_conflicting_columns_preserved(rows, "hash")
    assert "Python" not in get_query_plan(fingerprinted_df)
    assert fingerprint_documents(documents_df.limit(0)).collect() == []


def test_locates_shared_passages_at_guarantee_threshold(spark):
    def generate_words(prefix: str, count: int) -> str:
        return "".join(f"{prefix}-{n} " for n in range(count))

    guarantee_threshold = GRAM + WINDOW - 1
    rows = [
        (
            length,
            n,
            generate_words("a", n)
            + generate_words(f"s{n}", length)
            + generate_words("b", 9),
            generate_words("c", 13) + generate_words(f"s{n}", length),
        )
        for length in (GRAM - 1, guarantee_threshold)
        for n in range(100)
    ]
    pairs_df = literal_dataframe(
        spark, rows, "length int, start int, one string, other string"
    )
    for row in pairs_df.withColumn(
        "shared", shared_fingerprints(winnow("one"), winnow("other"))
    ).collect():
        assert bool(row.shared) == (row.length == guarantee_threshold)
        assert all(
            row.start <= fingerprint.position <= row.start + guarantee_threshold - GRAM
            for fingerprint in row.shared
        )


def test_shared_fingerprints_match_set_lookup_for_long_repeated_and_null_texts(spark):
    rng = Random(2)
    long_text = prose(rng, 200_000)
    passage = prose(rng, 60)
    rows = [
        (long_text, long_text[len(long_text) // 2 :]),
        (f"{passage} x {passage}", passage),
        (passage, None),
        (None, passage),
    ]
    pairs_df = (
        literal_dataframe(spark, rows, "one string, other string")
        .select(winnow("one"), winnow("other"))
        .toDF("a", "b")
    )
    results = (
        pairs_df.withColumn("shared", shared_fingerprints(F.col("a"), F.col("b")))
        .toArrow()
        .to_pylist()
    )
    for row in results:
        hashes = {fingerprint["hash"] for fingerprint in row["b"]}
        assert row["shared"] == [
            fingerprint for fingerprint in row["a"] if fingerprint["hash"] in hashes
        ]
    assert [bool(row["shared"]) for row in results] == [True, True, False, False]


def test_similarity_reflects_overlap_in_text_without_spaces(spark):
    text_a, text_b = (
        "".join(map(chr, range(start, start + 2000))) for start in (0x4E00, 0x6000)
    )
    rows = [
        (text_a, text_a),
        (text_a, text_a[:1000] + text_b[:1000]),
        (text_a, text_b),
        (None, ""),
        ("a", None),
    ]
    pairs_df = (
        literal_dataframe(spark, rows, "one string, other string")
        .select(winnow("one"), winnow("other"))
        .toDF("a", "b")
    )
    results = pairs_df.select(
        fingerprint_similarity(F.col("a.hash"), F.col("b.hash")),
        format_fingerprints(F.col("a")),
    ).collect()
    assert [row[0] for row in results] == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]
    assert (results[3][1], results[4][1]) == (
        "",
        f"0:{reference_fingerprints('a', GRAM, WINDOW)[0][0] % (1 << 64):X}",
    )
