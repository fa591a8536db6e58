import hashlib
import os
import sys
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm.byte_pairs import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    BytePairTokenizer,
    Encoder,
    read_ranks,
)
from tillhouse.llm.queries import token_round_trip
from tillhouse.sources.literals import literal_dataframe


@cache
def encoders(name: str = DEFAULT_RANKS_FILE) -> tuple[Encoder, tiktoken.Encoding]:
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return Encoder(ranks), tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.one_of(
            st.text(),
            *map(st.text, ["aeinrst", "01", "-=.*", " \n\t's\x1c\x85", "оеаé"]),
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken(name, texts):
    encoder, reference = encoders(name)
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_repeated_characters_merge_leftmost_pair_first():
    encoder, reference = encoders()
    texts = [
        pattern * repeats
        for pattern in ("a", "0", "-", "=", ".", "\n", "ab", "é")
        for repeats in (*range(140), 20_001)
    ]
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_unicode_character_classes_match_tiktoken():
    # The only merges are "a" or "1" followed by any byte, so the token IDs reveal the pre-tokenisation boundaries.
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([prefix, byte]) for prefix in b"a1" for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "cuts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    batches = [
        assigned_chars[start : start + 500]
        for start in range(0, len(assigned_chars), 500)
    ]
    texts = [
        "".join(f"a{character}1{character}" for character in batch) for batch in batches
    ]
    encoded = Encoder(ranks).encode_texts(pa.array(texts)).to_pylist()
    assert [
        text[1]
        for text, ids in zip(texts, encoded, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        Encoder({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        Encoder({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_round_trip_handles_edge_cases(spark):
    tokenizer = BytePairTokenizer(spark)
    texts = [*EDGE_CASE_TEXTS * 2, "<|endoftext|>", "so long, " * 200_000]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ids", "tokens"
    ).withColumn("ids", tokenizer.encode("text"))
    rows = (
        documents_df.withColumn("decoded", tokenizer.decode("ids"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == [
        encoders()[1].encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert_conflicting_columns_preserved(rows, "tokens")
    assert documents_df.filter("doc_id < 0").collect() == []

    edge_case_ids_df = literal_dataframe(
        spark, [(None,), ([64, None],), ([-1],), ([50_256],), ([64],)], "ids array<int>"
    )
    assert_same_rows(
        edge_case_ids_df.select(tokenizer.decode("ids")), [(None,)] * 4 + [(b"a",)]
    )


def test_corpus_token_counts_and_digests_match_reference(spark, corpus_dir):
    expected = []
    for doc_id, row in stored_rows(corpus_dir, "documents").items():
        ids = encoders()[1].encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_round_trip(spark, corpus_dir), expected)
