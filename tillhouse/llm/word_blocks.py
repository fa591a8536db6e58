"""Encode texts as word ids, grouped into blocks of many texts.

Each block is dictionary-encoded, so counting words and looking up their ids shuffles one row per distinct
word per block rather than per occurrence, and the vocabulary never has to fit on one machine.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array, split_words, slice_batch_by_bytes
from tillhouse.llm.smoothing import END_TOKEN_ID
from tillhouse.llm.tasks import ship_library, sanitise_text
from tillhouse.llm.varints import pack_runs, unpack_runs
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.sources.scratch import materialize

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""


def split_into_blocks(
    documents: DataFrame, key: Column, text: str, is_counted: Column, block_bytes: int
) -> DataFrame:
    """Tokenise ASCII-lowercased texts into materialised blocks, appending an end token to each text.

    Each block holds its texts' ``keys`` and ``counted`` flags, its distinct ``words`` with their ``counts``
    over the flagged texts, and ``tokens``, the varint-encoded index of every token into ``words``.
    """
    ship_library(documents.sparkSession)
    df = documents.select(
        key, F.coalesce(is_counted, F.lit(False)), sanitise_text(text)
    ).toDF("key", "counted", "text")
    schema = (
        f"keys array<{df.schema['key'].dataType.simpleString()}>, counted array<boolean>, "
        "words array<string>, counts array<long>, tokens binary"
    )
    blocks = df.mapInArrow(partial(_encode_blocks, block_bytes=block_bytes), schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each counted ``word`` with its ``count`` and ``id``: 0 for the end token, then by descending count."""
    entries = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .filter("count > 0")
    )
    counts = materialize(entries.groupBy("word").agg(F.sum("count").alias("count")))
    return with_exclusive_prefix_sum(
        counts, [F.col("word") != _END_TOKEN, F.desc("count"), "word"], F.lit(1), "id"
    )


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Remap ``tokens`` to varint-encoded ``vocabulary`` ids, keeping ``block``, ``keys`` and ``counted``."""
    block_words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    id_mapping = block_words.join(
        vocabulary.select("word", "id").hint("shuffle_hash"), "word"
    )
    # Materialise the ids so the word shuffle can be cleaned up before the block shuffle is written.
    id_mapping = materialize(
        id_mapping.select(F.col("block").alias("for_block"), "place", "id")
    )

    def remap_tokens(block: pa.Table, block_mapping: pa.Table) -> pa.Table:
        tokens = token_ids(block["tokens"].combine_chunks())
        ids = np.full(tokens.max() + 1, unknown_id)
        ids[0] = END_TOKEN_ID
        ids[block_mapping["place"].to_numpy()] = block_mapping["id"].to_numpy()
        return block.set_column(
            0, "tokens", pack_runs(ids[tokens], np.array([len(tokens)]))
        )

    tokens_df = blocks.select("tokens", "block", "keys", "counted")
    return (
        tokens_df.groupBy("block")
        .cogroup(id_mapping.groupBy("for_block"))
        .applyInArrow(remap_tokens, tokens_df.schema)
    )


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block as a single-row batch, together with its decoded tokens."""
    for batch in batches:
        for row_index in range(len(batch)):
            block = batch.slice(row_index, 1)
            yield block, token_ids(block["tokens"])


def token_ids(tokens: pa.Array) -> np.ndarray:
    """Decode token ids, downcasting to int32 when they fit to halve a task's memory use."""
    ids, _ = unpack_runs(tokens)
    return ids.astype(np.int32) if ids.max(initial=0) < (1 << 31) - 1 else ids


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_batch_by_bytes(batch["text"], block_bytes):
            words = split_words(pc.ascii_lower(batch["text"][row_slice]))
            tokens = np.zeros(len(words.codes) + len(words.counts), np.int32)
            tokens[np.arange(len(words.codes)) + words.owners] = words.codes + 1
            vocabulary = pa.concat_arrays(
                [pa.array([_END_TOKEN], words.vocabulary.type), words.vocabulary]
            )
            is_counted = batch["counted"][row_slice].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                tokens[np.repeat(is_counted, words.counts + 1)],
                minlength=len(vocabulary),
            )
            yield pa.record_batch(
                {
                    "keys": _singleton_list_array(batch["key"][row_slice]),
                    "counted": _singleton_list_array(is_counted),
                    "words": _singleton_list_array(vocabulary),
                    "counts": _singleton_list_array(counts),
                    "tokens": pack_runs(tokens, np.array([len(tokens)])),
                }
            )


def _singleton_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(values, np.array([len(values)]))
