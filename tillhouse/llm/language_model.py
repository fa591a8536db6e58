"""Training and scoring for a full-corpus trigram language model stored as Elias-Fano tries.

The model is not pruned, so it grows with the corpus. It is hash-partitioned into fixed-size shards on each
n-gram's last two words. Each shard is one trie file, keyed in reverse word order. Scoring shuffles the n-grams
to their shards and returns only partial sums, so no task has to load the whole model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    segment_positions,
    argsort_rows,
    segment_start_mask,
    segment_sums,
    splitmix64_hash,
    slice_batch_by_bytes,
)
from tillhouse.llm.ngram_trie import (
    STEPS_PER_DECADE,
    TrieLevel,
    Trie,
    quantise,
    write_trie,
)
from tillhouse.llm.smoothing import END_TOKEN_ID, Smoothing, unknown_id
from tillhouse.llm.tasks import shuffles_freed, materialise_step
from tillhouse.llm.varints import pack_runs, unpack_runs
from tillhouse.llm.word_blocks import (
    build_vocabulary,
    iter_blocks,
    split_into_blocks,
    token_ids,
    with_word_ids,
)
from tillhouse.sources.scratch import materialize, scratch_folder, scratch_scope

_VOCABULARY_DIR = "vocabulary"
# Caps the list of hot bigrams sent to every task. Bigrams beyond the cap are not salted and stay in one shard each.
_MAX_HOT_PAIRS = 1 << 20
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards, salting hot keys to limit skew.

    A bigram is hot if it occurs more than ``pair_limit`` times. Its trigrams are salted by their first word and
    spread over several shards, so its total count is stored here, keyed by the bigram's hash.
    """

    shards: int
    pair_limit: int
    hot_pairs: np.ndarray
    hot_counts: np.ndarray

    def shard_of(
        self, word: np.ndarray, prev_word: np.ndarray, prev2_word: np.ndarray
    ) -> np.ndarray:
        keys = _hash_bigram(word, prev_word)
        hot_indices, counts = self.hot_rows(word, prev_word)
        keys[hot_indices] += splitmix64_hash(prev2_word[hot_indices]) % (
            counts // self.pair_limit + 1
        ).astype(np.uint64)
        return (keys % self.shards).astype(np.min_scalar_type(self.shards))

    def hot_rows(
        self, word: np.ndarray, prev_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with a hot bigram, and the counts of those bigrams."""
        if not len(self.hot_pairs):
            return np.zeros(0, np.int64), self.hot_counts
        keys = _hash_bigram(word, prev_word)
        positions = np.searchsorted(self.hot_pairs[:-1], keys)
        hot_indices = np.flatnonzero(self.hot_pairs[positions] == keys)
        return hot_indices, self.hot_counts[positions[hot_indices]]


@dataclass(frozen=True)
class Settings:
    """Smoothing parameters (see ``Smoothing``) and per-task size limits. The size limits do not affect scores."""

    strength: float = 20.0
    growth: float = 0.7
    shard_tokens: int = 1_500_000
    block_bytes: int = 10 << 20


@dataclass(frozen=True)
class TrigramModel:
    """A picklable model handle: the folder holding the vocabulary and tries, plus their small lookup tables."""

    folder: str
    settings: Settings
    smoothing: Smoothing
    sharding: Sharding

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.trie"


def train_language_model(
    documents: DataFrame,
    folder: str | None = None,
    settings: Settings = Settings(),
    *,
    text: str = "text",
) -> TrigramModel:
    """Count all unigrams, bigrams and trigrams in the full texts, and write the smoothed model.

    Each text is tokenised into words, with A-Z lowercased, followed by an end token. Null texts are treated as
    empty, and duplicate rows are each counted. Empty input produces a model with an empty vocabulary, which
    assigns probability 1 to every text.

    Args:
        folder: A new output folder that all executors can access through both Spark and PyArrow. Defaults to a
            folder in the shared scratch space.
    """
    folder = folder or scratch_folder(documents.sparkSession, "language-model")
    with scratch_scope():
        return _train(documents, F.lit(False), text, F.lit(True), folder, settings)[0]


def score_texts(
    documents: DataFrame,
    model: TrigramModel,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with the log10 probability of its full text, including the end token.

    The output columns are ``doc_id`` (the key), ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (unigram score with add-one smoothing) and ``score`` (trigram score, with a quantisation error of at most
    1/256 per token).

    Null texts are scored as empty strings. Keys may be null or duplicated, other columns are not read, and
    empty input produces empty output.
    """
    spark = documents.sparkSession

    def encode_documents() -> DataFrame:
        blocks = split_into_blocks(
            documents, F.col(key), text, F.lit(False), model.settings.block_bytes
        )
        return with_word_ids(
            blocks, _read_vocabulary(spark, model.folder), model.smoothing.unknown_id
        )

    return materialise_step(
        spark, lambda: _score_corpus(materialise_step(spark, encode_documents), model)
    )


def train_and_score(
    documents: DataFrame,
    training: Column,
    folder: str | None = None,
    settings: Settings = Settings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[TrigramModel, DataFrame]:
    """Train on the rows where ``training`` is true and score all rows, reading the input only once.

    See ``train_language_model`` and ``score_texts`` for details.
    """
    spark = documents.sparkSession
    folder = folder or scratch_folder(spark, "language-model")
    model, corpus = _train(documents, F.col(key), text, training, folder, settings)
    return model, materialise_step(spark, lambda: _score_corpus(corpus, model))


def _train(
    documents: DataFrame,
    key: Column,
    text: str,
    training: Column,
    folder: str,
    settings: Settings,
) -> tuple[TrigramModel, DataFrame]:
    """Train the model and return it along with all documents encoded as blocks of word ids."""
    spark = documents.sparkSession

    def encode_documents() -> DataFrame:
        blocks = split_into_blocks(documents, key, text, training, settings.block_bytes)
        build_vocabulary(blocks).write.parquet(f"{folder}/{_VOCABULARY_DIR}")
        vocabulary = _read_vocabulary(spark, folder)
        return with_word_ids(blocks, vocabulary, unknown_id(vocabulary.count()))

    corpus = materialise_step(spark, encode_documents)
    smoothing = Smoothing(
        *_collect_count_steps(_read_vocabulary(spark, folder)),
        settings.strength,
        settings.growth,
    )
    token_blocks = corpus.select("tokens", "counted")
    model = TrigramModel(
        folder,
        settings,
        smoothing,
        _plan_shards(token_blocks, smoothing, settings.shard_tokens),
    )

    def write_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        size_bytes = write_trie(
            model.shard_file(shard_key[0].as_py()),
            _levels(_merge_counts(batches), model),
        )
        yield pa.record_batch({"bytes": [size_bytes]})

    trigram_counts = token_blocks.mapInArrow(
        partial(_count_trigrams, sharding=model.sharding), "shard long, rows binary"
    )
    counts_by_shard = trigram_counts.union(
        spark.range(model.sharding.shards).select("id", F.lit(b""))
    ).groupBy("shard")
    with shuffles_freed(spark):
        counts_by_shard.applyInArrow(write_shard, "bytes long").write.parquet(
            f"{folder}/shard_sizes"
        )
    return model, corpus


def _score_corpus(corpus: DataFrame, model: TrigramModel) -> DataFrame:
    (corpus_bytes,) = corpus.agg(F.sum(F.length("tokens"))).first()
    build_requests = partial(
        _build_lookup_requests, model=model, corpus_bytes=corpus_bytes
    )
    requests = corpus.select("block", "tokens").mapInArrow(
        build_requests, "shard long, lane long, block long, rows binary"
    )
    responses = requests.groupBy("shard", "lane").applyInArrow(
        lambda shard_requests: _process_lookup_requests(shard_requests, model),
        "for_block long, sums binary",
    )
    key_type = corpus.schema["keys"].dataType.elementType.simpleString()
    cogrouped = corpus.groupBy("block").cogroup(
        materialize(responses).groupBy("for_block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: _score_block(
            block, block_responses, model.smoothing
        ),
        f"doc_id {key_type}, n_tokens long, n_known long, base_score double, score double",
    )


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word string, count long, id long").parquet(
        f"{folder}/{_VOCABULARY_DIR}"
    )


def _collect_count_steps(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the word counts in run-length encoded form, as the first word id and the count of each run.

    A corpus of N tokens has at most sqrt(2 N) distinct counts, so the result is small.
    """
    runs = vocabulary.groupBy("count", F.col("id") == END_TOKEN_ID).agg(
        F.min("id").alias("first"), F.count("*").alias("words")
    )
    runs = runs.toArrow().sort_by("first")
    first_ids, run_lengths, counts = (
        runs[name].to_numpy() for name in ("first", "words", "count")
    )
    return np.append(first_ids, run_lengths.sum()), np.append(counts, 0)


def _plan_shards(
    corpus: DataFrame, smoothing: Smoothing, shard_tokens: int
) -> Sharding:
    """Find the hot bigrams and build the sharding. Only bigrams whose words both exceed the threshold need counting."""
    hot_threshold = max(shard_tokens // 4, 1)
    n_frequent_words = int(
        smoothing.first_ids[1:][smoothing.counts[:-1] > hot_threshold].max(initial=0)
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word in _iter_training_tokens(batches):
            prev_word = np.roll(word, 1)
            frequent_indices = np.flatnonzero(
                np.maximum(word, prev_word) < n_frequent_words
            )
            bigram_hashes, counts = np.unique(
                _hash_bigram(word[frequent_indices], prev_word[frequent_indices]),
                return_counts=True,
            )
            yield pa.record_batch(
                {"pair": bigram_hashes.view(np.int64), "count": counts}
            )

    counts = (
        corpus.mapInArrow(count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    hot_bigrams = counts.filter(
        F.lit(n_frequent_words > 0) & (F.col("count") > hot_threshold)
    )
    hot_bigrams = (
        hot_bigrams.orderBy(F.desc("count"), "pair").limit(_MAX_HOT_PAIRS).toArrow()
    )
    bigram_hashes = hot_bigrams["pair"].to_numpy().view(np.uint64)
    order = np.argsort(bigram_hashes)
    return Sharding(
        smoothing.tokens // shard_tokens + 1,
        hot_threshold,
        bigram_hashes[order],
        hot_bigrams["count"].to_numpy()[order],
    )


def _iter_training_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the token ids of the training texts in each block."""
    for block, ids in iter_blocks(batches):
        yield ids[
            np.repeat(
                block["counted"].flatten().to_numpy(zero_copy_only=False),
                _text_lengths(ids),
            )
        ]


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct trigrams and their counts for each block and shard."""
    for ids in _iter_training_tokens(batches):
        rows = _sum_by_trigram(
            np.column_stack([*_extract_trigrams(ids), np.ones_like(ids)])
        )
        order, shards, sizes = _group_by_shard(sharding.shard_of(*rows.T[:3]))
        yield pa.record_batch(
            {
                "shard": shards,
                "rows": pack_runs(rows.take(order, axis=0).ravel(), 4 * sizes),
            }
        )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Merge per-block counts one batch at a time, so memory scales with the number of distinct trigrams."""
    rows = np.zeros((0, 4), np.int32)
    for batch in batches:
        rows = _sum_by_trigram(
            np.concatenate([rows, token_ids(batch["rows"]).reshape(-1, 4)])
        )
    return rows


def _sum_by_trigram(rows: np.ndarray) -> np.ndarray:
    """Sort rows of three word ids and a count, and sum the counts per trigram."""
    if rows[:, 3].sum(dtype=np.int64) > np.iinfo(rows.dtype).max:
        rows = rows.astype(np.int64)
    rows = rows.take(argsort_rows(*rows.T[:3]), axis=0)
    group_starts = np.flatnonzero(segment_start_mask(*rows.T[:3]))
    counts = np.add.reduceat(rows[:, 3], group_starts)
    rows = rows.take(group_starts, axis=0)
    rows[:, 3] = counts
    return rows


def _levels(rows: np.ndarray, model: TrigramModel) -> list[TrieLevel]:
    word, prev_word, prev2_word, count = rows.T
    is_new_bigram = segment_start_mask(word, prev_word)
    bigram_starts = np.flatnonzero(is_new_bigram)
    bigram_index = np.cumsum(is_new_bigram) - 1
    bigram_word = word[bigram_starts]
    bigram_prev_word = prev_word[bigram_starts]
    bigram_count = np.add.reduceat(count, bigram_starts, dtype=np.int64)
    hot_indices, hot_counts = model.sharding.hot_rows(bigram_word, bigram_prev_word)
    bigram_count[hot_indices] = hot_counts
    is_new_word = segment_start_mask(bigram_word)
    unigrams = bigram_word[is_new_word]

    def compute_quantised_values(*columns: np.ndarray) -> np.ndarray:
        chunks = zip(
            *(
                np.array_split(column, len(column) // _CHUNK_SIZE + 1)
                for column in columns
            ),
            strict=True,
        )
        return np.concatenate(
            [quantise(model.smoothing.ngram_value(*chunk)) for chunk in chunks]
        )

    return [
        TrieLevel(
            np.zeros_like(unigrams),
            unigrams,
            quantise(model.smoothing.word_value(unigrams)),
        ),
        TrieLevel(
            np.cumsum(is_new_word) - 1,
            bigram_prev_word,
            compute_quantised_values(bigram_word, bigram_prev_word, bigram_count),
        ),
        TrieLevel(
            bigram_index,
            prev2_word,
            compute_quantised_values(
                word, prev_word, bigram_count[bigram_index], prev2_word, count
            ),
        ),
    ]


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: TrigramModel, corpus_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests per block and shard, holding each token's trigram and delta-encoded text index.

    Each request is capped at the block's proportional share of ``2 * shard_tokens``. Excess rows go to additional
    sub-partitions (``lane``), so lookups against a hot shard are spread over several tasks.
    """
    for block, ids in iter_blocks(batches):
        trigrams = _extract_trigrams(ids)
        order, shards, sizes = _group_by_shard(model.sharding.shard_of(*trigrams))
        max_request_rows = math.ceil(
            2
            * model.settings.shard_tokens
            * len(block["tokens"][0].as_buffer())
            / corpus_bytes
        )
        lane_counts = -(-sizes // max_request_rows)
        lane_ids = segment_positions(lane_counts)
        sizes = np.minimum(
            np.repeat(sizes, lane_counts) - lane_ids * max_request_rows,
            max_request_rows,
        )

        text_indices = np.cumsum(trigrams[1] == END_TOKEN_ID, dtype=ids.dtype) - 1
        rows = np.column_stack([*trigrams, text_indices]).take(order, axis=0)
        rows[:, 3] = _delta_encode(rows[:, 3], sizes)
        block_ids = np.full(len(lane_ids), block["block"][0].as_py())
        packed = pack_runs(rows.ravel(), 4 * sizes)
        yield pa.record_batch(
            {
                "shard": np.repeat(shards, lane_counts),
                "lane": lane_ids,
                "block": block_ids,
                "rows": packed,
            }
        )


def _process_lookup_requests(requests: pa.Table, model: TrigramModel) -> pa.Table:
    """Sum the token values per text for each request, encoding the sign of each sum in its lowest bit."""
    trie = Trie(model.shard_file(requests["shard"][0].as_py()))
    packed = requests["rows"].combine_chunks()
    responses = []
    for batch_slice in slice_batch_by_bytes(packed, 4 << 20):
        values, sizes = unpack_runs(packed[batch_slice])
        rows, sizes = values.reshape(-1, 4), sizes // 4
        token_values = np.empty(len(rows), np.int64)
        for chunk in np.array_split(
            argsort_rows(*rows.T[:3]), len(rows) // _CHUNK_SIZE + 1
        ):
            token_values[chunk] = _lookup_token_values(
                trie, model, *rows.take(chunk, axis=0).T[:3]
            )

        is_text_start = rows[:, 3] > 0
        is_text_start[lengths_to_offsets(sizes)[:-1]] = True
        sums = np.add.reduceat(token_values, np.flatnonzero(is_text_start))
        response_rows = np.column_stack(
            [rows[is_text_start, 3], 2 * np.abs(sums) + (sums < 0)]
        )
        responses.append(
            pack_runs(response_rows.ravel(), 2 * segment_sums(is_text_start, sizes))
        )
    return pa.table(
        {"for_block": requests["block"], "sums": pa.concat_arrays(responses)}
    )


def _lookup_token_values(
    trie: Trie,
    model: TrigramModel,
    word: np.ndarray,
    prev_word: np.ndarray,
    prev2_word: np.ndarray,
) -> np.ndarray:
    """Look up each token's quantised value, with a fallback for known words and hot bigrams missing from this shard."""
    fallback = model.smoothing.word_value(word)
    hot_indices, counts = model.sharding.hot_rows(word, prev_word)
    fallback[hot_indices] = model.smoothing.ngram_value(
        word[hot_indices], prev_word[hot_indices], counts
    )
    return trie.longest_match([word, prev_word, prev2_word], quantise(fallback))


def _score_block(
    block: pa.Table, responses: pa.Table, smoothing: Smoothing
) -> pa.Table:
    ids = token_ids(block["tokens"].combine_chunks())
    lengths = _text_lengths(ids)
    counts = smoothing.count(ids)
    response_values, sizes = unpack_runs(responses["sums"].combine_chunks())
    deltas, sums = response_values.reshape(-1, 2).T
    quantised_scores = np.bincount(
        _delta_decode(deltas, sizes // 2),
        np.where(sums & 1, -(sums >> 1), sums >> 1),
        len(lengths),
    )
    return pa.table(
        {
            "doc_id": block["keys"].combine_chunks().flatten(),
            "n_tokens": lengths,
            "n_known": segment_sums(counts > 0, lengths),
            "base_score": np.add.reduceat(
                np.log10(smoothing.unigram(counts)), lengths_to_offsets(lengths)[:-1]
            ),
            "score": np.minimum(quantised_scores / STEPS_PER_DECADE, 0),
        }
    )


def _text_lengths(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(ids == END_TOKEN_ID), prepend=-1)


def _extract_trigrams(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token and its two preceding tokens, nearest first. Context never crosses a text boundary."""
    prev_word = np.roll(ids, 1)
    return (
        ids,
        prev_word,
        np.where(prev_word == END_TOKEN_ID, END_TOKEN_ID, np.roll(ids, 2)),
    )


def _hash_bigram(word: np.ndarray, prev_word: np.ndarray) -> np.ndarray:
    return splitmix64_hash(
        word.astype(np.uint64) * 0x9E3779B97F4A7C15 + prev_word.astype(np.uint64)
    )


def _group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by shard, the distinct shard ids, and the row count of each shard."""
    order = np.argsort(shard_ids, kind="stable")
    group_starts = np.flatnonzero(segment_start_mask(shard_ids[order]))
    return (
        order,
        shard_ids[order[group_starts]].astype(np.int64),
        np.diff(group_starts, append=len(shard_ids)),
    )


def _delta_encode(sorted_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Delta-encode the values within each segment, leaving each segment's first value unchanged."""
    deltas = np.diff(sorted_values, prepend=0)
    segment_starts = lengths_to_offsets(lengths)[:-1]
    deltas[segment_starts] = sorted_values[segment_starts]
    return deltas


def _delta_decode(deltas: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
