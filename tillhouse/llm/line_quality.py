"""Quality filtering: heuristics for short or repetitive documents, and a sequence model for boilerplate detection.

A linear-chain conditional random field (CRF) labels each non-blank line as content or boilerplate. A document
is kept if it passes the heuristics and a large enough fraction of its characters is in content lines.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    list_array,
    segment_positions,
    get_bytes_and_offsets,
    factorize_rows,
    segment_sums,
    split_words,
    struct_array,
)
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.tasks import map_text_batches
from tillhouse.llm.text_shape import (
    SHARE_KNOTS,
    piecewise_linear_basis,
    extract_shape_features,
)
from tillhouse.llm.training import balanced_sample

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 5
# Common phrases in legal and site notices.
_NOTICE_PATTERN = (
    r"(?i)©|copyright|all rights reserved|licensed under|license-identifier|cookies|privacy policy"
    r"|terms of (use|service)|subscribe|sign (in|up)|log in|read more|share this|javascript"
)
_MAX_NOTICE_LENGTH = 200


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive limits on a document's word count, percentage of repeated words and content fraction."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


@dataclass(frozen=True)
class _LineBatch:
    """The non-blank lines of a batch of texts. ``counts`` is per text; all other fields are per line."""

    texts: pa.Array
    counts: np.ndarray
    chars: np.ndarray
    repeated: np.ndarray
    notice: np.ndarray


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 3000,
    max_lines: int = 40,
) -> LinearChainCRF:
    """Train the line CRF on at most ``max_examples`` documents that ``labels`` marks as good (1) or bad (0).

    Each example contributes a sequence of at most ``max_lines`` lines. A line is labelled as content if its document
    is good, unless it duplicates an earlier line or is a short notice. Rows with a null label or key are ignored.
    If there are no positive examples, training is skipped and the model labels every line as content.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("good")
    ).dropna()
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = balanced_sample(
        valid_labels.join(texts.select("key").distinct(), "key", "left_semi"),
        "good",
        max_examples,
    )
    sequence_col = map_text_batches(
        documents.sparkSession,
        partial(_build_training_sequences, max_lines=max_lines),
        "struct<features: array<float>, plain: array<boolean>>",
        "text",
    )
    examples = (
        texts.join(F.broadcast(sample), "key")
        .select("key", "good", sequence_col.alias("stretch"))
        .groupBy("key", "good")
        .agg(F.min("stretch").alias("stretch"))
        .select("key", "good", "stretch.*")
        .toArrow()
        .sort_by([("key", "ascending"), ("good", "ascending")])
    )
    is_candidate = examples["plain"].combine_chunks()
    n_features = _extract_line_features(_split_lines(pa.array([""]))).shape[1]
    lengths = pc.list_value_length(is_candidate).to_numpy()
    is_content = is_candidate.flatten().to_numpy(zero_copy_only=False) & np.repeat(
        examples["good"].to_numpy(), lengths
    )
    if not is_content.any():
        return LinearChainCRF(np.zeros(n_features), np.zeros((2, 2)))
    return fit_crf(
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features),
        lengths,
        is_content,
    )


def apply_quality_rules(
    documents: DataFrame,
    model: LinearChainCRF,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add document-level quality metrics and a pass/fail flag, without a shuffle.

    The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in 5-grams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``line_is_content``: the predicted label of each non-blank line;
    - ``content_share``: the characters in content lines as a fraction of those in all non-blank lines;
    - ``kept``: not ``base_failed``, and ``content_share`` meets the minimum. All thresholds are inclusive.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Duplicate rows get identical results,
    and empty input produces empty output.
    """
    result_type = (
        "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
        "base_failed: boolean, line_is_content: array<boolean>, content_share: double, kept: boolean>"
    )
    evaluate_batch = partial(_evaluate_quality, model=model, limits=limits)
    return with_struct_fields(
        documents,
        map_text_batches(documents.sparkSession, evaluate_batch, result_type, text),
    )


def _evaluate_quality(
    texts: pa.Array, model: LinearChainCRF, limits: QualityThresholds
) -> pa.Array:
    words = split_words(texts)
    lines = _split_lines(texts)
    text_bytes, offsets = get_bytes_and_offsets(texts)
    n_repeat_words = words.total(words.in_repeated_window(_REPEAT_WINDOW))
    base_failed = (words.counts < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * words.counts
    )
    is_content = model.decode(_extract_line_features(lines), lines.counts)
    content_share = segment_sums(lines.chars * is_content, lines.counts) / np.maximum(
        segment_sums(lines.chars, lines.counts), 1
    )
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[text_bytes]), offsets)
        ),
        n_dup_lines=segment_sums(lines.repeated, lines.counts),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        line_is_content=list_array(is_content, lines.counts),
        content_share=content_share,
        kept=~base_failed & (content_share >= limits.min_content_share),
    )


def _split_lines(texts: pa.Array) -> _LineBatch:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    lines = lines.filter(is_non_blank)
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            factorize_rows(text_indices, lines.dictionary_encode().indices.to_numpy()),
            return_index=True,
        )[1]
    ] = False
    line_lengths = pc.utf8_length(lines).to_numpy()
    is_notice = line_lengths <= _MAX_NOTICE_LENGTH
    is_notice[is_notice] = pc.match_substring_regex(
        lines.filter(is_notice), _NOTICE_PATTERN
    ).to_numpy(zero_copy_only=False)
    return _LineBatch(
        lines,
        np.bincount(text_indices, minlength=len(texts)),
        line_lengths,
        is_duplicate,
        is_notice,
    )


def _extract_line_features(lines: _LineBatch) -> np.ndarray:
    positions = segment_positions(lines.counts)
    share_of_text = lines.chars / np.repeat(
        segment_sums(lines.chars, lines.counts), lines.counts
    )
    return np.column_stack(
        [
            extract_shape_features(lines.texts),
            piecewise_linear_basis(share_of_text, SHARE_KNOTS),
            lines.repeated,
            lines.notice,
            positions == 0,
            positions == np.repeat(lines.counts, lines.counts) - 1,
            np.ones(len(positions), bool),
        ]
    )


def _build_training_sequences(texts: pa.Array, max_lines: int) -> pa.Array:
    """Return features for each text's middle lines, and flag those that are neither duplicates nor notices."""
    lines = _split_lines(texts)
    lengths = np.minimum(lines.counts, max_lines)
    positions = segment_positions(lines.counts) - np.repeat(
        (lines.counts - lengths) // 2, lines.counts
    )
    in_window = (positions >= 0) & (positions < max_lines)
    features = _extract_line_features(lines)[in_window]
    return struct_array(
        features=list_array(features.ravel(), lengths * features.shape[1]),
        plain=list_array(~(lines.repeated | lines.notice)[in_window], lengths),
    )
