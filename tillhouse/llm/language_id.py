"""Language identification with a byte-level convolutional network applied to sliding windows over the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    segment_positions,
    get_bytes_and_offsets,
    struct_array,
)
from tillhouse.llm.byte_network import (
    SPAN,
    WINDOW,
    ByteNetwork,
    extract_windows,
    train_network,
)
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.tasks import map_text_batches, sanitise_text
from tillhouse.llm.training import balanced_sample

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Windows overlap so that the widest filter covers every position in the text.
_STRIDE = WINDOW - SPAN + 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language of each output class. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.network and has_letter.any():
            probabilities = self._language_shares(texts.filter(has_letter))
            class_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            lang_score=scores,
        )

    def _language_shares(self, texts: pa.Array) -> np.ndarray:
        """Average each text's window probabilities, weighted by the number of bytes each window contributes."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        window_counts = -(-np.diff(offsets) // _STRIDE)
        window_starts = (
            np.repeat(offsets[:-1], window_counts)
            + segment_positions(window_counts) * _STRIDE
        )
        remaining_bytes = np.repeat(offsets[1:], window_counts) - window_starts
        probabilities = self.network.probabilities(
            extract_windows(data, window_starts, remaining_bytes)
        )
        weighted_sums = np.add.reduceat(
            probabilities * np.minimum(remaining_bytes, _STRIDE)[:, None],
            lengths_to_offsets(window_counts)[:-1],
        )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def train_language_identifier(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_examples: int = 8000,
    example_chars: int = 1000,
    steps: int = 1200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on up to ``max_examples`` rows, roughly balanced across languages.

    Each row contributes a substring of up to ``example_chars`` characters from a pseudo-random offset. Rows with
    no language label or no letters are skipped, and duplicates count once. With no training examples, the model
    labels every text as undetermined.
    """
    rows = labelled_df.select(
        sanitise_text(text).alias("text"), F.col(language).alias("language")
    )
    n_start_positions = F.greatest(F.length("text") - example_chars + 1, F.lit(1))
    snippet = F.substring(
        "text", F.pmod(F.hash("text"), n_start_positions) + 1, example_chars
    )
    snippets = rows.filter(F.col("text").rlike(_LETTER)).withColumn("text", snippet)
    examples = balanced_sample(snippets, "language", max_examples).toArrow()
    if not len(examples):
        return LanguageIdentifier((), None)
    languages, class_ids = np.unique(
        examples["language"].to_numpy(), return_inverse=True
    )
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(examples["text"].combine_chunks())
    )
    return LanguageIdentifier(
        tuple(languages), train_network(data, offsets, class_ids, steps, seed)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` columns, computed only from each row's full text, without a shuffle.

    The score is the predicted language's mean probability over the text, in [0, 1], so mixed-language texts score
    low. Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` with a
    score of 0. Duplicate rows get identical results, and empty input produces empty output.
    """
    result_type = "struct<lang_pred: string, lang_score: double>"
    return with_struct_fields(
        documents,
        map_text_batches(documents.sparkSession, identifier.predict, result_type, text),
    )
