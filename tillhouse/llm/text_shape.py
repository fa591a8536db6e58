"""Features that distinguish prose from low-quality text in any language with space-delimited words."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import get_bytes_and_offsets, segment_start_mask, split_words

# Byte classes to count. Lowercase letters and non-ASCII bytes fall into a final catch-all class.
_BYTE_CLASSES = (
    string.whitespace,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>@^~=+_/\\[]{}`",
)
_CLASS_BY_BYTE = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES):
    _CLASS_BY_BYTE[list(_members.encode())] = _kind

SHARE_KNOTS = (0, 0.03, 0.1, 0.3, 0.6, 1)
_SENTENCE_END = r"[.!?。…][\"'”»)]?\s*$"


def extract_shape_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per text, covering length, character classes and repetition."""
    data, offsets = get_bytes_and_offsets(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
        + _CLASS_BY_BYTE[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    non_space_bytes = np.maximum(class_counts[:, 1:].sum(axis=1), 1)

    words = split_words(texts)
    word_count = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_masks = (
        word_lengths == 1,
        (word_lengths == 2) | (word_lengths == 3),
        ~segment_start_mask(words.owners, words.codes),
        words.in_repeated_window(3),
    )
    ratios = [
        *(class_counts[:, 1:-1].T / non_space_bytes),
        *(words.total(mask) / word_count for mask in word_masks),
    ]
    return np.column_stack(
        [
            piecewise_linear_basis(words.counts, (0, 3, 8, 20, 60, 300)),
            piecewise_linear_basis(non_space_bytes / word_count, (2, 4, 6, 8, 12, 30)),
            *(piecewise_linear_basis(ratio, SHARE_KNOTS) for ratio in ratios),
            has_sentence_ending(texts),
        ]
    )


def has_sentence_ending(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _SENTENCE_END).to_numpy(zero_copy_only=False)


def piecewise_linear_basis(values: np.ndarray, knots: Sequence[float]) -> np.ndarray:
    """Return one 0-to-1 ramp column per interval between ``knots``, so a linear model can fit nonlinear effects."""
    knots = np.asarray(knots, np.float32)
    return np.clip(
        (values.astype(np.float32)[:, None] - knots[:-1]) / np.diff(knots), 0, 1
    )
