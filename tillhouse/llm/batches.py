"""NumPy and Arrow helpers for processing batches inside Spark tasks. Input texts must be non-null."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: The distinct words.
        codes: The index of each word in ``vocabulary``.
        owners: The index of the text that contains each word.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return segment_sums(word_values, self.counts)

    def in_repeated_window(self, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        num_windows = max(len(self.codes) - n + 1, 0)
        starts = np.flatnonzero(self.owners[:num_windows] == self.owners[n - 1 :])
        ngram_ids = factorize_rows(
            self.owners[starts], *[self.codes[starts + offset] for offset in range(n)]
        )
        duplicate_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        mask = np.zeros(len(self.codes), bool)
        for offset in range(n):
            mask[duplicate_starts + offset] = True
        return mask


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_ids = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def slice_batch_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> list[slice]:
    """Split a batch into row slices of similar byte size, each exceeding ``max_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(texts))
    )
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def segment_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers. Several times faster than ``np.lexsort``."""
    sort_keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(sort_keys.max(initial=0)) + 1) * radix >= 1 << 63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * radix + column
    return np.argsort(sort_keys)


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct row of 32-bit integers, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    packed = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
