"""Compressed integer sequences that support vectorised lookups without decompression.

Each is stored as an array of 64-bit words with its dimensions in a header, so it can be a view of a
memory-mapped file.
"""

import numpy as np

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table: entry 8 * byte + k is the position of the byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").ravel()


class PackedInts:
    """A bit-packed array of fixed-width integers."""

    def __init__(self, words: np.ndarray):
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        values = values.astype(np.uint64) & (1 << width) - 1
        word_index, shift = _word_and_bit(np.arange(len(values)) * width)
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        np.add.at(words, word_index + 1, values << shift)
        np.add.at(words, word_index + 2, values >> 1 >> 63 - shift)
        return words

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = _word_and_bit(indices * self.width)
        bits = (
            self._words[word_index] >> shift
            | self._words[word_index + 1] << 1 << 63 - shift
        )
        return (bits & (1 << self.width) - 1).view(np.int64)


class EliasFano:
    """Elias-Fano encoding of a non-empty, non-decreasing sequence, using about 2 + log2(max / length) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: a 0 marks the start of each
    bucket, followed by a 1 for each value in that bucket.
    """

    def __init__(self, words: np.ndarray):
        self.size, self._buckets, num_high_words = words[:3].tolist()
        self._high = words[3 : 3 + num_high_words]
        self._low = PackedInts(words[3 + num_high_words :])
        popcounts = np.bitwise_count(self._high).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(num_high_words) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        # An empty sentinel bucket handles searches beyond the maximum value.
        num_buckets = (int(values[-1]) >> low_width) + 2
        high_bits = np.zeros(((len(values) + num_buckets) // 64 + 1) * 64, bool)
        high_bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        high_words = np.packbits(high_bits, bitorder="little").view("<u8")
        header = np.array([len(values), num_buckets, len(high_words)], np.uint64)
        return np.concatenate(
            [header, high_words, PackedInts.encode(values, low_width)]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1 << self._low.width
            | self._low[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``size`` if none) and a mask of exact matches."""
        bucket = np.minimum(targets >> self._low.width, self._buckets - 1)
        target_low_bits = targets & (1 << self._low.width) - 1
        start = self._select(bucket, ones=False) - bucket
        end = self._select(bucket + 1, ones=False) - bucket - 1
        is_match = np.zeros(len(targets), bool)
        pending = np.flatnonzero(start < end)
        while len(pending):
            left = start[pending]
            right = end[pending]
            search_key = target_low_bits[pending]
            mid = (left + right) >> 1
            mid_key = self._low[mid]
            left = np.where(mid_key < search_key, mid + 1, left)
            right = np.where(mid_key < search_key, right, mid)
            start[pending], end[pending] = left, right
            is_match[pending] |= mid_key == search_key
            pending = pending[np.flatnonzero(left < right)]
        return start, is_match

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the 1 bit with each rank, or of the 0 bit if ``ones`` is false."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        word = self._high[word_index] if ones else ~self._high[word_index]
        rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(word & (1 << half_width) - 1)
            in_upper_half = (rank >= lower_count).view(np.uint8)
            rank -= lower_count * in_upper_half
            word >>= in_upper_half * half_width
            bit_offset += in_upper_half * half_width
        return (
            64 * word_index
            + bit_offset
            + _SELECT_IN_BYTE[(word & 255).view(np.int64) * 8 + rank]
        )


def _word_and_bit(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)
