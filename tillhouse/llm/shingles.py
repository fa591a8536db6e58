"""Word shingling, blocking keys that similar sets are guaranteed to share, and pairwise comparison within a tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    lengths_to_offsets,
    segment_start_mask,
    splitmix64_hash,
    split_words,
)

# The low bits of a blocking key store its size band.
BAND_MASK = 0xFF

_BAND_GROWTH = Fraction(3, 2)
_BITMAP_BITS_PER_SHINGLE = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad the end of each text so that short texts still fill one shingle.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = splitmix64_hash(hashes) + padded[offset : offset - width]

    starts = lengths_to_offsets(words.counts + width)[:-1]
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    shingles_per_text = (
        np.sort(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [shingles[segment_start_mask(shingles)] for shingles in shingles_per_text]


@dataclass(frozen=True)
class JaccardThreshold:
    """A similarity predicate: two sets match if their Jaccard similarity is at least ``threshold``."""

    threshold: Fraction

    def meeting_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any two matching sets share at least one.

        Two sets are compared in the size band of the smaller one. Each band splits the hash range into more
        partitions than a matching pair can have differing shingles, so at least one partition is identical in both
        sets (Deng, Li, Wen and Feng, 2015). A set with at most k differences from any match emits keys for only
        its k + 1 largest partitions, since these must include the largest identical partition.
        """
        size = len(shingles)
        if not size:
            return np.zeros(0, np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = -(-size * numerator // denominator)
        band, min_match_band = np.searchsorted(
            self._band_tops, [size, min_match_size]
        ).tolist()
        keys = self._fullest_parts(
            shingles, band, size * (denominator - numerator) // numerator + 1
        )
        if min_match_band < band:
            max_diff_from_smaller = (
                2 * size * (denominator - numerator) // (denominator + numerator)
            )
            keys = np.append(
                keys,
                self._fullest_parts(
                    shingles, min_match_band, max_diff_from_smaller + 1
                ),
            )
        return keys.view(np.int64)

    def links(
        self,
        shingle_sets: Sequence[np.ndarray],
        labels: np.ndarray,
        sides: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int]]:
        """Yield the label pairs of the matching sets in a tile. The sets must be sorted by ascending size.

        Pairs are skipped if their labels are equal or their ``sides`` do not sum to 0. If ``spanning`` is true,
        each match merges its two components under the smaller label, updating ``labels`` in place, so only
        edges between different components are considered.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitmaps = _build_bitmaps(shingle_sets, sizes)
        candidate_starts = np.searchsorted(sizes * denominator, sizes * numerator)
        for row, start in enumerate(candidate_starts.tolist()):
            candidates = start + np.flatnonzero(
                (labels[start:row] != labels[row]) & (sides[start:row] == -sides[row])
            )
            # The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
            hamming_distances = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
            size_sums = sizes[candidates] + sizes[row]
            unpruned_indices = np.flatnonzero(
                (size_sums - hamming_distances) // 2 * (numerator + denominator)
                >= size_sums * numerator
            )
            candidates = candidates[
                unpruned_indices[np.argsort(hamming_distances[unpruned_indices])]
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if (
                    _overlap(shingle_sets[candidate], shingle_sets[row])
                    * (numerator + denominator)
                    < (sizes[candidate] + sizes[row]) * numerator
                ):
                    continue
                min_label, max_label = sorted((labels[candidate], labels[row]))
                yield max_label, min_label
                if spanning:
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Bands are wide enough that matches fall in the same or an adjacent band."""
        upper_bounds = [16]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold)) + 1
            )
        return np.array(upper_bounds)

    def _fullest_parts(self, shingles: np.ndarray, band: int, count: int) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        # Extra partitions let even the band's largest sets skip their smallest ones, where unrelated sets would collide.
        n_partitions = (
            (int(self._band_tops[band]) * (denominator - numerator) // numerator + 1)
            * 5
            // 4
        )
        partition_sizes = np.bincount(
            ((shingles >> 32) * n_partitions >> 32).view(np.int64),
            minlength=n_partitions,
        )
        hash_sums = np.diff(
            np.append(np.uint64(0), np.cumsum(splitmix64_hash(shingles)))[
                lengths_to_offsets(partition_sizes)
            ]
        )
        keys = (
            splitmix64_hash(hash_sums + np.arange(n_partitions, dtype=np.uint64))
            & ~np.uint64(BAND_MASK)
            | band
        )
        return keys[np.argsort(-partition_sizes, kind="stable")[:count]]


def _build_bitmaps(shingle_sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set. Each bit is the parity of the shingles hashed to it (Sandes, Teodoro and Melo, 2020)."""
    n_bits = max(1 << int(_BITMAP_BITS_PER_SHINGLE * sizes[-1]).bit_length(), 64)
    parities = np.zeros(len(shingle_sets) * n_bits, np.uint8)
    bit_indices = np.repeat(np.arange(len(shingle_sets)) * n_bits, sizes) + (
        np.concatenate(shingle_sets) & n_bits - 1
    ).view(np.int64)
    np.add.at(parities, bit_indices, np.uint8(1))
    return np.packbits(parities & 1).view(np.uint64).reshape(len(shingle_sets), -1)


def _overlap(smaller: np.ndarray, larger: np.ndarray) -> int:
    return np.count_nonzero(larger[np.searchsorted(larger[:-1], smaller)] == smaller)
