"""Hierarchical Dirichlet smoothing of a trigram model (based on MacKay and Peto, 1995).

Where ``a`` is the prior strength of a context,

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + a(v) P(w)) / (c(v) + a(v))
    P(w | u v) = (c(u v w) + a(u v) P(w | v)) / (c(u v) + a(u v))

A context's back-off weight a / (c + a) is applied to the last token of the context instead of the next
token (Heafield, Koehn and Lavie, 2012). A text's total score is unchanged, and each token's score then depends
only on word counts and on n-grams that end in the same bigram, so the model can be sharded by that bigram.
"""

from dataclasses import dataclass

import numpy as np

# The id of the end-of-text token, which also serves as the context of a text's first word.
END_TOKEN_ID = 0


def unknown_id(vocab_size: int) -> int:
    """Return the id shared by all out-of-vocabulary words."""
    return max(vocab_size, END_TOKEN_ID + 1)


@dataclass(frozen=True)
class Smoothing:
    """Unigram counts and prior hyperparameters for smoothing.

    Word ids are assigned by descending count, so the counts run-length encode into fewer than sqrt(2 N) + 3 runs.

    Attributes:
        first_ids: The first word id of each run. The last run has count 0 and starts after the known words.
        counts: The count shared by the words in each run.
        strength, growth: A context with expected count ``e`` under the unigram model has prior strength
            ``strength * (1 + e) ** growth``, because its number of distinct successors follows Heaps' law.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    strength: float
    growth: float

    @property
    def distinct_tokens(self) -> int:
        """The vocabulary size, V."""
        return int(self.first_ids[-1])

    @property
    def unknown_id(self) -> int:
        return unknown_id(self.distinct_tokens)

    @property
    def tokens(self) -> int:
        """The total token count, N."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(self.first_ids, ids, side="right") - 1
        ].astype(float)

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """Return the unigram probability P(w) for words with the given count."""
        return (count + 1) / (self.tokens + self.distinct_tokens + 1)

    def word_value(self, word: np.ndarray) -> np.ndarray:
        """Return the log10 score of a token whose bigram is unseen."""
        count = self.count(word)
        return np.log10(self.unigram(count) * self._backoff(count, count))

    def ngram_value(
        self,
        word: np.ndarray,
        prev_word: np.ndarray,
        bigram_count: np.ndarray,
        prev_prev_word: np.ndarray | None = None,
        trigram_count: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 score of a token whose bigram, and optionally trigram, has been observed."""
        word_count = self.count(word)
        prev_count = self.count(prev_word)
        mass = self.unigram(word_count) + bigram_count / self._prior(prev_count)
        if prev_prev_word is not None:
            prior = self._prior(self.count(prev_prev_word) * prev_count / self.tokens)
            mass += (
                (prev_word != END_TOKEN_ID)
                * trigram_count
                / (prior * self._backoff(prev_count, prev_count))
            )
        bigram_backoff = self._backoff(
            bigram_count * (word != END_TOKEN_ID), prev_count * word_count / self.tokens
        )
        return np.log10(mass * self._backoff(word_count, word_count) * bigram_backoff)

    def _prior(self, expected_count: np.ndarray) -> np.ndarray:
        return self.strength * (1 + expected_count) ** self.growth

    def _backoff(self, count: np.ndarray, expected_count: np.ndarray) -> np.ndarray:
        prior = self._prior(expected_count)
        return prior / (count + prior)
