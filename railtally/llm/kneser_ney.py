"""Two interpolated Kneser-Ney bigram models over a shared vocabulary, compared per word.

For each class, with a discount D:

    P(word | history) = (max(count(history, word) - D, 0) + backoff_mass(history) P(word)) / count(history)
    P(word)           = (max(continuation(word) - D, 0) + backoff_mass P_shared(word)) / total continuations

``backoff_mass`` is the count mass removed by discounting, and ``continuation`` is the mass removed
from the bigrams ending in the word: D per distinct history, as in Kneser and Ney (1995), plus the
full count of each pruned bigram (Siivola, Hirsimäki and Virpioja 2007). ``P_shared`` pools both
classes.

When fitted independently, the two models differ mostly by sampling noise, which over a whole text
outweighs the few discriminative words. Bigrams are therefore pruned, and a word's backoff counts
are pooled across classes, unless document frequencies show that usage really differs by class.
"""

from math import lgamma
from typing import NamedTuple

import numpy as np
import pandas as pd

# Prior odds that an n-gram's usage differs between the classes.
_PRIOR_ODDS = 1e-3


class NgramCounts(NamedTuple):
    """Occurrence count and document frequency of each n-gram. Columns are classes 0 and 1."""

    occurrences: np.ndarray
    texts: np.ndarray


class BigramModels(NamedTuple):
    """Parameters of both models. Every array except ``bigrams`` has one column per class."""

    bigrams: np.ndarray
    bigram_chance: np.ndarray
    backoff: np.ndarray
    word_chance: np.ndarray

    def log_ratios(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of class 1 to class 0 for each word after the first."""
        bigram_llr, backoff_llr, word_llr = (
            np.log(table[:, 1] / table[:, 0]) for table in self[1:]
        )
        ratios = backoff_llr[word_ids[:-1]] + word_llr[word_ids[1:]]
        indices = pd.Index(self.bigrams).get_indexer(
            encode_bigrams(word_ids, len(word_llr))
        )
        is_known = indices >= 0
        ratios[is_known] = bigram_llr[indices[is_known]]
        return ratios


def encode_bigrams(word_ids: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Encode each pair of adjacent word IDs as a single integer."""
    return word_ids[:-1].astype(np.int64) * vocabulary_size + word_ids[1:]


def fit_bigram_models(
    unigrams: NgramCounts, codes: np.ndarray, bigrams: NgramCounts, discount: float
) -> BigramModels:
    """Fit both models from all unigram counts and the counts of the bigrams encoded in ``codes``."""
    exposure = unigrams.texts.sum(axis=0)
    keep_mask = is_telling(bigrams.texts, exposure)
    history, word = np.divmod(codes[keep_mask], len(unigrams.texts))
    discounted = np.maximum(bigrams.occurrences[keep_mask] - discount, 0)
    backoff_mass = unigrams.occurrences.astype(float)
    continuation = unigrams.occurrences.astype(float)
    np.subtract.at(backoff_mass, history, discounted)
    np.subtract.at(continuation, word, discounted)

    class_specific_prob = _class_specific_probability(unigrams.texts, exposure)[:, None]
    class_mass = class_specific_prob * np.maximum(continuation - discount, 0)
    pooled = (continuation - class_mass).sum(axis=1, keepdims=True) + discount
    class_mass /= np.maximum(continuation.sum(axis=0), discount)
    word_prob = class_mass + (1 - class_mass.sum(axis=0)) * pooled / pooled.sum()

    history_counts = np.maximum(unigrams.occurrences, 1)
    backoff = np.where(unigrams.occurrences > 0, backoff_mass / history_counts, 1.0)
    bigram_prob = (
        discounted / history_counts[history] + backoff[history] * word_prob[word]
    )
    return BigramModels(codes[keep_mask], bigram_prob, backoff, word_prob)


def is_telling(texts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return a mask of the bigrams that are discriminative enough to keep when pruning.

    ``exposure`` is the per-class sum of the document frequencies (``texts``) of all words.
    """
    return _class_specific_probability(texts, exposure) > 0.5


def _class_specific_probability(texts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each n-gram has its own class distribution.

    Compares a class proportion with a uniform prior against the pooled proportion of all n-grams.
    """
    log_factorial = np.array(
        [lgamma(n + 1) for n in range(texts.sum(axis=1).max(initial=0) + 2)]
    )
    specific_loglik = (
        log_factorial[texts].sum(axis=1) - log_factorial[texts.sum(axis=1) + 1]
    )
    pooled_loglik = texts @ np.log((exposure + 1) / (exposure + 1).sum())
    return sigmoid(specific_loglik - pooled_loglik + np.log(_PRIOR_ODDS))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
