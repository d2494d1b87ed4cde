"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of n-gram hashes."""

from dataclasses import dataclass

import numpy as np

from showtally.llm.arrays import find_sorted, splitmix64

# Characters unseen in training back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= 0x9E3779B97F4A7C15
        hashes += column
    return splitmix64(hashes)


@dataclass(frozen=True)
class NgramLevel:
    """One order of a model: discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Estimate a model's levels, lowest order first, from distinct highest-order n-grams and their counts.

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram. Each order uses
    Ney's discount estimate, clipped to reserve probability mass for unseen n-grams.
    """
    levels = []
    while ngrams.shape[1]:
        n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.95)
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = hash_ngrams(ngrams)
        probs = (counts - discount) / totals[context_ids]
        sort_idx = np.argsort(hashes)
        levels.append(
            NgramLevel(
                hashes[sort_idx],
                probs[sort_idx],
                contexts,
                discount * np.bincount(context_ids) / totals,
            )
        )
        _, first_idx, counts = np.unique(
            hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    return levels[::-1]


def compute_surprisals(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), 1):
        # Deduplicating and sorting the hashes reduces the lookups to a single ordered pass over each array.
        hashes, first_idx, ngram_ids = np.unique(
            hash_ngrams(ngrams[:, -order:]), return_index=True, return_inverse=True
        )
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[first_idx, -order:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels):
            model_probs *= _lookup_or_default(
                level.contexts, level.leftovers, contexts, 1.0
            )[context_ids][ngram_ids]
            model_probs += _lookup_or_default(level.grams, level.shares, hashes, 0.0)[
                ngram_ids
            ]
    return -np.log2(probs)


def _lookup_or_default(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    found, indices = find_sorted(keys, queries)
    result = np.full(len(queries), default)
    result[found] = values[indices]
    return result
