"""Smooth, quantize and encode one shard's n-grams within the task that holds their counts.

With a discount D, and h' denoting the history h without its oldest word,

    P(w | h) = max(count(h w) - D, 0) / count(h) + backoff(h) * P(w | h')

where backoff(h) is the probability mass removed by discounting. A context stores its log backoff
weight, and a successor stores the log ratio of its probability to the backed-off probability. A
token's score is then its unigram score plus the sum of all matching entries, whichever shards hold them.
"""

from collections.abc import Callable

import numpy as np

from ticketloom.llm.arrays import lengths_to_offsets
from ticketloom.llm.elias_fano import EliasFano
from ticketloom.llm.lexicon import NO_WORD, Lexicon
from ticketloom.llm.ngram_trie import Alphabet, Edges, TrieLevel, TrieShard

# Base-10 logarithms are rounded to multiples of this step.
QUANTIZATION_STEP = 1 / 256


def _quantize_log10(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) / QUANTIZATION_STEP).astype(np.int64)


def smooth_shard(
    ngrams: np.ndarray,
    counts: np.ndarray,
    lexicon: Lexicon,
    split_backoffs: dict[int, float],
    unigram_probability: Callable[[np.ndarray], np.ndarray],
    discount: float,
) -> TrieShard:
    """Build a smoothed trie from ``ngrams`` and their ``counts``, which also include cross-shard totals.

    An n-gram without a pivot holds the count of an unranked word. For a split pivot, global bigram
    counts arrive as n-grams without an earlier word, and the backoff weight is in ``split_backoffs``.
    """
    alphabet = Alphabet.of(ngrams, len(lexicon.counts))
    rows = np.flatnonzero(ngrams[0] != NO_WORD)
    word_counts = np.pad(lexicon.counts, (0, len(alphabet.sparse)))
    word_counts[alphabet.labels(ngrams[-1, ngrams[0] == NO_WORD])] = counts[
        ngrams[0] == NO_WORD
    ]

    split_pivots = np.array(list(split_backoffs), np.int64)
    pivots = np.append(alphabet.labels(ngrams[0, rows]), split_pivots)
    contexts = Edges.of(np.zeros_like(pivots), pivots)
    nodes, split_nodes = np.split(contexts.places, [len(rows)])
    labels = alphabet.labels(ngrams[-1, rows])
    weights = (counts * lexicon.is_at_home(ngrams))[rows]
    lower_order_probs = unigram_probability(word_counts[labels])
    parent_count = 1

    context_levels = []
    successor_levels = []
    pivot_counts = None
    for context_length in range(1, len(ngrams)):
        successors = Edges.of(nodes, labels)
        num_contexts = len(contexts.labels)
        ngram_counts = np.bincount(successors.places, weights)
        totals = np.bincount(successors.parents, ngram_counts, num_contexts)
        backoffs = np.bincount(
            successors.parents, np.minimum(ngram_counts, discount), num_contexts
        ) / np.maximum(totals, 1)
        if context_length == 1:
            totals[split_nodes], backoffs[split_nodes] = lexicon.counts[
                split_pivots
            ], list(split_backoffs.values())
            pivot_counts = EliasFano.of(lengths_to_offsets(totals.astype(np.int64)))

        backoff_probs = np.empty(len(ngram_counts))
        backoff_probs[successors.places] = lower_order_probs
        backoff_probs *= backoffs[successors.parents]
        probabilities = (
            np.maximum(ngram_counts - discount, 0) / totals[successors.parents]
            + backoff_probs
        )
        context_levels.append(
            TrieLevel.of(contexts, _quantize_log10(backoffs), parent_count)
        )
        successor_levels.append(
            TrieLevel.of(
                successors, _quantize_log10(probabilities / backoff_probs), num_contexts
            )
        )

        if context_length + 1 < len(ngrams):
            has_longer_context = ngrams[context_length, rows] != NO_WORD
            rows = rows[has_longer_context]
            nodes = nodes[has_longer_context]
            suffixes = successors.places[has_longer_context]
            labels = (
                suffixes
                - lengths_to_offsets(
                    np.bincount(successors.parents, minlength=num_contexts)
                )[nodes]
            )
            contexts = Edges.of(nodes, alphabet.labels(ngrams[context_length, rows]))
            parent_count = num_contexts
            nodes = contexts.places
            weights = counts[rows]
            lower_order_probs = probabilities[suffixes]
    return TrieShard(alphabet, pivot_counts, context_levels, successor_levels)
