"""A weighted backoff automaton over the n-grams of one block of texts.

Every n-gram is a state. It is reached from its prefix (the n-gram without its last word) by an arc
weighted with its smoothed log-probability. Its failure arc leads to its suffix (the n-gram without
its first word) and carries the backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from raintide.llm.arrays import sizes_to_offsets, extend_hash, factorise

# End-of-text token, which also serves as the start context for the next text.
END_TOKEN = 0

ROOT_STATE = 0

# A token stream is split into segments of this length, which are traversed in lockstep.
_SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation, with a weight that depends on the history count.

    For a history seen c times, the lower-order model has weight ``1 / (1 + c^growth / doubt)``.
    By Heaps' law, this approximates how the probability of an unseen next word decays with c.
    """

    order: int = 3
    doubt: float = 4.0
    growth: float = 0.25

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order model, which is 1 for an unseen history."""
        return 1 / (1 + history_counts**self.growth / self.doubt)


@dataclass(frozen=True)
class NgramTrie:
    """A trie of the distinct n-grams in a token stream, numbered by length; node 0 is the root.

    Attributes:
        parents, words: Each node's prefix (the n-gram without its last word) and last word.
        suffixes: Each node's suffix (the n-gram without its first word).
        counts: Each node's number of occurrences among the counted tokens.
        levels: The slice of nodes for each n-gram length, starting with unigrams.
    """

    parents: np.ndarray
    words: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray
    levels: list[slice]

    @classmethod
    def of(cls, tokens: np.ndarray, count_mask: np.ndarray, order: int) -> "NgramTrie":
        """Build a trie from a stream of dense token ids. No n-gram crosses an ``END_TOKEN``."""
        word_bits = int(tokens.max()).bit_length()
        levels, sizes = [np.zeros((4, 1), np.int32)], [1]

        # For each token, the (n-1)-gram that ends just before it and the one that ends at it.
        prefix_ids = suffix_ids = np.zeros(len(tokens), np.int32)
        for length in range(1, order + 1):
            has_prefix = prefix_ids >= 0
            keys, codes = factorise(
                (prefix_ids.astype(np.int64) << word_bits | tokens)[has_prefix]
            )
            parents, words, suffixes, counts = level = np.empty(
                (4, len(keys)), np.int32
            )
            parents[:], words[:] = keys >> word_bits, keys & (2**word_bits - 1)
            suffixes[codes] = suffix_ids[has_prefix]
            counts[:] = np.bincount(codes[count_mask[has_prefix]], minlength=len(keys))

            suffix_ids = np.full(len(tokens), -1, np.int32)
            suffix_ids[has_prefix] = codes + sum(sizes)
            prefix_ids = np.roll(
                (
                    suffix_ids
                    if length == 1
                    else np.where(tokens == END_TOKEN, -1, suffix_ids)
                ),
                1,
            )
            levels.append(level)
            sizes.append(len(keys))
        return cls(
            *np.hstack(levels),
            [slice(*pair) for pair in pairwise(sizes_to_offsets(sizes)[1:])]
        )

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a hash for each node that is stable across blocks."""
        hashes = np.zeros(len(self.words), np.uint64)
        for level in self.levels:
            hashes[level] = extend_hash(
                hashes[self.parents[level]], word_hashes[self.words[level]]
            )
        return hashes


class BackoffAutomaton:
    """The states and arcs of a corpus language model that are reachable from one trie's texts.

    ``totals`` holds each node's corpus-wide count, with the total token count at the root.
    The root has an arc for every word; out-of-vocabulary words are treated as a single unknown
    word with count 1. Other states only have arcs for observed n-grams.
    """

    def __init__(self, trie: NgramTrie, totals: np.ndarray, smoothing: Smoothing):
        unigrams = trie.levels[0]
        highest_order = trie.levels[-1]
        backoffs = smoothing.backoff(totals[: highest_order.start])
        probs = np.maximum(totals, 1) / (totals[ROOT_STATE] + 1)
        for level in trie.levels[1:]:
            parents = trie.parents[level]
            mle_probs = totals[level] / np.maximum(totals[parents], 1)
            probs[level] = mle_probs + backoffs[parents] * (
                probs[trie.suffixes[level]] - mle_probs
            )

        targets = np.arange(len(totals), dtype=np.int32)
        targets[highest_order] = trie.suffixes[highest_order]
        targets[trie.words == END_TOKEN] = targets[unigrams.start + END_TOKEN]
        has_arc = totals > 0
        has_arc[ROOT_STATE], has_arc[unigrams] = False, True

        self.vocabulary_size = np.int64(unigrams.stop)
        self.memory = len(trie.levels) - 1
        self.arcs = pd.Index(
            (trie.parents * self.vocabulary_size + trie.words)[has_arc]
        )
        self.targets = targets[has_arc]
        self.weights = np.log10(probs[has_arc])
        self.failures = trie.suffixes[: highest_order.start]
        self.failure_weights = np.log10(backoffs)

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, using one left-to-right traversal.

        A state depends only on the last ``self.memory`` tokens, so replaying those before each
        segment starts it in the state in which the previous segment ends.
        """
        padded = np.pad(
            tokens,
            (self.memory, -len(tokens) % _SEGMENT_LENGTH),
            constant_values=END_TOKEN,
        )
        starts = np.arange(0, len(tokens), _SEGMENT_LENGTH)
        states = np.full(len(starts), ROOT_STATE)
        log_probs = [
            self._advance(states, padded[starts + n])
            for n in range(self.memory + _SEGMENT_LENGTH)
        ]
        return np.column_stack(log_probs[self.memory :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, backing off until an arc matches; return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.vocabulary_size + tokens[pending]
            )
            has_arc = arcs >= 0
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return weights
