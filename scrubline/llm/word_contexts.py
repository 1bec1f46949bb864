"""The upper part of a probabilistic suffix tree: which word follows the words before it.

A context is one or more frequent words in a row. It is kept only if the words that follow it differ
from those that follow its shorter end. A word's probability comes from the longest kept context that it
is known to follow; each longer one passes on what its own words leave over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAST_DIVERGENCE = 0.01
#: Taken off every count, and left to all that was not counted.
DISCOUNT = 0.75
#: The rank of the mark that ends each text; a context reaches back to it at most.
END_RANK = 1


@dataclass(frozen=True)
class Level:
    """Contexts of one length. Places start at 1; place 0 stands for what is unknown."""

    keys: np.ndarray  # context and next word, sorted; a place in it is that longer context's number
    chances: np.ndarray  # by place: log10 probability of the next word, or nan where a shorter context gives it
    rest: np.ndarray  # by context: log10 factor for the words that it does not know


def _place(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place + 1, 0)


class WordContexts:
    """Words are given by rank: 1 ends a text, 0 is any word without a rank, and ranks up to `frequent` form contexts."""

    def __init__(self, chances: np.ndarray, counts: np.ndarray, frequent: int):
        self.frequent, self.levels = frequent, []
        self._alone = np.concatenate([[0.0], chances])
        self._times = np.concatenate([[0], counts[:frequent]])
        self._words = [np.arange(frequent + 1)]

    def _walk(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By length: each word's context, that context with the word as one key, and the key's place."""
        words = np.where(ranks <= self.frequent, ranks, 0)
        context = np.concatenate([[END_RANK], words[:-1]])
        for keys in [*(level.keys for level in self.levels), np.zeros(0, np.int64)]:
            own = np.where((context > 0) & (words > 0), context << 32 | words, 0)
            place = _place(keys, own)
            yield context, own, place
            context = np.concatenate([[0], np.where(words == END_RANK, 0, place)[:-1]])

    def next_keys(self, ranks: np.ndarray) -> np.ndarray:
        """Contexts one word longer than the known ones, each with the word that follows."""
        *_, (_, keys, _) = self._walk(ranks)
        return keys[keys > 0]

    def score(self, ranks: np.ndarray) -> np.ndarray:
        """log10 probability of each word of whole texts; for a word without a rank, the factor for its own probability."""
        score = self._alone[ranks]
        for level, (context, _, place) in zip(self.levels, self._walk(ranks), strict=False):
            chance = level.chances[place]
            score = np.where(np.isnan(chance), level.rest[context] + score, chance)
        return score

    def add_level(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Learn from sorted keys, as next_keys gives them, and how often each occurs."""
        context, word = keys >> 32, keys & 0xFFFFFFFF
        words = [*(w[context] for w in self._words), word]
        # an unknown word in front keeps each row to the context's shorter end
        shorter = self.score(np.column_stack([np.zeros_like(word), *words[1:]]).ravel())[len(words) - 1 :: len(words)]
        chance, before = (counts - DISCOUNT) / self._times[context], 10**shorter
        left, left_before = (np.maximum(1 - np.bincount(context, c, len(self._times)), 1e-12) for c in (chance, before))
        divergence = np.bincount(context, chance * np.log(chance / before), len(left)) + left * np.log(left / left_before)
        kept = divergence >= LEAST_DIVERGENCE
        self.levels.append(Level(keys, np.concatenate([[np.nan], np.where(kept[context], np.log10(chance), np.nan)]), np.where(kept, np.log10(left / left_before), 0.0)))
        self._times = np.concatenate([[0], counts])
        self._words = [np.concatenate([[0], w]) for w in words]
