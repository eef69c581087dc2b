"""Kinds of text, such as languages, told apart by the words they use.

A mixture of word distributions, learned without any labels.  Its weights say how
much likelier a word is in texts of a kind than in general.  Words share a fixed
number of buckets, so what is learned from any number of texts can be added up.
"""

from __future__ import annotations

import numpy as np

from llm.words import mix

KINDS = 6
BUCKETS = 1 << 12
#: Times that all texts are looked at.
TURNS = 16


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.uint16)


class TextKinds:
    """Learns from texts at hand, or turn by turn from the sums of ``seen`` over texts elsewhere."""

    def __init__(self, hashes: np.ndarray | None = None, first: np.ndarray | None = None, seed: int = 3):
        """Texts are given as word hashes, text i having first[i] .. first[i+1]-1."""
        self.turn, self.share = 0, np.full(KINDS, 1 / KINDS)
        self.odds = np.random.default_rng(seed).normal(0, 0.3, (KINDS, BUCKETS))
        for _ in range(TURNS if hashes is not None and len(hashes) else 0):
            self.learn(self.seen(buckets(hashes), first))

    def seen(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How often each kind's texts have words of each bucket, and how many texts are of
        each kind.  A text may belong to several kinds in part."""
        texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # The first turns follow the words only in part, or they would settle at once.
        fit = self._fit(words, texts, len(first) - 1) * min(1.0, ((self.turn + 1) / 8) ** 2)
        member = np.exp(fit - fit.max(0))
        member /= member.sum(0)
        return np.column_stack([[np.bincount(words, m[texts], BUCKETS) for m in member], member.sum(1)])

    def learn(self, seen: np.ndarray, prior: float = 200.0) -> None:
        """Take over what ``seen`` found in all texts."""
        words, texts = seen[:, :-1], seen[:, -1]
        general = (words.sum(0) + 1e-9) / (words.sum() + 1e-9 * BUCKETS)
        self.share = (texts + 1) / (texts.sum() + KINDS)
        self.odds = np.log((words + prior * general) / (words.sum(1, keepdims=True) + prior) / general)
        self.turn += 1

    def _fit(self, words: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """How well each kind (row) fits each of ``n`` texts, in logs."""
        return np.array([np.bincount(texts, odds[words], n) for odds in self.odds]) + np.log(self.share)[:, None]

    def of(self, distinct: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The kind of each text of a block whose words are ``distinct[which]``."""
        if not self.turn:
            return np.zeros(len(first) - 1, np.int64)
        texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return self._fit(buckets(distinct)[which], texts, len(first) - 1).argmax(0)
