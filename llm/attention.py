"""A small causal self-attention language model in numpy, and subword ids for it."""

from __future__ import annotations

import base64
import copy
import math

import numpy as np
import tiktoken

CONTEXT = 8  # tokens of context before a window's own
STEP = 24  # tokens that a window scores
WIDTH = 16
CLASSES = 96
OWN = CLASSES * 3 // 4  # classes of one token each
RATE = 0.01  # of learning
LARGEST = np.float32(30)  # of a score before exp, which spares subtracting each row's largest
BATCH = 128  # windows scored together; their arrays fit a core's cache
TOGETHER = 16  # windows in one matrix product
WINDOWS = 512  # windows that a step of learning looks at
#: Tokens with vectors of their own; rarer ones share one.
KNOWN = 2048
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHE_WORDS = 400_000


class Subwords:
    """Ids of words (bytes, each taken with a space before it), remembered by hash."""

    def __init__(self, ranks_path: str):
        self.path, self.encoding = ranks_path, None
        with open(ranks_path, "rb") as lines:
            self.ranks = lines.read()
        self.size = self.ranks.count(b"\n") + (not self.ranks.endswith(b"\n")) + 1
        self.end = self.size - 1  # an id that no word has

    def __getstate__(self):
        return {"path": self.path, "ranks": self.ranks, "size": self.size, "end": self.end, "encoding": None}

    def _start(self) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(self.size, bool)  # ids that only follow a whole word
        self.opens[[i for token, i in ranks.items() if token.startswith(b" ")] + [self.end]] = True
        self._clear()

    def openers(self) -> np.ndarray:
        """Which ids begin a word or end a text."""
        if self.encoding is None:
            self._start()
        return self.opens

    def _clear(self) -> None:
        self.place, self.starts, self.pool = {}, np.zeros(1, np.int64), np.zeros(0, np.int32)

    def ids(self, hashes: np.ndarray, spell) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of distinct words, and their number per word; ``spell(k)``
        gives the bytes of word k when it isn't remembered."""
        if self.encoding is None:
            self._start()
        if len(self.place) > _CACHE_WORDS:
            self._clear()
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.place]
        if new:
            words = [spell(k).decode("utf-8", "replace") for k in new]
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), np.int32)
            first = np.flatnonzero(self.opens[ids])
            if len(first) != len(words):  # odd white space inside a word hides a boundary
                each = [self.encoding.encode_ordinary(" " + w) for w in words]
                ids, first = np.array([i for e in each for i in e], np.int32), np.cumsum([0, *map(len, each[:-1])])
            self.place.update(zip([keys[k] for k in new], range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, np.append(first[1:], len(ids)) + len(self.pool)])
            self.pool = np.concatenate([self.pool, ids])
        at = np.array([self.place[h] for h in keys], np.int64)
        count = self.starts[at + 1] - self.starts[at]
        return self.pool[ranges(self.starts[at], count)], count


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indices first .. first+count-1 of every pair, one after the other."""
    total = int(count.sum())
    ends = np.cumsum(count)
    return np.arange(total) + np.repeat(first - (ends - count), count)


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y for windows ``x``, a few at a time: larger products would start threads that mostly wait."""
    some = math.gcd(len(x), TOGETHER)
    return (x.reshape(len(x) // some, -1, x.shape[2]) @ y).reshape(*x.shape[:2], -1)


def _sums(rows: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The sum of the changes to each of KNOWN rows."""
    width = changes.shape[1]
    at = rows[:, None] * width + np.arange(width)
    return np.bincount(at.reshape(-1), changes.reshape(-1), KNOWN * width).reshape(KNOWN, width).astype(np.float32)


class AttentionModel:
    """Probability of a token from the tokens of its window up to it.

    Counts of neighbouring tokens give a first guess of the next token's class.
    One attention head mixes the tokens of the window, seen from the newest one,
    and a hidden layer corrects the guess.  Frequent tokens are
    classes of their own, the others are grouped by what precedes them, and
    share their class's probability by their counts.

    Texts are given as ``flat`` tokens with each text's start and length.  The
    model can learn from texts at hand, or from what was counted and learned over
    many more texts elsewhere: ``choose``, ``group_by``, ``count`` and ``move`` take
    that in, in this order.  ``opens`` marks the tokens that begin a word or end a
    text."""

    def __init__(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opens: np.ndarray, steps: int = 500, seed: int = 3):
        rng = np.random.default_rng(seed)
        counts = np.bincount(flat, minlength=len(opens))
        self.opens = opens
        self.choose(counts)
        self.group_by(self.preceding(flat))
        shape = (KNOWN, WIDTH)
        self.p = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k in ("query", "key", "value", "self")}
        self.p |= {"near": np.zeros(CONTEXT + STEP, np.float32), "out": rng.normal(0, 0.2, (WIDTH, CLASSES)).astype(np.float32),
                   "bias": np.zeros(CLASSES, np.float32)}
        self._forget()
        self.count(counts, self.neighbours(flat, starts))
        if len(flat):
            windows = self.windows(flat, starts, lengths)
            for k in range(1, steps + 1):
                self.fit(flat, windows, [rng.integers(0, len(windows[0]), WINDOWS)], RATE * min(1.0, k / 50) * (1 - 0.95 * k / steps))

    def _forget(self) -> None:
        self.step, self.moments = 0, {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in self.p.items()}

    def copy(self) -> AttentionModel:
        """A model that learns on its own from here."""
        other = copy.copy(self)
        other.p = {k: x.copy() for k, x in self.p.items()}
        other._forget()
        return other

    def weights(self) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in self.p.values()])

    def move(self, by: np.ndarray) -> None:
        """Add to all weights, given in the order of ``weights``."""
        parts = np.split(by, np.cumsum([x.size for x in self.p.values()])[:-1])
        self.p = {k: (x + d.reshape(x.shape)).astype(np.float32) for (k, x), d in zip(self.p.items(), parts, strict=True)}

    def neighbours(self, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How often each class follows each token within a text."""
        seen = np.bincount(self.row[flat[:-1]] * CLASSES + self.group[flat[1:]], minlength=KNOWN * CLASSES)
        if len(starts) > 1:  # where one text ends and the next begins
            np.subtract.at(seen, self.row[flat[starts[1:] - 1]] * CLASSES + self.group[flat[starts[1:]]], 1)
        return seen

    def count(self, counts: np.ndarray, seen: np.ndarray, prior: float = 5.0) -> None:
        """Take over counts of tokens and of ``neighbours``."""
        mass = np.bincount(self.group, counts + 0.5, CLASSES) + 1e-9
        self.within = np.log((counts + 0.5) / mass[self.group]).astype(np.float32)
        opening = np.bincount(self.group, (counts + 0.5) * self.opens, CLASSES) / mass
        self.sums = np.stack([np.ones(CLASSES), opening], axis=1).astype(np.float32)
        seen = seen.reshape(KNOWN, CLASSES)
        self.pair = np.log((seen + prior * mass / mass.sum()) / (seen.sum(1, keepdims=True) + prior)).astype(np.float32)

    def choose(self, counts: np.ndarray) -> None:
        """Give the most frequent tokens vectors, and the first of them classes, of their own."""
        order = np.argsort(-counts, kind="stable")
        self.row, self.group = np.zeros(len(counts), np.int32), np.full(len(counts), CLASSES - 1, np.int32)
        self.row[order[:KNOWN - 1]] = np.arange(1, KNOWN)
        self.group[order[:OWN]] = np.arange(OWN)

    def preceding(self, flat: np.ndarray) -> np.ndarray:
        """How often each class of one token, or any other token, precedes each token
        that has a vector but no class of its own."""
        rows = self.row[flat]
        at, before = rows[1:] - OWN - 1, np.where((rows > 0) & (rows <= OWN), rows - 1, OWN)[:-1]
        return np.bincount((at * (OWN + 1) + before)[at >= 0], minlength=(KNOWN - 1 - OWN) * (OWN + 1))

    def group_by(self, preceding: np.ndarray) -> None:
        """Put tokens that follow the same ones into common classes."""
        if not preceding.any():
            return
        x = preceding.reshape(-1, OWN + 1) + 0.01
        x = np.sqrt(x / x.sum(1, keepdims=True))
        centres = x[:CLASSES - OWN - 1]
        for _ in range(15):
            near = (x @ centres.T).argmax(1)
            centres = np.array([x[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centres)])
        rest = self.row > OWN
        self.group[rest] = OWN + near[self.row[rest] - OWN - 1]

    def windows(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Windows over sequences of ``flat``: token positions, which of them may be
        seen, which of the last STEP are followed by a token, and their sequence."""
        count = -(-(lengths - 1) // STEP)
        owner = np.repeat(np.arange(len(starts)), count)
        first = np.repeat(starts, count) + STEP * ranges(np.zeros(len(count), np.int64), count)
        places = first[:, None] + np.arange(-CONTEXT, STEP)
        seen = places >= starts[owner][:, None]
        asked = places[:, CONTEXT:] < (starts + lengths - 1)[owner][:, None]
        return np.clip(places, 0, len(flat) - 1), seen, asked, owner

    _distance = np.arange(CONTEXT, CONTEXT + STEP)[:, None] - np.arange(CONTEXT + STEP)[None, :]

    def _forward(self, rows: np.ndarray, seen: np.ndarray):
        p, newest = self.p, rows[:, CONTEXT:]
        near = np.where(self._distance >= 0, p["near"][np.maximum(self._distance, 0)], -1e9).astype(np.float32)
        q, k, v = np.take(p["query"], newest, 0), np.take(p["key"], rows, 0), np.take(p["value"], rows, 0)
        weight = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        weight += near
        early = np.flatnonzero(~seen[:, 0])  # windows that start before their text does
        weight[early] += np.where(seen[early], np.float32(0), np.float32(-1e9))[:, None, :]
        np.minimum(weight, LARGEST, out=weight)
        np.exp(weight, out=weight)
        weight_sum = weight @ np.ones((CONTEXT + STEP, 1), np.float32)
        hidden = weight @ v
        hidden /= weight_sum
        hidden += np.take(p["self"], newest, 0)
        np.maximum(hidden, 0, out=hidden)
        scores = _product(hidden, p["out"])
        scores += p["bias"]
        scores += np.take(self.pair, newest, 0)
        np.minimum(scores, LARGEST, out=scores)
        return q, k, v, weight, weight_sum, hidden, scores

    def fit(self, flat: np.ndarray, windows: tuple[np.ndarray, ...], picks: list[np.ndarray], rate: float) -> None:
        """One step of learning for each array in ``picks``, which chooses some of the ``windows`` over ``flat``."""
        places, seen, asked, _ = windows
        rows, classes = self.row[flat], self.group[flat]
        reach = np.where(self._distance >= 0, self._distance, 0)
        for pick in picks:
            self.step += 1
            own, ask = places[pick], asked[pick].reshape(-1)
            at = rows[own]
            q, k, v, weight, weight_sum, hidden, d = self._forward(at, seen[pick])
            weight /= weight_sum
            np.exp(d, out=d)
            d *= (ask.reshape(d.shape[:2]) / np.float32(max(1, ask.sum())))[:, :, None] / _product(d, np.ones((CLASSES, 1), np.float32))
            target = classes[np.minimum(own[:, CONTEXT:] + 1, len(flat) - 1)].reshape(-1)
            d.reshape(-1)[np.arange(len(target)) * CLASSES + target] -= ask / np.float32(max(1, ask.sum()))
            wide = d.reshape(len(d) // math.gcd(len(d), TOGETHER), -1, CLASSES)
            grad = {"out": (hidden.reshape(len(wide), -1, WIDTH).transpose(0, 2, 1) @ wide).sum(0),
                    "bias": (np.ones((1, wide.shape[1]), np.float32) @ wide).sum((0, 1))}
            dh = _product(d, np.ascontiguousarray(self.p["out"].T))
            dh *= hidden > 0
            ds = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
            ds -= (ds * weight).sum(2, keepdims=True)
            ds *= weight
            grad["near"] = np.bincount(reach.reshape(-1), np.where(self._distance >= 0, ds.sum(0), 0).reshape(-1), CONTEXT + STEP)
            newest = np.concatenate([ds @ k, dh], axis=2).reshape(-1, 2 * WIDTH)
            every = np.concatenate([ds.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ dh], axis=2).reshape(-1, 2 * WIDTH)
            grad["query"], grad["self"] = np.split(_sums(at[:, CONTEXT:].reshape(-1), newest), 2, axis=1)
            grad["key"], grad["value"] = np.split(_sums(at.reshape(-1), every), 2, axis=1)
            for name, g in grad.items():  # Adam
                m, s = self.moments[name]
                m += np.float32(0.1) * (g - m)
                s += np.float32(0.01) * (g * g - s)
                self.p[name] -= (rate / (1 - 0.9 ** self.step) * m / (np.sqrt(s / (1 - 0.99 ** self.step)) + 1e-8)).astype(np.float32)

    def log10(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token given those before it in its text, and that
        its place holds any token that opens a word or ends the text (0 for a text's
        first).  Windows overlap by CONTEXT tokens, and one window scores each token."""
        places, seen, asked, _ = self.windows(flat, starts, lengths)
        rows, classes, within = self.row[flat], self.group[flat], self.within[flat]
        out = np.zeros((2, len(flat) + 1), np.float32)
        for k in range(0, len(places), BATCH):
            at = places[k:k + BATCH]
            scores = self._forward(rows[at], seen[k:k + BATCH])[-1]
            after = np.minimum(at[:, CONTEXT:] + 1, len(flat) - 1).reshape(-1)
            value = scores.reshape(-1)[np.arange(len(after)) * CLASSES + classes[after]] + within[after]
            np.exp(scores, out=scores)
            total, opening = np.log((scores @ self.sums).reshape(-1, 2) + np.float32(1e-30)).T
            to = np.where(asked[k:k + BATCH].reshape(-1), after, len(flat))
            out[0, to], out[1, to] = value - total, opening - total
        return tuple(out[:, :-1] / np.float32(np.log(10)))
