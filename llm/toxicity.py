"""Toxic passages found by a weighted finite-state grammar over clauses.

Five small transducers each read a clause's word classes and rewrite them:
insults, threats, targets, negation and reported speech.  Their composition is
one deterministic machine that names what each insult or threat amounts to in
its clause: said to somebody, denied, quoted or plain.  Labelled texts teach
the insult stems and the weight of every such pattern; a text's score is the
calibrated sum over its matched clauses.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import Logistic, fold, labelled_sample, read_table, score_texts

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your you're he she they him her them du dich dir ihr euch sie er tu toi te vous il elle ils tú usted ustedes él ella ellos".split()
NEGATIONS = "not no never isn't aren't don't nobody nicht kein keine nie niemals ne pas jamais aucun nunca jamás ni tampoco".split()
REPORTING = "said says told called calls wrote claimed quoted sagte sagt nannte schrieb dit disait appelait dijo dice llamó escribió".split()
THREATS = "kill hurt destroy beat burn shoot stab töten umbringen verprügeln tuer frapper matar golpear".split()
#: How the patterns weigh before any labelled text is seen: constant, then PATTERNS.
PRIOR = [-4.0, 4.0, 5.0, 1.0, 1.0, 1.5, 4.0, 0.5, 0.5]
#: What a clause can hold.
PATTERNS = ("insult", "insult to a target", "denied insult", "quoted insult",
            "threat", "threat to a target", "denied threat", "quoted threat")

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?\n|]")


class Transducer:
    """A deterministic transducer: ``arcs[state, symbol] = (next state, output)``.

    A symbol without an arc is copied and leads to ``after[state]``."""

    def __init__(self, arcs: dict, after: dict):
        self.arcs, self.after = arcs, after

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (self.after[state], symbol))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """This machine followed by ``other``, as one machine over ``symbols``."""
        arcs, todo, seen = {}, [(0, 0)], {(0, 0): 0}
        while todo:
            pair = todo.pop()
            for s in symbols:
                a, middle = self.step(pair[0], s)
                b, out = other.step(pair[1], middle)
                if (a, b) not in seen:
                    seen[a, b] = len(seen)
                    todo.append((a, b))
                arcs[seen[pair], s] = seen[a, b], out
        return Transducer(arcs, {k: k for k in seen.values()})


def grammar() -> Transducer:
    """The composed machine.  It reads I insult, H threat, T target, N negation,
    R reporting word and O other, and writes a small letter where an insult or
    threat is denied (i, h), quoted (q, k) or said to a target (t, g)."""
    # A negation reaches the next three words.
    negation = Transducer({(s, "N"): (3, "N") for s in range(4)}
                          | {(s, x): (s - 1, x.lower()) for s in (1, 2, 3) for x in "IH"}, {0: 0, 1: 0, 2: 1, 3: 2})
    # A reporting word reaches to the end of the clause.
    reported = Transducer({(0, "R"): (1, "R"), (1, "I"): (1, "q"), (1, "H"): (1, "k")}, {0: 0, 1: 1})
    # A target named before reaches the next six words.
    target = Transducer({(s, "T"): (6, "T") for s in range(7)}
                        | {(s, x): (s, y) for s in range(1, 7) for x, y in ("It", "Hg")}, {s: max(0, s - 1) for s in range(7)})
    return negation.then(reported, "IHTNRO").then(target, "IHTNRO")


_OUTPUT = {x: k for k, x in enumerate("ItiqHghk")}


def insult_stems(texts: list[str], labels: np.ndarray, least_share: float = 0.004, least_odds: float = 25.0) -> list[str]:
    """Beginnings of words that mark toxic texts, learned from labelled ones.

    A stem's support is the number of different words it follows, so the words
    of one text copied many times gain none.  A stem is as long as it can be
    without losing support.  It needs ``least_share`` of the toxic texts as
    support, and ``least_odds`` times the support that other texts give it."""
    number: dict[str, int] = {}
    sides: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
    for text, y in zip(texts, labels, strict=True):
        ids = np.array([number.setdefault(w, len(number)) for w in _WORD.findall(text.lower())], np.int64)
        sides[int(y)].append(np.unique((np.concatenate([[-1], ids[:-1]]) + 1 << 32 | ids)[:len(ids)]))
    clean, toxic = (np.unique(np.concatenate(s)) for s in sides)
    words, mask = list(number), (1 << 32) - 1
    alive, found = np.unique(toxic & mask), {}
    least = max(4, least_share * labels.sum())
    for n in range(3, 13):
        # every word that is left by its first n letters, then the support of each such beginning
        stems: dict[str, int] = {}
        stem_of = np.full(len(words), -1)
        for w in alive.tolist():
            if len(words[w]) >= n:
                stem_of[w] = stems.setdefault(words[w][:n], len(stems))
        if not stems:
            break
        for w, word in enumerate(words):
            stem_of[w] = stems.get(word[:n], -1) if len(word) >= n else -1

        def support(pairs, stem_of=stem_of, size=len(stems)):
            stem = stem_of[pairs & mask]
            return np.bincount(np.unique((pairs >> 32)[stem >= 0] * size + stem[stem >= 0]) % size, minlength=size)

        count, other = support(toxic), support(clean)
        alive = alive[(stem_of[alive] >= 0) & (count[stem_of[alive]] >= least)]
        for p, k in stems.items():
            if count[k] < least or (count[k] + 0.5) / (len(toxic) + 1) < least_odds * (other[k] + 0.5) / (len(clean) + 1):
                continue
            if p[:-1] in found and count[k] >= 0.97 * found[p[:-1]]:
                del found[p[:-1]]
            elif any(p[:j] in found for j in range(3, n)):
                continue
            found[p] = count[k]
    return sorted(found)


class ToxicityGrammar:
    """Probability that a text is toxic.  Without labelled texts of both
    classes it knows no insults, and only threats count."""

    def __init__(self, texts: list[str], labels: np.ndarray, totals: dict[int, int]):
        both = len(set(labels.tolist())) == 2
        self.stems = insult_stems(texts, labels) if both else []
        self.machine = grammar()
        self.classes = {w: k for k, ws in zip("TNRH", (TARGETS, NEGATIONS, REPORTING, THREATS), strict=True) for w in ws}
        start = "|".join(map(re.escape, sorted({*self.stems, *THREATS}, key=len, reverse=True)))
        self.trigger = re.compile(rf"(?<![^\W\d_])(?:{start})")
        self.insult = re.compile("|".join(map(re.escape, self.stems)) or r"(?!)")
        self.model = None
        x = self.patterns(texts)
        weight = np.ones(len(texts))
        if both:
            weight = np.where(labels == 1, totals[1] / max(1, labels.sum()), totals[0] / max(1, (1 - labels).sum()))
            weight *= len(texts) / weight.sum()
        self.model = Logistic(x, labels, weight, PRIOR, scale=False)

    def _clause(self, clause: str, found: list[int]) -> None:
        state = 0
        for word in _WORD.findall(clause):
            symbol = "I" if self.insult.match(word) else self.classes.get(word, "O")
            state, out = self.machine.step(state, symbol)
            if out in _OUTPUT:
                found[_OUTPUT[out]] += 1

    def patterns(self, texts: list[str]) -> np.ndarray:
        """How often each of PATTERNS is in the clauses of each text, damped."""
        out = np.zeros((len(texts), len(PATTERNS)))
        for i, text in enumerate(texts):
            text, done, found = text.lower(), 0, [0] * len(PATTERNS)
            while hit := self.trigger.search(text, done):
                # the clause around the hit: back to the last clause end, on to the next
                ends = _CLAUSE_END.search(text, hit.end())
                last = ends.start() if ends else len(text)
                first = max(done, *(text.rfind(c, done, hit.start()) + 1 for c in ".,;:!?\n|"))
                self._clause(text[first:last], found)
                done = last
            out[i] = found
        return np.log1p(out)

    def score(self, texts: list[str]) -> np.ndarray:
        return self.model.score(self.patterns(texts))


def text_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = 4000, train_chars: int = 50_000) -> DataFrame:
    """(doc_id, score) of every document; null texts count as empty.

    Learns from ``labels`` (doc_id, toxic), from at most ``train_rows`` of its
    rows whose texts have up to ``train_chars`` characters."""
    return score_texts(docs, ToxicityGrammar(*labelled_sample(docs, labels, "toxic", train_rows, train_chars)).score)


def without_toxic(docs: DataFrame, labels: DataFrame, cut: float = 0.7, train_rows: int = 4000, train_chars: int = 50_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``cut``."""
    model = ToxicityGrammar(*labelled_sample(docs, labels, "toxic", train_rows, train_chars))
    at = docs.columns.index("text")

    def run(batches):
        for b in batches:
            texts = b.column(at).cast("string").fill_null("").to_pylist()
            yield b.filter(pa.array(model.score(texts) < cut)) if texts else b

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in three is held out of training."""
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 3) != 1)
    return (text_toxicity(read_table(spark, folder, "documents"), labels)
            .select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
