"""Line cleaning, conversation tries and hard negatives, against plain versions.

All texts, chat turns and vectors are made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np

from llm import hard_negatives, line_cleaning, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n=12):
    return " ".join(rng.choice("the river runs past our old mill and bends north slowly toward open fields".split()) + rng.choice("abcdefgh") for _ in range(n)) + "."


def plain_counts(text):
    words = WORD.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, again = set(), 0
    for line in text.split("\n"):
        again += line in lines and WORD.search(line) is not None
        lines.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered)


def test_line_cleaning_counts_and_verdicts(spark):
    rng = random.Random(1)
    prose = "\n".join(sentence(rng) for _ in range(12))
    menu = "Home | News | Sport | Contact | About"
    texts = [None, "", "\n \t\n", "one word", prose, f"{menu}\n{prose}\nAll rights reserved.", "\n".join([menu + f" {k}" for k in range(30)]),
             "\n".join("##" + sentence(rng).replace(" ", "%% ") for _ in range(12)), prose + "\n" + prose, prose.upper().replace(" ", "!! "),
             "a b c " * 40, "The the The the The THE\n" * 20, "é 語   x y\n" * 3 + prose, " ".join(sentence(rng) for _ in range(30_000))]
    docs = spark.createDataFrame([(k, t, -1, True) for k, t in enumerate(texts)] + [(4, prose, 0, None)], "doc_id long, text string, n_words int, kept boolean").repartition(3)
    got = line_cleaning.clean_documents(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        counts = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (r.base_failed and r.kept)
    by_id = {r.doc_id: r for r in got}
    assert [k for k, r in by_id.items() if r.kept] == [k for k in by_id if k in (4, 5, 12, 13)]
    assert by_id[5].text == prose and by_id[5].n_removed_lines == 2 and by_id[4].text == prose
    assert line_cleaning.clean_documents(docs.filter("false")).count() == 0


def test_each_line_rule():
    faults = {"Home | News | Contact": "menu", "buy### now$$$ %%% cheap": "symbols", "WIN!! BIG!! NOW!! GO!! YES!!": "shouting", "Chapter": "fragment",
              "We use cookies, see our privacy policy.": "phrase", "It was late.": None, "": None, "He said: “go home”": None,
              "a long line that simply breaks off in the middle of a": None}
    assert {line: line_cleaning.line_fault(line) for line in faults} == faults


def plain_trie(turns, extra=()):
    convs = {c: [] for c in extra}
    for c, turn, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in convs.items()}
    nodes, below, out = collections.defaultdict(list), collections.defaultdict(list), set()
    for c, s in convs.items():
        for d in range(len(s) + 1):
            nodes[s[:d]].append(c)
    sums = {}
    for s in sorted(nodes, key=len, reverse=True):
        leaves, saved = sum(sums[k][0] for k in below[s]) or 1, sum(sums[k][1] for k in below[s]) + (len(nodes[s]) - 1) * (len(s[-1][1]) if s else 0)
        sums[s] = leaves, saved
        if s:
            below[s[:-1]].append(s)
        ends = ",".join(str(c) for c in sorted(nodes[s]) if convs[c] == s)
        out.add((min(nodes[s]), len(s), min(nodes[s[:-1]]) if s else None, len(nodes[s]), len(below[s]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_conversation_trie_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é語", "", None, "tell me more"])) for c in range(300) for t in range(rng.choice([1, 2, 6]))]
    turns += [(c, t, "user", "same again") for c in range(300, 500) for t in range(3)]  # many equal conversations
    turns += [(c, t, "user", "long" if t < 400 else f"end {c}") for c in (900, 901, 902) for t in range(402)]
    turns += [(7, None, "user", "no number"), (7, 0, "user", "twice"), (7, 0, "user", "twice"), (None, 0, "user", "nobody's")]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    more = spark.createDataFrame([(3,), (1000,), (1001,)], "conv_id long")
    want = plain_trie(turns, [1000, 1001])
    for keys, ids in ((50_000, 20_000), (9, 7)):  # one tree, then many small ones
        monkeypatch.setattr(prefix_trie, "TREE_KEYS", keys)
        monkeypatch.setattr(prefix_trie, "PIECE_IDS", ids)
        got = [tuple(r) for r in prefix_trie.conversation_prefixes(table, more).collect()]
        assert len(got) == len(want) and set(got) == want
    assert prefix_trie.conversation_prefixes(table.filter("false")).count() == 0
    assert [tuple(r)[:5] for r in prefix_trie.conversation_prefixes(table.filter("false"), more.limit(1)).collect()] == [(3, 0, None, 1, 0)]


def test_radix_tree_finds_children_in_every_layout():
    rng, node, want = random.Random(3), prefix_trie.Node(), {}
    for byte in rng.sample(range(256), 256):
        want[byte] = prefix_trie.Node(bytes([byte]))
        node.put(byte, want[byte])
        assert all(node.child(b) is want.get(b) for b in range(256))
        want[byte] = prefix_trie.Node()
        node.put(byte, want[byte])  # replaces, and adds nothing
    assert len(list(node.children())) == 256


def plain_negatives(rows):
    rows = [(i, label, np.floor(np.array(v, float) * 256)) for i, label, v in dict.fromkeys((i, label, tuple(v) if v is not None else None) for i, label, v in rows)
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in rows if len(w) == len(v) and (j != i or other != label))
        for p, positive in [(-s, j) for s, j, other in scored if other == label and j != i][:5]:
            fit = [(-s, j) for s, j, other in scored if other != label and 50 * p <= -100 * s <= 95 * p]
            out |= {(i, positive, k + 1, j, p, s) for k, (s, j) in enumerate(fit[:3])}
    return out


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = [(k, int(k % 3), (centres[k % 6] + rng.normal(size=20) * rng.choice([0.1, 1.0])).tolist()) for k in range(400)]
    rows += [(k, int(k % 4), rows[5][2]) for k in range(400, 520)]  # one very common vector
    rows += [(520, 1, [0.0] * 20), (530, 1, None), (540, None, rows[0][2]), (541, 1, [None] + [1.0] * 19), (542, 1, [float("nan")] * 20), (550, 2, []),
             (560, 9, rows[1][2]), (570, 1, [1.0, 2.0]), (571, 1, [1.0, 2.5]), (572, 2, [1.0, 1.0]), rows[7], (580, 0, [900.0 * x for x in rows[3][2]])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, rank string").repartition(5)
    want = plain_negatives(rows)
    assert len(want) > 300
    for shard, block in ((16_384, 2_048), (40, 9)):
        monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
        monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", block)
        got = [tuple(r) for r in hard_negatives.hard_negatives(table, table.vec_id % 10 == 0).collect()]
        assert len(got) == len(want) and set(got) == want
    assert hard_negatives.hard_negatives(table, table.vec_id < 0).count() == 0
    assert hard_negatives.hard_negatives(table.filter("false"), table.vec_id > 0).count() == 0


def test_block_index_leaves_no_pair_out():
    rng = np.random.default_rng(5)
    x, q = (np.floor(rng.normal(size=(n, 40)) * np.geomspace(300, 1, 40)) for n in (500, 30))
    scores = q @ x.T
    for least in (0.0, 50_000.0, 200_000.0):
        index = hard_negatives.BlockIndex(x, float((least / np.sqrt((q ** 2).sum(1))).min()))
        assert least == 0 or index.listed.min() < len(index.starts)
        a, b, s = index.pairs(q, np.full(30, least))
        assert set(zip(a.tolist(), b.tolist(), s.tolist(), strict=True)) == {(i, j, int(scores[i, j])) for i, j in zip(*np.nonzero(scores >= least), strict=True)}
