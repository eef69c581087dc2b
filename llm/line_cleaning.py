"""Cleaning texts line by line, then judging what is left.

Each line is held against a few rules: unfinished fragments, shouting, menus,
strings of symbols, standing phrases of web pages, and lines that the text has
already had.  Lines that break a rule go.  A document is rejected if too much
of it went, or if its whole text is too short or too repetitive to begin with.
So one menu above a good article costs the article its menu only.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.common import id_and_text, read_table
from llm.words import blocks, mix, word_hashes

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A document is rejected when more than this share of its letters was in removed lines.
MAX_LOSS = 0.5

SYMBOLS = "#*$%&|<>"
#: Marks that may end a sentence, a heading that introduces one, or a quotation.
ENDINGS = tuple(".!?:;…\"'”’»)]。！？：；」』）।؟۔")
#: Words that stand between the entries of a menu.
SEPARATORS = frozenset("| / \\ > < » « › ‹ · • → ← - – — * + ::".split())
#: Standing phrases of web pages, looked for in lines of at most PHRASE_WORDS words.
PHRASES = re.compile("|".join([
    "all rights reserved", "licen[cs]ed under", "released under the", "copyright ©", "© ?[0-9]{4}", "terms of (?:use|service)",
    "privacy policy", "cookie policy", "(?:uses?|accept|enable) cookies", "enable javascript", "lorem ipsum", "click here", "read more",
    "sign (?:in|up) (?:to|for)", "log ?in to", "subscribe to our", "share (?:this )?on ", "follow us on", "add to cart", "back to top",
    "skip to (?:main )?content", "powered by"]))
PHRASE_WORDS = 40
FRAGMENT_WORDS = 5
_BLANKS = " \t\x0b\x0c\r"
_SYMBOL = re.compile("[#*$%&<>]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPORT = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, n_lines long, n_removed_lines long, removed_chars long"


def line_fault(line: str) -> str | None:
    """The rule that a line breaks, or None.  A line without words breaks none."""
    words = line.split()
    n = len(words)
    if not n:
        return None
    if sum(w in SEPARATORS for w in words) >= max(2, n / 5):
        return "menu"
    if 3 * sum(_SYMBOL.search(w) is not None for w in words) > n + 2:
        return "symbols"
    if 3 * line.count("!") > n + 5:
        return "shouting"
    if n < FRAGMENT_WORDS and not words[-1].endswith(ENDINGS):
        return "fragment"
    if n <= PHRASE_WORDS and PHRASES.search(line.lower()):
        return "phrase"
    return None


def clean_text(text: str) -> tuple[str, int, int, int, int, int]:
    """The lines that stay, joined again; the number of lines with a word, of
    repeated ones and of removed ones; and the characters in all these lines
    and in the removed ones.

    A repeated line is one with a word that equals an earlier line."""
    seen, stay, lines, repeated, removed, chars, lost = set(), [], 0, 0, 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(_BLANKS):
            stay.append(line)
            continue
        lines += 1
        chars += len(line)
        again = line in seen
        seen.add(line)
        repeated += again
        if again or line_fault(line):
            removed += 1
            lost += len(line)
        else:
            stay.append(line)
    return "\n".join(stay), lines, repeated, removed, chars, lost


def _word_counts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Words, characters in words, symbols, and words in repeated 3-word windows
    of each text; ``at`` are the texts' offsets into ``raw``."""
    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])

    hashes, first = word_hashes(raw, at, cased=True)
    space = np.isin(raw, np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))
    letter = ~space & ((raw & 0xC0) != 0x80)  # one byte of each character
    symbol = np.isin(raw, np.frombuffer(SYMBOLS.encode(), np.uint8))
    n = len(hashes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[2:] == text[:-2]) if n > 2 else np.zeros(0, np.int64)
    window = mix(mix(mix(hashes[inside] + text[inside].astype(np.uint64)) + hashes[inside + 1]) + hashes[inside + 2])
    _, place, times = np.unique(window, return_inverse=True, return_counts=True)
    again = inside[times[place] > 1]
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[again + k] = True
    return np.column_stack([np.diff(first), per_text(letter, at), per_text(symbol, at), per_text(covered, first)])


def clean_documents(docs: DataFrame, max_loss: float = MAX_LOSS, with_text: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts, verdict and the cleaned text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in 3-word windows that occur
    twice or more) describe the whole text as given.  ``base_failed`` marks
    texts under 50 words or with over half of their words in such windows.
    ``kept`` is false for those and where removed lines held over ``max_loss``
    of the characters in lines with words.

    A null or empty text has no words and fails.  Repeated rows each get their
    row, other columns of ``docs`` are ignored, and an empty table gives an
    empty one.  Texts are handled a few megabytes at a time and never cut."""
    def run(batches):
        for batch in batches:
            for first, last, raw, at in blocks(batch.column(1)):
                counts = _word_counts(raw, at)
                texts = batch.column(1).slice(first, last - first).fill_null("").to_pylist()
                cleaned, lines, repeated, removed, held, lost = zip(*map(clean_text, texts), strict=True)
                words, letters, symbols, windows = counts.T
                failed = (words < MIN_WORDS) | (windows > MAX_REPEATED * words)
                kept = ~failed & (np.array(lost) <= max_loss * np.array(held))
                columns = [batch.column(0).slice(first, last - first), words, letters, symbols, repeated, windows, failed, kept, lines, removed, lost]
                names = [c.split()[0] for c in REPORT.split(", ")]
                if with_text:
                    columns, names = [*columns, pa.array(cleaned, pa.string())], [*names, "text"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return id_and_text(docs).mapInArrow(run, REPORT + (", text string" if with_text else ""))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return clean_documents(read_table(spark, folder, "documents"), with_text=False)
