"""Find secrets in text: fixed formats, and values that would be hard to guess.

Passwords have no format of their own, so a value that follows a credential
word (``password:``, ``token =``) is judged by how many guesses an attacker
needs.  ``guess_cost`` splits the value into dictionary words, dates, repeats,
keyboard walks and brute-force characters, and a dynamic programme over the
positions finds the cheapest split: ``summer2024`` is cheap, ``x9$Lq!7vTz`` is
not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values people put where a secret belongs, most common first: the rank of a
# word is its cost.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "dragon", "monkey", "master", "login", "test", "guest",
    "hello", "secret", "changeme", "default", "example", "user", "root", "sunshine", "shadow", "football",
    "baseball", "princess", "summer", "winter", "spring", "autumn", "london", "paris", "love", "hunter",
    "none", "null", "true", "false", "required", "optional", "string", "value", "your", "here", "token",
    "key", "pass", "word", "the", "and", "for", "not", "with", "this", "that", "from", "please", "enter",
    "invalid", "missing", "expired", "forgotten", "reset", "change", "new", "old", "demo", "sample",
)
# A word of the corpus is one that so many texts hold, and counts as one of so many words that people choose from.
WORD_TEXTS, WORD_CHOICE = 5, 5_000
SHORTEST_WORD = 3
# Runs along these rows, in either direction, are typed without thinking.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789")

KINDS = ("assign", "access", "hex", "credential")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,cost:double>>"

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CREDENTIAL = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api_?key|access_?key)"""
    r"""["']?\x20*(?:[:=]|\x20(?ai:is|was)\x20)\x20*["']?([^\s"'<>,;]+)""")
# Every credential context contains one of these in lower case.
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_DATE_COST, _YEAR_COST = math.log10(365 * 130), math.log10(130)


def _character_cost(ch: str) -> float:
    if ch.isdigit():
        return 1.0
    return math.log10(26 if ch.isascii() and ch.isalpha() else 33)


class Words(dict):
    """Words with the log10 of the guesses each takes; ``longest`` is the length of the longest one."""

    def __init__(self, common: Iterable[str] = COMMON_WORDS, corpus: Iterable[str] = ()):
        super().__init__(dict.fromkeys(corpus, math.log10(WORD_CHOICE)))
        self.update({w: math.log10(rank + 2) for rank, w in enumerate(common)})
        self.longest = max(map(len, self), default=0)


DEFAULT_WORDS = Words()


def guess_cost(value: str, words: Words = DEFAULT_WORDS) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs.

    The empty value costs 0.  Time grows linearly with the length of the value.
    """
    lower, n = value.lower(), len(value)
    if len(lower) != n:  # a few capitals have a longer lower case
        lower = value
    best = [0.0] + [math.inf] * n
    walk_start, walk_row = 0, ""
    repeat_start = [0] * 5  # for each unit length, where the current repetition began
    dates: dict[int, list[tuple[int, float]]] = {}
    for i in range(n):
        if lower[i].isdigit() and (m := _DATE.match(lower, i)):
            dates.setdefault(m.end(), []).append((i, _YEAR_COST if m.end() - i == 4 else _DATE_COST))
    for end in range(1, n + 1):
        cost = best[end - 1] + _character_cost(value[end - 1])
        for length in range(SHORTEST_WORD, min(words.longest, end) + 1):
            guesses = words.get(lower[end - length:end])
            if guesses:
                capitals = 0.0 if value[end - length:end] == lower[end - length:end] else math.log10(2)
                cost = min(cost, best[end - length] + guesses + capitals)
        for start, price in dates.get(end, ()):
            cost = min(cost, best[start] + price)
        for unit in range(1, 5):
            if end - 1 - unit < 0 or value[end - 1] != value[end - 1 - unit]:
                repeat_start[unit] = max(0, end - unit)
            start = repeat_start[unit]
            if end - start >= max(3, 2 * unit):
                price = sum(map(_character_cost, value[start:start + unit])) + math.log10((end - start) / unit)
                cost = min(cost, best[start] + price)
        pair = lower[end - 2:end] if end > 1 else ""
        row = next((r for r in KEYBOARD_ROWS if len(pair) == 2 and (pair in r or pair[::-1] in r)), "")
        if not row or row != walk_row:
            walk_start, walk_row = end - 2, row
        if row and end - walk_start >= 3:
            cost = min(cost, best[walk_start] + math.log10(2 * len(row) * (end - walk_start)))
        best[end] = cost
    return best[n]


def corpus_words(docs: DataFrame) -> list[str]:
    """The ordinary words among the values of credential contexts: those that ``WORD_TEXTS`` distinct texts hold.

    Words are runs of letters, alone and with the hyphens between them (``well-known``).
    Texts are counted outside credential contexts, so a secret that was copied often
    does not become a word.  Other words of the corpus can't change the cost of any
    value; they are left out, and the result stays as small as the values' vocabulary.
    """
    word, runs = r"\p{L}++(?:-\p{L}++)*+", r"\p{L}++"
    context = _CREDENTIAL.pattern.replace("(?ai:", "(?i:")  # as Java writes it
    texts = docs.select(F.lower("text").alias("text"))
    hinted = reduce(or_, (F.contains("text", F.lit(hint)) for hint in _HINTS))

    def words_in(text: Column) -> Column:
        return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(word), F.lit(0)),
                                         F.regexp_extract_all(text, F.lit(runs), F.lit(0))))

    values = texts.where(hinted).select(F.array_join(F.regexp_extract_all("text", F.lit(context), F.lit(1)), " ").alias("v"))
    asked = (values.select(F.explode(words_in(F.col("v"))).alias("word"))
             .where(F.length("word") >= SHORTEST_WORD).distinct())
    prose = F.when(hinted, F.regexp_replace("text", context, " ")).otherwise(F.col("text"))
    # A text's hash and distinct words take less room in the shuffle than the text, and tell copies as well.
    lists = texts.select(F.xxhash64("text"), F.array_join(words_in(prose), " ").alias("words")).distinct()
    counted = (lists.select(F.explode(F.split("words", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= WORD_TEXTS))
    return sorted(r["word"] for r in counted.join(asked, "word", "left_semi").collect())


def find_spans(text: str, min_cost: float = 10.0,
               words: Words = DEFAULT_WORDS) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, cost)`` of every secret in ``text``, by start, then kind.

    ``assign``, ``access`` and ``hex`` follow fixed formats and carry no cost.
    ``credential`` is a value in a credential context that needs at least
    ``10 ** min_cost`` guesses; its span is the value alone.
    Positions count code points, the end is exclusive.
    """
    spans: list[tuple[str, int, int, float | None]] = []
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        spans += [("assign", m.start(), m.end(), None) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        for m in _CREDENTIAL.finditer(text):
            value = m[1].rstrip(".!?)")
            if len(value) < 6:
                continue
            cost = guess_cost(value, words)
            if cost >= min_cost:
                spans.append(("credential", m.start(1), m.start(1) + len(value), cost))
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), None) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end(), None) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column | str, min_cost: float = 10.0, corpus: Iterable[str] = ()) -> Column:
    """The spans of ``find_spans`` as an array column; null text has none.

    ``corpus`` lists further words that are easy to guess, such as ``corpus_words``.
    """
    listed = list(corpus)

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        words = Words(corpus=listed)
        return pd.Series([[dict(zip(("kind", "start", "end", "cost"), s)) for s in find_spans(t or "", min_cost, words)]
                          for t in texts])

    return spans(text)
