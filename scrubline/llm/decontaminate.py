"""Benchmark decontamination: find test questions and answers inside documents.

One Aho-Corasick automaton holds every run of WINDOW words of the benchmark. Each text is
scanned once, word by word, whatever the number of benchmark items.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, map_texts

WINDOW = 13
MAX_BENCHMARK_CHARS = 200_000_000
#: A word holds digits, letters a-z in either case, and anything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def benchmark_words(text: str) -> list[bytes]:
    """The words of a text in lower case, without punctuation."""
    return text.encode().translate(_NORMAL).split()


def build_automaton(items: list[tuple[str, str]]) -> tuple[dict[bytes, int], ahocorasick.Automaton | None]:
    """Numbers for the words of items (id, text), and the automaton over runs of those numbers.

    An item shorter than a window counts as one window; one without words never occurs.
    """
    numbers: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        own = tuple(numbers.setdefault(w, len(numbers) + 1) for w in benchmark_words(text))
        for i in range(max(len(own) - WINDOW, 0) + 1) if own else ():
            windows[own[i : i + WINDOW]].add(item)
    if not windows:
        return numbers, None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, found in windows.items():
        automaton.add_word(window, (len(window), tuple(sorted(found))))
    automaton.make_automaton()
    return numbers, automaton


def find_items(text: str, numbers: dict[bytes, int], automaton: ahocorasick.Automaton | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Number of words, words inside benchmark windows, the items, and character spans of the hit passages."""
    own = benchmark_words(text)
    hit, items = bytearray(len(own)), set()
    if automaton is not None and own:
        for last, (length, found) in automaton.iter(tuple([numbers.get(w, 0) for w in own])):
            hit[last + 1 - length : last + 1] = b"\x01" * length
            items.update(found)
    if not items:
        return len(own), 0, [], []
    places = [m.span() for m in WORD.finditer(text)]
    spans = [(places[m.start()][0], places[m.end() - 1][1]) for m in re.finditer(rb"\x01+", hit)]
    return len(own), hit.count(1), sorted(items), spans


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, n_words, n_hit, items (ids as text) and spans (begin and end of each passage) for every document.

    benchmark: item_id and text; repeated items are each reported, null texts have no words. The
    benchmark goes to every task, so its size is checked first.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; search for at most {MAX_BENCHMARK_CHARS} at a time")
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").collect()
    shipped = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

    def start() -> Work:
        numbers, automaton = build_automaton(shipped.value)

        def work(texts: list[str]) -> dict[str, list]:
            found = [find_items(t, numbers, automaton) for t in texts]
            made = dict(zip(("n_words", "n_hit", "items", "spans"), map(list, zip(*found, strict=True)), strict=True))
            return made | {"spans": [[{"begin": a, "end": b} for a, b in x] for x in made["spans"]]}

        return work

    return map_texts(documents, key, "n_words long, n_hit long, items array<string>, spans array<struct<begin: int, end: int>>", start)


def is_contaminated(least_share: float = 0.05) -> F.Column:
    """Whether benchmark passages make up at least this share of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words"))
